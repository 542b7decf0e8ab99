"""Settle a stream of forecasts by joining it to a stream of game results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homestand.frames import persisted, salted_join
from homestand.functions.instants import MICROS_PER_HOUR, within
from homestand.operators.examples import get_labelled_games
from homestand.operators.forecasts import HAS_PREDICTION
from homestand.sources.versioned import VersionedTable
from homestand.streaming.job import StreamJob, filter_new_rows, get_time_range

_FORECAST_SCHEMA = "forecast_id bigint, run_name string, game_id bigint, prediction int, scored_at timestamp"
_RESULT_SCHEMA = "game_id bigint, label int, received_at timestamp"
_SETTLED_SCHEMA = "forecast_id bigint, run_name string, game_id bigint, prediction int, label int, is_right boolean"


class ForecastSettlementJob(StreamJob):
    """Marks a forecast correct or incorrect if its game's result is received within ``horizon_hours`` after it.

    Either side may arrive first and arbitrarily late. Both are stored, and each batch joins the new rows on
    each side to the time range of the other side's history that they can match.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon_hours: int = 168):
        super().__init__(spark, folder)
        self._horizon = horizon_hours * MICROS_PER_HOUR
        self.forecasts = VersionedTable(spark, f"{folder}/forecasts", _FORECAST_SCHEMA)
        self.results = VersionedTable(spark, f"{folder}/results", _RESULT_SCHEMA)
        self.table = VersionedTable(spark, f"{folder}/settled", _SETTLED_SCHEMA)

    def writer(self, forecasts: DataFrame, games: DataFrame) -> DataStreamWriter:
        predictions = forecasts.filter(HAS_PREDICTION).drop("p_home")
        results = get_labelled_games(games).select("game_id", "label", "received_at")
        return predictions.unionByName(
            results, allowMissingColumns=True
        ).writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append new forecasts and results, then their matches. A replay skips writes that already committed."""
        step = [batch_id]
        with persisted(batch):
            time_range = get_time_range(batch, "coalesce(scored_at, received_at)")
            if time_range is None:
                return
            for input_table, key, time_col in (
                (self.forecasts, "forecast_id", "scored_at"),
                (self.results, "game_id", "received_at"),
            ):
                incoming_df = batch.filter(f"{time_col} IS NOT NULL")
                input_table.append(
                    filter_new_rows(
                        incoming_df, input_table.read(), key, time_col, time_range
                    ),
                    step,
                )

        start, end = time_range
        old_forecasts = self.forecasts.read_unchanged()
        new_forecasts = self.forecasts.read_last_change()
        old_results = self.results.read_unchanged()
        new_results = self.results.read_last_change()
        candidate_forecasts = old_forecasts.filter(
            within("scored_at", start - self._horizon, end)
        )
        candidate_results = new_results.unionByName(
            old_results.filter(within("received_at", start, end + self._horizon))
        )
        self.table.append(
            self._settle(new_forecasts, candidate_results).unionByName(
                self._settle(candidate_forecasts, new_results)
            ),
            step,
        )
        for table, order_by in (
            (self.forecasts, "scored_at"),
            (self.results, "received_at"),
            (self.table, "game_id"),
        ):
            self.compact(table, order_by)

    def result(self) -> DataFrame:
        return self.table.read()

    def _settle(self, forecasts: DataFrame, results: DataFrame) -> DataFrame:
        within_horizon = f"unix_micros(received_at) - unix_micros(scored_at) BETWEEN 0 AND {self._horizon}"
        joined_df = salted_join(forecasts, results, ["game_id"], "forecast_id")
        return joined_df.filter(within_horizon).selectExpr(
            "*", "prediction = label AS is_right"
        )
