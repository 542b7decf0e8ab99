"""Score incoming games and retrain the model when it becomes stale."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homestand.frames import aggregate, collect_bounded, create_literal_df
from homestand.functions.instants import MICROS_PER_DAY, period_number, within
from homestand.models.classifier import TreeModels
from homestand.models.store import load_models, save_models
from homestand.models.training import TreeSettings, fit_tree
from homestand.operators.examples import assemble_tokens, label_games
from homestand.sources.storage import temporary_folder, write_table
from homestand.sources.versioned import VersionedTable
from homestand.streaming.job import StreamJob, filter_new_rows

_MAX_PERIODS = 10_000
_HISTORY_SCHEMA = (
    "game_id bigint, season int, received_at timestamp, label int, tokens array<string>, "
    "model_name string, prediction int, p_home double, period int"
)
_CHECK_SCHEMA = (
    "check_no bigint, as_of_micros bigint, model_name string, n_recent bigint, "
    "accuracy double, home_baseline double, next_model string, next_model_folder string, "
    "recent_days array<struct<day: int, n_games: bigint, n_right: bigint, n_home_wins: bigint>>"
)
_DAILY_COUNTS = {
    "n_games": "count(*)",
    "n_right": "count_if(prediction = label)",
    "n_home_wins": "sum(label)",
}


@dataclass(frozen=True)
class RetrainingPolicy:
    """Controls when to retrain the model and on which data. Days are UTC days of ``received_at``.

    The model is stale if it scored at least ``min_recent_games`` finished games in the last ``recent_days``
    and was less accurate than always predicting a home win. It is checked after every batch, and at least
    every ``check_every_days`` within a batch, so a backlog is replayed as if it had arrived on time.
    That interval also partitions the history table, so it must not change over the lifetime of a job.
    """

    recent_days: int = 28
    min_recent_games: int = 100
    check_every_days: int = 28
    training_days: int = 730
    tree: TreeSettings = TreeSettings()


@dataclass(frozen=True)
class _RetrainingState:
    """Job state after an accuracy check. The initial model has no folder because the job does not save it.

    ``recent_days`` holds the model's daily counts that the next check may still need.
    """

    model: TreeModels
    model_folder: str | None = None
    n_checks: int = 0
    as_of: int | None = None
    recent_days: Sequence[dict] = ()

    @property
    def name(self) -> str:
        return next(iter(self.model.trees))


class RetrainingJob(StreamJob):
    """Scores each game once, before it can be used for training, and logs every accuracy check.

    The check record is written last and references the next model, so a swap is atomic and survives a restart.
    The record also stores the daily counts for its window, and the history is partitioned by period, so a check
    reads only its own period and retraining reads only the training window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: TreeModels,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ):
        if len(initial_model.trees) != 1:
            raise ValueError(
                f"expected one model to start with, not {list(initial_model.trees)}"
            )
        super().__init__(spark, folder)
        self._policy = policy
        self._first_model = initial_model
        self.history = VersionedTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, partition_by=["period"]
        )
        self.table = VersionedTable(spark, f"{folder}/checks", _CHECK_SCHEMA)

    def writer(self, games: DataFrame) -> DataStreamWriter:
        return games.writeStream.foreachBatch(self.process)

    def process(self, games: DataFrame, batch_id: int) -> None:
        period_expr = period_number("received_at", self._policy.check_every_days)
        # Stage the batch by period so each check reads only its own. A cache would be fully scanned per period.
        with temporary_folder(self.spark) as folder:
            batch = write_table(
                games.withColumn("period", F.expr(period_expr)),
                f"{folder}/games",
                partition_by="period",
            )
            pending = [
                row
                for row in self._periods(batch)
                if not self.table.has_reached([batch_id, row.period])
            ]
            if not pending:
                return
            state, unscored = self._standing(), pending
            # Late games that predate the last check are scored with the next period, without a separate check.
            periods_to_check = [
                row for row in pending if state.as_of is None or row.last > state.as_of
            ]
            for current in periods_to_check or pending[-1:]:
                time_range = unscored[0].first, current.last
                state = self._score_and_check(
                    batch, time_range, state, [batch_id, current.period]
                )
                unscored = [row for row in unscored if row.period > current.period]
        self.compact(self.history, "period", "received_at")
        self.compact(self.table, "check_no")

    def result(self) -> DataFrame:
        """Return one row per check, with the model's recent accuracy and the model used for subsequent games."""
        return self.table.read().selectExpr(
            "check_no",
            "timestamp_micros(as_of_micros) AS as_of",
            "model_name",
            "n_recent",
            "accuracy",
            "home_baseline",
            "next_model IS DISTINCT FROM model_name AS retrained",
            "next_model",
        )

    def predictions(self) -> DataFrame:
        """Return one row per game, with the model that scored it."""
        return self.history.read().drop("tokens")

    def _periods(self, batch: DataFrame) -> list[Row]:
        """Return the batch's periods in order, each with its first and last arrival time in epoch microseconds."""
        periods = aggregate(
            batch,
            ["period"],
            "unix_micros(min(received_at)) AS first",
            "unix_micros(max(received_at)) AS last",
        )
        return sorted(collect_bounded(periods, _MAX_PERIODS, "periods in one batch"))

    def _standing(self) -> _RetrainingState:
        check = self.table.read_last_change().first()
        if check is None:
            return _RetrainingState(self._first_model)
        folder = check.next_model_folder
        model = (
            load_models(self.spark, f"{self.folder}/{folder}")
            if folder
            else self._first_model
        )
        return _RetrainingState(
            model,
            folder,
            check.check_no,
            check.as_of_micros,
            list(map(Row.asDict, check.recent_days)),
        )

    def _score_and_check(
        self,
        batch: DataFrame,
        time_range: tuple[int, int],
        state: _RetrainingState,
        step: list[int],
    ) -> _RetrainingState:
        periods = self._periods_around(*time_range)
        games = batch.filter(
            f"period BETWEEN {periods[0]} AND {periods[-1]} AND {within('received_at', *time_range)}"
        )
        columns = "game_id", "season", "received_at", "label", "tokens", "period"
        tokens_df = assemble_tokens(label_games(games)).select(*columns)
        new_games = filter_new_rows(
            tokens_df,
            self._history_around(*time_range),
            "game_id",
            "received_at",
            time_range,
        )
        self.history.append(state.model.predict(new_games), step)

        as_of = (
            time_range[1] if state.as_of is None else max(time_range[1], state.as_of)
        )
        daily_counts = self._recent_days(state, as_of)
        n_recent, n_correct, n_home_wins = (
            sum(day[metric] for day in daily_counts) for metric in _DAILY_COUNTS
        )

        next_state = _RetrainingState(
            state.model, state.model_folder, state.n_checks + 1, as_of, daily_counts
        )
        if n_recent >= self._policy.min_recent_games and n_correct < n_home_wins:
            next_state = self._retrain(next_state.n_checks, as_of)
        check = dict(
            check_no=next_state.n_checks,
            as_of_micros=as_of,
            model_name=state.name,
            n_recent=n_recent,
            accuracy=n_correct / n_recent if n_recent else None,
            home_baseline=n_home_wins / n_recent if n_recent else None,
            next_model=next_state.name,
            next_model_folder=next_state.model_folder,
            recent_days=next_state.recent_days,
        )
        self.table.append(create_literal_df(self.spark, [check], _CHECK_SCHEMA), step)
        return next_state

    def _recent_days(self, state: _RetrainingState, as_of: int) -> list[dict]:
        """Add newly scored games to the last check's daily counts and drop days outside the evaluation window."""
        scored_df = self.history.read_last_change().selectExpr(
            "*", f"{period_number('received_at')} AS day"
        )
        first_day = as_of // MICROS_PER_DAY - self._policy.recent_days + 1
        labelled_df = scored_df.filter(f"label IS NOT NULL AND day >= {first_day}")
        agg_exprs = (f"{expr} AS {metric}" for metric, expr in _DAILY_COUNTS.items())
        counts_by_day = defaultdict(Counter)
        for row in [
            *state.recent_days,
            *aggregate(labelled_df, ["day"], *agg_exprs).collect(),
        ]:
            counts_by_day[row["day"]].update(
                {metric: row[metric] for metric in _DAILY_COUNTS}
            )
        return [
            dict(counts, day=day)
            for day, counts in sorted(counts_by_day.items())
            if day >= first_day
        ]

    def _retrain(self, check_no: int, as_of: int) -> _RetrainingState:
        time_range = as_of - self._policy.training_days * MICROS_PER_DAY + 1, as_of
        games = self._history_around(*time_range).filter(
            f"{within('received_at', *time_range)} AND label IS NOT NULL"
        )
        name = f"retrained_{check_no}"
        model = fit_tree(games, self._policy.tree, name)
        folder = f"models/{name}-{uuid.uuid4().hex}"
        save_models(self.spark, model, f"{self.folder}/{folder}")
        return _RetrainingState(model, folder, check_no, as_of)

    def _history_around(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read the history partitions that overlap the given time range."""
        return self.history.read(self._periods_around(start_micros, end_micros))

    def _periods_around(self, start_micros: int, end_micros: int) -> range:
        period_micros = self._policy.check_every_days * MICROS_PER_DAY
        return range(start_micros // period_micros, end_micros // period_micros + 1)
