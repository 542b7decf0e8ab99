"""Streaming jobs that consume game records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homestand.defaults import VOCABULARY_SIZE
from homestand.frames import aggregate, persisted
from homestand.models.classifier import TreeModels
from homestand.operators.examples import assemble_tokens, to_examples
from homestand.operators.vocabulary import count_tokens, rank_tokens
from homestand.sources.versioned import VersionedTable
from homestand.streaming.job import StreamJob, filter_new_rows, get_time_range


class GamePredictionJob(StreamJob):
    """Scores each incoming game once with every model. Duplicates are dropped no matter how late they arrive."""

    _SCHEMA = "model_name string, game_id bigint, season int, prediction int, p_home double, received_at timestamp"

    def __init__(self, spark: SparkSession, folder: str, models: TreeModels):
        super().__init__(spark, folder)
        self._models = models
        self.table = VersionedTable(spark, f"{folder}/predictions", self._SCHEMA)

    def writer(self, games: DataFrame) -> DataStreamWriter:
        return games.writeStream.foreachBatch(self.process)

    def process(self, games: DataFrame, batch_id: int) -> None:
        # Only tokens used in a tree split need to go through the deduplication shuffle.
        router = self._models.router
        tokens_expr = (
            f"{router.relevant_tokens('tokens')} AS tokens"
            if router.by_text
            else "tokens"
        )
        with persisted(
            assemble_tokens(games).selectExpr(
                "game_id", "season", "received_at", tokens_expr
            )
        ) as tokens_df:
            if time_range := get_time_range(tokens_df, "received_at"):
                new_games = filter_new_rows(
                    tokens_df, self.table.read(), "game_id", "received_at", time_range
                )
                self.table.append(self._models.predict(new_games), [batch_id])
        self.compact(self.table, "received_at")

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


class TokenCountJob(StreamJob):
    """Maintains per-season token counts for scorable games, so a vocabulary can be built without rescanning them.

    Even a few games contain tokens from across the table, so each batch appends partial counts instead of
    rewriting the totals. Partial counts are summed on read and during periodic compaction.
    """

    _KEY = ["season", "token"]
    _SCHEMA = (
        "season int, token string, term_count bigint, doc_count bigint, "
        "n_home_wins bigint, first_received_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/counts", self._SCHEMA, partition_by=["season"]
        )

    def writer(self, games: DataFrame) -> DataStreamWriter:
        return games.writeStream.foreachBatch(self.process)

    def process(self, games: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            "count_if(occurrence = 1 AND label = 1) AS n_home_wins",
            "min(received_at) AS first_received_at",
        )
        self.table.append(
            count_tokens(to_examples(games), ["season"], agg_exprs), [batch_id]
        )
        self.compact(self.table, *self._KEY, fold=self._summed)

    def result(self) -> DataFrame:
        return self._summed(self.table.read())

    def vocabulary(self, seasons: list[int], size: int = VOCABULARY_SIZE) -> DataFrame:
        """Return the same vocabulary as fitting on all games received so far for the given seasons."""
        return rank_tokens(
            aggregate(
                self.table.read(seasons), ["token"], "sum(term_count) AS term_count"
            ),
            size,
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        return aggregate(
            counts,
            self._KEY,
            "sum(term_count) AS term_count",
            "sum(doc_count) AS doc_count",
            "sum(n_home_wins) AS n_home_wins",
            "min(first_received_at) AS first_received_at",
        )
