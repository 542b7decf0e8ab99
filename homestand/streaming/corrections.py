"""Apply a stream of correction notices to a stored table of scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homestand.frames import persisted
from homestand.layout import SCORE_COLUMNS
from homestand.operators.cleaning import deduplicate_games
from homestand.operators.corrections import resolve_corrections
from homestand.operators.examples import label_games
from homestand.sources.versioned import VersionedTable, cluster_by_range
from homestand.streaming.job import StreamJob

_CORRECTION_TYPE = "struct<issued_at timestamp, correction_id bigint, new_value string>"
_SCHEMA = (
    "game_id bigint, season int, vis_score string, home_score string, label int, "
    f"vis_score_notice {_CORRECTION_TYPE}, home_score_notice {_CORRECTION_TYPE}"
)


class ScoreCorrectionJob(StreamJob):
    """Keeps each game's scores and label up to date.

    Each score is stored with the notice that set it, so older notices that arrive out of order are ignored.
    Voided games are deleted, and subsequent notices for them have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str, games: DataFrame):
        super().__init__(spark, folder)
        self._games = games
        self.table = VersionedTable(spark, f"{folder}/scores", _SCHEMA)

    def writer(self, notices: DataFrame) -> DataStreamWriter:
        if not self.table.exists():
            scores = label_games(
                deduplicate_games(
                    self._games.select("game_id", "season", *SCORE_COLUMNS)
                )
            )
            null_notice_exprs = [
                f"CAST(NULL AS {_CORRECTION_TYPE}) AS {column}_notice"
                for column in SCORE_COLUMNS
            ]
            # Cluster by game_id so that a batch of notices for recent games rewrites only a few files.
            self.table.replace(
                cluster_by_range(
                    scores.selectExpr("*", *null_notice_exprs), ["game_id"]
                )
            )
        return notices.writeStream.foreachBatch(self.process)

    def process(self, notices: DataFrame, batch_id: int) -> None:
        with persisted(resolve_corrections(notices, SCORE_COLUMNS)) as corrections:
            self.table.merge(
                corrections.select("game_id"),
                lambda scores: _apply_score_corrections(scores, corrections),
                [batch_id],
            )

    def result(self) -> DataFrame:
        return self.table.read().select("game_id", "season", *SCORE_COLUMNS, "label")


def _apply_score_corrections(scores: DataFrame, corrections: DataFrame) -> DataFrame:
    exprs = []
    for column in SCORE_COLUMNS:
        latest = f"greatest({column}_notice, edits['{column}'])"
        exprs += [
            f"IF({latest} IS NULL, {column}, {latest}.new_value) AS {column}",
            f"{latest} AS {column}_notice",
        ]
    non_voided_df = scores.join(corrections, "game_id", "left").filter(
        "voided IS NOT TRUE"
    )
    return label_games(non_voided_df.selectExpr("game_id", "season", *exprs))
