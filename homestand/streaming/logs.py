"""Streaming jobs that consume raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homestand.functions.instants import utc_date
from homestand.operators.cleaning import rejection_counts
from homestand.operators.parsing import parse_lines, project_games
from homestand.plans import ingest
from homestand.sources.versioned import VersionedTable
from homestand.streaming.job import StreamJob


class ExampleIngestJob(StreamJob):
    """Appends each incoming line to an examples table partitioned by season, or quarantines it.

    Both outputs are partitions of one file sink, so a line is parsed once and committed to exactly one of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ingest.ReadingRules = ingest.ReadingRules(),
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._path = f"{folder}/examples"

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        examples = self._rules.sorted_examples(lines, keep=("line_id",))
        return (
            examples.writeStream.format("parquet")
            .partitionBy(*ingest.PARTITION_COLUMNS)
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return (
            self._stored()
            .filter(ingest.ACCEPTED)
            .select("line_id", "season", "game_id", "label", "tokens")
        )

    def quarantine(self) -> DataFrame:
        return (
            self._stored()
            .filter(ingest.QUARANTINED)
            .select("line_id", "season", *ingest.QUARANTINE_COLUMNS)
        )

    def _stored(self) -> DataFrame:
        schema = f"line_id bigint, {ingest.EXAMPLE_SCHEMA}, {ingest.QUARANTINE_SCHEMA}"
        return self.spark.read.schema(schema).parquet(self._path)


class DailyCleaningAuditJob(StreamJob):
    """Counts lines by cleaning outcome for each season and UTC arrival date.

    The state is only one row per season and day, so it can be retained indefinitely and rewritten after each batch.
    """

    _SCHEMA = (
        "season int, received_day date, n_before bigint, "
        "n_malformed bigint, n_too_short bigint, n_bad_score bigint, n_after bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/counts", self._SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        games = project_games(
            parse_lines(
                lines.selectExpr("*", f"{utc_date('received_at')} AS received_day")
            )
        )
        counts = rejection_counts(games, ["season", "received_day"])
        return counts.writeStream.outputMode("complete").foreachBatch(self.process)

    def process(self, counts: DataFrame, batch_id: int) -> None:
        self.table.replace(counts.repartition(1))

    def result(self) -> DataFrame:
        return self.table.read()
