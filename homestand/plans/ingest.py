"""Ingestion of game log lines into tables, with invalid lines quarantined."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import aggregate
from homestand.layout import GAME_LOG, Layout
from homestand.operators.cleaning import normalize_game_types, with_rejection_reason
from homestand.operators.examples import assemble_tokens, label_games
from homestand.operators.parsing import parse_lines, project_games
from homestand.sources.versioned import VersionedTable

# Accepted and rejected lines are written in one pass, to separate partitions of the same table.
PARTITION_COLUMNS = ("season", "status")
ACCEPTED = "status = 'accepted'"
QUARANTINED = "status = 'quarantine'"
QUARANTINE_COLUMNS = ("reason", "n_fields", "line")
QUARANTINE_SCHEMA = (
    "reason string, n_fields int, line string, season int, status string"
)
EXAMPLE_SCHEMA = "game_id string, label int, tokens array<string>"


@dataclass(frozen=True)
class ReadingRules:
    """Options for parsing log lines into games and examples.

    ``quoted``: honour quotes rather than split on every comma. ``cleaning``: the validation level a line must pass.
    ``compare``: how scores are compared for the label. ``keep_empty``: whether missing values produce tokens.
    """

    layout: Layout = GAME_LOG
    quoted: bool = True
    cleaning: str = "scorable"
    compare: str = "numeric"
    keep_empty: bool = False

    def __post_init__(self):
        if self.cleaning == "width" and self.compare == "numeric":
            raise ValueError(
                "cleaning='width' keeps games without numeric scores, so it needs compare='lexical'"
            )

    def games(self, lines: DataFrame) -> DataFrame:
        """Parse each line into game columns and add a rejection ``reason``, which is NULL for valid lines."""
        games = project_games(parse_lines(lines, self.quoted), self.layout)
        return with_rejection_reason(games, self.cleaning, self.layout)

    def sorted_examples(
        self, lines: DataFrame, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Convert lines to examples, with ``status`` marking each row as accepted or quarantined."""
        examples = assemble_tokens(
            label_games(self.games(lines), self.compare), self.layout, self.keep_empty
        )
        return _with_ingest_status(examples, *keep, "game_id", "label", "tokens")


# Treat every field as raw text: no quote handling, no value validation, and scores compared as strings.
RAW_TEXT_RULES = ReadingRules(
    quoted=False, cleaning="width", compare="lexical", keep_empty=True
)


def _with_ingest_status(games: DataFrame, *select_exprs: str) -> DataFrame:
    return games.selectExpr(
        *select_exprs,
        "reason",
        "n_fields",
        "IF(reason IS NULL, NULL, line) AS line",
        "season",
        "IF(reason IS NULL, 'accepted', 'quarantine') AS status",
    )


class SeasonArchive:
    """A table of typed game records and quarantined lines, partitioned by season and status."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ReadingRules = ReadingRules()
    ):
        self._rules = rules
        attributes_ddl = ", ".join(
            f"{name} string" for name in rules.layout.attribute_names
        )
        schema = f"game_id string, {attributes_ddl}, vis_score int, home_score int, {QUARANTINE_SCHEMA}"
        self.table = VersionedTable(spark, path, schema, PARTITION_COLUMNS)

    def load(self, lines: DataFrame) -> None:
        """Atomically overwrite the games and quarantined lines of only the seasons present in ``lines``."""
        games = normalize_game_types(self._rules.games(lines), self._rules.layout)
        self.table.replace_partitions(
            _with_ingest_status(games, "game_id", *self._rules.layout.positions)
        )

    def games(self) -> DataFrame:
        return (
            self.table.read()
            .filter(ACCEPTED)
            .selectExpr("season", "game_id", *self._rules.layout.positions)
        )

    def quarantine(self) -> DataFrame:
        return (
            self.table.read().filter(QUARANTINED).select("season", *QUARANTINE_COLUMNS)
        )


class ExampleTable:
    """Labelled, tokenized examples, materialized once so that experiments do not reparse the season files."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(
            f"{EXAMPLE_SCHEMA}, {QUARANTINE_SCHEMA}"
        ).parquet(path)

    @classmethod
    def build(
        cls, lines: DataFrame, path: str, rules: ReadingRules = ReadingRules()
    ) -> "ExampleTable":
        """Write the examples parsed from ``lines`` to a new directory, partitioned by season and status."""
        rules.sorted_examples(lines).write.parquet(
            path, partitionBy=list(PARTITION_COLUMNS)
        )
        return cls(lines.sparkSession, path)

    def examples(self) -> DataFrame:
        return self._rows.filter(ACCEPTED).select(
            "season", "game_id", "label", "tokens"
        )

    def quarantine(self) -> DataFrame:
        return self._rows.filter(QUARANTINED).select("season", *QUARANTINE_COLUMNS)

    def cleaning_counts(self) -> DataFrame:
        """Count the input lines, accepted games and accepted home wins per season."""
        return aggregate(
            self._rows,
            ["season"],
            "count(*) AS n_lines",
            f"count_if({ACCEPTED}) AS n_games",
            f"count_if({ACCEPTED} AND label = 1) AS n_home_wins",
        )
