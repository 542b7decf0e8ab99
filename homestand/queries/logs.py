"""Queries on the raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG
from homestand.operators import cleaning, log_quality, parsing
from homestand.queries.common import LINES_CTE
from homestand.sources.tables import read_table


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_lines(
        read_table(spark, data_dir, "gamelog_lines", spread=True)
    )


def parse_gamelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into pipe-delimited field values and flag lines with malformed quoting."""
    return _read_parsed_lines(spark, data_dir).selectExpr(
        "line_id",
        "season",
        "fields IS NOT NULL AS well_formed",
        "n_fields",
        "array_join(fields, '|') AS field_values",
    )


PARSE_GAMELOG_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, season, fields IS NOT NULL AS well_formed, n_fields, array_to_string(fields, '|') AS field_values
FROM lines"""


def project_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the game ID and the raw text of the 33 attributes and both scores from lines with enough fields."""
    games = cleaning.clean_games(
        parsing.project_games(_read_parsed_lines(spark, data_dir)), "width"
    )
    return games.selectExpr("line_id", "season", "game_id", *GAME_LOG.positions)


PROJECT_GAMES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, season, game_id, {", ".join(f"fields[{pos}] AS {name}" for name, pos in GAME_LOG.positions.items())}
FROM lines WHERE n_fields >= 157"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that pass each cleaning level, per season."""
    return cleaning.cleaning_audit(
        parsing.project_games(_read_parsed_lines(spark, data_dir))
    )


CLEANING_AUDIT_SQL = f"""
WITH {LINES_CTE}
SELECT season, count(*) AS n_before, count(*) FILTER (n_fields >= 157) AS n_wide,
    count(*) FILTER (reason IS NULL) AS n_scorable,
    count(*) FILTER (reason IS NULL AND len(tokens) = 33) AS n_complete
FROM lines GROUP BY season"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cannot be labelled, with the rejection reason and source club."""
    games = cleaning.with_rejection_reason(
        parsing.project_games(_read_parsed_lines(spark, data_dir))
    )
    return games.filter("reason IS NOT NULL").select(
        "line_id", "season", "club", "reason", "n_fields", "line"
    )


REJECTED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, season, club, reason, n_fields, line FROM lines WHERE reason IS NOT NULL"""


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw field, per season."""
    return log_quality.field_fill_profile(_read_parsed_lines(spark, data_dir))


FIELD_FILL_PROFILE_SQL = f"""
WITH {LINES_CTE},
cells AS (SELECT season, unnest(fields) AS value, generate_subscripts(fields, 1)::INT AS field_no FROM lines)
SELECT season, field_no, count(*) AS n_present, count(nullif(value, '')) AS n_filled,
    count(DISTINCT nullif(value, '')) AS n_distinct, max(length(value))::INT AS max_length
FROM cells GROUP BY season, field_no"""


def quoting_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the games that would be parsed incorrectly if CSV quoting were ignored."""
    mismatches = log_quality.find_quoting_mismatches(
        _read_parsed_lines(spark, data_dir)
    )
    return mismatches.select(
        "line_id", "season", "first_position", "n_changed", "n_extra"
    )


QUOTING_SHIFT_AUDIT_SQL = f"""
WITH {LINES_CTE},
readings AS (SELECT *, string_split(line, ',') AS naive FROM line_examples),
compared AS (
    SELECT *, list_filter(
        {list(GAME_LOG.positions.values())}, lambda p: replace(fields[p], '"', '') <> replace(naive[p], '"', '')
    ) AS changed
    FROM readings
)
SELECT line_id, season, list_min(changed) AS first_position, len(changed)::INT AS n_changed,
    (len(naive) - n_fields)::INT AS n_extra
FROM compared WHERE len(changed) > 0"""
