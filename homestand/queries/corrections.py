"""Queries that apply correction records to the archived games."""

from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG
from homestand.operators import corrections
from homestand.queries.common import LABEL_SQL
from homestand.sources.storage import new_scratch_path, write_table
from homestand.sources.tables import read_table


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and drop voided games, then write and return the result."""
    games = read_table(spark, data_dir, "games").drop("game_date", "received_at")
    corrected_df = corrections.apply_corrections(
        games, read_table(spark, data_dir, "game_corrections")
    )
    return write_table(corrected_df, new_scratch_path(spark, "corrected-games"))


def _corrected_value_sql(column: str) -> str:
    position = f"list_position(edited, '{column}')"
    return f"CASE WHEN {position} > 0 THEN new_values[{position}] ELSE {column} END AS {column}"


APPLY_CORRECTIONS_SQL = f"""
SELECT DISTINCT game_id, season, {", ".join(map(_corrected_value_sql, GAME_LOG.positions))}
FROM games LEFT JOIN (
    SELECT game_id, list(column_name ORDER BY issued_at DESC, correction_id DESC) AS edited,
        list(new_value ORDER BY issued_at DESC, correction_id DESC) AS new_values
    FROM game_corrections WHERE kind = 'set' GROUP BY game_id
) USING (game_id)
WHERE game_id NOT IN (SELECT game_id FROM game_corrections WHERE kind = 'void')"""


def correction_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games whose label changes after corrections, to help decide whether to retrain."""
    corrections_df = read_table(spark, data_dir, "game_corrections")
    return corrections.find_label_changes(
        read_table(spark, data_dir, "games"), corrections_df
    )


CORRECTION_LABEL_CHANGES_SQL = f"""
WITH original AS (SELECT DISTINCT game_id, season, {LABEL_SQL} AS old_label FROM games),
corrected AS (SELECT game_id, {LABEL_SQL} AS new_label, true AS stands FROM ({APPLY_CORRECTIONS_SQL}))
SELECT game_id, season, old_label, new_label, stands IS NULL AS voided
FROM original LEFT JOIN corrected USING (game_id) WHERE old_label IS DISTINCT FROM new_label"""
