"""Queries that run a streaming job over all currently available data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from homestand.models.store import load_models
from homestand.queries.common import (
    EXAMPLES_CTE,
    JOINED_TOKENS,
    LABEL_SQL,
    LINES_CTE,
    NODES_CTE,
    tree_traversal_cte,
)
from homestand.queries.corrections import APPLY_CORRECTIONS_SQL
from homestand.sources.storage import new_scratch_path
from homestand.sources.tables import read_stream, read_table
from homestand.streaming.corrections import ScoreCorrectionJob
from homestand.streaming.games import GamePredictionJob, TokenCountJob
from homestand.streaming.logs import DailyCleaningAuditJob, ExampleIngestJob
from homestand.streaming.retraining import RetrainingJob
from homestand.streaming.settlement import ForecastSettlementJob


def stream_ingest_gamelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log lines into labelled examples as they arrive."""
    job = ExampleIngestJob(spark, new_scratch_path(spark, "example-ingest"))
    examples = job.catch_up(read_stream(spark, data_dir, "gamelog_lines", spread=True))
    return examples.selectExpr("line_id", "season", "game_id", "label", JOINED_TOKENS)


STREAM_INGEST_GAMELOG_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, season, game_id, label, coalesce(array_to_string(tokens, '|'), '') AS tokens FROM line_examples"""


def stream_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of valid and rejected lines per season and arrival date."""
    job = DailyCleaningAuditJob(spark, new_scratch_path(spark, "cleaning-audit"))
    return job.catch_up(read_stream(spark, data_dir, "gamelog_lines", spread=True))


STREAM_CLEANING_AUDIT_SQL = f"""
WITH {LINES_CTE}
SELECT season, make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_before,
    count(*) FILTER (reason = 'malformed') AS n_malformed, count(*) FILTER (reason = 'too_short') AS n_too_short,
    count(*) FILTER (reason = 'bad_score') AS n_bad_score, count(*) FILTER (reason IS NULL) AS n_after
FROM lines GROUP BY 1, 2"""


def stream_predict_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game once per stored model, when the game first arrives."""
    job = GamePredictionJob(
        spark, new_scratch_path(spark, "game-predictions"), load_models(spark, data_dir)
    )
    return job.catch_up(read_stream(spark, data_dir, "games", spread=True))


STREAM_PREDICT_GAMES_SQL = f"""
WITH RECURSIVE {EXAMPLES_CTE}, {NODES_CTE}, {tree_traversal_cte("bags")}
SELECT DISTINCT model_name, game_id, season, prediction, p_home FROM scored"""


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running occurrence and home win counts per season and token."""
    job = TokenCountJob(spark, new_scratch_path(spark, "token-counts"))
    return job.catch_up(read_stream(spark, data_dir, "games", spread=True))


STREAM_TOKEN_COUNTS_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT season, token, count(*) AS term_count, count(DISTINCT row_no) AS doc_count,
    count(DISTINCT row_no) FILTER (label = 1) AS n_home_wins, min(received_at) AS first_received_at
FROM (SELECT row_no, season, label, received_at, unnest(tokens) AS token FROM examples) GROUP BY season, token"""


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to game results received within the following week and flag whether each was correct."""
    job = ForecastSettlementJob(spark, new_scratch_path(spark, "settlement"))
    return job.catch_up(
        read_stream(spark, data_dir, "forecasts"), read_stream(spark, data_dir, "games")
    )


STREAM_SETTLE_FORECASTS_SQL = f"""
SELECT DISTINCT forecast_id, run_name, game_id, prediction, label, prediction = label AS is_right
FROM forecasts JOIN (SELECT game_id, received_at, {LABEL_SQL} AS label FROM games) USING (game_id)
WHERE prediction IN (0, 1) AND label IS NOT NULL
    AND epoch_us(received_at) - epoch_us(scored_at) BETWEEN 0 AND 168 * 3600000000"""


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's scores and label after applying all streamed corrections."""
    job = ScoreCorrectionJob(
        spark,
        new_scratch_path(spark, "score-corrections"),
        read_table(spark, data_dir, "games"),
    )
    return job.catch_up(read_stream(spark, data_dir, "game_corrections"))


STREAM_APPLY_CORRECTIONS_SQL = f"""
SELECT game_id, season, vis_score, home_score, {LABEL_SQL} AS label FROM ({APPLY_CORRECTIONS_SQL})"""


def stream_retrain_on_decay(
    spark: SparkSession,
    data_dir: str,
    initial_model: str | None = None,
    table: str = "games",
) -> DataFrame:
    """Score the games in ``table``, retrain when the model degrades, and return the four-weekly evaluations.

    The job starts with the stored model ``initial_model``, which defaults to the first by name.
    """
    models = load_models(spark, data_dir)
    if not models.trees:
        raise ValueError(f"{data_dir} holds no stored model to start with")
    job = RetrainingJob(
        spark,
        new_scratch_path(spark, "retraining"),
        models.only(initial_model or min(models.trees)),
    )
    return job.catch_up(read_stream(spark, data_dir, table, spread=True))
