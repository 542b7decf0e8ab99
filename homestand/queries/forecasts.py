"""Queries that evaluate the published forecasts, using only each run's latest forecast per game."""

from pyspark.sql import DataFrame, SparkSession

from homestand.functions.metrics import METRIC_FORMULAS
from homestand.operators import evaluation, probability, sketches
from homestand.operators.bootstrap import bootstrap_intervals
from homestand.operators.forecasts import (
    join_predictions_with_outcomes,
    join_probabilities_with_outcomes,
)
from homestand.queries.common import CONFUSION_COUNTS_SQL, LABEL_SQL, SCORES_SQL
from homestand.sources.tables import read_table

_RUN_KEYS = ("run_name",)
_RUN_SEASON_KEYS = ("run_name", "season")

_FORECAST_OUTCOMES_CTE = f"""
WITH outcomes AS (SELECT DISTINCT game_id, season, game_date, vis_team, home_team, {LABEL_SQL} AS label FROM games),
finals AS (
    SELECT * FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY run_name, game_id ORDER BY scored_at DESC, forecast_id DESC) = 1
),
matched AS (SELECT * FROM finals JOIN outcomes USING (game_id) WHERE label IS NOT NULL),
picks AS (SELECT * FROM matched WHERE prediction IN (0, 1)),
odds AS (SELECT * EXCLUDE (prediction) FROM matched WHERE p_home BETWEEN 0 AND 1)"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_predictions_with_outcomes(
        read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "games")
    )


def _read_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_probabilities_with_outcomes(
        read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "games")
    )


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and true label for each run and game."""
    return evaluation.prediction_pairs(
        _read_predictions(spark, data_dir), ["run_name", "game_id", "season"]
    )


PREDICTION_PAIRS_SQL = f"""{_FORECAST_OUTCOMES_CTE}
SELECT run_name, game_id, season, label::DOUBLE AS label, prediction::DOUBLE AS prediction FROM picks"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix for each run and season."""
    return evaluation.confusion_matrix(
        _read_predictions(spark, data_dir), _RUN_SEASON_KEYS
    )


CONFUSION_MATRIX_SQL = f"""{_FORECAST_OUTCOMES_CTE},
cells AS (SELECT run_name, season, {CONFUSION_COUNTS_SQL} FROM picks GROUP BY run_name, season)
SELECT run_name, season, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
    unnest([tn, fp, fn, tp]) AS n_games
FROM cells"""


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each run and season."""
    metrics = evaluation.classification_scores(
        _read_predictions(spark, data_dir), _RUN_SEASON_KEYS
    )
    return metrics.selectExpr(*_RUN_SEASON_KEYS, "n_games", *METRIC_FORMULAS)


CLASSIFICATION_SCORES_SQL = f"""{_FORECAST_OUTCOMES_CTE},
cells AS (SELECT run_name, season, count(*) AS n_games, {CONFUSION_COUNTS_SQL} FROM picks GROUP BY run_name, season)
SELECT run_name, season, n_games, {SCORES_SQL} FROM cells"""

_OVERALL_SCORES_CTE = f"{_FORECAST_OUTCOMES_CTE}, overall AS (SELECT run_name, {CONFUSION_COUNTS_SQL}, {SCORES_SQL} FROM picks GROUP BY run_name)"


def _compute_overall_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return evaluation.classification_scores(
        _read_predictions(spark, data_dir), _RUN_KEYS
    ).selectExpr(*_RUN_KEYS, *columns)


def precision_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision across all seasons: the fraction of predicted home wins that were correct."""
    return _compute_overall_scores(spark, data_dir, "tp", "fp", "precision")


PRECISION_SCORE_SQL = (
    f'{_OVERALL_SCORES_CTE} SELECT run_name, tp, fp, "precision" FROM overall'
)


def recall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall across all seasons: the fraction of actual home wins that it predicted."""
    return _compute_overall_scores(spark, data_dir, "tp", "fn", "recall")


RECALL_SCORE_SQL = f"{_OVERALL_SCORES_CTE} SELECT run_name, tp, fn, recall FROM overall"


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's F1 score across all seasons: the harmonic mean of precision and recall."""
    return _compute_overall_scores(spark, data_dir, "tp", "fp", "fn", "f1")


F1_SCORE_SQL = f"{_OVERALL_SCORES_CTE} SELECT run_name, tp, fp, fn, f1 FROM overall"


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy across all seasons: the fraction of predictions that were correct."""
    return _compute_overall_scores(spark, data_dir, "tn", "fp", "fn", "tp", "accuracy")


ACCURACY_SCORE_SQL = (
    f"{_OVERALL_SCORES_CTE} SELECT run_name, tn, fp, fn, tp, accuracy FROM overall"
)


def team_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each run overrates and underrates each team, at home and away."""
    return evaluation.team_error_slices(_read_predictions(spark, data_dir), _RUN_KEYS)


TEAM_ERROR_SLICES_SQL = f"""{_FORECAST_OUTCOMES_CTE},
sides AS (
    SELECT run_name, home_team AS team, 'H' AS side, prediction - label AS error FROM picks
    UNION ALL SELECT run_name, vis_team, 'V', label - prediction FROM picks
)
SELECT run_name, team, side, count(*) AS n_games, count(*) FILTER (error = 1) AS n_overrated,
    count(*) FILTER (error = -1) AS n_underrated, avg((error = 0)::INT) AS accuracy
FROM sides WHERE team <> '' GROUP BY run_name, team, side"""


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on their common games, with McNemar's chi-square statistic for the difference."""
    return evaluation.paired_run_comparison(_read_predictions(spark, data_dir))


PAIRED_RUN_COMPARISON_SQL = f"""{_FORECAST_OUTCOMES_CTE},
verdicts AS (SELECT run_name, game_id, prediction = label AS ok FROM picks)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_games, count(*) FILTER (a.ok AND b.ok) AS both_right,
    count(*) FILTER (a.ok AND NOT b.ok) AS only_a, count(*) FILTER (b.ok AND NOT a.ok) AS only_b,
    count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
    (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS chi_square
FROM verdicts a JOIN verdicts b ON a.game_id = b.game_id AND a.run_name < b.run_name GROUP BY 1, 2"""


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy over a 28-day rolling window ending on each game date."""
    return evaluation.rolling_accuracy(_read_predictions(spark, data_dir), _RUN_KEYS)


ROLLING_ACCURACY_SQL = f"""{_FORECAST_OUTCOMES_CTE},
days AS (SELECT DISTINCT run_name, game_date FROM picks)
SELECT days.run_name, days.game_date, count(*) AS n_games, avg((prediction = label)::INT) AS accuracy,
    avg(label) AS home_baseline
FROM days JOIN picks ON picks.run_name = days.run_name AND days.game_date - picks.game_date BETWEEN 0 AND 27
GROUP BY 1, 2"""


def bootstrap_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's accuracy and F1."""
    return bootstrap_intervals(_read_predictions(spark, data_dir), _RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the ROC curve for each run and season."""
    return probability.roc_auc(_read_probabilities(spark, data_dir), _RUN_SEASON_KEYS)


ROC_AUC_SQL = f"""{_FORECAST_OUTCOMES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, season ORDER BY p_home)
        + (count(*) OVER (PARTITION BY run_name, season, p_home) - 1) / 2 AS mid_rank
    FROM odds
)
SELECT run_name, season, count(*) FILTER (label = 1) AS n_home_wins, count(*) FILTER (label = 0) AS n_others,
    (sum(mid_rank * label) - n_home_wins * (n_home_wins + 1) / 2) / nullif(n_home_wins * n_others, 0) AS auc
FROM ranked GROUP BY run_name, season"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and metrics at every probability threshold, in steps of 1%."""
    return probability.threshold_sweep(_read_probabilities(spark, data_dir), _RUN_KEYS)


THRESHOLD_SWEEP_SQL = f"""{_FORECAST_OUTCOMES_CTE},
cutoffs AS (SELECT *, unnest(generate_series(0, 100))::INT AS cutoff_pct FROM odds)
SELECT run_name, cutoff_pct, {CONFUSION_COUNTS_SQL}, {SCORES_SQL}
FROM (SELECT *, (p_home > cutoff_pct::DOUBLE / 100)::INT AS prediction FROM cutoffs) GROUP BY run_name, cutoff_pct"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed home win rate, in ten bins."""
    return probability.calibration_bins(_read_probabilities(spark, data_dir), _RUN_KEYS)


CALIBRATION_BINS_SQL = f"""{_FORECAST_OUTCOMES_CTE}
SELECT run_name, least(floor(10 * p_home), 9)::INT AS bin_no, count(*) AS n_games, avg(p_home) AS mean_p_home,
    avg(label) AS win_rate
FROM odds GROUP BY 1, 2"""


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier score and log loss per run and season, plus the Brier score of a base-rate baseline."""
    return probability.probability_losses(
        _read_probabilities(spark, data_dir), _RUN_SEASON_KEYS
    )


PROBABILITY_LOSSES_SQL = f"""{_FORECAST_OUTCOMES_CTE}
SELECT run_name, season, count(*) AS n_games, avg((p_home - label) ** 2) AS brier,
    avg(-ln(greatest(CASE label WHEN 1 THEN p_home ELSE 1 - p_home END, 1e-15))) AS log_loss,
    var_pop(label) AS base_brier
FROM odds GROUP BY run_name, season"""


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's monthly probability quantiles, to detect prediction collapse before outcomes are known."""
    return sketches.approx_probability_quantiles(
        read_table(spark, data_dir, "forecasts")
    )
