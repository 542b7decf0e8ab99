"""Join published forecasts with game outcomes."""

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.operators.cleaning import deduplicate_games
from homestand.operators.examples import get_labelled_games

HAS_PREDICTION = "prediction IN (0, 1)"
# NaN sorts above every number, so it fails the upper bound.
HAS_PROBABILITY = "p_home >= 0 AND p_home <= 1"


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per run and game, even if invalid. There is no fallback to an earlier forecast."""
    latest_expr = (
        "max_by(struct(prediction, p_home), struct(scored_at, forecast_id)) AS final"
    )
    return aggregate(forecasts, ["run_name", "game_id"], latest_expr).selectExpr(
        "run_name", "game_id", "final.*"
    )


def join_predictions_with_outcomes(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Join the latest forecasts that have a valid prediction with their game's label, season, date and teams."""
    return _join_outcomes(get_latest_forecasts(forecasts).filter(HAS_PREDICTION), games)


def join_probabilities_with_outcomes(
    forecasts: DataFrame, games: DataFrame
) -> DataFrame:
    """Join the latest forecasts that have a valid probability with their game's label, season, date and teams."""
    return _join_outcomes(
        get_latest_forecasts(forecasts).filter(HAS_PROBABILITY), games
    )


def _join_outcomes(latest_forecasts: DataFrame, games: DataFrame) -> DataFrame:
    # Both sides are deduplicated on their keys, so a heavily duplicated game cannot skew the join.
    outcomes = get_labelled_games(games).select(
        "game_id", "season", "game_date", "vis_team", "home_team", "label"
    )
    return latest_forecasts.join(deduplicate_games(outcomes), "game_id")
