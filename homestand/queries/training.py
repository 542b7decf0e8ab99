"""Queries that train models on the archived games."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import create_literal_df
from homestand.functions.metrics import CONFUSION_CELLS, METRIC_FORMULAS
from homestand.models import training
from homestand.models.boosting import BoostedModel, fit_boosted_trees
from homestand.models.logistic import LogisticModel, fit_logistic
from homestand.operators.cleaning import deduplicate_games
from homestand.plans import forecast, trials
from homestand.queries.common import IN_MAIN_SEASON, IN_POOLED_SEASONS, read_examples
from homestand.sources.storage import new_scratch_path
from homestand.sources.tables import read_table

_POOLED_TRIAL = trials.Trial(train=IN_POOLED_SEASONS, test=IN_MAIN_SEASON)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted tree on all scorable games and return its nodes.

    The root is node 1; node k has children 2k and 2k+1.
    """
    nodes = training.fit_tree(read_examples(spark, data_dir)).nodes(spark)
    return nodes.selectExpr(
        "node_idx + 1 AS node",
        "token",
        "threshold",
        "n_games",
        "n_home_wins",
        "prediction",
    )


def forecast_unplayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the games without scores, using a stored tree trained on all completed games."""
    games = read_table(spark, data_dir, "games", spread=True)
    return forecast.forecast_unplayed_games(games, new_scratch_path(spark, "forecast"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's metrics using a tree trained only on earlier seasons."""
    metrics = trials.walk_forward_backtest(read_examples(spark, data_dir))
    return metrics.selectExpr(
        "season", "n_train", "n_test", "n_home_wins", *CONFUSION_CELLS, *METRIC_FORMULAS
    )


def weight_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled tree's 2021 metrics with prevalence, balanced and no class weights."""
    metrics = trials.compare_weight_schemes(
        read_examples(spark, data_dir), _POOLED_TRIAL
    )
    return metrics.selectExpr(
        "scheme",
        "weight_0",
        "weight_1",
        "n_train",
        "n_test",
        *CONFUSION_CELLS,
        *METRIC_FORMULAS
    )


def tree_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over tree depth and minimum leaf size."""
    return trials.search_tree_parameters(read_examples(spark, data_dir))


def league_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one tree per home league on its 2019 and 2020 games and evaluate it on its 2021 games."""
    metrics = trials.run_trial_by_group(
        read_examples(spark, data_dir), "home_league", _POOLED_TRIAL
    )
    return metrics.selectExpr(
        "home_league", "n_train", "n_test", *CONFUSION_CELLS, *METRIC_FORMULAS
    )


def logistic_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2021 home win probabilities with a logistic regression trained on tokens from 2019 and 2020."""
    return _predict_main_season(read_examples(spark, data_dir), fit_logistic)


def boosted_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2021 home win probabilities with 20 boosted trees trained on tokens from 2019 and 2020."""
    return _predict_main_season(read_examples(spark, data_dir), fit_boosted_trees)


def _predict_main_season(
    examples: DataFrame,
    fit_model: Callable[[DataFrame], BoostedModel | LogisticModel | None],
) -> DataFrame:
    model = fit_model(examples.filter(IN_POOLED_SEASONS))
    if model is None:
        return create_literal_df(
            examples.sparkSession,
            [],
            "game_id bigint, label int, prediction int, p_home double",
        )
    predictions = model.predict(
        examples.filter(IN_MAIN_SEASON).select("game_id", "label", "tokens")
    )
    return deduplicate_games(
        predictions.select("game_id", "label", "prediction", "p_home")
    )
