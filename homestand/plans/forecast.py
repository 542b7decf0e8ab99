"""Batch prediction of the winners of unplayed games."""

from pyspark.sql import DataFrame

from homestand.functions.outcomes import IS_UNPLAYED
from homestand.models.store import load_models, save_models
from homestand.models.training import TreeSettings, fit_tree
from homestand.operators.cleaning import deduplicate_games
from homestand.operators.examples import assemble_tokens, to_examples
from homestand.sources.storage import write_table


def forecast_unplayed_games(
    games: DataFrame, output_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train on completed games and write ``model`` and ``forecasts`` to a new directory.

    The model is saved and reloaded before scoring, which ensures the saved model reproduces the forecasts.
    """
    spark = games.sparkSession
    save_models(spark, fit_tree(to_examples(games), settings), f"{output_dir}/model")
    predictions = load_models(spark, f"{output_dir}/model").predict(
        assemble_tokens(games.filter(IS_UNPLAYED))
    )
    forecasts = deduplicate_games(
        predictions.select("game_id", "season", "prediction", "p_home")
    )
    return write_table(forecasts, f"{output_dir}/forecasts")
