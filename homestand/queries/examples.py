"""Queries that prepare archived games for training."""

from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG, SCORE_COLUMNS
from homestand.operators import examples, sampling
from homestand.operators.cleaning import clean_games, with_numeric_scores
from homestand.queries.common import (
    ATTRIBUTES_SQL,
    EXAMPLES_CTE,
    IN_POOLED_SEASONS,
    JOINED_TOKENS,
    TAGGED_BLANKS_SQL,
    TAGGED_SQL,
)
from homestand.sources.tables import read_table


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that have all 33 attributes and two valid scores."""
    complete_df = with_numeric_scores(
        clean_games(read_table(spark, data_dir, "games"), "strict")
    )
    return complete_df.selectExpr("game_id", "season", *GAME_LOG.positions)


FILTER_COMPLETE_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT game_id, season, {ATTRIBUTES_SQL}, vis_score::INT AS vis_score, home_score::INT AS home_score
FROM examples WHERE len(tokens) = 33"""


def label_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game by comparing its scores numerically (``label``) and as strings (``text_label``)."""
    labelled_df = examples.label_games(read_table(spark, data_dir, "games"))
    return examples.label_games(labelled_df, "lexical", "text_label").selectExpr(
        "game_id",
        "season",
        "label",
        "IF(label IS NULL, NULL, text_label) AS text_label",
    )


LABEL_HOME_WIN_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT game_id, season, label, CASE WHEN label IS NOT NULL THEN (home_score > vis_score)::INT END AS text_label
FROM bags"""


def filter_by_label(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Return the teams and scores of games with the given label (home wins by default)."""
    games = examples.filter_by_label(
        examples.label_games(read_table(spark, data_dir, "games")), label
    )
    return with_numeric_scores(games).select(
        "game_id", "season", "vis_team", "home_team", *SCORE_COLUMNS
    )


FILTER_BY_LABEL_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT game_id, season, vis_team, home_team, vis_score::INT AS vis_score, home_score::INT AS home_score
FROM examples WHERE label = 1"""


def tag_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's attributes, with visiting team values suffixed with V and home team values with H."""
    tagged_df = examples.tag_sides(read_table(spark, data_dir, "games"))
    return tagged_df.selectExpr("game_id", "season", *GAME_LOG.attribute_names)


TAG_SIDES_SQL = f"""
SELECT game_id, season, {", ".join(f"{token} AS {name}" for name, token in TAGGED_SQL.items())} FROM games"""


def assemble_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's tokens, both without and with tokens for missing values."""
    tokenized_df = examples.assemble_tokens(
        read_table(spark, data_dir, "games", spread=True)
    )
    return examples.assemble_tokens(
        tokenized_df, keep_empty=True, column="with_blanks"
    ).selectExpr(
        "game_id",
        "season",
        "size(tokens) AS n_tokens",
        JOINED_TOKENS,
        "array_join(with_blanks, '|') AS tokens_with_blanks",
    )


ASSEMBLE_TOKENS_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT game_id, season, len(tokens)::INT AS n_tokens, coalesce(array_to_string(tokens, '|'), '') AS tokens,
    concat_ws('|', {TAGGED_BLANKS_SQL}) AS tokens_with_blanks
FROM bags"""


def count_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scorable games of 2019 and 2020, which form the pooled training set."""
    return examples.count_games(
        clean_games(read_table(spark, data_dir, "games").filter(IN_POOLED_SEASONS))
    )


COUNT_GAMES_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT count(*) AS n_games FROM examples WHERE season IN (2019, 2020)"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game to the training or test set with a deterministic split of about 70/30."""
    return sampling.split_train_test(
        read_table(spark, data_dir, "games").select("game_id", "season")
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each label among each season's scorable games."""
    return sampling.class_priors(
        examples.get_labelled_games(read_table(spark, data_dir, "games")), ["season"]
    )


CLASS_PRIORS_SQL = f"""
WITH {EXAMPLES_CTE},
paired AS (SELECT season, label AS own, unnest([0, 1]) AS label FROM examples)
SELECT season, label, count(*) FILTER (own = label) AS n_games, n_games / count(*) AS share
FROM paired GROUP BY season, label"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorable game's class weight under the prevalence and balanced weighting schemes."""
    labelled_df = examples.get_labelled_games(read_table(spark, data_dir, "games"))
    weighted_df = sampling.class_weights(
        labelled_df, {"weight": "prevalence", "balanced_weight": "balanced"}
    )
    return weighted_df.select("game_id", "label", "weight", "balanced_weight")


CLASS_WEIGHTS_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT game_id, label, count(*) OVER (PARTITION BY label) / count(*) OVER () AS weight,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight
FROM examples"""
