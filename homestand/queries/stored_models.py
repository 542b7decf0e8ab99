"""Queries that apply the stored models to the archived games."""

from pyspark.sql import DataFrame, SparkSession

from homestand.functions.metrics import CONFUSION_CELLS, METRIC_FORMULAS
from homestand.layout import GAME_LOG
from homestand.models import inspection
from homestand.models.store import load_models
from homestand.operators.evaluation import classification_scores
from homestand.operators.examples import assemble_tokens, get_labelled_games
from homestand.queries.common import (
    CONFUSION_COUNTS_SQL,
    EXAMPLES_CTE,
    NODES_CTE,
    SCORES_SQL,
    TAGGED_SQL,
    tree_traversal_cte,
    read_examples,
)
from homestand.sources.tables import read_table

_SCORED_EXAMPLES_CTE = (
    f"WITH RECURSIVE {EXAMPLES_CTE}, {NODES_CTE}, {tree_traversal_cte('examples')}"
)


def predict_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf index, prediction and home win probability for each game and stored model."""
    tokenized_games = assemble_tokens(read_table(spark, data_dir, "games", spread=True))
    predictions = load_models(spark, data_dir).predict(tokenized_games)
    return predictions.select(
        "model_name", "game_id", "leaf_idx", "prediction", "p_home"
    )


PREDICT_GAMES_SQL = f"""
WITH RECURSIVE {EXAMPLES_CTE}, {NODES_CTE}, {tree_traversal_cte("bags")}
SELECT model_name, game_id, leaf_idx, prediction, p_home FROM scored"""


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored leaf as a readable decision rule, with the number of scorable games it covers."""
    return inspection.rule_coverage(
        load_models(spark, data_dir), read_examples(spark, data_dir)
    )


TREE_RULES_SQL = f"""{_SCORED_EXAMPLES_CTE},
paths AS (
    SELECT model_name, node_idx, []::VARCHAR[] AS conditions FROM nodes WHERE node_idx = 0
    UNION ALL
    SELECT model_name, unnest([left_idx, right_idx]),
        list_append(conditions, token || unnest([' <= ', ' > ']) || floor(threshold)::BIGINT)
    FROM paths JOIN nodes USING (model_name, node_idx) WHERE left_idx <> -1
),
covered AS (SELECT model_name, leaf_idx AS node_idx, count(*) AS n, sum(label) AS wins FROM scored GROUP BY ALL)
SELECT model_name, node_idx AS leaf_idx, coalesce(array_to_string(conditions, ' AND '), '') AS rule,
    len(conditions)::INT AS n_conditions, prediction, coalesce(n, 0) AS n_games,
    coalesce(wins, 0)::BIGINT AS n_home_wins
FROM paths JOIN nodes USING (model_name, node_idx) LEFT JOIN covered USING (model_name, node_idx)
WHERE left_idx = -1"""


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per stored model and season, with the baseline accuracy of always predicting a home win."""
    predictions = load_models(spark, data_dir).predict(read_examples(spark, data_dir))
    return classification_scores(predictions, ["model_name", "season"]).selectExpr(
        "model_name",
        "season",
        "n_games",
        *CONFUSION_CELLS,
        *METRIC_FORMULAS,
        "n_home_wins / n_games AS home_baseline",
    )


BACKTEST_STORED_MODELS_SQL = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_name, season, count(*) AS n_games, {CONFUSION_COUNTS_SQL}, {SCORES_SQL}, avg(label) AS home_baseline
FROM scored GROUP BY model_name, season"""


def leaf_season_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored leaf's coverage per season and whether it predicts most of those games correctly."""
    return inspection.leaf_season_stability(
        load_models(spark, data_dir), read_examples(spark, data_dir)
    )


LEAF_SEASON_STABILITY_SQL = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_name, leaf_idx, season, count(*) AS n_games,
    count(*) / (SELECT count(*) FROM examples WHERE examples.season = scored.season) AS coverage,
    avg(label) AS win_rate, prediction, 2 * count(*) FILTER (label = prediction) > count(*) AS holds
FROM scored GROUP BY model_name, leaf_idx, season, prediction"""


def attribute_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each stored model's predictions and accuracy change when one attribute group is removed."""
    labelled_games = get_labelled_games(
        read_table(spark, data_dir, "games", spread=True)
    )
    return inspection.attribute_ablation(load_models(spark, data_dir), labelled_games)


def _without_group_sql(group: str) -> str:
    tokens_sql = ", ".join(
        TAGGED_SQL[attribute.name]
        for attribute in GAME_LOG.attributes
        if attribute.group != group
    )
    return f"UNION ALL SELECT row_no, label, '{group}', [{tokens_sql}] FROM examples"


ATTRIBUTE_ABLATION_SQL = f"""
WITH RECURSIVE {EXAMPLES_CTE}, {NODES_CTE},
variants AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT row_no AS game_no, label, NULL AS attribute_group, tokens FROM examples
        {" ".join(map(_without_group_sql, sorted({attribute.group for attribute in GAME_LOG.attributes})))}
    )
),
{tree_traversal_cte("variants")},
whole AS (SELECT model_name, game_no, prediction AS with_all FROM scored WHERE attribute_group IS NULL)
SELECT model_name, attribute_group, count(*) AS n_games, count(*) FILTER (prediction <> with_all) AS n_changed,
    avg((with_all = label)::INT) AS accuracy_full, avg((prediction = label)::INT) AS accuracy_without
FROM scored JOIN whole USING (model_name, game_no) WHERE attribute_group IS NOT NULL GROUP BY 1, 2"""


def prune_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the splits that do not improve a stored tree on the archived games, and return the remaining nodes."""
    _, nodes = inspection.prune_trees(
        load_models(spark, data_dir), read_examples(spark, data_dir)
    )
    return nodes
