"""Rule extraction, diagnostics and pruning for trained decision trees."""

import dataclasses
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import aggregate, create_literal_df
from homestand.functions.sql import array_literal
from homestand.functions.tokens import token_bag
from homestand.layout import GAME_LOG, Layout
from homestand.models.classifier import LabelWeights, TreeModels
from homestand.models.tallies import Tally
from homestand.models.tree import Tree
from homestand.operators.examples import game_count_expr

_RULE_SCHEMA = (
    "model_name string, leaf_idx int, rule string, n_conditions int, prediction int, "
    "n_games bigint, n_home_wins bigint"
)
_PRUNING_SCHEMA = "model_name string, node_idx int, is_leaf boolean, prediction int, n_games bigint, n_errors bigint"


def leaf_counts(
    models: TreeModels, examples: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Count games and home wins per leaf. Leaves that no game reaches are omitted."""
    game_count = game_count_expr(examples)
    return aggregate(
        models.predict(examples),
        ["model_name", "leaf_idx", "prediction", *by],
        f"sum({game_count}) AS n_games",
        f"sum({game_count} * label) AS n_home_wins",
    )


def tree_rules(spark: SparkSession, models: TreeModels) -> DataFrame:
    """Return one human-readable decision rule per leaf, with its training counts if available."""
    records = [
        dict(
            model_name=name,
            leaf_idx=node,
            rule=" AND ".join(conditions),
            n_conditions=len(conditions),
            prediction=tree.values[node].prediction,
            n_games=tree.values[node].n_games,
            n_home_wins=tree.values[node].n_home_wins,
        )
        for name, tree in models.readable_trees().items()
        for node, conditions in tree.walk()
        if node not in tree.splits
    ]
    return create_literal_df(spark, records, _RULE_SCHEMA)


def rule_coverage(models: TreeModels, examples: DataFrame) -> DataFrame:
    """Return each leaf's rule with the number of games and home wins it covers in ``examples``."""
    rules_df = tree_rules(examples.sparkSession, models).drop("n_games", "n_home_wins")
    counts_df = leaf_counts(models, examples).drop("prediction")
    return rules_df.join(counts_df, ["model_name", "leaf_idx"], "left").fillna(
        0, ["n_games", "n_home_wins"]
    )


def leaf_season_stability(models: TreeModels, examples: DataFrame) -> DataFrame:
    """For each leaf and season, return coverage, win rate and whether the prediction is correct for most games."""
    return leaf_counts(models, examples, by=("season",)).selectExpr(
        "model_name",
        "leaf_idx",
        "season",
        "n_games",
        "n_games / sum(n_games) OVER (PARTITION BY model_name, season) AS coverage",
        "n_home_wins / n_games AS win_rate",
        "prediction",
        "2 * IF(prediction = 1, n_home_wins, n_games - n_home_wins) > n_games AS holds",
    )


def attribute_ablation(
    models: TreeModels, labelled_df: DataFrame, layout: Layout = GAME_LOG
) -> DataFrame:
    """Compare predictions with and without each attribute group. The models are not retrained."""
    router = models.router
    groups = list(dict.fromkeys(attribute.group for attribute in layout.attributes))
    group_bags_sql = ", ".join(
        router.read_bag(
            token_bag(
                attribute for attribute in layout.attributes if attribute.group == group
            )
        )
        for group in groups
    )
    # The trees split on few tokens, so many games share a token pattern that only needs scoring once. The
    # patterns are small but expensive to score, so repartition explicitly to keep Spark from coalescing them.
    patterns_df = aggregate(
        labelled_df.selectExpr("label", f"array({group_bags_sql}) AS parts"),
        ["label", "parts"],
        "count(*) AS n",
    ).repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)

    def prediction_expr(bag_expr: str) -> str:
        return models.outcome_at(
            router.descend("root", bag_expr), "int", lambda weights: weights.prediction
        )

    scored_df = (
        patterns_df.selectExpr("*", "flatten(parts) AS whole")
        .selectExpr(
            "*",
            f"posexplode({array_literal(models.trees, 'string')}) AS (root, model_name)",
        )
        .selectExpr("*", f"{prediction_expr('whole')} AS with_all")
        .selectExpr(
            "*",
            f"posexplode({array_literal(groups, 'string')}) AS (left_out, attribute_group)",
        )
        .selectExpr(
            "*", "flatten(filter(parts, (part, place) -> place <> left_out)) AS rest"
        )
        .selectExpr(
            "*",
            f"IF(size(rest) = size(whole), with_all, {prediction_expr('rest')}) AS with_rest",
        )
    )
    return aggregate(
        scored_df,
        ["model_name", "attribute_group"],
        "sum(n) AS n_games",
        "sum(IF(with_all <> with_rest, n, 0)) AS n_changed",
        "sum(IF(with_all = label, n, 0)) / sum(n) AS accuracy_full",
        "sum(IF(with_rest = label, n, 0)) / sum(n) AS accuracy_without",
    )


def prune_trees(
    models: TreeModels, examples: DataFrame
) -> tuple[TreeModels, DataFrame]:
    """Apply reduced-error pruning: replace a subtree with a leaf unless it makes fewer errors on ``examples``.

    Returns the pruned models and a DataFrame with each remaining node's game count and subtree error count.
    The examples are scanned once, and only per-leaf counts are collected to the driver.
    """
    leaf_stats: dict[str, dict[int, Tally]] = {name: {} for name in models.trees}
    for row in leaf_counts(models, examples).collect():
        leaf_stats[row.model_name][row.leaf_idx] = Tally(row.n_games, row.n_home_wins)

    trees, records = {}, []
    for name, tree in models.trees.items():
        trees[name], node_stats, errors = _prune(tree, leaf_stats[name])
        records += [
            dict(
                model_name=name,
                node_idx=node,
                is_leaf=node not in trees[name].splits,
                prediction=weights.prediction,
                n_games=node_stats[node].n,
                n_errors=errors[node],
            )
            for node, weights in trees[name].values.items()
        ]
    return dataclasses.replace(models, trees=trees), create_literal_df(
        examples.sparkSession, records, _PRUNING_SCHEMA
    )


def _prune(
    tree: Tree[LabelWeights], leaf_stats: Mapping[int, Tally]
) -> tuple[Tree[LabelWeights], dict[int, Tally], dict[int, int]]:
    """Return the pruned tree, per-node stats and the error count of each node's pruned subtree."""
    node_stats, errors, new_leaves = {}, {}, set()
    for node, _ in reversed(list(tree.walk())):
        split = tree.splits.get(node)
        stats = node_stats[node] = (
            node_stats[split.left] + node_stats[split.right]
            if split
            else leaf_stats.get(node, Tally())
        )
        errors[node] = (
            stats.n - stats.total if tree.values[node].prediction else stats.total
        )
        if split and errors[split.left] + errors[split.right] < errors[node]:
            errors[node] = errors[split.left] + errors[split.right]
        else:
            new_leaves.add(node)
    return tree.cut_at(new_leaves), node_stats, errors
