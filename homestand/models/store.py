"""Save and load tree models as a directory containing the ``model_vocab`` and ``tree_nodes`` tables."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import SparkSession

from homestand.frames import collect_bounded
from homestand.models.classifier import LabelWeights, TreeModels
from homestand.models.tree import Split, Tree
from homestand.sources.storage import write_table
from homestand.sources.tables import read_table, table_path

# Capped because the nodes of all loaded models are serialized with every scoring task.
MAX_NODES = 100_000

# Sentinel value for a leaf's token index and child indexes.
_NULL_INDEX = -1


def save_models(spark: SparkSession, models: TreeModels, model_dir: str) -> None:
    """Save models to ``model_dir``, which must be new. Trees are written last, so they mark a complete save."""
    vocab_df = write_table(models.vocabulary(), table_path(model_dir, "model_vocab"))
    nodes_df = models.nodes(spark).join(vocab_df, ["model_name", "token"], "left")
    nodes_df.selectExpr(
        "model_name",
        "node_idx",
        f"coalesce(token_idx, {_NULL_INDEX}) AS token_idx",
        "coalesce(threshold, 0D) AS threshold",
        f"coalesce(`left`, {_NULL_INDEX}) AS left_idx",
        f"coalesce(`right`, {_NULL_INDEX}) AS right_idx",
        "vis_weight",
        "home_weight",
    ).write.parquet(table_path(model_dir, "tree_nodes"))


def load_models(
    spark: SparkSession, model_dir: str, names: Collection[str] | None = None
) -> TreeModels:
    """Load all models in ``model_dir``, or only those in ``names``, sorted by name."""
    nodes_df, vocab_df = read_table(spark, model_dir, "tree_nodes"), read_table(
        spark, model_dir, "model_vocab"
    )
    if names is not None:
        nodes_df, vocab_df = (
            df.filter(df["model_name"].isin(list(names))) for df in (nodes_df, vocab_df)
        )
    nodes_with_tokens_df = nodes_df.join(vocab_df, ["model_name", "token_idx"], "left")

    weights = defaultdict(dict)
    splits = defaultdict(dict)
    for row in collect_bounded(
        nodes_with_tokens_df, MAX_NODES, "tree nodes; load fewer models at a time"
    ):
        weights[row.model_name][row.node_idx] = LabelWeights(
            row.vis_weight, row.home_weight
        )
        if row.left_idx != _NULL_INDEX:
            if row.token is None:
                raise ValueError(
                    f"model {row.model_name!r} has no token {row.token_idx} in its vocabulary"
                )
            splits[row.model_name][row.node_idx] = Split(
                row.token, row.threshold, row.left_idx, row.right_idx
            )
    return TreeModels(
        {name: Tree(weights[name], splits[name]) for name in sorted(weights)},
        lambda: vocab_df,
    )
