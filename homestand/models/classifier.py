"""Named decision tree models and the vocabularies they were trained on."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.frames import create_literal_df
from homestand.functions.sql import indexes_where
from homestand.models.routing import TreeRouter
from homestand.models.tree import Tree
from homestand.operators.vectors import Vectorizer

_NODE_SCHEMA = (
    "model_name string, node_idx int, token string, threshold double, left int, right int, "
    "vis_weight double, home_weight double, n_games bigint, n_home_wins bigint, prediction int"
)


@dataclass(frozen=True)
class LabelWeights:
    """Total training weight of each label at a node. The raw counts are not saved with the model."""

    vis_weight: float
    home_weight: float
    n_games: int | None = None
    n_home_wins: int | None = None

    @property
    def prediction(self) -> int:
        return int(self.home_weight > self.vis_weight)

    @property
    def p_home(self) -> float:
        return self.home_weight / (self.vis_weight + self.home_weight)


@dataclass(frozen=True)
class TreeModels:
    """Decision trees keyed by model name.

    The trees split on tokens rather than vocabulary indexes and score token bags directly, so a game cannot be
    encoded with the wrong vocabulary. ``vocabulary()`` returns ``(model_name, token_idx, token)`` rows. It is
    computed lazily because scoring does not need it.
    """

    trees: Mapping[str, Tree[LabelWeights]]
    vocabulary: Callable[[], DataFrame]

    @cached_property
    def router(self) -> TreeRouter:
        return TreeRouter(list(self.trees.values()))

    def only(self, name: str) -> "TreeModels":
        if name not in self.trees:
            raise ValueError(f"there is no model {name!r} among {list(self.trees)}")
        return TreeModels(
            {name: self.trees[name]},
            lambda: self.vocabulary().filter(F.col("model_name") == name),
        )

    def readable_trees(self) -> Mapping[str, Tree[LabelWeights]]:
        """Return the trees, raising ``ValueError`` if they split on token hashes instead of strings."""
        if not self.router.by_text:
            raise ValueError(
                "these models were trained with readable=False, and can only score"
            )
        return self.trees

    def name_at(self, slot_expr: str) -> str:
        """Build a SQL expression that maps a router slot to its model name."""
        names = list(self.trees)
        return self.router.lookup(
            slot_expr, "string", lambda tree_idx, node: names[tree_idx]
        )

    def outcome_at(
        self, slot_expr: str, sql_type: str, value_fn: Callable[[LabelWeights], Any]
    ) -> str:
        """Build a SQL expression that maps a router slot to ``value_fn`` of its node's label weights."""
        trees = list(self.trees.values())
        return self.router.lookup(
            slot_expr,
            sql_type,
            lambda tree_idx, node: value_fn(trees[tree_idx].values[node]),
        )

    def predict(
        self, df: DataFrame, where: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Score each row's ``tokens`` with every model, or only those whose SQL condition in ``where`` is true.

        Returns one row per input row and model, adding ``model_name``, ``leaf_idx``, ``prediction`` and ``p_home``.
        """
        conditions = [
            "true" if where is None else where.get(name, "false") for name in self.trees
        ]
        return self._descend(df, self.router.read_bag("tokens"), conditions)

    def encode_and_predict(self, df: DataFrame) -> DataFrame:
        """Like ``predict`` for a single model, but first encode rows as count vectors over its frozen vocabulary.

        This matches serving: the tree sees only token indexes, and out-of-vocabulary tokens are dropped.
        """
        [(name, tree)] = self.readable_trees().items()
        if not tree.splits:
            return self.predict(df)
        vocab_df = self.vocabulary().select("token", "token_idx")
        token_to_idx = dict(
            vocab_df.filter(F.col("token").isin(self.router.tokens)).collect()
        )
        indexed_model = TreeModels(
            {name: tree.rename_tokens(token_to_idx)}, self.vocabulary
        )
        vectors_df = (
            Vectorizer(vocab_df)
            .transform(df)
            .withColumn("vector", F.unwrap_udt("vector"))
        )
        bag_expr = "flatten(zip_with(vector.indices, vector.values, (at, n) -> array_repeat(BIGINT(at), INT(n))))"
        return indexed_model._descend(
            vectors_df, indexed_model.router.relevant_tokens(bag_expr), ["true"]
        ).drop("vector")

    def _descend(
        self, df: DataFrame, bag_expr: str, conditions: list[str]
    ) -> DataFrame:
        return (
            df.selectExpr("*", f"{bag_expr} AS _bag")
            .selectExpr("*", f"explode({indexes_where(conditions)}) AS _root")
            .selectExpr(
                "* EXCEPT (_bag, _root)",
                f"{self.router.descend('_root', '_bag')} AS _leaf",
            )
            .selectExpr(
                "* EXCEPT (_leaf)",
                f"{self.name_at('_leaf')} AS model_name",
                f"{self.router.lookup('_leaf', 'int', lambda tree_idx, node: node)} AS leaf_idx",
                f"{self.outcome_at('_leaf', 'int', lambda weights: weights.prediction)} AS prediction",
                f"{self.outcome_at('_leaf', 'double', lambda weights: weights.p_home)} AS p_home",
            )
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. The token, threshold and child columns are NULL for leaves."""
        records = [
            dict(model_name=name, node_idx=node, prediction=weights.prediction)
            | asdict(weights)
            | (asdict(tree.splits[node]) if node in tree.splits else {})
            for name, tree in self.readable_trees().items()
            for node, weights in tree.values.items()
        ]
        return create_literal_df(spark, records, _NODE_SCHEMA)
