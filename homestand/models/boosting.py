"""Gradient-boosted trees on token counts, trained with log loss."""

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.defaults import MAX_DEPTH, MIN_GAMES, VOCABULARY_SIZE
from homestand.frames import persisted
from homestand.functions.tokens import hash_tokens
from homestand.models.blocks import RESIDUAL_UNITS, list_features, log_odds, packed
from homestand.models.growth import TreeSpec, grow_trees
from homestand.models.tallies import (
    Tally,
    TokenFilter,
    build_training_rows,
    compute_root_stats,
    within_vocabulary,
)
from homestand.models.tree import Tree
from homestand.operators.vocabulary import fit_vocabulary
from homestand.sources.storage import materialize, get_shared_folder

# Upper bound on the log loss Hessian. A Newton step that uses this bound cannot overshoot.
_MAX_HESSIAN = 0.25


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. Each tree fits the residuals of all previous trees and may split on any token.

    ``leaf_prior`` is a pseudo-count of zero-residual games that shrinks the values of small leaves. There is no
    sampling and therefore no seed: the same examples always produce the same model.
    """

    n_trees: int = 20
    max_depth: int = MAX_DEPTH
    min_games: int = MIN_GAMES
    learning_rate: float = 0.25
    leaf_prior: float = 20.0

    def __post_init__(self):
        if self.min_games < 1:
            raise ValueError(f"min_games must be positive, not {self.min_games!r}")


@dataclass(frozen=True)
class BoostedModel:
    """Tree ensemble over token hashes. The log odds of a home win are ``base`` plus the game's leaf values."""

    base: float
    trees: Sequence[Tree[float]] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_home`` and ``prediction`` columns to a DataFrame with a ``tokens`` column."""
        return self._predict_from(df, f"sort_array({hash_tokens('tokens')})")

    def predict_growth_rows(self, rows: DataFrame) -> DataFrame:
        """Like ``predict``, for rows whose ``tokens`` are already hashed and sorted."""
        return self._predict_from(rows, "tokens")

    def _predict_from(self, rows: DataFrame, tokens_expr: str) -> DataFrame:
        return (
            rows.withColumn(
                "_log_odds", log_odds(self.base, self.trees, F.expr(tokens_expr))
            )
            .selectExpr("* EXCEPT (_log_odds)", "1 / (1 + exp(-_log_odds)) AS p_home")
            .selectExpr("*", "INT(p_home > 0.5) AS prediction")
        )


def fit_boosted_trees(
    examples: DataFrame,
    settings: BoostSettings = BoostSettings(),
    vocabulary_size: int = VOCABULARY_SIZE,
) -> BoostedModel | None:
    """Fit boosted least-squares trees to unweighted examples. Return None unless both classes are present."""
    get_shared_folder(examples.sparkSession)
    with persisted(build_training_rows(examples, ["true"])) as training_df:
        [label_stats], [n_tokens] = compute_root_stats(training_df, 1)
        if not 0 < label_stats.total < label_stats.n:
            return None
        vocabulary_df = materialize(
            fit_vocabulary(examples, vocabulary_size), "vocabulary"
        )

        def compute_leaf_value(stats: Tally) -> float:
            mean_residual = (
                stats.total / RESIDUAL_UNITS / (stats.n + settings.leaf_prior)
            )
            return settings.learning_rate * mean_residual / _MAX_HESSIAN

        base = math.log(label_stats.total / (label_stats.n - label_stats.total))
        trees = []
        with _tree_grower(training_df, vocabulary_df, settings) as grow_tree:
            for _ in range(settings.n_trees):
                trees.append(
                    grow_tree(base, trees, settings.max_depth, settings.min_games).map(
                        compute_leaf_value
                    )
                )
        return BoostedModel(base, trees)


@contextmanager
def _tree_grower(
    rows: DataFrame, vocabulary_df: DataFrame, settings: BoostSettings
) -> Iterator[Callable[..., Tree]]:
    """Yield a function that fits one tree.

    Use packed blocks if a level's histograms fit in task memory, and slower row-based training otherwise.
    """
    features = list_features(
        rows, vocabulary_df, settings.min_games, settings.max_depth
    )
    if features is None:
        with within_vocabulary(rows, vocabulary_df) as (filtered_df, token_filter):
            yield functools.partial(_grow_on_rows, filtered_df, token_filter)
    else:
        with packed(rows, features) as blocks:
            yield blocks.grow_tree


def _grow_on_rows(
    rows: DataFrame,
    token_filter: TokenFilter,
    base: float,
    trees: Sequence[Tree],
    max_depth: int,
    min_games: int,
) -> Tree[Tally]:
    """Fit a tree to the residuals of the current ensemble."""
    residual_expr = (
        f"total * {RESIDUAL_UNITS} - n * BIGINT(rint(p_home * {RESIDUAL_UNITS}))"
    )
    predictions_df = BoostedModel(base, trees).predict_growth_rows(rows)
    with persisted(
        predictions_df.selectExpr("trees", "tokens", "n", f"{residual_expr} AS total")
    ) as residuals_df:
        [root_stats], _ = compute_root_stats(residuals_df, 1)
        [tree] = grow_trees(
            residuals_df,
            [TreeSpec(None, root_stats, max_depth, min_games)],
            token_filter,
        )
    return tree
