"""Train class-weighted decision trees using Gini impurity."""

import functools
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from homestand.defaults import MAX_DEPTH, MIN_GAMES, VOCABULARY_SIZE
from homestand.frames import persisted
from homestand.functions.sql import any_of, array_literal
from homestand.models.classifier import LabelWeights, TreeModels
from homestand.models.growth import TreeSpec, grow_trees, resolve_token_hashes
from homestand.models.tallies import (
    Tally,
    may_exceed_vocabulary_size,
    build_training_rows,
    compute_root_stats,
    within_vocabulary,
)
from homestand.operators.sampling import get_weight_scheme
from homestand.operators.vocabulary import explode_tokens, fit_vocabularies
from homestand.sources.storage import materialize, get_shared_folder

# Node indexes double with each level and must fit in an INT.
_MAX_SUPPORTED_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``min_games`` is the minimum unweighted game count on each side of a split."""

    max_depth: int = MAX_DEPTH
    min_games: int = MIN_GAMES
    weighting: str = "prevalence"

    def __post_init__(self):
        get_weight_scheme(self.weighting)
        if not 0 <= self.max_depth <= _MAX_SUPPORTED_DEPTH:
            raise ValueError(
                f"max_depth must lie from 0 to {_MAX_SUPPORTED_DEPTH}, not {self.max_depth!r}"
            )
        if self.min_games < 1:
            raise ValueError(f"min_games must be positive, not {self.min_games!r}")

    def class_weights(
        self, n_games: int, n_home_wins: int
    ) -> tuple[Fraction, Fraction]:
        """Return exact class weights for labels 0 and 1. A label with no training examples gets weight 0."""
        weight_fn = get_weight_scheme(self.weighting)
        vis_weight, home_weight = (
            Fraction(weight_fn(Fraction(n, n_games)) if n else 0)
            for n in (n_games - n_home_wins, n_home_wins)
        )
        return vis_weight, home_weight


@dataclass(frozen=True)
class TrainingSet:
    """A SQL condition selecting one model's training examples, and the settings to train it with.

    The vocabulary is fitted on the same examples unless ``vocabulary_where`` selects different ones.
    """

    where: str = "true"
    settings: TreeSettings = TreeSettings()
    vocabulary_where: str | None = None


def fit_tree(
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
    name: str = "tree",
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TreeModels:
    """Train one model on all the examples."""
    return fit_trees(examples, {name: TrainingSet(settings=settings)}, vocabulary_size)


def fit_trees(
    examples: DataFrame,
    training_sets: Mapping[str, TrainingSet],
    vocabulary_size: int = VOCABULARY_SIZE,
    readable: bool = True,
) -> TreeModels:
    """Train several models using shared passes over the examples. Models with no examples are omitted.

    Each model has its own vocabulary and class weights, and is identical to one trained separately. For models
    used only for scoring, pass ``readable=False`` to skip resolving token hashes to strings.

    Large inputs need a shared scratch directory, so this fails fast if the session has none, regardless of
    input size.
    """
    get_shared_folder(examples.sparkSession)
    names = list(training_sets)
    configs = list(training_sets.values())
    vocab_conditions = [config.vocabulary_where or config.where for config in configs]

    @functools.cache
    def get_vocabularies() -> DataFrame:
        return materialize(
            fit_vocabularies(examples, vocab_conditions, vocabulary_size, "tree"),
            "vocabulary",
        )

    with persisted(
        build_training_rows(examples, [config.where for config in configs])
    ) as training_df:
        root_stats, n_tokens = compute_root_stats(training_df, len(configs))
        weights = [
            config.settings.class_weights(stats.n, stats.total)
            for config, stats in zip(configs, root_stats)
        ]
        specs = [
            TreeSpec(
                (config.where, config.vocabulary_where),
                stats,
                config.settings.max_depth,
                config.settings.min_games,
                (float(vis_weight), float(home_weight)),
            )
            for config, stats, (vis_weight, home_weight) in zip(
                configs, root_stats, weights
            )
        ]
        needs_vocab_filter = any(
            config.vocabulary_where
            or may_exceed_vocabulary_size(n, config.settings.min_games, vocabulary_size)
            for config, n in zip(configs, n_tokens)
        )
        vocab_df = None
        if needs_vocab_filter:
            vocab_df = (
                get_vocabularies()
                if len(set(vocab_conditions)) > 1
                else get_vocabularies().drop("tree")
            )
        with within_vocabulary(training_df, vocab_df) as (filtered_df, token_filter):
            fitted = grow_trees(filtered_df, specs, token_filter)

    if readable:
        training_examples = examples.filter(any_of(config.where for config in configs))
        fitted = resolve_token_hashes(
            fitted,
            (
                get_vocabularies()
                if needs_vocab_filter
                else explode_tokens(training_examples)
            ),
        )
    trees = {
        name: tree.map(functools.partial(_apply_class_weights, *class_weights))
        for name, tree, stats, class_weights in zip(names, fitted, root_stats, weights)
        if stats.n
    }
    name_expr = f"{array_literal((name if name in trees else None for name in names), 'string')}[tree]"
    return TreeModels(
        trees,
        lambda: get_vocabularies()
        .selectExpr(f"{name_expr} AS model_name", "token_idx", "token")
        .dropna(),
    )


def _apply_class_weights(
    vis_weight: Fraction, home_weight: Fraction, tally: Tally
) -> LabelWeights:
    # Multiply as exact fractions so that rounding error cannot break a tie between the labels.
    n_losses = tally.n - tally.total
    return LabelWeights(
        float(vis_weight * n_losses),
        float(home_weight * tally.total),
        tally.n,
        tally.total,
    )
