"""Split games into training and test sets, and compute class weights for the training set."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.defaults import SEED, TRAIN_FRACTION
from homestand.frames import aggregate, join_group_summary
from homestand.functions.draws import hash_uniform
from homestand.operators.examples import game_count_expr

SPLIT_METHODS = ("hash", "random")

# Each scheme maps a class's share of the training games to its weight. The share may be a number or a Column.
WEIGHT_SCHEMES: dict[str, Callable[[Any], Any]] = {
    "prevalence": lambda share: share,
    "balanced": lambda share: 1 / (2 * share),
    "none": lambda share: 1,
}


def get_weight_scheme(name: str) -> Callable[[Any], Any]:
    if name not in WEIGHT_SCHEMES:
        raise ValueError(
            f"the weight scheme must be one of {list(WEIGHT_SCHEMES)}, not {name!r}"
        )
    return WEIGHT_SCHEMES[name]


def _share_literal(train_share: float) -> str:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie from 0 to 1, not {train_share!r}")
    return f"{float(train_share)!r}D"


def split_train_test(
    games: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Add a ``split`` column, ``'train'`` or ``'test'``. The split is not stratified and needs no shuffle.

    With ``"hash"`` it depends only on the seed and ``game_id``: duplicates get the same split, and assignments
    are stable when games are added or removed. ``"random"`` uses Spark's ``randomSplit``, which is reproducible
    only with the same partitioning.
    """
    is_training = f"{hash_uniform(seed, 'game_id')} < {_share_literal(train_share)}"
    if method == "hash":
        return games.selectExpr("*", f"IF({is_training}, 'train', 'test') AS split")
    if method == "random":
        train, test = games.randomSplit([float(train_share), 1.0 - train_share], seed)
        return train.selectExpr("*", "'train' AS split").union(
            test.selectExpr("*", "'test' AS split")
        )
    raise ValueError(f"method must be one of {SPLIT_METHODS}, not {method!r}")


def split_train_test_with_duplicates(
    examples: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Split examples, treating every row as a separate game even if ids are missing or duplicated.

    With ``"hash"``, ``n * train_share`` of a row's ``n`` copies go to the training set, rounded up or down by a
    hash of its id and tokens. The split ratio therefore holds regardless of duplication, the result does not
    depend on partitioning or row order, and raising ``train_share`` never removes a game from the training set.
    To keep a game from appearing in both sets, deduplicate first. ``"random"`` works as in ``split_train_test``.
    Adds ``split`` and ``copies``.
    """
    columns = [column for column in examples.columns if column != "copies"]
    if method != "hash":
        split = split_train_test(examples, train_share, seed, method)
        return split.selectExpr(
            *columns, "split", f"{game_count_expr(examples)} AS copies"
        )
    example_counts = aggregate(
        examples, columns, f"sum({game_count_expr(examples)}) AS n"
    )
    share_expr = _share_literal(train_share)
    uniform_expr = hash_uniform(seed, "game_id", "tokens")
    return (
        example_counts.selectExpr(
            "*", f"least(n, floor(n * {share_expr} + {uniform_expr})) AS n_train"
        )
        .selectExpr(
            *columns,
            "stack(2, 'train', n_train, 'test', n - n_train) AS (split, copies)",
        )
        .filter("copies > 0")
    )


def class_priors(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return two rows per training set with each label's ``n_games`` and ``share``, even if a label is absent."""
    copies = game_count_expr(labelled)
    totals = aggregate(
        labelled, by, f"sum({copies}) AS n", f"sum({copies} * label) AS n_wins"
    ).filter("n > 0")
    class_counts = totals.selectExpr(
        "*", "stack(2, 0, n - n_wins, 1, n_wins) AS (label, n_games)"
    )
    return class_counts.selectExpr(*by, "label", "n_games", "n_games / n AS share")


def class_weights(
    labelled: DataFrame, schemes: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a column of row weights for each entry of ``schemes``, which maps column names to schemes.

    The default is a single ``weight`` column that weights each class by its prevalence, favouring the majority class.
    """
    schemes = schemes or {"weight": "prevalence"}
    priors = class_priors(labelled).filter("n_games > 0")
    weights = {
        column: F.lit(get_weight_scheme(scheme)(priors["share"])).cast("double")
        for column, scheme in schemes.items()
    }
    return join_group_summary(
        labelled, priors.withColumns(weights).select("label", *weights), ["label"]
    )
