"""Token counting and frequency-ranked vocabulary construction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.defaults import VOCABULARY_SIZE
from homestand.frames import aggregate, join_group_summary, split_into_batches
from homestand.functions.sql import any_of, indexes_where, over
from homestand.operators.examples import game_count_expr

_RANK_ORDER = "term_count DESC, token"
_RANK_SALT_BUCKETS = 32
_BITS_PER_WORD = 63


def sort_bags(examples: DataFrame) -> DataFrame:
    """Sort each ``tokens`` array so that duplicate tokens are adjacent."""
    return examples.selectExpr("* EXCEPT (tokens)", "sort_array(tokens) AS tokens")


def explode_tokens(examples: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``token``, with its array index in ``place``."""
    # For an inner explode Catalyst adds a filter on the array size, which would build every array twice.
    return examples.selectExpr(
        "*", "posexplode_outer(tokens) AS (place, token)"
    ).filter("token IS NOT NULL")


def explode_occurrences(sorted_examples: DataFrame) -> DataFrame:
    """Explode sorted ``tokens`` arrays, numbering each token's occurrences within an array from 1.

    A game contains a token at least k times if and only if it yields a row with ``occurrence`` k, so counting
    rows by token and occurrence gives the size of every candidate split on token counts.
    """
    is_repeat = "get(tokens, place - 1) = token"
    return explode_tokens(sorted_examples).selectExpr(
        "* EXCEPT (tokens, place)",
        f"IF({is_repeat}, place + 2 - CAST(array_position(tokens, token) AS INT), 1) AS occurrence",
    )


def count_terms(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the total occurrences of each token as ``term_count``."""
    return aggregate(
        explode_tokens(examples),
        [*by, "token"],
        f"sum({game_count_expr(examples)}) AS term_count",
    )


def count_tokens(
    examples: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = ()
) -> DataFrame:
    """Compute each token's ``term_count``, ``doc_count`` (games containing it) and any additional measures."""
    game_count = game_count_expr(examples)
    return aggregate(
        explode_occurrences(sort_bags(examples)),
        [*by, "token"],
        f"sum({game_count}) AS term_count",
        f"sum(IF(occurrence = 1, {game_count}, 0)) AS doc_count",
        *measures,
    )


def rank_tokens(
    counts: DataFrame, size: int = VOCABULARY_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` tokens by ``term_count``, indexed from 0, breaking ties by token.

    The input may contain billions of tokens, so a global sort is avoided. A histogram of the counts gives the
    minimum qualifying count, which leaves about ``size`` candidates. Many tokens may tie at that cutoff, so
    candidates are first pruned within salted buckets to bound the input of the final ranking task.
    """
    if size < 1:
        raise ValueError(f"size must be positive, not {size!r}")
    # Referencing every column gives both consumers of the counts the same plan, so Spark reuses the shuffle.
    counts = counts.dropna(how="all")
    # N occurrences give at most sqrt(2N) distinct counts, so the histogram fits in a single window partition.
    histogram = aggregate(counts, [*by, "term_count"], "count(*) AS n_tokens")
    cumulative = histogram.selectExpr(
        "*", f"sum(n_tokens) {over(by, 'term_count DESC')} - n_tokens AS n_ahead"
    )
    cutoffs = aggregate(
        cumulative.filter(f"n_ahead < {size}"), by, "min(term_count) AS least_count"
    )

    salt = f"pmod(xxhash64(token), {_RANK_SALT_BUCKETS})"
    candidates = (
        join_group_summary(counts, cutoffs, by)
        .filter("term_count >= least_count")
        .selectExpr(
            "*", f"row_number() {over([*by, salt], _RANK_ORDER)} AS rank_in_salt"
        )
        .filter(f"rank_in_salt <= {size}")
    )
    if not by:
        candidates = candidates.orderBy(F.desc("term_count"), "token").limit(size)
    ranked = candidates.selectExpr(
        *counts.columns, f"row_number() {over(by, _RANK_ORDER)} - 1 AS token_idx"
    )
    return ranked.filter(f"token_idx < {size}")


def fit_vocabulary(examples: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent tokens, with columns ``token``, ``term_count`` and ``token_idx``."""
    return rank_tokens(count_terms(examples), size)


def fit_vocabularies(
    examples: DataFrame,
    conditions: Sequence[str],
    size: int = VOCABULARY_SIZE,
    column: str = "vocabulary",
) -> DataFrame:
    """Fit one vocabulary per SQL condition on the matching examples. ``column`` holds the condition's index.

    Each example is counted once, grouped by a bitmask of the conditions it matches, even if the subsets overlap.
    """
    unique_conditions = list(dict.fromkeys(conditions))
    masks = {
        f"sets_{mask_idx}": " + ".join(
            f"IF({condition}, {2**bit}L, 0L)" for bit, condition in enumerate(batch)
        )
        for mask_idx, batch in enumerate(
            split_into_batches(unique_conditions, _BITS_PER_WORD)
        )
        if batch
    }
    matched = examples.filter(any_of(unique_conditions)).selectExpr(
        "*", *(f"{mask} AS {name}" for name, mask in masks.items())
    )
    bit_positions = (
        divmod(unique_conditions.index(condition), _BITS_PER_WORD)
        for condition in conditions
    )
    indexes = indexes_where(
        [f"getbit(sets_{mask_idx}, {bit}) = 1" for mask_idx, bit in bit_positions]
    )
    partial_counts = count_terms(matched, list(masks)).selectExpr(
        "*", f"explode({indexes}) AS {column}"
    )
    return rank_tokens(
        aggregate(partial_counts, [column, "token"], "sum(term_count) AS term_count"),
        size,
        [column],
    )
