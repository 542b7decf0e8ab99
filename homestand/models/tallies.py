"""Training rows for decision trees and aggregate statistics over them.

Training rows have four columns:

* ``trees``: the indexes of the trees trained on the row;
* ``tokens``: the row's sorted token hashes;
* ``n``: the number of games the row represents;
* ``total``: the sum of those games' integer targets, such as their labels.

Tokens are stored as 64-bit hashes, which are a third of the size of the strings and faster to group by. Even
with a trillion tokens, the probability that a given token has a hash collision is under 1 in 10^7.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate, persisted
from homestand.functions.sql import any_of, indexes_where
from homestand.functions.tokens import hash_tokens
from homestand.operators.examples import game_count_expr

# A broadcast vocabulary holds one 8-byte key per token.
MAX_BROADCAST_TOKENS = 2**21


@dataclass(frozen=True)
class Tally:
    """Count and target sum for a set of games."""

    n: int = 0
    total: int = 0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(self.n + other.n, self.total + other.total)

    def __sub__(self, other: "Tally") -> "Tally":
        return Tally(self.n - other.n, self.total - other.total)


def build_training_rows(examples: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Convert labelled examples to training rows. Tree ``i`` trains on the rows matching ``conditions[i]``."""
    game_count = game_count_expr(examples)
    return examples.where(f"label IS NOT NULL AND {any_of(conditions)}").selectExpr(
        f"{indexes_where(conditions)} AS trees",
        f"sort_array({hash_tokens('tokens')}) AS tokens",
        f"{game_count} AS n",
        f"{game_count} * label AS total",
    )


def compute_root_stats(
    training_df: DataFrame, n_trees: int
) -> tuple[list[Tally], list[int]]:
    """Return each tree's root stats and the total token count of its training rows."""
    agg_exprs = (
        "sum(n) AS n",
        "sum(total) AS total",
        "sum(n * size(tokens)) AS n_tokens",
    )
    root_stats = [Tally()] * n_trees
    n_tokens = [0] * n_trees
    for row in aggregate(
        training_df.selectExpr("*", "explode(trees) AS tree"), ["tree"], *agg_exprs
    ).collect():
        root_stats[row.tree], n_tokens[row.tree] = Tally(row.n, row.total), row.n_tokens
    return root_stats, n_tokens


def aggregate_token_stats(df: DataFrame) -> DataFrame:
    """Sum ``n`` and ``total`` per ``grp`` over the games containing each ``token`` at least ``occurrence`` times."""
    return aggregate(
        df, ["grp", "token", "occurrence"], "sum(n) AS n", "sum(total) AS total"
    )


def may_exceed_vocabulary_size(
    n_tokens: int, min_games: int, vocabulary_size: int
) -> bool:
    """Return whether a token frequent enough to split on could fall outside the vocabulary.

    A split token needs at least ``min_games`` occurrences, so at most ``n_tokens // min_games`` tokens qualify.
    """
    return n_tokens // min_games > vocabulary_size


class TokenFilter:
    """Restricts candidate split tokens to an optional vocabulary.

    ``vocab_df`` has a string ``token`` column, plus a ``tree`` column unless all trees share it. It is joined
    after aggregation, when frequent tokens no longer cause skew. A shuffle join is used because a broadcast
    join would collect the vocabulary to the driver at every level.
    """

    def __init__(self, vocab_df: DataFrame | None = None):
        self._vocabulary = vocab_df

    def tally_holders(self, occurrences_df: DataFrame, tree_expr: str) -> DataFrame:
        """Return ``aggregate_token_stats`` for the allowed tokens. ``tree_expr`` maps ``grp`` to its tree index."""
        stats_df = aggregate_token_stats(occurrences_df)
        if self._vocabulary is None:
            return stats_df
        vocab_tree_expr, stats_tree_expr = (
            ("tree", tree_expr) if "tree" in self._vocabulary.columns else ("0", "0")
        )
        keys_df = self._vocabulary.selectExpr(
            f"xxhash64(token) ^ {vocab_tree_expr} AS key"
        )
        return stats_df.join(
            keys_df.hint("shuffle_hash"),
            F.expr(f"(token ^ {stats_tree_expr}) = key"),
            "left_semi",
        )


@contextmanager
def within_vocabulary(
    training_df: DataFrame, vocab_df: DataFrame | None
) -> Iterator[tuple[DataFrame, TokenFilter]]:
    """Yield training rows and a filter that together restrict splits to ``vocab_df`` (see ``TokenFilter``).

    If the set of distinct tokens is small enough, it is broadcast once for all trees and levels.
    Out-of-vocabulary tokens are then removed up front, which keeps them out of every later scan and shuffle.
    """
    if vocab_df is None:
        yield training_df, TokenFilter()
        return
    token_hashes_df = vocab_df.selectExpr("xxhash64(token) AS token").distinct()
    if token_hashes_df.count() > MAX_BROADCAST_TOKENS:
        yield training_df, TokenFilter(vocab_df)
        return
    with persisted(_filter_tokens(training_df, token_hashes_df)) as filtered_df:
        yield filtered_df, TokenFilter(vocab_df if "tree" in vocab_df.columns else None)


def _filter_tokens(df: DataFrame, token_hashes_df: DataFrame) -> DataFrame:
    broadcast_hashes = df.sparkSession.sparkContext.broadcast(
        token_hashes_df.toArrow()["token"].to_numpy()
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(broadcast_hashes.value)
        for batch in batches:
            col_idx = batch.schema.get_field_index("tokens")
            bags = batch[col_idx]
            hashes = bags.values.to_numpy()
            match_idx = np.flatnonzero(vocab_index.get_indexer(hashes) >= 0)
            filtered = type(bags).from_arrays(
                match_idx.searchsorted(bags.offsets.to_numpy()),
                hashes[match_idx],
                bags.type,
            )
            yield batch.set_column(col_idx, batch.schema.field(col_idx), filtered)

    return df.mapInArrow(filter_batches, df.schema)
