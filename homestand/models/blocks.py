"""Histogram-based tree training on games packed into array blocks, which boosting scans repeatedly.

A *feature* is a (token, occurrence count) pair and represents one candidate split. Features are indexed once, in
token hash order. Each task then accumulates histograms for its blocks directly in arrays, avoiding a row and a
hash lookup per token. Spark shuffles the histograms by feature range, and only the best split per node and range
is collected. The resulting trees match those from ``grow_trees``.
"""

import functools
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from homestand.frames import persisted
from homestand.functions.sql import array_literal
from homestand.models.growth import (
    Level,
    TreeSpec,
    grow_by_level,
    find_larger_children,
    level_scratch_dir,
)
from homestand.models.tallies import Tally, aggregate_token_stats
from homestand.models.tree import Tree
from homestand.operators.vocabulary import explode_occurrences
from homestand.sources.storage import write_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals are summed in fixed point (units of 1 / 2^20), so the sums do not depend on row order.
RESIDUAL_UNITS = 2**20
# A task uses 16 bytes per histogram cell, with one cell per feature and node in a level.
MAX_CELLS = 2**23
# Game indices within a block are 16-bit.
GAMES_PER_BLOCK = 2**16
_MAX_BLOCKS_PER_TASK = 32

# ``features`` is sorted; ``games[starts[i]:starts[i + 1]]`` contain ``features[i]``. ``n`` and ``total`` are per game.
_BLOCK_TYPES = {
    "features": "int32",
    "starts": "int32",
    "games": "uint16",
    "n": "int64",
    "total": "int64",
}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
_HISTOGRAM_SCHEMA = "part bigint, grp bigint, places binary, sums binary"
_SPLIT_SCHEMA = "gain double, feature bigint, n bigint, total bigint"

_Block = dict[str, np.ndarray]
_ResidualFn = Callable[[_Block], np.ndarray]
# A tree's splits as (node index, feature index, left child index, right child index), parents first.
_EncodedSplits = list[tuple[int, int, int, int]]
# One (encoded splits, values by node index) pair per tree.
_Forest = list[tuple[_EncodedSplits, np.ndarray]]


def list_features(
    df: DataFrame, vocabulary_df: DataFrame, min_games: int, max_depth: int
) -> np.ndarray | None:
    """Return the vocabulary's sorted token hashes, each repeated once per candidate split threshold.

    Return None if the histograms for the deepest level would exceed ``MAX_CELLS``.
    """
    frequent_df = vocabulary_df.filter(f"term_count >= {min_games}").selectExpr(
        "xxhash64(token) AS token"
    )
    repeat_stats_df = aggregate_token_stats(
        explode_occurrences(df).filter("occurrence > 1").selectExpr("*", "0 AS grp")
    )
    repeated_df = repeat_stats_df.filter(f"n >= {min_games}").join(
        frequent_df.hint("shuffle_hash"), "token", "left_semi"
    )
    max_features = MAX_CELLS >> max(max_depth - 1, 0)
    tokens = (
        frequent_df.union(repeated_df.select("token"))
        .limit(max_features + 1)
        .toArrow()["token"]
        .to_numpy()
    )
    return np.sort(tokens) if len(tokens) <= max_features else None


@contextmanager
def packed(df: DataFrame, features: np.ndarray) -> Iterator["GameBlocks"]:
    """Pack the output of ``build_training_rows`` into blocks and cache them until the context exits.

    ``features`` is the result of ``list_features``.
    """
    sc = df.sparkSession.sparkContext
    n_blocks = math.ceil(df.count() / GAMES_PER_BLOCK)
    n_partitions = max(
        min(n_blocks, sc.defaultParallelism), math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK)
    )
    pack_fn = functools.partial(_pack_blocks, sc.broadcast(features))
    with persisted(
        df.select("tokens", "n", "total")
        .mapInArrow(pack_fn, _BLOCK_SCHEMA)
        .repartition(n_partitions)
    ) as blocks_df:
        yield GameBlocks(blocks_df, features, min(n_partitions, sc.defaultParallelism))


def log_odds(
    base: float, trees: Sequence[Tree[float]], sorted_token_hashes: Column
) -> Column:
    """Compute ``base`` plus the sum of leaf values for each bag of tokens, using a vectorized Arrow UDF."""
    split_features = {
        (split.token, k)
        for tree in trees
        for split in tree.splits.values()
        for k in range(int(split.threshold) + 1)
    }
    features = np.sort(np.int64([token for token, _ in split_features]))
    forest = _encode_forest(trees, features)

    @F.arrow_udf("double")
    def score(bags: pa.Array) -> pa.Array:
        return pa.array(
            _sum_leaf_values(
                base,
                forest,
                _build_inverted_index(bags, features) | {"n": np.ones(len(bags))},
            )
        )

    return score(sorted_token_hashes)


class GameBlocks:
    """Games packed into blocks for training. Histograms are merged in ``n_partitions`` feature ranges."""

    def __init__(self, blocks_df: DataFrame, features: np.ndarray, n_partitions: int):
        self._blocks = blocks_df
        self._features = features
        self._n_parts = n_partitions
        self._width = len(features) // n_partitions + 1

    def grow_tree(
        self, base: float, trees: Sequence[Tree[float]], max_depth: int, min_games: int
    ) -> Tree[Tally]:
        """Fit a tree to the residuals of the ensemble defined by the ``base`` log odds and ``trees``."""
        residual_fn = functools.partial(
            _compute_residuals, base, _encode_forest(trees, self._features)
        )
        sums_df = self._blocks.mapInArrow(
            functools.partial(_sum_blocks, residual_fn), "n bigint, total bigint"
        )
        tree_specs = [
            TreeSpec(
                None,
                sum((Tally(*row) for row in sums_df.collect()), Tally()),
                max_depth,
                min_games,
            )
        ]
        parent_state: tuple[DataFrame, Level] | None = None

        def find_best_splits(level: Level, partial_trees: Sequence[Tree]) -> list[Row]:
            nonlocal parent_state
            histograms_df, depth = (
                self._tally_level(residual_fn, partial_trees[0], level, parent_state),
                level[0][0].depth,
            )
            if scratch_dir and depth + 1 < max_depth:
                histograms_df = write_table(
                    histograms_df, f"{scratch_dir}/level-{depth}"
                )
                parent_state = histograms_df, level
            return self._winners(histograms_df)

        with level_scratch_dir(self._blocks.sparkSession, tree_specs) as scratch_dir:
            [tree] = grow_by_level(tree_specs, find_best_splits)
        return tree

    def _tally_level(
        self,
        residual_fn: _ResidualFn,
        tree: Tree,
        level: Level,
        parent_state: tuple[DataFrame, Level] | None,
    ) -> DataFrame:
        """Compute the histogram and best split for each node and feature range.

        If ``parent_state`` is given, each larger child's histogram is derived by subtracting its sibling's
        histogram from its parent's.
        """
        frontier = [node_group[0] for node_group in level]
        node_ids = list(tree.values)
        node_idx_by_group = {
            grp: node_ids.index(frontier[grp].node)
            for grp in range(0, len(frontier), 2 if parent_state else 1)
        }
        splits = _encode_splits(tree, self._features)
        histogram_fn = functools.partial(
            _build_histograms,
            residual_fn,
            splits,
            node_idx_by_group,
            self._n_parts,
            self._width,
        )
        histograms_df = self._blocks.mapInArrow(histogram_fn, _HISTOGRAM_SCHEMA)
        if parent_state:
            parents_df, parent_level = parent_state
            child_expr = f"explode({array_literal(find_larger_children(parent_level, level), 'array<bigint>')}[INT(grp)]) AS grp"
            histograms_df = histograms_df.unionByName(
                parents_df.selectExpr("part", child_expr, "places", "sums")
            )

        node_stats = [(leaf.tally.n, leaf.tally.total) for leaf in frontier]
        split_args = (
            node_stats,
            frontier[0].seedling.min_games,
            self._width,
            parent_state is not None,
        )
        by_part = histograms_df.repartition(self._n_parts, "part").groupBy("part")
        return by_part.applyInArrow(
            lambda part: _merge_and_find_splits(part, *split_args),
            f"{_HISTOGRAM_SCHEMA}, {_SPLIT_SCHEMA}",
        )

    def _winners(self, histograms_df: DataFrame) -> list[Row]:
        """Return each node's best split across all feature ranges, breaking ties by token hash, then occurrence."""
        candidates = (
            histograms_df.filter("gain > 0")
            .select("grp", "gain", "feature", "n", "total")
            .collect()
        )
        best_splits = {}
        for grp, _, feature, n, total in sorted(
            candidates, key=lambda row: (-row.gain, row.feature)
        ):
            token = int(self._features[feature])
            occurrence = feature - int(self._features.searchsorted(token)) + 1
            best_splits.setdefault(
                grp,
                Row(
                    grp=grp,
                    twin=0,
                    token=token,
                    occurrence=occurrence,
                    n=n,
                    total=total,
                ),
            )
        return list(best_splits.values())


def _encode_splits(tree: Tree, features: np.ndarray) -> _EncodedSplits:
    node_to_idx = {node: idx for idx, node in enumerate(tree.values)}
    return [
        (
            node_to_idx[node],
            int(features.searchsorted(split.token) + split.threshold),
            node_to_idx[split.left],
            node_to_idx[split.right],
        )
        for node, split in sorted(tree.splits.items())
    ]


def _encode_forest(trees: Sequence[Tree[float]], features: np.ndarray) -> _Forest:
    return [
        (_encode_splits(tree, features), np.array(list(tree.values.values())))
        for tree in trees
    ]


def _group_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunks, n_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), GAMES_PER_BLOCK):
            chunk = batch.slice(start, GAMES_PER_BLOCK)
            if n_rows + len(chunk) > GAMES_PER_BLOCK:
                yield pa.Table.from_batches(chunks)
                chunks, n_rows = [], 0
            chunks.append(chunk)
            n_rows += len(chunk)
    if chunks:
        yield pa.Table.from_batches(chunks)


def _pack_blocks(
    features: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _group_into_blocks(batches):
        block = _build_inverted_index(table["tokens"].combine_chunks(), features.value)
        block |= {"n": table["n"].to_numpy(), "total": table["total"].to_numpy()}
        yield pa.record_batch(
            {
                name: [block[name].astype(dtype).tobytes()]
                for name, dtype in _BLOCK_TYPES.items()
            }
        )


def _build_inverted_index(bags: pa.Array, features: np.ndarray) -> _Block:
    """Build a block's inverted index from each feature to the games containing it. Each bag must be sorted."""
    games = np.repeat(
        np.arange(len(bags)), bags.value_lengths().fill_null(0).to_numpy()
    )
    first_feature_idx = (
        pc.index_in(bags.flatten(), pa.array(features)).fill_null(-1).to_numpy()
    )
    games = games[first_feature_idx >= 0]
    first_feature_idx = first_feature_idx[first_feature_idx >= 0]
    # Repeated tokens are adjacent in a sorted bag. Each repeat maps to the token's next feature, if there is one.
    positions = np.arange(len(games))
    is_run_start = np.diff(games << 32 | first_feature_idx, prepend=-1) != 0
    feature_idx = (
        first_feature_idx + positions - np.maximum.accumulate(positions * is_run_start)
    )
    postings = np.sort(
        (feature_idx << 32 | games)[
            feature_idx < features.searchsorted(features, "right")[first_feature_idx]
        ]
    )
    starts = np.flatnonzero(np.diff(postings >> 32, prepend=-1))
    return {
        "features": postings[starts] >> 32,
        "starts": np.append(starts, len(postings)),
        "games": postings & 0xFFFFFFFF,
    }


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][row_idx].as_buffer(), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            }


def _descend(block: _Block, splits: _EncodedSplits) -> np.ndarray:
    """Return the node index of the leaf that each game reaches.

    A left child reuses its parent's tag, so each split only updates the games that contain its feature.
    """
    game_tags = np.zeros(len(block["n"]), np.intp)
    tag_by_node = {0: 0}
    leaf_by_tag = np.arange(2 * len(splits) + 1)
    for node_idx, feature, left, right in splits:
        start, stop = block["starts"][
            block["features"].searchsorted(np.int32([feature, feature + 1]))
        ]
        matching_games = block["games"][start:stop]
        tag = tag_by_node[node_idx]
        game_tags[matching_games.compress(game_tags.take(matching_games) == tag)] = (
            right
        )
        tag_by_node[left], tag_by_node[right], leaf_by_tag[tag] = tag, right, left
    return leaf_by_tag[game_tags]


def _sum_leaf_values(base: float, forest: _Forest, block: _Block) -> np.ndarray:
    sums = np.full(len(block["n"]), base, np.float64)
    for splits, values in forest:
        sums += values[_descend(block, splits)]
    return sums


def _compute_residuals(base: float, forest: _Forest, block: _Block) -> np.ndarray:
    p_home = 1 / (1 + np.exp(-_sum_leaf_values(base, forest, block)))
    return block["total"] * RESIDUAL_UNITS - block["n"] * np.rint(
        p_home * RESIDUAL_UNITS
    ).astype(np.int64)


def _sum_blocks(
    residual_fn: _ResidualFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2, np.int64)
    for block in _unpack_blocks(batches):
        sums += block["n"].sum(), residual_fn(block).sum()
    yield pa.record_batch({"n": sums[:1], "total": sums[1:]})


def _build_histograms(
    residual_fn: _ResidualFn,
    splits: _EncodedSplits,
    node_idx_by_group: dict[int, int],
    n_partitions: int,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum game counts and residuals per feature for the leaves in ``node_idx_by_group``, across a task's blocks."""
    node_offsets = np.full(2 * len(splits) + 1, -1)
    node_offsets[list(node_idx_by_group.values())] = (
        np.arange(len(node_idx_by_group)) * n_partitions * width
    )
    sums = np.zeros((2, len(node_idx_by_group) * n_partitions * width), np.int64)
    for block in _unpack_blocks(batches):
        game_offsets = node_offsets[_descend(block, splits)]
        posting_idx = np.flatnonzero((game_offsets >= 0).take(block["games"]))
        games = block["games"][posting_idx].astype(np.intp)
        cells = (
            game_offsets[games]
            + np.repeat(block["features"], np.diff(block["starts"]))[posting_idx]
        )
        np.add.at(sums[0], cells, block["n"][games])
        np.add.at(sums[1], cells, residual_fn(block)[games])
    sums = sums.reshape(2, len(node_idx_by_group), n_partitions, width)
    for idx, grp in enumerate(node_idx_by_group):
        yield pa.RecordBatch.from_pylist(
            [
                _histogram_row(part, grp, sums[:, idx, part], 1)
                for part in range(n_partitions)
            ]
        )


def _histogram_row(part: int, grp: int, sums: np.ndarray, min_games: int) -> dict:
    feature_idx = np.flatnonzero(sums[0] >= min_games)
    return dict(
        part=part,
        grp=grp,
        places=feature_idx.astype(np.int32).tobytes(),
        sums=sums.take(feature_idx, 1).tobytes(),
    )


def _merge_and_find_splits(
    histograms: pa.Table,
    node_stats: Sequence[tuple[int, int]],
    min_games: int,
    width: int,
    subtract_siblings: bool,
) -> pa.Table:
    """Merge the partial histograms for one feature range and find each node's best split within it."""
    part = histograms["part"][0].as_py()
    sums = np.zeros((len(node_stats), 2, width), np.int64)
    for histogram in histograms.to_pylist():
        for acc, values in zip(
            sums[histogram["grp"]],
            np.frombuffer(histogram["sums"], np.int64).reshape(2, -1),
        ):
            np.add.at(acc, np.frombuffer(histogram["places"], np.int32), values)
    if subtract_siblings:
        sums[1::2] -= sums[::2]

    merged_rows = []
    for grp, ((n, total), (node_n, node_total)) in enumerate(
        zip(sums, np.float64(node_stats))
    ):
        valid_idx = np.flatnonzero((n >= min_games) & (node_n - n >= min_games))
        contrast = total[valid_idx] * node_n - node_total * n[valid_idx]
        gains = np.zeros(width)
        gains[valid_idx] = (
            contrast * contrast / (n[valid_idx] * (node_n - n[valid_idx]))
        )
        best_idx = gains.argmax()
        split = dict(
            gain=gains[best_idx],
            feature=part * width + best_idx,
            n=n[best_idx],
            total=total[best_idx],
        )
        merged_rows.append(_histogram_row(part, grp, sums[grp], min_games) | split)
    return pa.Table.from_pylist(merged_rows)
