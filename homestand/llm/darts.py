"""DartMinHash (Christiani, 2020) signatures for estimating weighted Jaccard similarity.

Each element has a unit-rate Poisson process of points ("darts") over the (weight, rank) quadrant. Darts are derived
from hashes, so they are the same for all sets. A dart hits a set if it lies below the set's weight for that element.
The lowest-ranked hits are hashed to signature coordinates, and each coordinate keeps its minimum rank. For signature
length ``k`` and ``n`` elements this takes ``O(k log k + n)`` time, compared with ``O(k * n)`` for classical MinHash.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from homestand.llm.arrays import expand_runs, mix64, combine_hashes

# The Poisson(1) CDF scaled to 64 bits. A hash that exceeds the first n bounds produces n darts.
_POISSON_BOUNDS = np.array(
    [
        int(cdf * 2**64)
        for cdf in itertools.accumulate(
            math.exp(-1) / math.factorial(n) for n in range(14)
        )
    ],
    np.uint64,
)
_RANK_BITS = 40


def dart_minhash(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, k: int
) -> np.ndarray:
    """Compute a signature of ``k`` ranks for each set, given one entry per set element with a positive weight.

    Two signatures match at a coordinate with probability equal to the sets' weighted Jaccard similarity. An empty
    set's signature is infinite at every coordinate.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    signatures = np.full((n_sets, k), np.inf)
    n_darts = k * (math.log(k) + 3)
    while len(set_ids):
        for entry_idx, dart_hashes, ranks in _generate_darts(
            elements, weights, n_darts / total_weights[set_ids]
        ):
            coordinates = (mix64(dart_hashes) >> np.uint64(32)).astype(
                np.int64
            ) * k >> 32
            np.minimum.at(
                signatures.reshape(-1), set_ids[entry_idx] * k + coordinates, ranks
            )
        is_incomplete = np.isinf(signatures).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        n_darts *= 2
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates to a signed 64-bit key. Different bands get different keys."""
    n_sets, k = signatures.shape
    hashed = combine_hashes(signatures.view(np.uint64), np.arange(k))
    return (
        hashed.reshape(n_sets, k // rows_per_band, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the entry indexes, hashes and ranks of darts within each entry's weight and rank limits, per region.

    Regions double in size along both axes. Each is divided into a grid of unit-area cells, shaped so that only
    a few are needed to cover the part of the region within an entry's limits.
    """
    candidates = np.arange(len(elements))
    for weight_level in range(math.ceil(weights.max()).bit_length()):
        height = 2**weight_level
        active = candidates = candidates[weights[candidates] > height - 1]
        for rank_level in range(math.ceil(max_ranks[candidates].max()).bit_length()):
            width = 2**rank_level
            active = active[max_ranks[active] > width - 1]
            row_limits = (weights[active] - (height - 1)) * (width / height)
            column_limits = (max_ranks[active] - (width - 1)) * (height / width)
            n_rows = np.ceil(row_limits.clip(max=width)).astype(np.int64)
            n_columns = np.ceil(column_limits.clip(max=height)).astype(np.int64)
            active_idx, cell_offset = expand_runs(n_rows * n_columns)
            row, column = np.divmod(cell_offset, n_columns[active_idx])
            region_hashes = combine_hashes(
                elements[active], np.array([64 * weight_level + rank_level])
            )
            cell_hashes = combine_hashes(
                region_hashes[active_idx], row * height + column
            )

            cell_idx, dart_idx = expand_runs(
                np.searchsorted(_POISSON_BOUNDS, cell_hashes)
            )
            dart_hashes = combine_hashes(cell_hashes[cell_idx], dart_idx)
            active_idx = active_idx[cell_idx]
            weight_coords = row[cell_idx] + (
                dart_hashes >> np.uint64(_RANK_BITS)
            ) / 2 ** (64 - _RANK_BITS)
            rank_coords = (
                column[cell_idx]
                + (dart_hashes & np.uint64(2**_RANK_BITS - 1)) / 2**_RANK_BITS
            )
            hits = np.flatnonzero(
                (weight_coords < row_limits[active_idx])
                & (rank_coords < column_limits[active_idx])
            )
            yield active[active_idx[hits]], dart_hashes[hits], width - 1 + rank_coords[
                hits
            ] * (width / height)
