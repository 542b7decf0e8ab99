"""NumPy and Arrow helpers for vectorized batch processing within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# SplitMix64 finalizer multipliers and increment (2**64 divided by the golden ratio).
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Sized so that the arrays derived from a text slice fit in the CPU cache.
_SLICE_BYTES = 2**18
_BYTES_PER_ROW = 512
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive a new hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + (salts + 1).astype(np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(row_indexes: np.ndarray, n_rows: int, values) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indexes, np.arange(n_rows + 1)).astype(np.int32), values
    )


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Slice texts at row boundaries to bound task memory regardless of Spark's batch size."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, max_bytes
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    *other_cols: str,
    slice_bytes: int = _SLICE_BYTES
) -> Column:
    """Apply ``func`` slice by slice as an Arrow UDF. Invalid UTF-8 in ``text_col`` is replaced with U+FFFD."""

    def apply(*arrays: pa.Array) -> pa.Array:
        slices = text_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_col), *other_cols)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets a limit. This does not affect results.

    Documents would fill Spark's default 64 MB batches, and each core holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
