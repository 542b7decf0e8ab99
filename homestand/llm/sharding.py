"""Range-partition records into shards of nearly equal byte size, using sampled splitters.

The quantiles of a size-weighted sample split the key space into many small ranges. Exact totals then identify
oversized ranges, which are resampled and split again. Consecutive ranges are grouped into shards. Everything runs
in Spark SQL, and only samples and one row per range are collected to the driver.
"""

import bisect
import itertools
import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from homestand.frames import aggregate, collect_bounded
from homestand.sources.storage import materialize

# A (key, tie-break) range boundary. Each range includes its lower boundary and excludes its upper boundary.
Splitter = tuple[int, int]

_MIN_INT64 = -(2**63)
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 2**16


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tie_break: Column,
    size: Column,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add each record's ``shard`` and its consecutive ``slot`` within it, replacing columns with those names.

    ``key`` and ``tie_break`` are integers, such as hashes or ids, that define the order of shards and slots. Nulls
    sort first, and a size that is null or less than 1 counts as 1. Records with the same key stay together unless
    they alone exceed a range's limit; then they are split by ``tie_break``, so a hot key spans several shards.

    No range exceeds ``1 / ranges_per_shard`` of the average shard's bytes, or four times that fraction of its
    records, unless all its records have the same key and tie-break. A shard differs from the average size by at
    most one range. With few or very large records, some shards may be empty. The result is independent of input
    partitioning, though records with the same key, tie-break and size may swap slots.
    """
    if not 1 <= n_shards * ranges_per_shard <= _MAX_RANGES or n_shards < 1:
        raise ValueError(
            f"shards times ranges per shard must be between 1 and {_MAX_RANGES:,}"
        )
    keyed = records.select(
        F.struct("*").alias("record"),
        F.coalesce(key.cast("bigint"), F.lit(_MIN_INT64)).alias("key"),
        F.coalesce(tie_break.cast("bigint"), F.lit(_MIN_INT64)).alias("tie"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
    )
    splitters, ranges = _choose_splitters(
        materialize(keyed.drop("record"), "shard-keys"), n_shards * ranges_per_shard
    )
    shards, slot_offsets = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, n_shards
    )
    range_window = Window.partitionBy("range").orderBy("key", "tie", "size")
    passthrough_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    return _with_range_index(keyed, splitters).select(
        *(F.col("record")[name].alias(name) for name in passthrough_cols),
        F.get(_array_literal(shards, "int"), "range").alias("shard"),
        (
            F.get(_array_literal(slot_offsets), "range")
            + F.row_number().over(range_window)
            - 1
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new ``shard=N`` directory per shard. Reading its files in name order yields rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _array_literal(values: Iterable[int], element_type: str = "bigint") -> Column:
    """Build an array that the optimizer constant-folds into a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _with_range_index(keyed: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Add ``range``, the number of splitters at or below each record, using a binary search with halving strides."""
    keys = _array_literal(key for key, _ in splitters)
    ties = _array_literal(tie for _, tie in splitters)
    strides = _array_literal(
        (2**bit for bit in reversed(range(len(splitters).bit_length()))), "int"
    )

    def advance(position: Column, stride: Column) -> Column:
        key = F.get(keys, position + stride - 1)
        tie = F.get(ties, position + stride - 1)
        can_advance = (key < F.col("key")) | (
            (key == F.col("key")) & (tie <= F.col("tie"))
        )
        return F.when(can_advance, position + stride).otherwise(position)

    return keyed.withColumn("range", F.aggregate(strides, F.lit(0), advance))


def _collect_range_stats(keyed: DataFrame, splitters: Sequence[Splitter]) -> list[Row]:
    ranges = aggregate(
        _with_range_index(keyed, splitters),
        ["range"],
        "count(*) AS n_records",
        "sum(size) AS n_bytes",
        "min(key) AS first_key",
        "max(key) AS last_key",
        "min(tie) AS least_tie",
        "max(tie) AS greatest_tie",
    )
    return sorted(collect_bounded(ranges, len(splitters) + 1, "ranges"))


def _choose_splitters(
    keyed: DataFrame, n_ranges: int
) -> tuple[list[Splitter], list[Row]]:
    """Start from a single range and repeatedly split oversized ranges into parts of about half the limit."""
    splitters: list[Splitter] = []
    ranges = _collect_range_stats(keyed, splitters)
    byte_limit = sum(stats.n_bytes for stats in ranges) / n_ranges
    record_limit = 4 * sum(stats.n_records for stats in ranges) / n_ranges
    load_sql = f"greatest(size / {byte_limit!r}D, 1 / {record_limit!r}D)"
    for iteration in itertools.count():
        oversized = {
            stats.range: stats
            for stats in ranges
            if (stats.n_bytes > byte_limit or stats.n_records > record_limit)
            and (
                stats.first_key < stats.last_key or stats.least_tie < stats.greatest_tie
            )
        }
        if not oversized:
            return splitters, ranges
        records_to_split = _with_range_index(keyed, splitters).filter(
            f"range IN ({', '.join(map(str, oversized))})"
        )
        sample = _draw_sample(records_to_split, load_sql, iteration)
        bounds = {
            bound
            for index, stats in oversized.items()
            for bound in _split_range(stats, sample.get(index, []))
        }
        splitters = sorted(bounds.union(splitters))
        ranges = _collect_range_stats(keyed, splitters)


def _draw_sample(records: DataFrame, load_sql: str, seed: int) -> dict[int, list[Row]]:
    """Sample records with probability proportional to their load, weighting each by the load it represents.

    The total load is at most 1.25 times the number of ranges, which bounds the sample regardless of table size.
    """
    samples_per_full_range = 2 * _SAMPLES_PER_RANGE
    uniform_sql = f"shiftrightunsigned(xxhash64(key, tie, {seed}), 11) / {2**53}"
    sample = aggregate(
        records.filter(f"{uniform_sql} < {load_sql} * {samples_per_full_range}"),
        ["range", "key", "tie"],
        f"sum(bigint(1000000 * greatest({load_sql}, 1 / {samples_per_full_range}))) / 1000000 AS weight",
    )
    rows = sorted(
        collect_bounded(
            sample, 2 * samples_per_full_range * _MAX_RANGES, "sampled keys"
        )
    )
    return {
        index: list(group)
        for index, group in itertools.groupby(rows, lambda row: row.range)
    }


def _split_range(stats: Row, sample: Sequence[Row]) -> list[Splitter]:
    """Return splitters at the sample's weighted quantiles: between keys, or by tie-break for a single-key range."""
    cum_weights = list(itertools.accumulate((row.weight for row in sample), initial=0))
    n_parts = math.ceil(2 * cum_weights[-1])
    pivots = [
        sample[bisect.bisect_right(cum_weights, cum_weights[-1] * i / n_parts) - 1]
        for i in range(1, n_parts)
    ]
    if stats.first_key == stats.last_key:
        splitters = [(row.key, row.tie) for row in pivots if row.tie > stats.least_tie]
        return splitters or [(stats.last_key, stats.greatest_tie)]
    # A key that spans several quantiles is a hot key, so isolate it with a splitter on each side.
    hot_keys = [
        key for key, count in Counter(row.key for row in pivots).items() if count > 1
    ]
    keys = [row.key for row in pivots] + [key + 1 for key in hot_keys]
    return [(k, _MIN_INT64) for k in keys if stats.first_key < k <= stats.last_key] or [
        (stats.last_key, _MIN_INT64)
    ]


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its midpoint byte, and its starting slot within that shard."""
    shards = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    total_bytes = sum(stats.n_bytes for stats in ranges)
    byte_offset = 0
    records_per_shard = Counter()
    for stats in ranges:
        shard = (2 * byte_offset + stats.n_bytes) * n_shards // (2 * total_bytes)
        shards[stats.range], slot_offsets[stats.range] = shard, records_per_shard[shard]
        byte_offset += stats.n_bytes
        records_per_shard[shard] += stats.n_records
    return shards, slot_offsets
