import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homestand.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_no_python_udfs, table
from tests.support import assert_rows_equal

_RECORDS_SCHEMA = "key bigint, tie bigint, size bigint"


def _shard(df, n_shards=4):
    return assign_shards(
        df, n_shards, F.col("key"), F.col("tie"), F.col("size"), ranges_per_shard=16
    )


def _assert_contiguous_slots(rows):
    for _, assignments in itertools.groupby(
        sorted((row.shard, row.slot) for row in rows), lambda pair: pair[0]
    ):
        slots = [slot for _, slot in assignments]
        assert slots == list(range(len(slots)))


def test_shards_are_range_partitioned_and_size_balanced_despite_hot_key(spark):
    rng = random.Random(0)
    records = [
        (n // 3, n, rng.choice([1, 1, 1, 900]) if n < 3000 else 40) for n in range(6000)
    ]
    records += [(500, 10_000 + n, 150) for n in range(3000)]
    sharded_df = _shard(table(spark, records, _RECORDS_SCHEMA))
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in rows] == sorted(records)
    _assert_contiguous_slots(rows)

    target_size = sum(row.size for row in rows) / 4
    assert all(
        abs(sum(row.size for row in rows if row.shard == shard) - target_size)
        <= target_size / 16
        for shard in range(4)
    )
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, n_shards in shards_per_key.items() if n_shards > 1] == [500]
    assert_rows_equal(
        _shard(table(spark, records[::-1], _RECORDS_SCHEMA).repartition(5)), rows
    )
    assert_no_python_udfs(sharded_df)


def test_assigns_slots_to_nulls_extreme_values_and_duplicate_rows(spark):
    records = [
        (None, None, None),
        (2**63 - 1, 1, 0),
        (-(2**63), 2, -5),
        (7, 7, 10**12),
        *[(3, 3, 10**10)] * 50,
    ]
    sharded_df = _shard(
        table(spark, records, _RECORDS_SCHEMA).selectExpr(
            "*", "'mine' AS range", "'old' AS shard", "-1 AS slot"
        )
    )
    rows = sharded_df.collect()
    assert sharded_df.columns == ["key", "tie", "size", "range", "shard", "slot"]
    assert_rows_equal(
        [row[:4] for row in rows], [(*record, "mine") for record in records]
    )
    _assert_contiguous_slots(rows)
    assert _shard(table(spark, [], _RECORDS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="shards"):
        _shard(table(spark, [], _RECORDS_SCHEMA), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        _shard(table(spark, [(-n, n, 5) for n in range(400)], _RECORDS_SCHEMA), 2),
        str(tmp_path / "shards"),
    )
    shard_files = [
        sorted(shard_dir.glob("part-*"))
        for shard_dir in sorted((tmp_path / "shards").glob("shard=*"))
    ]
    slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shard_files
    ]
    assert slots == [list(range(len(slots[0]))), list(range(400 - len(slots[0])))]
