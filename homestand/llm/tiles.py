"""Partition the pairwise comparisons within each group into tiles of bounded size."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.llm.grouping import shuffle_partitions, with_group_aggregates

# Tile (i, j) pairs host partition i (left) with host partition j or, if j >= host_parts, a guest partition (right).
# The first guest partition uses the empty right side of the diagonal tile, so a small group fits in a single tile.
_TILE_ASSIGNMENTS_SQL = """if(
    is_host,
    transform(
        sequence(0, host_parts + guest_parts - 2),
        other -> struct(least(part, other) AS i, greatest(part, other) AS j, part <= other AS on_left)),
    transform(
        sequence(0, host_parts - 1),
        host -> struct(host AS i, if(part = 0, host, host_parts + part - 1) AS j, false AS on_left))
)"""


class Tile(NamedTuple):
    """A block whose first ``n_left`` members are compared with the rest and, in a diagonal tile, with each other."""

    group: int
    members: pa.Table
    n_left: int
    is_diagonal: bool

    @property
    def first_partner(self) -> int:
        return 0 if self.is_diagonal else self.n_left


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    target_load: int,
    compare: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each host (``is_host``) with every other member of its group in exactly one tile.

    Guests (non-hosts) are not compared with each other. ``members`` is a materialized table of
    ``(group, id, is_host, load)``, and ``payloads`` holds the columns that ``compare`` needs for each ``id``. Hosts
    and guests are hashed into partitions of about ``target_load``, and each tile holds two partitions, so a group
    of any size is distributed over tasks with bounded memory, without materializing its pairs as rows.
    """
    loads = with_group_aggregates(
        members,
        "group",
        ["id"],
        hosts=(F.sum, F.expr("if(is_host, load, 0)")),
        guests=(F.sum, F.expr("if(is_host, 0, load)")),
    )
    assignments = (
        loads.filter("hosts > 0")
        .withColumn("host_parts", F.expr(f"int(ceil(hosts / {target_load}))"))
        .withColumn(
            "guest_parts", F.expr(f"greatest(int(ceil(guests / {target_load})), 1)")
        )
        .withColumn(
            "part",
            F.expr("int(pmod(xxhash64(id), if(is_host, host_parts, guest_parts)))"),
        )
        .selectExpr("group", "id", f"inline({_TILE_ASSIGNMENTS_SQL})")
    )

    def compare_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group, i, j = (scalar.as_py() for scalar in key)
        rows = rows.sort_by([("on_left", "descending"), ("id", "ascending")])
        return compare(Tile(group, rows, pc.sum(rows["on_left"]).as_py(), i == j))

    # Fix the partition count to prevent coalescing: tiles cost far more to process than their byte size suggests.
    tile_rows = assignments.join(payloads, "id").repartition(
        shuffle_partitions(members), "group", "i", "j"
    )
    return tile_rows.groupBy("group", "i", "j").applyInArrow(compare_tile, schema)
