"""Shared DataFrame utilities."""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from homestand.functions.sql import array_literal

Item = TypeVar("Item")

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_BROADCAST_ROW = 64
_SALTS_PER_PARTITION = 8


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the given columns and evaluate SQL aggregate expressions, such as ``"sum(n) AS total"``."""
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary``.

    The summary is broadcast, so ``by`` must be a key with bounded cardinality, such as a label, a year
    or a model. Without ``by``, the summary must be a single row and is attached as a scalar subquery.
    """
    if by:
        return df.join(F.broadcast(summary), list(by))
    summary_struct = summary.selectExpr("struct(*)").scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .selectExpr("*", "_summary.*")
        .drop("_summary")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table with unique keys, salting to spread skewed keys over all partitions.

    The salt is a hash of the ``salt_by`` column of ``df``. Each lookup row is replicated only for the salts that
    occur with its key, so rare keys are not replicated unnecessarily.
    """
    n_salts = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated = lookup_df.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows and dropping columns that are not in the first table."""
    if not tables:
        raise ValueError("there are no tables to stack")
    columns = tables[0].columns
    for position, table in enumerate(tables, start=1):
        missing = [column for column in columns if column not in table.columns]
        if missing:
            raise ValueError(f"table {position} lacks the columns {missing}")
    return functools.reduce(
        lambda acc, table: acc.unionByName(table.select(columns)), tables
    )


def estimate_broadcast_bytes(text_col: str) -> str:
    """Build a SQL aggregate estimating the broadcast size of rows with one text column and a few numeric ones."""
    return f"coalesce(sum(octet_length({text_col}) + {_BYTES_PER_BROADCAST_ROW}), 0)"


def split_into_batches(items: Sequence[Item], size: int) -> list[Sequence[Item]]:
    """Split items into batches. Empty input gives one empty batch, so downstream results keep their schema."""
    return [items[start : start + size] for start in range(0, len(items) or 1, size)]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as model nodes, without Python workers."""
    return spark.sql(f"SELECT inline({array_literal(records, f'struct<{schema}>')})")


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
