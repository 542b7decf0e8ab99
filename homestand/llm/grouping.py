"""Skew-tolerant group aggregations and lookups that distribute hot keys across the cluster."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestand.functions.draws import hash_uniform

# An aggregate function, such as ``F.min``, and its input column.
Aggregation = tuple[Callable[[Column | str], Column], Column | str]

# About 30 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
_HOT_KEYS_PER_PARTITION = 4


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects a materialized table of a few numeric columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def seeded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Return a hash-ordered sample of about ``limit`` rows (never more), or all rows if they fit within the limit.

    Rows are filtered within their partitions, so the sorting task only reads the sample.
    """
    sample_key = F.expr(hash_uniform(seed, *df.columns))
    return (
        df.filter(sample_key * df.count() < limit)
        .orderBy(sample_key, *df.columns)
        .limit(limit)
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_cols: Sequence[str], **aggregations: Aggregation
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function but without sending a large group to one task.

    A key is hot if it would fill over a quarter of an average partition, so there are fewer than four hot keys
    per partition. Their aggregates are computed with partial aggregation and broadcast, and their rows are salted by
    ``salt_cols``. All other keys use a window. ``df`` is read more than once, so it should be materialized.
    """
    agg_exprs = {
        name: agg_fn(column) for name, (agg_fn, column) in aggregations.items()
    }
    max_hot_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(df)
    hot_keys = (
        df.groupBy(F.col(key).alias("_hot_key"))
        .agg(
            F.count("*").alias("_hot_rows"),
            *(expr.alias(f"_hot_{name}") for name, expr in agg_exprs.items()),
        )
        .filter(F.col("_hot_rows") * max_hot_keys > df.select(F.count("*")).scalar())
    )
    is_hot = F.col("_hot_rows").isNotNull()
    joined = df.join(
        F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
    )
    window = Window.partitionBy(key, "_salt")
    return joined.withColumn("_salt", F.when(is_hot, F.hash(*salt_cols))).select(
        *df.columns,
        *(
            F.when(is_hot, F.col(f"_hot_{name}"))
            .otherwise(expr.over(window))
            .alias(name)
            for name, expr in agg_exprs.items()
        ),
    )


def lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup table with unique keys and a few numeric columns, tolerating skew in ``df``."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, "left")
    value_cols = [col for col in lookup_df.columns if col != key]
    entries = lookup_df.filter(F.col(key).isNotNull()).withColumnsRenamed(
        {col: f"_entry_{col}" for col in value_cols}
    )
    combined = df.withColumn("_asks", F.lit(True)).unionByName(
        entries, allowMissingColumns=True
    )
    filled = with_group_aggregates(
        combined,
        key,
        df.columns,
        **{col: (F.max, f"_entry_{col}") for col in value_cols},
    )
    return filled.filter("_asks").select(*df.columns, *value_cols)
