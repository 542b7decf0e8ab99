"""Spark session settings tuned for the library's jobs. They do not affect results."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Training reuses the same few plans at each tree level; the default of 100 evicts their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every cached plan and stream gets its own class loader and recompiles that code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let AQE coalesce cached batches, which otherwise keep every shuffle partition regardless of size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("homestand").config(map=_SETTINGS)
