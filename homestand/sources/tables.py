"""Schemas and readers for the input tables. Each is a Parquet file or folder at ``data_dir/NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG
from homestand.sources.storage import HadoopFileSystem

_RAW_COLUMNS_SCHEMA = ", ".join(f"{column} string" for column in GAME_LOG.positions)
_GAMES_SCHEMA = f"game_id bigint, season int, game_date date, received_at timestamp, {_RAW_COLUMNS_SCHEMA}"

SCHEMAS = {
    "games": _GAMES_SCHEMA,
    "game_feed": _GAMES_SCHEMA,
    "gamelog_lines": "line_id bigint, season int, club string, received_at timestamp, line string",
    "game_corrections": "correction_id bigint, game_id bigint, issued_at timestamp, received_at timestamp, "
    "kind string, column_name string, new_value string",
    "forecasts": "forecast_id bigint, game_id bigint, run_name string, scored_at timestamp, "
    "prediction int, p_home double",
    "model_vocab": "model_name string, token_idx int, token string",
    "tree_nodes": "model_name string, node_idx int, token_idx int, threshold double, "
    "left_idx int, right_idx int, vis_weight double, home_weight double",
}

# Spark's minimum file split size is 4 MB, so below this many bytes per core half the cores stay idle.
_MIN_BYTES_PER_CORE = 2 * 2**20
# Limit the micro-batch size so that a stream interrupted while processing a backlog loses little work.
_BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` before expensive per-row work to repartition a small table across all cores. A table that is
    already large enough to keep them busy is never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source treats a plain path as a folder. A single-name glob also matches a single file.
    df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return _repartition_if_small(df, table_path(data_dir, name)) if spread else df


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if HadoopFileSystem(spark, path).size(path) < cores * _MIN_BYTES_PER_CORE
        else df
    )
