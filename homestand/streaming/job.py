"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homestand.frames import aggregate
from homestand.functions.instants import within
from homestand.sources.versioned import VersionedTable

# A job compacts a table's appended files once this many writes accumulate at the same compaction level.
WRITES_PER_COMPACTION = 16


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in one folder. Reusing the folder resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for the given input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def compact(self, table: VersionedTable, *order_by: str, **options) -> None:
        """Compact a table. Call after each batch to keep small files from accumulating."""
        table.compact(*order_by, min_writes=WRITES_PER_COMPACTION, **options)

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()


def get_time_range(df: DataFrame, time_col: str) -> tuple[int, int] | None:
    """Return a column's min and max timestamps in epoch microseconds, or None if there are no rows."""
    start, end = aggregate(
        df, [], f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
    ).first()
    return None if start is None else (start, end)


def filter_new_rows(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    time_range: tuple[int, int],
) -> DataFrame:
    """Deduplicate rows by ``key`` and drop those whose key is already in ``history``.

    Duplicates have the same timestamp, so only stored rows within the ``time_range`` of the new rows are
    checked, and Parquet statistics let the scan skip the rest of the history.
    """
    return df.dropDuplicates([key]).join(
        history.filter(within(time_col, *time_range)).select(key), key, "left_anti"
    )
