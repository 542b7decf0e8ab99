"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses the table if the job fails mid-write. Instead, Spark writes each change to a
new directory, and a small manifest then lists the files in the next version. A write that fails before its
manifest is published does not affect the table and is safe to retry. Files are never deleted, so readers of
older versions are unaffected. Only one writer per table is supported at a time.
"""

import itertools
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.frames import create_literal_df
from homestand.sources.storage import HadoopFileSystem

_WRITE_FOLDER_PREFIX = "write_id="


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    step: list[int] = field(default_factory=list)

    @property
    def files(self) -> list[str]:
        return self.kept + self.added


class VersionedTable:
    """A table stored under ``folder``, empty until its first commit.

    A commit may include a ``step``, such as ``[batch_id]``. Steps must be strictly increasing. A write at or
    before the last committed step is skipped, which makes micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._partition_by = list(partition_by)
        self._files = HadoopFileSystem(spark, folder)
        self._no_rows = create_literal_df(spark, [], schema).limit(0)
        self._last_seen: _Manifest | None = None

    def exists(self) -> bool:
        return self._manifest().version > 0

    def has_reached(self, step: Sequence[int]) -> bool:
        return bool(step) and list(step) <= self._manifest().step

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning files to the given values of the first partition column."""
        files = self._manifest().files
        return self._read(
            files if partitions is None else self._in_partitions(files, partitions)
        )

    def read_last_change(self) -> DataFrame:
        """Read the rows written by the last change."""
        return self._read(self._manifest().added)

    def read_unchanged(self) -> DataFrame:
        """Read the rows that the last change left in place."""
        return self._read(self._manifest().kept)

    def append(self, df: DataFrame, step: Sequence[int] = ()) -> None:
        if not self.has_reached(step):
            base = self._manifest()
            self._commit(base, base.files, self._write(df), step)

    def replace(self, df: DataFrame) -> None:
        self._commit(self._manifest(), [], self._write(df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, matching on the first partition column only."""
        if not self._partition_by:
            raise ValueError("the table has no partition columns")
        base, added = self._manifest(), self._write(df)
        replaced = {_parse_top_partition(file) for file in added}
        self._commit(
            base,
            [file for file in base.files if _parse_top_partition(file) not in replaced],
            added,
        )

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step: Sequence[int] = (),
    ) -> None:
        """Run a copy-on-write merge, rewriting only the files that contain any of the ``keys``.

        ``merge_fn`` receives all rows in those files and returns their replacements, including any inserts.
        ``keys`` should be deduplicated so that a hot key cannot skew the file lookup. The output is
        range-partitioned by key, so a later merge of adjacent keys touches only a few files.
        """
        if self.has_reached(step):
            return
        base = self._manifest()
        touched = self._files_holding(keys, base.files)
        added = self._write(
            cluster_by_range(merge_fn(self._read(touched)), keys.columns)
        )
        self._commit(
            base, [file for file in base.files if file not in touched], added, step
        )

    def compact(
        self,
        *order_by: str,
        min_writes: int = 2,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact small files into fewer files clustered by ``order_by``, excluding those of the last change.

        Compaction is tiered: a level is compacted only once it has at least ``min_writes`` writes. Each row is
        therefore rewritten a logarithmic number of times, so a stream can call this after every batch. ``fold``
        can aggregate the rows being compacted.
        """
        for level in itertools.count():
            base = self._manifest()
            level_files = {
                file for file in base.kept if _parse_compaction_level(file) == level
            }
            if len({_parse_write_id(file) for file in level_files}) < max(
                min_writes, 2
            ):
                return
            compacted = self._write(
                cluster_by_range(fold(self._read(level_files)), order_by), level + 1
            )
            self._commit(
                base,
                [file for file in base.kept if file not in level_files] + compacted,
                base.added,
            )

    def unused_files(self) -> list[str]:
        """List data files not in the current version. A retention job may delete them while no writer is active."""
        if not self.exists():
            return []
        unused = set(self._list(f"{self._folder}/data")) - set(self._manifest().files)
        return self._paths(unused)

    def _manifest(self) -> _Manifest:
        """Return the current manifest. Versions are listed only once; later calls probe for the next by path."""
        if self._last_seen is None:
            latest_path = self._files.last_match(f"{self._folder}/versions/*.json")
            self._last_seen = self._load(latest_path) if latest_path else _Manifest()
        while self._files.exists(
            next_path := self._manifest_path(self._last_seen.version + 1)
        ):
            self._last_seen = self._load(next_path)
        return self._last_seen

    def _load(self, path: str) -> _Manifest:
        return _Manifest(**json.loads(self._files.read_text(path)))

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/versions/{version:012d}.json"

    def _commit(
        self,
        base: _Manifest,
        kept: list[str],
        added: list[str],
        step: Sequence[int] = (),
    ) -> None:
        manifest = _Manifest(base.version + 1, kept, added, list(step) or base.step)
        self._files.publish_text(
            self._manifest_path(manifest.version), json.dumps(asdict(manifest))
        )
        self._last_seen = manifest

    def _write(self, df: DataFrame, compaction_level: int = 0) -> list[str]:
        folder = f"{self._folder}/data/{_WRITE_FOLDER_PREFIX}{uuid.uuid4().hex}_{compaction_level}"
        df.to(self._no_rows.schema).write.parquet(
            folder, partitionBy=self._partition_by
        )
        return self._list(folder)

    def _list(self, folder: str) -> list[str]:
        stored_df = self._spark.read.schema(self._no_rows.schema).parquet(folder)
        return sorted(map(_get_relative_path, stored_df.inputFiles()))

    def _paths(self, files: Collection[str]) -> list[str]:
        return [f"{self._folder}/data/{file}" for file in sorted(files)]

    def _scan(self, files: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema(self._no_rows.schema).option(
            "basePath", f"{self._folder}/data"
        )
        return reader.parquet(*self._paths(files))

    def _read(self, files: Collection[str]) -> DataFrame:
        return self._scan(files).to(self._no_rows.schema) if files else self._no_rows

    def _in_partitions(
        self, files: Collection[str], values: Iterable[int]
    ) -> list[str]:
        partition_dirs = {f"{self._partition_by[0]}={value}" for value in values}
        return [file for file in files if _parse_top_partition(file) in partition_dirs]

    def _files_holding(self, keys: DataFrame, files: Collection[str]) -> set[str]:
        """Find the files containing any of the keys, using partition pruning and min/max row group skipping."""
        if files and self._partition_by and self._partition_by[0] in keys.columns:
            partitions = keys.select(self._partition_by[0]).distinct().collect()
            files = self._in_partitions(files, (value for (value,) in partitions))
        if not files:
            return set()
        stored_df = self._scan(files).selectExpr(*keys.columns, "_metadata.file_path")
        key_ranges = keys.agg(
            *(F.array(F.min(column), F.max(column)) for column in keys.columns)
        ).first()
        for column, (min_value, max_value) in zip(keys.columns, key_ranges):
            stored_df = stored_df.filter(F.col(column).between(min_value, max_value))
        matched_files = (
            stored_df.join(keys, keys.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        return {_get_relative_path(row.file_path) for row in matched_files.collect()}


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each file and row group covers a narrow range of ``columns``."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _get_relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(_WRITE_FOLDER_PREFIX) :])


def _parse_write_id(relative_path: str) -> str:
    return relative_path.removeprefix(_WRITE_FOLDER_PREFIX).split("/")[0]


def _parse_compaction_level(relative_path: str) -> int:
    return int(_parse_write_id(relative_path).partition("_")[2] or 0)


def _parse_top_partition(relative_path: str) -> str:
    return relative_path.split("/")[1]
