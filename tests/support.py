"""Helpers for comparing DataFrames with expected rows or DuckDB results, and for injecting job failures."""

import datetime
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from homestand.sources.storage import HadoopFileSystem
from homestand.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for ``scale``, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def _connect(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        yield connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_stored_games(data_dir: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, "games")).to_pylist()


@contextmanager
def stopping_at(path_substring: str) -> Iterator[None]:
    """Inject a failure just before publishing a file whose path contains ``path_substring``, and assert that it is raised."""
    original_publish = HadoopFileSystem.publish_text

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path_substring in path:
            raise OSError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        yield


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC).isoformat()
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable) -> list[tuple]:
    """Normalize and sort rows, rounding floats in the sort key so that tiny differences do not affect the order."""

    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with _connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual, expected.fetchall())
