import pytest

from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions. These tests run many stages on tiny inputs, so task overhead dominates."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
