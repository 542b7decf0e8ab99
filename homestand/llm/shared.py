"""Broadcast a model or index of bounded size to all executors."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast variable that, unlike Spark's built-in one, also serializes this package's class definitions."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Value:
        if self._value is None:
            self._value = cloudpickle.loads(self._broadcast.value)
        return self._value

    def destroy(self) -> None:
        self._broadcast.destroy()
