"""Broadcast objects whose classes are not installed on the executors."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class CachedBroadcast(Generic[T]):
    """A bounded-size object that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
