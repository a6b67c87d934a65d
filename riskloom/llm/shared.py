"""Broadcast a model or index of bounded size to the executors."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastObject:
    """A broadcast object that is serialized with its class definition and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast on the driver and executors. Call only when no result depends on it anymore."""
        self._broadcast.destroy()
