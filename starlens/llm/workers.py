"""Utilities for limiting Python worker memory and broadcasting models of bounded size."""

from __future__ import annotations

import pickle
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


class PortableBroadcast:
    """A broadcast variable serialized with its class definition, for executors without this package."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Any:
        """Deserialize a copy of the value. Call this once per task."""
        return pickle.loads(self._pickled.value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MiB, unless the session already sets a limit.

    The default allows 64 MiB batches, and the JVM and the worker each hold several copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise the process stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
