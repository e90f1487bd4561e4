"""Limit Python worker memory, which is outside the executor heap but counts towards the container's memory limit."""

import ctypes
import platform

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_800_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    By default a batch can reach 64 MB, and it is buffered on both sides of the socket.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)


def release_unused_memory() -> None:
    """Release memory freed by this worker's earlier tasks to the OS; the allocators would otherwise never return it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
