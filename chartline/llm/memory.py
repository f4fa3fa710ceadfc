"""Utilities for limiting the executor memory that Python tasks use outside the JVM heap."""

import ctypes
import sys

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 1024 * 1024

_released_for = None


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB for the rest of the session.

    The default limit is 64 MB, and each task holds one copy off-heap and another in its Python
    worker. A single row or group that exceeds the limit is not split.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def release_unused_memory() -> None:
    """Release memory freed by this worker's earlier tasks to the OS, at most once per task.

    Workers are reused, so one operator's peak memory would otherwise add to that of later ones.
    """
    global _released_for
    task = TaskContext.get()
    if task is None or task.taskAttemptId() == _released_for:
        return
    _released_for = task.taskAttemptId()
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the C heap, which releasing Arrow's system pool does not shrink.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
