"""Persist a DataFrame for reuse across multiple writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk until the context exits. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
