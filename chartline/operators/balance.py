"""Partition balancing: detect and salt hot keys, and repartition scans with too few splits."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    xxhash64,
)

Transform = Callable[[DataFrame], DataFrame]

# Splitting a write any further would only produce small files.
MIN_ROWS_PER_FILE = 5000

_BUCKETS = 2**16
# One task can easily handle this many rows, regardless of their share of the total.
_SKEW_ROW_THRESHOLD = 1000


def detect_skewed_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching all skewed keys, or None if there are none.

    Keys are counted in a fixed number of hash buckets, which bounds both the shuffle and the data
    collected to the driver. The predicate therefore also matches other keys in a skewed bucket.
    """
    bucket, sizes, total_rows = _bucket_sizes(df, [key])
    skew_threshold = 2 * total_rows / _BUCKETS
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def apply_per_key(
    df: DataFrame, key: str, work: Transform, work_on_crowded: Transform | None = None
) -> DataFrame:
    """Apply `work` with a single shuffle. All its groupings and windows must include `key`.

    Skewed keys bypass that shuffle, which would send each of them to a single task. They use
    `work_on_crowded` if provided. Otherwise, each aggregation in `work` shuffles them separately
    after a map-side partial aggregation.
    """
    is_skewed = detect_skewed_keys(df, key)
    if is_skewed is None:
        return work(df.repartition(key))
    non_skewed = work(df.filter(~is_skewed).repartition(key))
    return non_skewed.unionByName((work_on_crowded or work)(df.filter(is_skewed)))


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition a DataFrame for a write partitioned by `partition_columns`.

    This stops every task from writing a file to every partition. A partition normally goes to one
    task, but one with more than a core's share of the rows is salted across several. Pass `source`
    to measure partition sizes on an upstream DataFrame that is cheaper to scan.
    """
    if not partition_columns:
        return df
    bucket, sizes, total_rows = _bucket_sizes(
        df if source is None else source, partition_columns
    )
    rows_per_task = max(total_rows / _default_parallelism(df), MIN_ROWS_PER_FILE)
    salt_counts = {
        bucket_id: math.ceil(size / rows_per_task)
        for bucket_id, size in sizes.items()
        if size > rows_per_task
    }
    salted = df.withColumn("_salt", _salt(bucket, salt_counts, df.columns))
    return salted.hint("rebalance", *partition_columns, "_salt").drop("_salt")


def _salt(
    key: Column, salt_counts: Mapping[object, int], columns: Sequence[str]
) -> Column:
    """Return a salt with `salt_counts[key]` possible values per hot key; other keys are not split.

    The salt hashes the row's columns and partition id, so exact duplicates are also spread out.
    Unlike a random salt, it is stable across task retries.
    """
    if not salt_counts:
        return lit(0)
    num_salts = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )[key]
    return pmod(xxhash64(spark_partition_id(), *columns), num_salts)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if too few splits would leave most cores idle.

    Large tables already have enough splits and are not shuffled.
    """
    parallelism = _default_parallelism(df)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def _bucket_sizes(
    df: DataFrame, key: Sequence[str]
) -> tuple[Column, dict[int, int], int]:
    """Return the key's hash bucket expression, row counts of large buckets, and the total count."""
    bucket = pmod(F.hash(*key), lit(_BUCKETS))
    sizes = dict(zip(*df.groupBy(bucket).count().toArrow().to_pydict().values()))
    large_buckets = {
        bucket_id: size
        for bucket_id, size in sizes.items()
        if size > _SKEW_ROW_THRESHOLD
    }
    return bucket, large_buckets, sum(sizes.values())


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
