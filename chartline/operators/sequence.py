"""Skew-tolerant row numbering and lag/lead over each event's versions."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from chartline.operators.balance import apply_per_key
from chartline.operators.versions import max_row_per_key
from chartline.workspace import checkpoint

_ORDER_COLUMNS = ("event_date", "updatedAt")
_VERSION_KEY = ("eventId", *_ORDER_COLUMNS)
_RANGE_KEY = ("eventId", "stretch")


def sequence_versions(
    deliveries: DataFrame, value: str, look_ahead: bool = False
) -> DataFrame:
    """Return one row per version of each dated event, keeping the highest delivery_id.

    Adds a 1-based version_number and `neighbour`, which holds the previous version's `value`, or
    the next version's if `look_ahead` is set. The `value` column must not contain nulls.

    Non-skewed events need one shuffle. Skewed events, which a window would send to a single task,
    use a more expensive path that range-partitions their versions.
    """
    return apply_per_key(
        deliveries,
        "eventId",
        work=partial(_sequence_by_event, value=value, look_ahead=look_ahead),
        work_on_crowded=partial(_sequence_by_range, value=value, look_ahead=look_ahead),
    )


def _sequence_by_event(
    deliveries: DataFrame, value: str, look_ahead: bool
) -> DataFrame:
    offset_fn = lead if look_ahead else lag
    versions = max_row_per_key(deliveries, _VERSION_KEY, ["delivery_id"])
    event_window = Window.partitionBy("eventId").orderBy(*_ORDER_COLUMNS)
    return versions.withColumns(
        {
            "version_number": row_number().over(event_window),
            "neighbour": offset_fn(value).over(event_window),
        }
    )


def _sequence_by_range(
    deliveries: DataFrame, value: str, look_ahead: bool
) -> DataFrame:
    """Sequence versions within range partitions, then apply row offsets and boundary values."""
    offset_fn, boundary_agg = (lead, min_by) if look_ahead else (lag, max_by)
    versions = max_row_per_key(deliveries, _VERSION_KEY, ["delivery_id"])
    # Checkpoint to pin the range boundaries, which Spark would otherwise resample on each use.
    partitioned = checkpoint(
        versions.repartitionByRange(*_VERSION_KEY).withColumn(
            "stretch", spark_partition_id()
        )
    )

    range_stats = partitioned.groupBy(*_RANGE_KEY).agg(
        count("*").alias("size"),
        boundary_agg(value, struct(*_ORDER_COLUMNS)).alias("edge"),
    )
    event_window = Window.partitionBy("eventId").orderBy("stretch")
    range_boundaries = range_stats.select(
        *_RANGE_KEY,
        (F.sum("size").over(event_window) - col("size")).alias("earlier"),
        offset_fn("edge").over(event_window).alias("beyond"),
    )

    range_window = Window.partitionBy(*_RANGE_KEY).orderBy(*_ORDER_COLUMNS)
    return partitioned.join(range_boundaries, list(_RANGE_KEY)).select(
        *versions.columns,
        (col("earlier") + row_number().over(range_window))
        .cast("int")
        .alias("version_number"),
        coalesce(offset_fn(value).over(range_window), "beyond").alias("neighbour"),
    )
