"""Derive event dates, select the latest event versions and deduplicate deliveries.

Rows are selected by aggregation, so each task reduces a key to one row before the shuffle. This
tolerates arbitrary skew on a single event or on the null-id group.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    make_date,
    struct,
    trunc,
    when,
)

from chartline.functions.dates import leading_date
from chartline.operators.joins import is_broadcastable
from chartline.workspace import checkpoint

# Sort columns that order an event's deliveries from oldest to latest.
VERSION_ORDER = ("event_date", "updatedAt", "delivery_id")

# Target rows per task when deduplicating the wide rows of retried deliveries.
COPIES_PER_TASK = 200_000
# Deliveries with more copies than this are deduplicated map-side instead of in a single task.
_RETRY_STORM_THRESHOLD = 1000


def dated(documents: DataFrame) -> DataFrame:
    """Add event_date, parsed from the start of updatedAt, and its year `ano` and month `mes`."""
    # Use one projection: two would defeat nested column pruning and read all of `event`.
    day = leading_date("updatedAt")
    return documents.withColumns({"event_date": day, **_month_columns(day)})


def filter_with_event_id(documents: DataFrame) -> DataFrame:
    """Keep documents with a non-null eventId. An empty string is a valid id."""
    return documents.filter(col("eventId").isNotNull())


def get_dated_events(deliveries: DataFrame) -> DataFrame:
    """Add date columns and keep deliveries with a non-null event_date and eventId."""
    return dated(filter_with_event_id(deliveries)).filter(col("event_date").isNotNull())


def in_month(day: Column, month: int, year: int | None = None) -> Column:
    """Return a predicate matching dates in `month` of `year`, or of any year if it is omitted."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, not {month}")
    if year is None:
        return F.month(day) == month
    return trunc(day, "month") == make_date(lit(year), lit(month), lit(1))


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Return a predicate matching `ano` and `mes` against the given (year, month) pairs."""
    return (col("ano") * 12 + col("mes")).isin(
        [year * 12 + month for year, month in months]
    )


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, with nulls sorting lowest.

    The remaining columns break ties from left to right, so the result is independent of input
    order. Null keys are grouped like any other value.
    """
    sort_columns = [
        name for name in dict.fromkeys((*order_by, *df.columns)) if name not in key
    ]
    max_rows = df.groupBy(*key).agg(F.max(struct(*sort_columns)).alias("winner"))
    return max_rows.select(
        *(name if name in key else f"winner.{name}" for name in df.columns)
    )


def get_latest_events(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest delivery per non-null eventId: ids, tenant, date, month and `columns`.

    `columns` are projected before the shuffle, so only the required data is read and shuffled.
    """
    versions = filter_with_event_id(deliveries).select(
        "eventId",
        "tenantId",
        leading_date("updatedAt").alias("event_date"),
        "updatedAt",
        "delivery_id",
        *columns,
    )
    latest = max_row_per_key(versions, ["eventId"], VERSION_ORDER)
    return latest.withColumns(_month_columns(col("event_date")))


def deduplicate_deliveries(
    deliveries: DataFrame, *columns: Column | str, bulky: bool = False
) -> DataFrame:
    """Return one row per delivery with delivery_id and `columns`, or all columns by default.

    Retries are exact duplicates, so distinct rows correspond to distinct deliveries. Set `bulky`
    for wide rows containing whole documents or arrays: ids are then counted eagerly, and only rows
    with duplicate ids are compared. All other rows pass through without being held in memory.
    """
    df = deliveries.select("delivery_id", *columns) if columns else deliveries
    return _deduplicate_retried_rows(df) if bulky else df.distinct()


def _deduplicate_retried_rows(df: DataFrame) -> DataFrame:
    # Null ids are grouped with id 0. This is safe, as it only selects those rows for comparison.
    key = coalesce("delivery_id", lit(0))
    row_count = col("count")
    retried_ids = checkpoint(df.groupBy(key.alias("_id")).count().filter(row_count > 1))
    is_retry_storm = row_count > _RETRY_STORM_THRESHOLD
    non_storm_row_count, storm_count = retried_ids.agg(
        F.sum(when(~is_retry_storm, row_count)), count_if(is_retry_storm)
    ).first()
    # Both strategies buffer only ids in each task; a sort-merge join would buffer the full rows.
    join_strategy = (
        "broadcast" if is_broadcastable(retried_ids.select("_id")) else "shuffle_hash"
    )

    def filter_by_ids(ids: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(ids.select("_id").hint(join_strategy), key == col("_id"), how)

    deduplicated = filter_by_ids(retried_ids, "left_anti")
    if non_storm_row_count:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(non_storm_row_count / COPIES_PER_TASK)
        )
        repartitioned = filter_by_ids(retried_ids.filter(~is_retry_storm)).repartition(
            num_partitions, "delivery_id"
        )
        deduplicated = deduplicated.union(repartitioned.distinct())
    if storm_count:
        deduplicated = deduplicated.union(
            filter_by_ids(retried_ids.filter(is_retry_storm)).distinct()
        )
    return deduplicated


def _month_columns(day: Column) -> dict[str, Column]:
    return {"ano": F.year(day), "mes": F.month(day)}
