"""Parse document timestamps and use them to filter and deduplicate the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartline.functions.dates import month_start, utc_instant
from chartline.operators.versions import (
    VERSION_ORDER,
    dated,
    max_row_per_key,
    in_month,
    deduplicate_deliveries,
)
from chartline.plans.reports.scope import DEFAULT_REPORT_SCOPE, ReportScope
from chartline.sources import lake


def normalize_times(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's report date and UTC timestamp, and whether their months differ."""
    dated_deliveries = dated(deduplicate_deliveries(deliveries, "updatedAt"))
    return dated_deliveries.withColumn(
        "updated_utc", utc_instant(col("updatedAt"))
    ).withColumn(
        "month_differs",
        month_start(col("updated_utc")) != month_start(col("event_date")),
    )


def normalize_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's updatedAt into a report date and a UTC timestamp.

    Reports use the sender's local date. month_differs flags deliveries that fall in a different
    month in UTC.
    """
    return normalize_times(lake.deliveries(spark, data_dir))


def prefix_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row's header with its report date, year and month."""
    return dated(lake.deliveries(spark, data_dir).drop("landed_at", "event"))


def filter_month(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the feed rows in the report month, across all tenants."""
    return prefix_date(spark, data_dir).filter(
        in_month(col("event_date"), scope.month, scope.year)
    )


def filter_tenant_month(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return one tenant's feed rows for the report month, before version deduplication."""
    return filter_month(spark, data_dir, scope).filter(col("tenantId") == scope.tenant)


def dedup_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the header of each event's latest delivery; rows with a null id form one group."""
    return max_row_per_key(prefix_date(spark, data_dir), ["eventId"], VERSION_ORDER)
