"""Reports for all tenants and months in a single table, partitioned by month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from chartline.functions.dates import utc_literal
from chartline.operators.versions import (
    VERSION_ORDER,
    dated,
    get_dated_events,
    max_row_per_key,
    in_months,
)
from chartline.plans.reports.scope import report_columns
from chartline.schemas import MONTH, REPORT
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.workspace import Workspace, checkpoint, create_scratch_workspace

LAST_BUILD = datetime(2024, 4, 20)


def write_tenant_reports(
    deliveries: DataFrame, reports: Table, rejected: Table
) -> None:
    """Rebuild the reports table with the latest version per tenant, event and month.

    Events are not deduplicated across tenants. Rows missing a date or tenant are written
    unchanged to `rejected`.
    """
    df = dated(deliveries)
    is_valid = col("event_date").isNotNull() & col("tenantId").isNotNull()
    rejected.replace(df.filter(~is_valid).select(*deliveries.columns).hint("rebalance"))
    reports.replace(_get_latest_report_rows(df.filter(is_valid), "tenantId"))


def build_cross_tenant_reports(deliveries: DataFrame) -> DataFrame:
    """Return one row per event and month, assigned to the tenant that sent its latest version."""
    return _get_latest_report_rows(get_dated_events(deliveries)).filter(
        col("tenantId").isNotNull()
    )


def find_stale_reports(deliveries: DataFrame, built_at: datetime) -> DataFrame:
    """Return the tenant-months whose latest event versions have changed since `built_at`."""
    df = get_dated_events(deliveries)
    landed_before_build = col("landed_at") < utc_literal(built_at)
    version = struct(*VERSION_ORDER, "tenantId")
    events = (
        df.filter(in_months(_collect_months(df.filter(~landed_before_build))))
        .groupBy("eventId", *MONTH)
        .agg(
            F.max(when(landed_before_build, version)).alias("before"),
            F.max(version).alias("after"),
        )
    )

    def tag_owner(version_col: str) -> Column:
        return struct(col(f"{version_col}.tenantId"), lit(version_col).alias("held"))

    is_changed = ~col("before.delivery_id").eqNullSafe(col("after.delivery_id"))
    event_owners = events.select(
        *MONTH,
        is_changed.alias("replaced"),
        inline(array(tag_owner("before"), tag_owner("after"))),
    )
    reports = event_owners.groupBy("tenantId", *MONTH).agg(
        count_if(col("held") == "before").alias("rows_before"),
        count_if(col("held") == "after").alias("rows_after"),
        bool_or("replaced").alias("stale"),
    )
    action = (
        when(col("rows_before") == 0, "create")
        .when(col("rows_after") == 0, "remove")
        .otherwise("rewrite")
    )
    return reports.filter(col("stale") & col("tenantId").isNotNull()).select(
        "tenantId", *MONTH, action.alias("action"), "rows_before", "rows_after"
    )


def refresh_reports(
    deliveries: DataFrame, reports: Table, built_at: datetime
) -> DataFrame:
    """Incrementally refresh a reports table and return the reports that changed.

    The table must hold the output of build_cross_tenant_reports as of `built_at`. Only months
    with a stale report are rewritten; the result equals a full rebuild.
    """
    stale = checkpoint(find_stale_reports(deliveries, built_at))
    if months := _collect_months(stale):
        affected = dated(deliveries).filter(in_months(months))
        reports.replace_partitions(
            build_cross_tenant_reports(affected), outdated=months
        )
    return stale


def monthly_report_all_tenants(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the reports table, which can be filtered to get any tenant's monthly report.

    Event ids are scoped per tenant here, so an id used by two tenants appears in both reports.
    """
    workspace = workspace or create_scratch_workspace(spark, "reports")
    reports = workspace.table("reports", MONTH)
    write_tenant_reports(
        lake.deliveries(spark, data_dir), reports, workspace.table("set_aside")
    )
    return reports.read().select(*REPORT.names)


def refresh_stale_reports(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Build the reports table as of `built_at`, refresh it, and return the changed reports.

    Each has an action of create, rewrite or remove. Unlisted reports do not need to be resent.
    """
    deliveries = lake.deliveries(spark, data_dir)
    reports = create_scratch_workspace(spark, "refresh").table("reports", MONTH)
    reports.create(
        build_cross_tenant_reports(
            deliveries.filter(col("landed_at") < utc_literal(built_at))
        )
    )
    return refresh_reports(deliveries, reports, built_at)


def _collect_months(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (year, month) pairs, which are few enough to fit on the driver."""
    return df.select(*MONTH).distinct().collect()


def _get_latest_report_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest report row per event, month and `extra_keys`, rebalanced by month."""
    versions = df.select(*VERSION_ORDER, *report_columns())
    latest = max_row_per_key(versions, ["eventId", *MONTH, *extra_keys], VERSION_ORDER)
    return latest.select(*REPORT.names).hint("rebalance", *MONTH)
