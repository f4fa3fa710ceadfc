"""Batch processing of report requests in a single pass over the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from chartline.operators.balance import apply_per_key
from chartline.operators.joins import broadcast_if_small
from chartline.operators.versions import (
    VERSION_ORDER,
    dated,
    get_dated_events,
    max_row_per_key,
    filter_with_event_id,
)
from chartline.plans.reports.scope import report_columns
from chartline.schemas import REPORT
from chartline.sinks.csv import read_csv, write_csv, write_csv_folders
from chartline.sources import lake
from chartline.storage import sibling_path
from chartline.workspace import create_scratch_workspace

# Slug characters that could allow path traversal or that file systems reject.
_UNSAFE_PATH_CHARS = r"[/\\:\p{Cntrl}]"


def validate_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the tenant's slug and a `rejection` reason, which is null for valid requests."""
    rejection_reason = (
        when(col("slug").isNull(), "unknown_tenant")
        .when(col("mes").between(1, 12), None)
        .otherwise("invalid_month")
    )
    with_slug = requests.join(tenants.select("tenantId", "slug"), "tenantId", "left")
    return with_slug.withColumn("rejection", rejection_reason)


def distinct_reports(validated: DataFrame) -> DataFrame:
    """Return tenantId, period, `folder` name and sanitized `path` for each report to write."""

    def format_folder(slug: Column) -> Column:
        return concat_ws(
            "/", concat_ws("-", "tenantId", slug), _format_period(col("ano"))
        )

    accepted = validated.filter(col("rejection").isNull())
    return accepted.select(
        "tenantId",
        _format_period(col("ano")).alias("period"),
        format_folder(col("slug")).alias("folder"),
        format_folder(regexp_replace("slug", _UNSAFE_PATH_CHARS, "_")).alias("path"),
    ).distinct()


def build_reports(deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows of all reports, each tagged with its report's `path`.

    An event's latest version depends on the period but not on the tenant, so deduplication runs
    once per period. Each delivery is shuffled at most twice, regardless of the number of reports.
    """
    reports = broadcast_if_small(reports)
    versions = _explode_periods(
        dated(deliveries).select(*VERSION_ORDER, *report_columns())
    )
    candidates = versions.join(reports, "period", "left_semi")
    latest = max_row_per_key(candidates, ["eventId", "period"], VERSION_ORDER)
    return latest.join(reports, ["tenantId", "period"]).select("path", *REPORT.names)


def serve_requests(
    deliveries: DataFrame, requests: DataFrame, tenants: DataFrame, output_root: str
) -> DataFrame:
    """Write each requested report as one CSV in <tenantId>-<slug>/<month>-<year or all>.

    Rejected requests are written to a sibling folder of `output_root`. Returns the distinct
    reports for the accepted requests.
    """
    validated = validate_requests(requests, tenants)
    rejected = validated.filter(col("rejection").isNotNull()).select(
        *requests.columns, "rejection"
    )
    write_csv(rejected, sibling_path(output_root, "rejected"))
    reports = distinct_reports(validated)
    # Safe to collect to the driver: requests are job arguments and do not grow with the feed.
    reports_arrow = reports.toArrow()
    reports = deliveries.sparkSession.createDataFrame(reports_arrow, reports.schema)
    paths = reports_arrow["path"].to_pylist()
    write_csv_folders(build_reports(deliveries, reports), "path", output_root, paths)
    return reports


def measure_restatement(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each request's report as of its requested_at with the current report."""
    request_periods = requests.select(
        "request_id",
        "tenantId",
        "requested_at",
        _format_period(col("ano")).alias("period"),
    )
    request_times = broadcast_if_small(
        request_periods.groupBy("period").agg(
            collect_set("requested_at").alias("request_times")
        )
    )
    headers = deliveries.select(
        "delivery_id", "landed_at", "eventId", "tenantId", "updatedAt"
    )
    candidates = apply_per_key(
        filter_with_event_id(headers),
        "eventId",
        lambda df: _find_candidate_versions(df, request_times),
    ).select(
        "period",
        "versions",
        explode(array_distinct("versions.tenantId")).alias("tenantId"),
    )
    versions_at_request = F.filter(
        "versions", lambda version: version["landed_at"] <= col("requested_at")
    )
    latest = candidates.join(
        broadcast_if_small(request_periods), ["tenantId", "period"]
    ).withColumns(
        {"earlier": array_max(versions_at_request), "present": array_max("versions")}
    )
    in_original, in_current = (
        col(f"{version_col}.tenantId").eqNullSafe(col("tenantId"))
        for version_col in ("earlier", "present")
    )
    predicates = {
        "events_then": in_original,
        "events_now": in_current,
        "added": in_current & ~in_original,
        "removed": in_original & ~in_current,
        "revised": in_original
        & in_current
        & (col("earlier.updatedAt") != col("present.updatedAt")),
    }
    counts = latest.groupBy("request_id").agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .fillna(0, list(predicates))
    )


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested report to its own CSV and return all rows, tagged by folder.

    Hundreds of requests share one pass over the feed instead of each running the report job.
    """
    root = create_scratch_workspace(spark, "requests").folder("reports")
    reports = serve_requests(
        lake.deliveries(spark, data_dir),
        lake.report_requests(spark, data_dir),
        lake.tenants(spark, data_dir),
        root,
    )
    period = element_at(split("_metadata.file_path", "/"), -2)
    report_rows = read_csv(spark, root, REPORT).withColumn("period", period)
    with_folder = report_rows.join(broadcast_if_small(reports), ["tenantId", "period"])
    return with_folder.select("folder", *REPORT.names)


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events added, removed and revised since each request's report was issued.

    Documents can arrive after a month has ended. The counts show which tenants need a correction.
    """
    return measure_restatement(
        lake.deliveries(spark, data_dir), lake.report_requests(spark, data_dir)
    )


def _find_candidate_versions(
    deliveries: DataFrame, request_times: DataFrame
) -> DataFrame:
    """Collect, per requested period and event, the `versions` that may be latest at a request.

    Only the latest of the versions that landed between two requests is kept. An array therefore
    holds at most one entry per request in the period, plus one for later arrivals, however many
    versions the event has.
    """
    prior_request_count = size(
        F.filter("request_times", lambda time: time < col("landed_at"))
    )
    return (
        _explode_periods(get_dated_events(deliveries))
        .join(request_times, "period")
        .groupBy("eventId", "period", prior_request_count.alias("span"))
        .agg(F.max(struct(*VERSION_ORDER, "tenantId", "landed_at")).alias("version"))
        .groupBy("eventId", "period")
        .agg(collect_list("version").alias("versions"))
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each dated row into two periods: its month in its own year and across all years."""
    periods = array(_format_period(col("ano")), _format_period(lit(None)))
    return df.filter(col("mes").isNotNull()).withColumn("period", explode(periods))


def _format_period(year: Column) -> Column:
    """Format the month column `mes` and a year as 03-2024, or as 03-all if the year is null."""
    padding = when(col("mes").between(0, 9), "0").otherwise("")
    return concat(padding, "mes", lit("-"), coalesce(year.cast("string"), lit("all")))
