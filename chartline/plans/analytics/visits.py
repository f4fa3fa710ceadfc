"""Visit outcomes, time to resolution and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    least,
    lit,
    max_by,
    sha2,
    struct,
    try_divide,
    when,
)

from chartline.operators.joins import null_safe_join
from chartline.operators.ranking import top_n_per_group
from chartline.operators.versions import (
    VERSION_ORDER,
    get_dated_events,
    get_latest_events,
)
from chartline.sources import lake

_STRATUM_COLUMNS = ("tenantId", "severity_id")


def tabulate_resolutions(deliveries: DataFrame) -> DataFrame:
    """Return each resolution's event count and share per tenant, appointment type and severity."""
    group_cols = ("tenantId", "recordAppointmentType_id", "severity_id")
    lookup_ids = map(_lookup_id, ("recordAppointmentType", "severity", "resolution"))
    counts = (
        get_latest_events(deliveries, *lookup_ids)
        .groupBy(*group_cols, "resolution_id")
        .agg(count("*").alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("events") / total)


def measure_resolution_time(deliveries: DataFrame) -> DataFrame:
    """Summarize days from an event's first date to its first resolution, per tenant and severity.

    Quantiles are exact, computed from a histogram of days whose size is bounded by the date range.
    """
    versions = get_dated_events(deliveries).select(
        "eventId",
        *VERSION_ORDER,
        "tenantId",
        _lookup_id("severity"),
        _lookup_id("resolution"),
    )
    resolution_date = when(col("resolution_id").isNotNull(), col("event_date"))
    events = versions.groupBy("eventId").agg(
        max_by(struct(*_STRATUM_COLUMNS), struct(*VERSION_ORDER)).alias("latest"),
        datediff(F.min(resolution_date), F.min("event_date")).alias("days"),
    )
    histogram = (
        events.select("latest.*", "days")
        .groupBy(*_STRATUM_COLUMNS, "days")
        .agg(count("*").alias("events"), count("days").alias("resolved"))
    )
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("resolved").over(stratum_window.orderBy("days")),
            "in_all": F.sum("resolved").over(stratum_window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, col("days")))

    mean = try_divide(F.sum(col("days") * col("resolved")), F.sum("resolved"))
    return cumulative.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("events").alias("events"),
        F.sum("resolved").alias("resolved_events"),
        mean.alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
    )


def draw_stratified_sample(deliveries: DataFrame, sample_size: int = 20) -> DataFrame:
    """Sample the events with the lowest SHA-256 id hashes per tenant and severity.

    The sample is reproducible without Spark, and the weights sum to the total event count.
    """
    events = get_latest_events(deliveries, _lookup_id("severity"))
    stratum_counts = events.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_events")
    )
    hashed = events.withColumn("digest", sha2("eventId", 256))
    sampled = top_n_per_group(hashed, _STRATUM_COLUMNS, ["digest"], sample_size, "draw")
    weight = col("stratum_events") / least("stratum_events", lit(sample_size))
    return null_safe_join(sampled, stratum_counts, _STRATUM_COLUMNS).select(
        "eventId",
        *_STRATUM_COLUMNS,
        "draw",
        "delivery_id",
        "stratum_events",
        weight.alias("weight"),
    )


def severity_resolution_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolution's share of visits per tenant, appointment type and severity.

    Shows, for example, whether severe cases are referred or discharged. Open visits are counted
    under a null resolution.
    """
    return tabulate_resolutions(lake.deliveries(spark, data_dir))


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 90th percentile of days to resolution per tenant and severity.

    Open events have no duration yet, so they count toward `events` but not `resolved_events`.
    """
    return measure_resolution_time(lake.deliveries(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty events per tenant and severity for manual chart review.

    Stratification guarantees coverage of small tenants and rare severities. Use `weight` to
    extrapolate findings to the full population.
    """
    return draw_stratified_sample(lake.deliveries(spark, data_dir))


def _lookup_id(lookup: str) -> Column:
    return col(f"event.{lookup}.id").alias(f"{lookup}_id")
