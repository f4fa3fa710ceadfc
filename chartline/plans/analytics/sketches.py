"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from chartline.functions.dates import seconds_between, utc_instant
from chartline.operators.versions import get_dated_events, deduplicate_deliveries
from chartline.schemas import MONTH
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Per-task top-k sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_event_sketches(deliveries: DataFrame) -> DataFrame:
    """Return `row_count` and a HyperLogLog sketch of event ids (`summary`) per tenant and month."""
    events = get_dated_events(deliveries).filter(col("tenantId").isNotNull())
    # Hash first because the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("eventId"), _REGISTER_BITS)
    return events.groupBy("tenantId", *MONTH).agg(
        count("*").alias("row_count"), sketch.alias("summary")
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct events by tenant and month, by tenant, by month and overall."""
    grouping_sets = [("tenantId", *MONTH), ("tenantId",), MONTH, ()]
    by_tenant = grouping("tenantId") == 0
    by_month = grouping("mes") == 0
    level = (
        when(by_tenant & by_month, "tenant_month")
        .when(by_tenant, "tenant")
        .when(by_month, "month")
        .otherwise("all")
    )
    estimates = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("summary")).alias("approx_events"),
    )
    return estimates.select("level", "tenantId", *MONTH, "row_count", "approx_events")


def estimate_lag(deliveries: DataFrame) -> DataFrame:
    """Estimate per-tenant quantiles of the lag from `updatedAt` to `landed_at`, in seconds."""
    lag = seconds_between(utc_instant(col("updatedAt")), col("landed_at"))
    quantiles = percentile_approx("lag", list(_QUANTILES.values()), _RANK_ACCURACY)
    tenant_lags = (
        deduplicate_deliveries(deliveries, "tenantId", lag.alias("lag"))
        .groupBy("tenantId")
        .agg(count("lag").alias("deliveries"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return tenant_lags.filter(col("deliveries") > 0).select(
        "tenantId", "deliveries", *quantile_cols
    )


def estimate_common_profiles(
    deliveries: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find frequent combinations of first complaint, hypothesis and diagnosis.

    The minimum support is 1 / `inverse_support`. The sketch never undercounts, and overcounts by
    less than a quarter of that threshold.
    """
    profiles = deliveries.select(
        get("event.complaints.id", 0).alias("complaint_id"),
        get("event.diagnosticHypothesis.leaf.code", 0).alias("hypothesis_code"),
        get("event.diagnosis.leaf.code", 0).alias("diagnosis_code"),
    ).dropna()
    max_tracked = lit(12 * inverse_support)
    partial_sketches = (
        profiles.select(
            to_json(struct(*profiles.columns)).alias("profile"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "profile", max_tracked).alias(
                "summary"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant because approx_top_k_combine fails in a task with no input sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "summary", max_tracked).alias("summary"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = call_function(
        "approx_top_k_estimate", "summary", lit(2 * inverse_support)
    )
    return (
        merged_sketch.select("total_rows", inline(estimates))
        .filter(col("count") * inverse_support >= col("total_rows"))
        .withColumn("profile", from_json("item", profiles.schema))
        .select("profile.*", col("count").alias("approx_rows"), "total_rows")
    )


def approx_distinct_events(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the `event_summaries` table and estimate distinct events from it at four levels.

    Distinct counts are not additive, since an event may span months and tenants. Sketches are
    mergeable, so other groupings can also be computed without rescanning the feed.
    """
    workspace = workspace or create_scratch_workspace(spark, "sketches")
    sketches = build_event_sketches(lake.deliveries(spark, data_dir))
    return estimate_distinct_events(workspace.save("event_summaries", sketches))


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each tenant's delivery lag.

    A report that waits for the p99 lag after month end misses about 1% of documents. Timestamps
    without a time zone are excluded because they cannot be compared with the landing time.
    """
    return estimate_lag(lake.deliveries(spark, data_dir))


def approx_frequent_case_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (complaint, hypothesis, diagnosis) profiles make up at least 0.1% of the feed.

    These are the routine cases. The long tail of rare profiles is never held in memory or shuffled.
    """
    return estimate_common_profiles(lake.deliveries(spark, data_dir))
