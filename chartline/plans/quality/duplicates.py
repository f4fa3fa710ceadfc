"""Detect duplicate and conflicting rows within and across tenants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    min_by,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
)

from chartline.operators.balance import apply_per_key
from chartline.operators.versions import (
    VERSION_ORDER,
    get_dated_events,
    filter_with_event_id,
    deduplicate_deliveries,
)
from chartline.schemas import MONTH
from chartline.sources import lake


def audit_duplicates(deliveries: DataFrame) -> DataFrame:
    """Count retries, resends, distinct documents and conflicts per tenant.

    A conflict is an event version with multiple distinct payloads. Payloads are compared by
    SHA-256 digest, so only 32 bytes are shuffled instead of each full document.
    """
    version_keys = ("tenantId", "eventId", "updatedAt")
    digest = unhex(sha2(to_json(struct("eventTypeName", "event")), 256))
    document_counts = deliveries.groupBy(*version_keys, digest.alias("digest")).agg(
        count("*").alias("rows"), count_distinct("delivery_id").alias("deliveries")
    )
    version_counts = document_counts.groupBy(*version_keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("documents"),
    )
    has_version_key = col("eventId").isNotNull() & col("updatedAt").isNotNull()
    return version_counts.groupBy("tenantId").agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("deliveries")).alias("retries"),
        F.sum(col("deliveries") - col("documents")).alias("resends"),
        F.sum("documents").alias("documents"),
        count_if(has_version_key & (col("documents") > 1)).alias("conflicts"),
    )


def find_lost_events(deliveries: DataFrame) -> DataFrame:
    """Return each tenant's events superseded by another sender's version in the same month."""
    headers = deliveries.select("delivery_id", "eventId", "tenantId", "updatedAt")
    ownership = apply_per_key(
        filter_with_event_id(headers), "eventId", _resolve_event_ownership
    )
    is_superseded = col("tenantId").isNotNull() & ~col("tenantId").eqNullSafe(
        col("winner.tenantId")
    )
    return ownership.filter(is_superseded).select(
        *MONTH,
        "eventId",
        "tenantId",
        col("winner.tenantId").alias("winning_tenant"),
        col("winner.delivery_id").alias("winning_delivery"),
        "lost_deliveries",
    )


def find_id_variants(deliveries: DataFrame) -> DataFrame:
    """Return event ids that differ only in case or surrounding spaces within a tenant."""
    variant_counts = (
        deliveries.filter(trim("eventId") != "")
        .groupBy("tenantId", "eventId")
        .agg(count_distinct("delivery_id").alias("deliveries"))
    )
    normalized_ids = variant_counts.groupBy(
        "tenantId", lower(trim("eventId")).alias("plain_id")
    ).agg(
        count("*").alias("spellings"),
        min_by("eventId", struct(-col("deliveries"), "eventId")).alias(
            "usual_spelling"
        ),
        (F.sum("deliveries") - F.max("deliveries")).alias("deviating_deliveries"),
    )
    return normalized_ids.filter(col("spellings") > 1)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's retries, resends, distinct documents and conflicts per tenant.

    Duplicates only cost storage. Conflicts matter because a report can show only one payload.
    """
    return audit_duplicates(lake.deliveries(spark, data_dir))


def cross_tenant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tenant's events superseded by another sender's later version in the same month.

    Use this to explain why an event is missing from a tenant's report.
    """
    return find_lost_events(lake.deliveries(spark, data_dir))


def event_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose id varies in case or padding across versions.

    Ids are matched exactly everywhere else, so reports count each variant as a separate event.
    """
    return find_id_variants(lake.deliveries(spark, data_dir))


def _resolve_event_ownership(headers: DataFrame) -> DataFrame:
    """Return one row per month, event and tenant, with that month's latest version as `winner`."""
    event_keys = ("eventId", *MONTH)
    latest_per_tenant = (
        get_dated_events(deduplicate_deliveries(headers))
        .groupBy(*event_keys, "tenantId")
        .agg(
            F.max(struct(*VERSION_ORDER, "tenantId")).alias("latest"),
            count("*").alias("lost_deliveries"),
        )
    )
    # Pre-aggregation limits each window partition to one row per tenant, at any delivery count.
    return latest_per_tenant.withColumn(
        "winner", F.max("latest").over(Window.partitionBy(*event_keys))
    )
