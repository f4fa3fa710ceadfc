"""Delivery-level validation: required fields, field completeness and code book conformance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    exists,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    trim,
    upper,
    when,
)

from chartline.functions.conditions import matching_names
from chartline.functions.dates import leading_date
from chartline.operators.joins import broadcast_if_small
from chartline.operators.unnest import explode_sides
from chartline.operators.versions import deduplicate_deliveries
from chartline.schemas import LEVELS, LOOKUPS, SIDES
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace


def validate_deliveries(deliveries: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add a `problems` array of failed checks, which is empty for a valid delivery."""

    def has_missing_leaf_code(side: str) -> Column:
        return exists(
            f"event.{side}.leaf.code", lambda code: code.isNull() | (code == "")
        )

    event_date = leading_date("updatedAt")
    checks = {
        "no_event_id": coalesce(trim("eventId"), lit("")) == "",
        "unknown_tenant": col("registered").isNull(),
        "no_date": event_date.isNull(),
        "future_date": datediff(event_date, col("landed_at").cast("date")) > 1,
        "no_event": col("event").isNull(),
        "no_leaf_code": has_missing_leaf_code("diagnosis")
        | has_missing_leaf_code("diagnosticHypothesis"),
    }
    tenant_lookup = tenants.select("tenantId", lit(True).alias("registered"))
    joined = deliveries.join(broadcast_if_small(tenant_lookup), "tenantId", "left")
    return joined.select(*deliveries.columns, matching_names(checks).alias("problems"))


def split_feed(
    deliveries: DataFrame, tenants: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Write each deduplicated delivery in full to `accepted`, or to `quarantine` with its problems.

    Retried deliveries are identified once for both tables, and only their documents are compared.
    """
    validated = validate_deliveries(
        deduplicate_deliveries(deliveries, bulky=True), tenants
    )
    is_valid = size("problems") == 0
    accepted.replace(validated.filter(is_valid).drop("problems"))
    quarantine.replace(validated.filter(~is_valid))


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Count deliveries with null and with empty values per tenant and field."""
    # Emptiness flags are null for null fields. Reading one nested field is enough to size an array.
    empty_flags = {
        name: col(name) == "" for name in ("eventId", "updatedAt", "eventTypeName")
    }
    for name in LOOKUPS:
        lookup = col(f"event.{name}")
        empty_flags[name] = when(
            lookup.isNotNull(), lookup["id"].isNull() & lookup["name"].isNull()
        )
    empty_flags["complaints"] = array_size("event.complaints.id") == 0
    empty_flags |= {side: array_size(f"event.{side}.version") == 0 for side in SIDES}

    pattern_counts = (
        deduplicate_deliveries(
            deliveries.withColumns(empty_flags), "tenantId", *empty_flags
        )
        .groupBy("tenantId", *empty_flags)
        .agg(count("*").alias("alike"))
    )

    def count_where(predicate: Column) -> Column:
        return F.sum(when(predicate, col("alike")).otherwise(0))

    return (
        pattern_counts.unpivot(
            ["tenantId", "alike"], list(empty_flags), "field", "empty"
        )
        .groupBy("tenantId", "field")
        .agg(
            F.sum("alike").alias("deliveries"),
            count_where(col("empty").isNull()).alias("null_count"),
            count_where(col("empty")).alias("empty_count"),
            (count_where(~col("empty")) / F.sum("alike")).alias("filled_share"),
        )
    )


def check_codes(deliveries: DataFrame, code_book: DataFrame) -> DataFrame:
    """Count code book violations by side, leaf code and first failed check."""

    def extract_conditions(side: str) -> Column:
        codes = (
            col(f"event.{side}.{level}.code").alias(f"{level}_code") for level in LEVELS
        )
        return arrays_zip(*codes, col(f"event.{side}.leaf.title").alias("leaf_title"))

    def differs_from_book(name: str) -> Column:
        return col(name) != col(f"entry.{name}")

    mentions = (
        deliveries.select(
            "delivery_id", "tenantId", explode_sides(quoted=extract_conditions)
        )
        .select(
            "delivery_id",
            "tenantId",
            "side",
            posexplode("quoted").alias("pos", "mention"),
        )
        .select("delivery_id", "tenantId", "side", "pos", "mention.*")
        .filter(col("leaf_code").isNotNull())
    )
    entry = struct("chapter_code", "block_code", "leaf_title", "replaced_by")
    code_lookup = broadcast_if_small(
        code_book.select("leaf_code", entry.alias("entry"))
    )
    is_unmatched = col("entry").isNull()
    joined = (
        mentions.join(code_lookup, "leaf_code", "left")
        .withColumn("tidied", when(is_unmatched, upper(trim("leaf_code"))))
        .join(
            code_lookup.select(col("leaf_code").alias("meant")),
            expr("tidied = meant"),
            "left",
        )
    )
    problem = (
        when(col("meant").isNotNull(), "misspelled")
        .when(is_unmatched, "unknown")
        .when(
            differs_from_book("chapter_code") | differs_from_book("block_code"),
            "wrong_parent",
        )
        .when(differs_from_book("leaf_title"), "wrong_title")
        .when(col("entry.replaced_by").isNotNull(), "retired")
    )
    violations = joined.withColumn("problem", problem).filter(
        col("problem").isNotNull()
    )
    # Deduplicate retries after filtering, so the valid majority of mentions is never shuffled.
    return (
        deduplicate_deliveries(
            violations, "tenantId", "side", "pos", "leaf_code", "problem"
        )
        .groupBy("side", "leaf_code", "problem")
        .agg(
            count("*").alias("mentions"),
            count_distinct("tenantId").alias("tenants"),
            F.min("delivery_id").alias("example_delivery"),
        )
    )


def validate_events(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split the feed into accepted_deliveries and quarantined_deliveries, and list the problems.

    A delivery is quarantined if it cannot be assigned to a report or would appear blank: it lacks
    an id, a registered tenant, a plausible date, an event, or a condition's leaf code.
    """
    workspace = workspace or create_scratch_workspace(spark, "validation")
    accepted, quarantine = map(
        workspace.table, ("accepted_deliveries", "quarantined_deliveries")
    )
    deliveries = lake.deliveries(spark, data_dir)
    tenants = lake.tenants(spark, data_dir)
    split_feed(deliveries, tenants, accepted, quarantine)
    return quarantine.read().select(
        "delivery_id", explode("problems").alias("problem"), "eventId", "tenantId"
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of deliveries that populate each field, per tenant.

    A tenant whose system never sends a field will see that column blank in its reports.
    """
    return profile_fields(lake.deliveries(spark, data_dir))


def code_book_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leaf codes with code book violations, each with an example delivery.

    The tenant count distinguishes a single sender's error from a gap in the code book.
    """
    return check_codes(
        lake.deliveries(spark, data_dir), lake.code_book(spark, data_dir)
    )
