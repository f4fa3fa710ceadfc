"""Flat table audits: lossy flattening, reconciliation with the source, and code counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    split,
)

from chartline.functions.conditions import has_null, matching_names, distinct_values
from chartline.functions.text import SEPARATOR
from chartline.operators.flatten import BOOK_DELIMITERS
from chartline.operators.unnest import explode_sides
from chartline.operators.versions import (
    dated,
    filter_with_event_id,
    deduplicate_deliveries,
)
from chartline.schemas import LEVELS, MONTH, TITLED_CODE
from chartline.sources import lake


def find_flatten_losses(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, side and type of information loss caused by flattening."""

    def detect_losses(side: str) -> Column:
        books, versions = (
            distinct_values(col(f"event.{side}.{name}")) for name in ("book", "version")
        )
        values = concat(
            *(
                f"event.{side}.{level}.{field}"
                for level in LEVELS
                for field in TITLED_CODE.names
            )
        )
        return matching_names(
            {
                "mixed_books": size(books) > 1,
                "mixed_versions": size(versions) > 1,
                "book_cut": get(books, 0).contains(BOOK_DELIMITERS[side]),
                "separator_in_value": array_join(values, "|").contains(SEPARATOR),
                "skipped_value": has_null(values),
            }
        )

    def count_elements(side: str) -> Column:
        return array_size(f"event.{side}.book")

    sides = deliveries.select(
        "delivery_id",
        "eventId",
        explode_sides(losses=detect_losses, elements=count_elements),
    )
    return deduplicate_deliveries(sides.filter(size("losses") > 0)).select(
        "delivery_id", "side", explode("losses").alias("loss"), "eventId", "elements"
    )


def reconcile(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Count matched, feed-only and table-only versions and duplicate rows per tenant and month."""
    version_keys = ("tenantId", "eventId", "updatedAt")
    combined = deliveries.select(*version_keys, lit(False).alias("stored")).unionByName(
        records.select(*version_keys, lit(True).alias("stored"))
    )
    versions = combined.groupBy(*version_keys).agg(
        bool_or(~col("stored")).alias("sent"), count_if("stored").alias("copies")
    )
    in_source = col("sent")
    in_table = col("copies") > 0
    return (
        dated(versions)
        .groupBy("tenantId", *MONTH)
        .agg(
            count_if(in_source & in_table).alias("in_both"),
            count_if(~in_table).alias("source_only"),
            count_if(~in_source).alias("stored_only"),
            (F.sum("copies") - count_if(in_table)).alias("surplus_rows"),
        )
    )


def count_stored_codes(records: DataFrame) -> DataFrame:
    """Count the events that have each leaf code in any stored row, and those that list it first."""

    def split_leaf_codes(side: str) -> Column:
        return array_remove(split(f"{side}_leaf_code", SEPARATOR), "")

    group_keys = ("tenantId", "side", "leaf_code")
    return (
        filter_with_event_id(records)
        .select("eventId", "tenantId", explode_sides(codes=split_leaf_codes))
        .select(
            "eventId", "tenantId", "side", posexplode("codes").alias("pos", "leaf_code")
        )
        .groupBy(*group_keys, "eventId")
        .agg(F.min("pos").alias("pos"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("events"),
            count_if(col("pos") == 0).alias("first_listed_events"),
        )
    )


def flatten_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries whose arrays cannot be flattened losslessly, with the reason.

    For these, splitting the delimited columns is misleading. Only the nested document is reliable.
    """
    return find_flatten_losses(lake.deliveries(spark, data_dir))


def reconcile_source_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile event versions between the feed and the flat table per tenant and month.

    A nonzero source_only means the month needs a reload; surplus_rows means it needs compaction.
    """
    return reconcile(
        lake.deliveries(spark, data_dir), lake.stored_records(spark, data_dir)
    )


def stored_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's events per leaf code by splitting the flat table's delimited codes.

    Counts are of distinct events, so duplicate rows and multiple versions do not inflate them.
    """
    return count_stored_codes(lake.stored_records(spark, data_dir))
