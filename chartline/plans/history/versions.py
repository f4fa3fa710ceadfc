"""Event version history and changes between consecutive versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    explode,
    when,
)

from chartline.functions.conditions import distinct_codes
from chartline.operators.sequence import sequence_versions
from chartline.operators.versions import VERSION_ORDER, get_dated_events
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace

_ID_COLUMNS = ("eventId", *VERSION_ORDER, "tenantId")


def build_history(deliveries: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per dated event version, valid until the next one's `updatedAt`."""
    lookup_ids = {
        f"{name}_id": col(f"event.{name}.id") for name in ("severity", "resolution")
    }
    versions = (
        get_dated_events(deliveries)
        .withColumns(lookup_ids)
        .select(*_ID_COLUMNS, *lookup_ids)
    )
    return sequence_versions(versions, "updatedAt", look_ahead=True).select(
        "eventId",
        "version_number",
        "updatedAt",
        col("neighbour").alias("valid_until"),
        col("neighbour").isNull().alias("is_current"),
        "delivery_id",
        "tenantId",
        *lookup_ids,
    )


def find_diagnosis_changes(deliveries: DataFrame) -> DataFrame:
    """Return the leaf codes added or removed in each version relative to the previous one."""
    versions = get_dated_events(deliveries).select(
        *_ID_COLUMNS, distinct_codes("diagnosis", "leaf").alias("codes")
    )
    changed_codes = concat(
        array_except("codes", "neighbour"), array_except("neighbour", "codes")
    )
    change_type = when(array_contains("codes", col("leaf_code")), "added").otherwise(
        "removed"
    )
    return (
        sequence_versions(versions, "codes")
        .withColumn("leaf_code", explode(changed_codes))
        .select(
            "eventId", "updatedAt", "leaf_code", "tenantId", change_type.alias("change")
        )
    )


def event_version_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the `event_history` table of numbered event versions and their validity intervals.

    Supports point-in-time queries of an event's tenant, severity and resolution.
    """
    workspace = workspace or create_scratch_workspace(spark, "history")
    return workspace.save(
        "event_history", build_history(lake.deliveries(spark, data_dir))
    )


def diagnosis_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaf codes that each revision added to or removed from an event's diagnoses.

    Provides an audit trail of diagnosis revisions. An event's first version produces no rows.
    """
    return find_diagnosis_changes(lake.deliveries(spark, data_dir))
