"""Monthly diagnosis counts for publication, with small-cell suppression to protect rare cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from chartline.operators.versions import (
    VERSION_ORDER,
    get_dated_events,
    max_row_per_key,
)
from chartline.schemas import LEVELS, MONTH
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace

MIN_EVENTS = 5

_REPORT_KEYS = ("tenantId", *MONTH)
_CODE_COLUMNS = tuple(f"{level}_code" for level in LEVELS)
_ROLLUP_LEVELS = ("other", *LEVELS)


def roll_up_rare_diagnoses(
    deliveries: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Count events by tenant, month and first diagnosis, at the finest level meeting `min_events`.

    Leaf counts below the threshold roll up to their block, then their chapter, then 'other'.
    Counts that are still below the threshold are suppressed.
    """
    first_codes = (
        get(f"event.diagnosis.{level}.code", 0).alias(code)
        for level, code in zip(LEVELS, _CODE_COLUMNS)
    )
    versions = get_dated_events(deliveries).select(
        "eventId", *_REPORT_KEYS, *VERSION_ORDER, *first_codes
    )
    events = max_row_per_key(versions, ["eventId", *MONTH], VERSION_ORDER)
    tenant_events = events.filter(col("tenantId").isNotNull())
    counts = tenant_events.groupBy(*_REPORT_KEYS, *_CODE_COLUMNS).agg(
        count("*").alias("events")
    )

    # All later aggregations combine counts within one report, so they reuse this partitioning.
    groups = counts.repartition(*_REPORT_KEYS).withColumn(
        "level", lit(None).cast("string")
    )
    is_released = col("level").isNotNull()
    for depth in reversed(range(len(_ROLLUP_LEVELS))):
        masked_codes = {
            code: when(is_released, col(code)) for code in _CODE_COLUMNS[depth:]
        }
        regrouped = groups.withColumns(masked_codes).groupBy(
            *_REPORT_KEYS, "level", *_CODE_COLUMNS
        )
        is_safe = F.sum("events") >= min_events
        for code in _CODE_COLUMNS[:depth]:
            is_safe &= col(code).isNotNull()
        groups = regrouped.agg(
            F.sum("events").alias("events"), is_safe.alias("is_safe")
        )
        level = coalesce("level", when(col("is_safe"), _ROLLUP_LEVELS[depth]))
        groups = groups.withColumn("level", level).drop("is_safe")
    return groups.filter(is_released)


def release_safe_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the released_diagnoses table, in which every count covers at least five events.

    A single rare diagnosis in a month could let an employer re-identify the patient. The table
    contains neither event ids nor the number of suppressed events.
    """
    released = roll_up_rare_diagnoses(lake.deliveries(spark, data_dir))
    return (workspace or create_scratch_workspace(spark, "release")).save(
        "released_diagnoses", released
    )
