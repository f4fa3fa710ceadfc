"""Zip, explode and take the first element of the diagnosis and hypothesis arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    struct,
)

from chartline.functions.conditions import (
    code_title_pairs,
    flatten_condition,
    first_condition_columns,
)
from chartline.operators.unnest import unnest_conditions
from chartline.operators.versions import dated, deduplicate_deliveries
from chartline.schemas import LEVELS, MONTH, SIDES
from chartline.sources import lake

_ID_COLUMNS = ("delivery_id", "eventId", "tenantId")


def explode_conditions(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, side and array element, keeping codes and titles paired."""
    condition_arrays = struct(*(f"event.{side}" for side in SIDES)).alias("event")
    deduplicated = deduplicate_deliveries(
        deliveries, "eventId", "tenantId", condition_arrays, bulky=True
    )
    return unnest_conditions(deduplicated, *_ID_COLUMNS).select(
        "delivery_id",
        "side",
        "pos",
        "eventId",
        "tenantId",
        "condition.book",
        "condition.version",
        *flatten_condition(col("condition")),
    )


def measure_fanout(deliveries: DataFrame) -> DataFrame:
    """Count conditions a single-row report omits and the explode fan-out, per tenant and month."""
    # Take the array size from a single nested field to avoid reading the others.
    array_sizes = (
        greatest(array_size(f"event.{side}.version"), lit(1)).cast("bigint").alias(side)
        for side in SIDES
    )
    num_diagnoses, num_hypotheses = map(col, SIDES)
    return (
        deduplicate_deliveries(dated(deliveries), "tenantId", *MONTH, *array_sizes)
        .groupBy("tenantId", *MONTH)
        .agg(
            count("*").alias("deliveries"),
            F.sum(num_diagnoses - 1).alias("omitted_diagnoses"),
            F.sum(num_hypotheses - 1).alias("omitted_hypotheses"),
            F.sum(num_diagnoses * num_hypotheses).alias("aligned_rows"),
            F.sum(F.pow(num_diagnoses * num_hypotheses, 2 * len(LEVELS))).alias(
                "combinations"
            ),
        )
    )


def zip_code_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's conditions as (code, title) pairs, in one array per side and level.

    A side's three arrays are aligned by position, so each can be exploded independently.
    """
    pairs = (
        code_title_pairs(side, level).alias(f"{side}_{level}")
        for side in SIDES
        for level in LEVELS
    )
    return lake.deliveries(spark, data_dir).select(*_ID_COLUMNS, *pairs)


def first_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and titles of each feed row's first diagnosis and first hypothesis."""
    return lake.deliveries(spark, data_dir).select(
        *_ID_COLUMNS, *first_condition_columns()
    )


def explode_outer_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per diagnosis leaf code of each feed row, or one null row if it has none."""
    codes = explode_outer("event.diagnosis.leaf.code").alias("diagnosis_leaf_code")
    return lake.deliveries(spark, data_dir).select(*_ID_COLUMNS, codes)


def paired_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's diagnoses and hypotheses into separate rows for joins and counts.

    A side without elements keeps one row of nulls, so that every delivery still appears.
    """
    return explode_conditions(lake.deliveries(spark, data_dir))


def explode_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conditions after the first, which the report omits, per tenant and month.

    aligned_rows is the row count of a report that includes them all. combinations is the row count
    if each of the twelve code and title arrays is exploded separately.
    """
    return measure_fanout(lake.deliveries(spark, data_dir))
