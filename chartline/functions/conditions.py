"""Column expressions for the diagnoses and hypotheses in a document's `event` column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    when,
)

from chartline.schemas import LEVELS, SIDES, TITLED_CODE


def distinct_values(values: Column, element_type: str = "string") -> Column:
    """Return distinct non-null values in first-seen order, or an empty array for null input."""
    return coalesce(array_except(values, array(lit(None).cast(element_type))), array())


def has_null(strings: Column) -> Column:
    """Check whether a string array contains a null. Unlike `exists`, this supports codegen."""
    return array_join(strings, "", "null") != array_join(strings, "")


def distinct_codes(side: str, level: str) -> Column:
    """Return the distinct non-null diagnosis or hypothesis codes at a hierarchy level."""
    return distinct_values(col(f"event.{side}.{level}.code"))


def distinct_complaint_ids() -> Column:
    """Return the distinct non-null complaint IDs in ascending order."""
    return sort_array(distinct_values(col("event.complaints.id"), "bigint"))


def flatten_condition(condition: Column, prefix: str = "") -> list[Column]:
    """Flatten a condition struct into six columns, chapter_code through leaf_title."""
    return [
        condition[level][field].alias(f"{prefix}{level}_{field}")
        for level in LEVELS
        for field in TITLED_CODE.names
    ]


def first_condition_columns() -> list[Column]:
    """Return the twelve code and title columns of the first diagnosis and first hypothesis.

    The first element is used even if it is null. For d diagnoses and h hypotheses, exploding the
    twelve arrays in turn would produce (d * h) ** 6 rows; this computes only the first of them.
    """
    return [
        get(f"event.{side}.{level}.{field}", 0).alias(f"{side}_{level}_{field}")
        for side in SIDES
        for level in LEVELS
        for field in TITLED_CODE.names
    ]


def code_title_pairs(side: str, level: str) -> Column:
    """Return one (code, title) pair per condition, with both null if the level is missing."""
    arrays = (
        col(f"event.{side}.{level}.{field}").alias(field) for field in TITLED_CODE.names
    )
    return arrays_zip(*arrays)


def matching_names(predicates: Mapping[str, Column]) -> Column:
    """Return an array of the names whose predicates are true. Null is treated as false."""
    return distinct_values(
        array(*(when(pred, name) for name, pred in predicates.items()))
    )
