"""Flatten the feed into full records or individual column groups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartline.functions.text import join_values, join_values_or_null
from chartline.operators.flatten import RECORD_RULES, FlattenRule, flatten
from chartline.sources import lake


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row in the flat table schema, preceded by delivery_id and landed_at.

    `event` becomes 24 columns: struct fields are unchanged, and arrays are joined with ', '.
    """
    return flatten(lake.deliveries(spark, data_dir))


def flatten_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's appointment type, resolution and severity as ids and names."""
    return _flatten_matching_rules(spark, data_dir, lambda rule: rule.join is None)


def join_array_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's complaint ids and names as delimited strings, empty if it has none."""
    return _flatten_matching_rules(
        spark, data_dir, lambda rule: rule.join is join_values
    )


def null_guarded_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's codes and titles as delimited strings, null if the array is null."""
    return _flatten_matching_rules(
        spark,
        data_dir,
        lambda rule: rule.join is join_values_or_null and not rule.cut_at,
    )


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first code book referenced by each feed row's diagnoses and hypotheses."""
    return _flatten_matching_rules(
        spark, data_dir, lambda rule: rule.path.endswith(".book")
    )


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first book version per feed row and side as a number, or null if non-numeric."""
    return _flatten_matching_rules(
        spark, data_dir, lambda rule: rule.path.endswith(".version")
    )


def array_field_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each nested array field into its own array column, preserving null elements."""
    rules = [FlattenRule(rule.path) for rule in RECORD_RULES if rule.join]
    return flatten(_events(spark, data_dir), rules)


def _flatten_matching_rules(
    spark: SparkSession, data_dir: str, predicate: Callable[[FlattenRule], bool]
) -> DataFrame:
    return flatten(_events(spark, data_dir), list(filter(predicate, RECORD_RULES)))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.deliveries(spark, data_dir).select("delivery_id", "eventId", "event")
