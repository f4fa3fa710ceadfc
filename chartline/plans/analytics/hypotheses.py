"""Agreement between diagnostic hypotheses and final diagnoses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from chartline.functions.conditions import distinct_codes
from chartline.operators.versions import get_latest_events
from chartline.schemas import LEVELS, MONTH, SIDES
from chartline.sources import lake


def agreement() -> Column:
    """Return the most specific level where diagnosis and hypothesis match, or a no-match reason."""

    def has_code(side: str) -> Column:
        codes = concat(*(f"event.{side}.{level}.code" for level in LEVELS))
        return array_max(codes).isNotNull()

    level_matches = (
        when(arrays_overlap(*(f"event.{side}.{level}.code" for side in SIDES)), level)
        for level in reversed(LEVELS)
    )
    has_diagnosis, has_hypothesis = map(has_code, SIDES)
    no_match_reason = (
        when(has_diagnosis & has_hypothesis, "different")
        .when(has_diagnosis, "diagnosis_only")
        .when(has_hypothesis, "hypothesis_only")
        .otherwise("uncoded")
    )
    return coalesce(*level_matches, no_match_reason)


def measure_agreement(deliveries: DataFrame) -> DataFrame:
    """Count events per tenant, month and agreement category."""
    counts = (
        get_latest_events(deliveries, agreement().alias("agreement"))
        .groupBy("tenantId", *MONTH, "agreement")
        .agg(count("*").alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("tenantId", *MONTH))
    return counts.withColumn("share", col("events") / total)


def summarize_hypothesis_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return the confirmation rate and most common alternative for each hypothesis leaf code."""
    events = get_latest_events(
        deliveries,
        distinct_codes("diagnosis", "leaf").alias("found"),
        distinct_codes("diagnosticHypothesis", "leaf").alias("suspected"),
    )
    is_confirmed = array_contains("found", col("leaf_code"))
    # Each hypothesis gets one row per alternative diagnosis, or a single row with a null `pos`.
    outcomes = events.select("found", explode("suspected").alias("leaf_code")).select(
        "leaf_code",
        is_confirmed.alias("confirmed"),
        posexplode_outer(when(~is_confirmed, col("found"))).alias("pos", "instead"),
    )
    pair_counts = outcomes.groupBy("leaf_code", "instead").agg(
        count("instead").alias("events"),
        count_if(col("pos").isNull()).alias("unrefuted"),
        count_if(col("pos") == 0).alias("refuted"),
        count_if("confirmed").alias("confirmed"),
    )
    diagnosed_count = F.sum(col("refuted") + col("confirmed"))
    return pair_counts.groupBy("leaf_code").agg(
        F.sum(col("refuted") + col("unrefuted")).alias("raised"),
        diagnosed_count.alias("diagnosed"),
        F.sum("confirmed").alias("confirmed"),
        try_divide(F.sum("confirmed"), diagnosed_count).alias("confirmation_rate"),
        min_by("instead", struct(-col("events"), "instead")).alias("alternative_code"),
        F.max("events").alias("alternative_events"),
    )


def hypothesis_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per tenant and month by how closely a hypothesis matched a diagnosis.

    The most specific matching level is reported: leaf, block or chapter. The other values
    distinguish mismatches from events with no diagnosis, no hypothesis or neither.
    """
    return measure_agreement(lake.deliveries(spark, data_dir))


def hypothesis_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmation rate and most common alternative for each hypothesis leaf code.

    A low rate with one dominant alternative indicates two conditions that are easily confused.
    """
    return summarize_hypothesis_outcomes(lake.deliveries(spark, data_dir))
