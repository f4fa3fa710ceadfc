"""Mapping of recorded diagnosis codes to the current classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from chartline.operators.code_book import resolve_current_codes
from chartline.operators.joins import broadcast_if_small
from chartline.operators.versions import get_latest_events
from chartline.sources import lake


def recode(deliveries: DataFrame, code_book: DataFrame) -> DataFrame:
    """Map each event's diagnoses to their current codes.

    `status` is 'current', 'recoded', 'unknown' (not in the code book) or 'broken' (the successor
    chain has a cycle or a dangling reference). Chains are resolved once per code, not per mention.
    """
    events = get_latest_events(
        deliveries, col("event.diagnosis.leaf.code").alias("codes")
    )
    mentions = events.select("eventId", posexplode("codes").alias("pos", "leaf_code"))
    hops = col("hops")
    status = when(hops == 0, "current").when(hops > 0, "recoded").otherwise("broken")
    code_mapping = broadcast_if_small(
        resolve_current_codes(code_book).withColumn("status", status)
    )
    return (
        mentions.filter(col("leaf_code").isNotNull())
        .join(code_mapping, "leaf_code", "left")
        .fillna("unknown", "status")
        .select("eventId", "pos", "leaf_code", "status", "current_code", "hops")
    )


def recode_retired_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every event's diagnoses to their current codes in the code book.

    Grouping by `current_code` keeps a time series continuous across code replacements.
    """
    return recode(lake.deliveries(spark, data_dir), lake.code_book(spark, data_dir))
