"""Co-occurrence analysis of complaints and diagnoses within events."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from chartline.functions.conditions import distinct_codes, distinct_complaint_ids
from chartline.functions.text import SEPARATOR
from chartline.operators.graph import connected_components
from chartline.operators.joins import broadcast_if_small
from chartline.operators.versions import get_latest_events
from chartline.sources import lake
from chartline.workspace import checkpoint, checkpoint_and_count


def measure_lift(deliveries: DataFrame, min_events: int = 3) -> DataFrame:
    """Compute confidence and lift for complaint/leaf code pairs in at least `min_events` events."""
    events = get_latest_events(
        deliveries,
        distinct_complaint_ids().alias("ids"),
        distinct_codes("diagnosis", "leaf").alias("codes"),
    )
    is_first_complaint = col("id_pos") == 0
    is_first_code = col("code_pos") == 0
    # Count each event only at its first complaint or code, so all totals can be summed from pairs.
    pair_counts = checkpoint(
        events.select("codes", posexplode("ids").alias("id_pos", "complaint_id"))
        .select(
            "id_pos", "complaint_id", posexplode("codes").alias("code_pos", "leaf_code")
        )
        .groupBy("complaint_id", "leaf_code")
        .agg(
            count("*").alias("events"),
            count_if(is_first_code).alias("for_complaint"),
            count_if(is_first_complaint).alias("for_code"),
            count_if(is_first_complaint & is_first_code).alias("for_all"),
        )
    )
    complaint_counts = pair_counts.groupBy("complaint_id").agg(
        F.sum("for_complaint").alias("complaint_events")
    )
    code_counts = pair_counts.groupBy("leaf_code").agg(
        F.sum("for_code").alias("diagnosis_events")
    )
    total_events = pair_counts.agg(F.sum("for_all")).scalar()
    confidence = col("events") / col("complaint_events")
    return (
        pair_counts.filter(col("events") >= min_events)
        .join(complaint_counts, "complaint_id")
        .join(code_counts, "leaf_code")
        .select(
            "complaint_id",
            "leaf_code",
            "events",
            "complaint_events",
            "diagnosis_events",
            confidence.alias("confidence"),
            (confidence * total_events / col("diagnosis_events")).alias("lift"),
        )
    )


def cluster_diagnoses(
    deliveries: DataFrame, min_events: int = 2, min_percent: int = 2
) -> DataFrame:
    """Cluster leaf codes into the connected components of their co-occurrence graph.

    Two codes share an edge if they co-occur in at least `min_events` events and the Jaccard
    similarity of their event sets is at least `min_percent` percent.
    """
    baskets = checkpoint(
        _build_baskets(deliveries).groupBy("codes").agg(count("*").alias("weight"))
    )
    code_counts = checkpoint(
        baskets.select(explode("codes").alias("leaf_code"), "weight")
        .groupBy("leaf_code")
        .agg(F.sum("weight").alias("events"))
    )
    edges = checkpoint(
        _build_cooccurrence_edges(baskets, code_counts, min_events, min_percent)
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("leaf_code"))
        .groupBy("leaf_code")
        .agg(count("*").alias("links"))
    )
    components = connected_components(edges).toDF("leaf_code", "component")
    clusters = components.groupBy("component").agg(
        F.min("leaf_code").alias("cluster_code"), count("*").alias("cluster_size")
    )
    clustered_codes = components.join(clusters, "component").join(degrees, "leaf_code")
    return code_counts.join(clustered_codes, "leaf_code", "left").select(
        "leaf_code",
        "events",
        coalesce("links", lit(0)).alias("links"),
        coalesce("cluster_code", "leaf_code").alias("cluster_code"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def mine_diagnosis_sets(
    deliveries: DataFrame, min_events: int = 3, support_denominator: int = 2000
) -> DataFrame:
    """Mine frequent itemsets of two or more leaf codes.

    An itemset must occur in at least `min_events` events and have a support of at least
    1 / `support_denominator`. FP-growth merges shared prefixes in each task and avoids candidate
    generation.
    """
    baskets, total_events = checkpoint_and_count(_build_baskets(deliveries))
    min_count = max(min_events, math.ceil(total_events / support_denominator))
    # Subtract 0.5 so that FPGrowth's rounding up cannot make the required count one too high.
    min_support = min(1.0, (min_count - 0.5) / max(total_events, 1))
    itemsets = (
        FPGrowth(itemsCol="codes", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), SEPARATOR).alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("events"),
        (col("freq") / total_events).alias("support"),
    )


def complaint_diagnosis_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between complaints and diagnoses, over events that have both.

    Confidence is the fraction of a complaint's events that include the diagnosis. Lift divides it
    by the diagnosis's overall frequency, so that common diagnoses do not dominate the rankings.
    """
    return measure_lift(lake.deliveries(spark, data_dir))


def diagnosis_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every leaf code to a cluster of frequently co-occurring codes.

    Clusters can span code book chapters. Each is labelled with its smallest code.
    """
    return cluster_diagnoses(lake.deliveries(spark, data_dir))


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of leaf codes, which represent common comorbidity patterns."""
    return mine_diagnosis_sets(lake.deliveries(spark, data_dir))


def _build_baskets(deliveries: DataFrame) -> DataFrame:
    """Return the sorted leaf `codes` of each event that has a diagnosis."""
    events = get_latest_events(
        deliveries, sort_array(distinct_codes("diagnosis", "leaf")).alias("codes")
    )
    return events.select("codes").filter(size("codes") > 0)


def _build_cooccurrence_edges(
    baskets: DataFrame, code_counts: DataFrame, min_events: int, min_percent: int
) -> DataFrame:
    """Return the code pairs (a, b) that meet the co-occurrence and Jaccard thresholds.

    Pairs are generated only within a basket, and identical baskets are already aggregated.
    Infrequent codes are pruned before pair generation, and pairs whose frequencies differ too much
    to reach the Jaccard threshold are pruned before aggregation. Neither step drops a valid edge.
    """
    frequent_codes = broadcast_if_small(code_counts.filter(col("events") >= min_events))
    later_codes = F.slice("codes", col("pos") + 2, size("codes"))
    smaller_count = least("a_events", "b_events")
    larger_count = greatest("a_events", "b_events")
    pair_counts = (
        baskets.filter(size("codes") > 1)
        .select("codes", "weight", posexplode("codes").alias("pos", "a"))
        .join(frequent_codes.toDF("a", "a_events"), "a")
        .select("a", "a_events", "weight", explode(later_codes).alias("b"))
        .join(frequent_codes.toDF("b", "b_events"), "b")
        .filter(smaller_count * 100 >= larger_count * min_percent)
        .groupBy("a", "b", "a_events", "b_events")
        .agg(F.sum("weight").alias("both"))
    )
    union_count = col("a_events") + col("b_events") - col("both")
    meets_thresholds = (col("both") >= min_events) & (
        col("both") * 100 >= union_count * min_percent
    )
    return pair_counts.filter(meets_thresholds).select("a", "b")
