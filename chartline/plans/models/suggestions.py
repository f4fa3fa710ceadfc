"""Suggest diagnosis blocks from an event's complaints.

A block's score is the sum of its training co-occurrence rates with each of the event's
complaints. Every block that co-occurred with one of them is scored, with no candidate pruning.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from chartline.functions.conditions import distinct_codes, distinct_complaint_ids
from chartline.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    null_safe_join,
)
from chartline.operators.ranking import top_n_per_group
from chartline.operators.versions import get_latest_events
from chartline.plans.models.evaluation import (
    TRAINED_UNTIL,
    is_dated_before,
    save_evaluation_metrics,
)
from chartline.sources import lake
from chartline.workspace import Workspace, checkpoint, create_scratch_workspace

MAX_SUGGESTIONS = 5
# Target number of weight rows each task aggregates and ranks, regardless of complaint set count.
WEIGHTS_PER_TASK = 1_000_000
# Store rates as fixed-point integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 10**9
# Pseudo-count of events without the block, which shrinks the rates of rare complaints.
_SHRINKAGE = 2


def build_suggestion_features(deliveries: DataFrame) -> DataFrame:
    """Return the `complaints` and diagnosis `blocks` of each dated event that has a complaint."""
    events = get_latest_events(
        deliveries,
        distinct_complaint_ids().alias("complaints"),
        distinct_codes("diagnosis", "block").alias("blocks"),
    )
    is_usable = col("event_date").isNotNull() & (size("complaints") > 0)
    return events.filter(is_usable).select(
        "eventId", "event_date", "complaints", "blocks"
    )


def fit_suggestions(training_events: DataFrame) -> DataFrame:
    """Fit the model and return it as (complaint_id, block_code, weight) rows.

    Rows with a null complaint_id hold the most frequent blocks. They apply to every event with
    minimal weight, as a fallback when its complaints yield too few suggestions.
    """
    labels = training_events.select(
        "complaints", posexplode("blocks").alias("pos", "block_code")
    )
    pair_counts = (
        labels.withColumn("complaint_id", explode("complaints"))
        .groupBy("complaint_id", "block_code")
        .agg(
            count("*").alias("events"),
            count_if(col("pos") == 0).alias("first_of_events"),
        )
    )
    diagnosed_count = F.sum("first_of_events").over(Window.partitionBy("complaint_id"))
    weight = ceil(col("events") / (diagnosed_count + _SHRINKAGE) * _WEIGHT_SCALE)
    learned_weights = pair_counts.select(
        "complaint_id", "block_code", weight.alias("weight")
    )

    block_ranks = labels.groupBy("block_code").agg((-count("*")).alias("rank"))
    sorted_blocks = sort_array(collect_list(struct("rank", "block_code")))["block_code"]
    fallback_weights = (
        block_ranks.orderBy("rank", "block_code")
        .limit(MAX_SUGGESTIONS)
        .agg(sorted_blocks.alias("blocks"))
        .select(posexplode("blocks").alias("pos", "block_code"))
        .select("block_code", (MAX_SUGGESTIONS - col("pos")).alias("weight"))
    )
    return learned_weights.unionByName(fallback_weights, allowMissingColumns=True)


def predict_suggestions(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add `suggested`, the top blocks by score. Each distinct complaint set is scored once."""
    distinct_sets = events.select("complaints").distinct()
    complaint_sets = checkpoint(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    )
    weights = _join_complaint_set_weights(complaint_sets, model)
    scores = weights.groupBy("set_id", "block_code").agg(F.sum("weight").alias("score"))
    top_blocks = top_n_per_group(
        scores, ["set_id"], [desc("score"), "block_code"], MAX_SUGGESTIONS, "place"
    )
    sorted_blocks = sort_array(collect_list(struct("place", "block_code")))[
        "block_code"
    ]
    blocks_by_set = top_blocks.groupBy("set_id").agg(sorted_blocks.alias("suggested"))
    predictions = checkpoint(
        complaint_sets.join(blocks_by_set, "set_id").drop("set_id")
    )
    return events.join(broadcast_if_small(predictions), "complaints")


def _join_complaint_set_weights(
    complaint_sets: DataFrame, model: DataFrame
) -> DataFrame:
    """Join each complaint set to its model weights, partitioned by set_id.

    A set of a few bytes fans out to hundreds of rows, so the partition count is derived from the
    number of rows the join will produce.
    """
    join_keys = ["complaint_id"]
    complaint_id = explode(array_append("complaints", lit(None))).alias("complaint_id")
    exploded_sets = complaint_sets.select("set_id", complaint_id)
    key_counts = null_safe_join(
        exploded_sets.groupBy(join_keys).agg(count("*").alias("sets")),
        model.groupBy(join_keys).agg(count("*").alias("blocks")),
        join_keys,
    )
    num_weights = key_counts.agg(F.sum(col("sets") * col("blocks"))).first()[0] or 0
    parallelism = complaint_sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_weights / WEIGHTS_PER_TASK))
    if is_broadcastable(model):
        return null_safe_join(
            exploded_sets.repartition(num_partitions, "set_id"),
            broadcast(model),
            join_keys,
        )
    return null_safe_join(exploded_sets, model, join_keys).repartition(
        num_partitions, "set_id"
    )


def train_and_suggest(
    deliveries: DataFrame, workspace: Workspace, cutoff_date: date = TRAINED_UNTIL
) -> DataFrame:
    """Train on events before `cutoff_date` and return ranked suggestions for the rest.

    Saves the suggestion_model and suggestion_evaluation tables to the workspace.
    """
    events = checkpoint(build_suggestion_features(deliveries))
    model = workspace.save(
        "suggestion_model", fit_suggestions(events.filter(is_dated_before(cutoff_date)))
    )
    suggestions = predict_suggestions(
        events.filter(~is_dated_before(cutoff_date)), model
    )

    baseline = model.filter(col("complaint_id").isNull()).agg(
        collect_list("block_code")
    )
    test_events = suggestions.filter(size("blocks") > 0).withColumn(
        "commonest", baseline.scalar()
    )

    def hit_rate(prediction_column: str) -> Column:
        return avg(arrays_overlap("blocks", prediction_column).cast("int"))

    metrics = test_events.agg(
        count("*").alias("test_events"),
        hit_rate("suggested").alias("hit_rate"),
        hit_rate("commonest").alias("baseline_hit_rate"),
    )
    save_evaluation_metrics(workspace, "suggestion_evaluation", metrics)
    ranked = suggestions.select(
        "eventId", posexplode("suggested").alias("place", "block_code")
    )
    return ranked.withColumn("place", col("place") + 1)


def suggest_diagnosis_blocks(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Suggest for each recent event the five blocks most often diagnosed for its complaints.

    The shortlist saves clinicians from searching the whole code book for a hypothesis.
    """
    workspace = workspace or create_scratch_workspace(spark, "suggestions")
    return train_and_suggest(lake.deliveries(spark, data_dir), workspace)
