"""Impute missing severity from the complaints and the appointment type.

Severity is ordinal, so an additive model estimates a position on the scale: the global mean plus
effects for the appointment type, the chief complaint and each additional complaint. The model is
fitted from one table of counts and is itself a small table, so scoring is a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    rint,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from chartline.functions.conditions import distinct_values
from chartline.operators.joins import broadcast_if_small, null_safe_join
from chartline.operators.versions import get_latest_events
from chartline.plans.models.evaluation import (
    TRAINED_UNTIL,
    is_dated_before,
    save_evaluation_metrics,
)
from chartline.sources import lake
from chartline.workspace import Workspace, checkpoint, create_scratch_workspace

_SCALAR_FEATURES = ("appointment_id", "complaint_id")
_ADDITIONAL_COMPLAINTS_COLUMN = "further_complaint_ids"
_FEATURES = (*_SCALAR_FEATURES, _ADDITIONAL_COMPLAINTS_COLUMN)
# Pseudo-counts that shrink each effect towards zero, as if this many average events were added. An
# additional complaint only refines the chief complaint, so it requires more evidence.
_SHRINKAGE, _FURTHER_SHRINKAGE = 0.5, 20


def build_severity_features(deliveries_df: DataFrame) -> DataFrame:
    """Return each event's date, severity label and model features."""
    complaint_ids = distinct_values(col("event.complaints.id"), "bigint")
    return get_latest_events(
        deliveries_df,
        col("event.severity.id").alias("severity_id"),
        col("event.recordAppointmentType.id").alias("appointment_id"),
        get(complaint_ids, 0).alias("complaint_id"),
        F.filter(complaint_ids, lambda _, index: index > 0).alias(
            _ADDITIONAL_COMPLAINTS_COLUMN
        ),
    ).select("eventId", "event_date", "severity_id", *_FEATURES)


def fit_severity(train_df: DataFrame) -> DataFrame:
    """Fit the model and return it as rows of (term, id, weight).

    The 'severity_id' term lists the severity levels, weighted by their share of the events. The
    other terms are features, weighted by their effect; a null id is treated as its own category.
    """
    counts_df = checkpoint(
        train_df.groupBy("severity_id", *_FEATURES).agg(count("*").alias("events"))
    )
    share = col("events") / counts_df.agg(F.sum("events")).scalar()
    levels_df = counts_df.groupBy("severity_id").agg(F.sum("events").alias("events"))
    model_df = _to_model_terms(levels_df.withColumn("weight", share), "severity_id")
    scale, mean = _get_severity_scale(model_df)

    counts_df = counts_df.withColumn(
        "residual", array_position(scale, col("severity_id")) - 1 - mean
    )
    for feature in _SCALAR_FEATURES:
        effects_df = counts_df.groupBy(feature).agg(_regularized_weight(_SHRINKAGE))
        model_df = model_df.unionByName(_to_model_terms(effects_df, feature))
        counts_df = null_safe_join(counts_df, effects_df, [feature])
        counts_df = counts_df.withColumn(
            "residual", col("residual") - col("weight")
        ).drop("weight")

    # Split the remaining residual evenly across an event's additional complaints.
    residual_share = try_divide("residual", size(_ADDITIONAL_COMPLAINTS_COLUMN))
    exploded_df = counts_df.withColumn("residual", residual_share).withColumn(
        _ADDITIONAL_COMPLAINTS_COLUMN, explode(_ADDITIONAL_COMPLAINTS_COLUMN)
    )
    effects_df = exploded_df.groupBy(_ADDITIONAL_COMPLAINTS_COLUMN).agg(
        _regularized_weight(_FURTHER_SHRINKAGE)
    )
    return model_df.unionByName(
        _to_model_terms(effects_df, _ADDITIONAL_COMPLAINTS_COLUMN)
    )


def score_severity(events_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add predicted_severity_id, the nearest severity level. Unseen categories have no effect."""

    def build_term(name: str, value: Column) -> Column:
        return struct(lit(name).alias("term"), value.alias("id"))

    scalar_terms = array(*(build_term(name, col(name)) for name in _SCALAR_FEATURES))
    additional_terms = transform(
        _ADDITIONAL_COMPLAINTS_COLUMN,
        lambda value: build_term(_ADDITIONAL_COMPLAINTS_COLUMN, value),
    )
    terms_df = events_df.select("*", inline(concat(scalar_terms, additional_terms)))
    weighted_df = null_safe_join(
        terms_df, broadcast_if_small(model_df), ["term", "id"], "left"
    )

    scale, mean = _get_severity_scale(model_df)
    # Decimal sums are order-independent, so identical features always round to the same level.
    score = mean + zeroifnull(F.sum(col("weight").cast("decimal(18, 9)")))
    level_index = greatest(least(rint(score).cast("int"), size(scale) - 1), lit(0))
    return weighted_df.groupBy(*events_df.columns).agg(
        get(scale, level_index).alias("predicted_severity_id")
    )


def train_and_predict(
    deliveries_df: DataFrame, workspace: Workspace, cutoff_date: date = TRAINED_UNTIL
) -> DataFrame:
    """Train on labelled events before `cutoff_date` and predict severity for all other events.

    Saves the severity_model and severity_evaluation tables to the workspace.
    """
    events_df = checkpoint(build_severity_features(deliveries_df))
    has_label = col("severity_id").isNotNull()
    is_train = has_label & is_dated_before(cutoff_date)
    model_df = workspace.save(
        "severity_model", fit_severity(events_df.filter(is_train))
    )
    predictions_df = score_severity(events_df.filter(~is_train), model_df)

    levels_df = model_df.filter(col("term") == "severity_id")
    majority_class = levels_df.agg(min_by("id", struct(-col("weight"), "id"))).scalar()
    test_df = predictions_df.filter(has_label).withColumn("commonest", majority_class)

    def compute_accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("severity_id")).cast("int"))

    metrics_df = test_df.agg(
        count("*").alias("test_events"),
        compute_accuracy("predicted_severity_id").alias("accuracy"),
        compute_accuracy("commonest").alias("baseline_accuracy"),
    )
    save_evaluation_metrics(workspace, "severity_evaluation", metrics_df)
    split = when(has_label, "test").otherwise("missing")
    return predictions_df.select(
        "eventId", split.alias("split"), "severity_id", "predicted_severity_id"
    )


def predict_severity(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Impute the severity of events that were never triaged, so they can be included in counts.

    These events form the 'missing' split. Triaged events held out from training form the 'test'
    split, which shows how reliable the predictions are.
    """
    workspace = workspace or create_scratch_workspace(spark, "severity")
    return train_and_predict(lake.deliveries(spark, data_dir), workspace)


def _regularized_weight(shrinkage: float) -> Column:
    residual_sum = F.sum(col("residual") * col("events"))
    return (residual_sum / (F.sum("events") + shrinkage)).alias("weight")


def _to_model_terms(weights_df: DataFrame, term: str) -> DataFrame:
    return weights_df.select(lit(term).alias("term"), col(term).alias("id"), "weight")


def _get_severity_scale(model_df: DataFrame) -> tuple[Column, float]:
    """Return the sorted severity levels (few enough to collect) and the events' mean level index."""
    levels = sorted(
        model_df.filter(col("term") == "severity_id").select("id", "weight").collect()
    )
    mean = sum((index * share for index, (_, share) in enumerate(levels)), 0.0)
    return lit([level for level, _ in levels]).cast("array<bigint>"), mean
