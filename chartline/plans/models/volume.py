"""Forecast daily delivery volume per tenant.

Most tenants have too little data to fit their own trend. Trend and weekly seasonality are
therefore fitted on the whole feed, then allocated by each tenant's share of that weekday. The full
history is used, with exponentially decaying weights for older weeks.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from chartline.plans.models.evaluation import save_evaluation_metrics
from chartline.sources import lake
from chartline.workspace import Workspace, checkpoint, create_scratch_workspace

FORECAST_FROM = date(2024, 5, 1)

_DAYS_PER_WEEK = 7
_HALF_LIFE_WEEKS = 8
# A tenant needs about this many deliveries on a weekday for its seasonality to outweigh the feed's.
_SHRINKAGE = 400


def count_daily_volume(deliveries: DataFrame) -> DataFrame:
    """Count distinct deliveries per tenant and landing date."""
    return (
        deliveries.filter(col("tenantId").isNotNull())
        .groupBy("tenantId", col("landed_at").cast("date").alias("day"))
        .agg(count_distinct("delivery_id").alias("deliveries"))
    )


def forecast_volume(
    daily_counts: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily volume from `start` for each previously seen tenant, using only prior days."""
    age = datediff(lit(start), "day") - 1
    history = daily_counts.withColumn("age", age).filter(col("age") >= 0)

    # Row w of the matrix is the week that ended w weeks ago, starting on the weekday of `start`.
    # The collect returns one row per day, so its size is bounded by the date range.
    totals_by_age = dict(history.groupBy("age").sum("deliveries").collect())
    volume_matrix = np.zeros(
        (max(totals_by_age, default=0) // _DAYS_PER_WEEK + 1, _DAYS_PER_WEEK)
    )
    for days_ago, total in totals_by_age.items():
        volume_matrix[
            days_ago // _DAYS_PER_WEEK, _DAYS_PER_WEEK - 1 - days_ago % _DAYS_PER_WEEK
        ] = total
    decay_weights = 0.5 ** (np.arange(len(volume_matrix)) / _HALF_LIFE_WEEKS)
    feed_by_weekday = decay_weights @ volume_matrix

    weighted_count = col("deliveries") * F.pow(
        0.5, floor(col("age") / _DAYS_PER_WEEK) / _HALF_LIFE_WEEKS
    )
    weekday = _DAYS_PER_WEEK - 1 - col("age") % _DAYS_PER_WEEK
    weekday_sums = (
        F.sum(when(weekday == day, weighted_count).otherwise(0.0))
        for day in range(_DAYS_PER_WEEK)
    )
    tenant_stats = history.groupBy("tenantId").agg(
        array(*weekday_sums).alias("by_weekday"),
        try_divide(F.sum(weighted_count), lit(float(feed_by_weekday.sum()))).alias(
            "share"
        ),
    )

    feed_forecast = lit(
        _forecast_total_volume(volume_matrix, decay_weights, horizon_days).tolist()
    )
    tenant_days = tenant_stats.select(
        "*", posexplode(feed_forecast).alias("ahead", "total")
    )
    tenant_volume, feed_volume = (
        values[col("ahead") % _DAYS_PER_WEEK]
        for values in (col("by_weekday"), lit(feed_by_weekday.tolist()))
    )
    share = (tenant_volume + _SHRINKAGE) / (
        feed_volume + try_divide(lit(_SHRINKAGE), "share")
    )
    return tenant_days.select(
        "tenantId",
        date_add(lit(start), col("ahead")).alias("forecast_date"),
        coalesce(share * col("total"), lit(0.0)).alias("forecast"),
    )


def backtest_volume(
    deliveries: DataFrame,
    workspace: Workspace,
    start: date = FORECAST_FROM,
    horizon_days: int = 14,
) -> DataFrame:
    """Return the forecast alongside the actual counts.

    Saves the volume_evaluation table to the workspace, which compares the squared error with that
    of a seasonal naive baseline (repeating the last week).
    """
    daily_counts = checkpoint(count_daily_volume(deliveries))
    baseline_date = date_add(
        lit(start - timedelta(_DAYS_PER_WEEK)), _days_since(start) % _DAYS_PER_WEEK
    )
    actuals = daily_counts.toDF("tenantId", "forecast_date", "actual")
    comparison = (
        forecast_volume(daily_counts, start, horizon_days)
        .withColumn("day", baseline_date)
        .join(actuals, ["tenantId", "forecast_date"], "left")
        .join(
            daily_counts.toDF("tenantId", "day", "repeated"),
            ["tenantId", "day"],
            "left",
        )
        .fillna(0, ["actual", "repeated"])
    )

    def squared_error(prediction_column: str) -> Column:
        return F.sum(F.pow(col(prediction_column) - col("actual"), 2))

    metrics = comparison.agg(
        F.sum("actual").alias("actual"),
        F.sum("forecast").alias("forecast"),
        squared_error("forecast").alias("squared_error"),
        squared_error("repeated").alias("baseline_squared_error"),
    )
    save_evaluation_metrics(workspace, "volume_evaluation", metrics)
    return comparison.select("tenantId", "forecast_date", "actual", "forecast")


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return forecast and actual daily deliveries per tenant over a two-week horizon.

    The total indicates the required ingestion capacity. A tenant far below its forecast has
    probably stopped sending.
    """
    workspace = workspace or create_scratch_workspace(spark, "volume")
    return backtest_volume(lake.deliveries(spark, data_dir), workspace)


def _days_since(start: date) -> Column:
    return datediff("forecast_date", lit(start))


def _forecast_total_volume(
    volume_matrix: np.ndarray, decay_weights: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Extrapolate weekly totals with a linear trend and distribute them across weekdays.

    Weeks with no deliveries are excluded from the fit because they reflect outages, not demand.
    The oldest active week may be partial, so it is also excluded unless it is the only one.
    """
    active_weeks = np.flatnonzero(volume_matrix.sum(axis=1) * decay_weights)
    if not active_weeks.size:
        return np.zeros(horizon_days)
    fit_weeks = active_weeks[: max(active_weeks.size - 1, 1)]
    volume_matrix = volume_matrix[fit_weeks]
    decay_weights = decay_weights[fit_weeks] / decay_weights[fit_weeks[0]]
    trend = np.polyfit(
        -fit_weeks,
        volume_matrix.sum(axis=1),
        int(fit_weeks.size >= 4),
        w=np.sqrt(decay_weights),
    )
    seasonality = decay_weights @ volume_matrix
    days_ahead = np.arange(horizon_days)
    return (
        np.maximum(np.polyval(trend, days_ahead // _DAYS_PER_WEEK), 0)
        * seasonality[days_ahead % _DAYS_PER_WEEK]
        / seasonality.sum()
    )
