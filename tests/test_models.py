"""Tests for model predictions on holdout data and for data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from chartline.plans.models import segments, severity, suggestions, volume
from chartline.sources import lake
from tests.support.builders import condition, delivery, create_df
from tests.support.compare import assert_same_rows, run_sql, values_of

EVENTS_SQL = """
    SELECT eventId, tenantId, event_date, event.severity.id AS severity_id, complaint_ids, blocks,
        chapters, coalesce(event_date < DATE '2024-03-01', false) AS early
    FROM latest_rows
"""


def overwrite_holdout_labels(deliveries_df, field, value):
    """Overwrite a field's non-null values in versions dated after the training period."""
    has_holdout_label = (
        col("updatedAt").rlike("^2024-0?[3-9]-") & col(f"event.{field}").isNotNull()
    )
    updated_event = when(
        has_holdout_label, col("event").withField(field, value)
    ).otherwise(col("event"))
    return deliveries_df.withColumn("event", updated_event)


def test_additional_complaint_can_change_predicted_severity(spark, workspace):
    def make_visit(
        delivery_id: int, day: str, complaint_ids: list[int], **fields
    ) -> dict:
        complaints = [{"id": complaint_id} for complaint_id in complaint_ids]
        return delivery(
            delivery_id, f"e{delivery_id}", 1, day, complaints=complaints, **fields
        )

    examples = [([1], 1), ([1, 3], 1), ([1, 2], 5)] * 50
    feed = [
        make_visit(n, "2024-01-01", ids, severity={"id": label})
        for n, (ids, label) in enumerate(examples)
    ]
    feed += [
        make_visit(900 + n, "2024-04-01", ids)
        for n, ids in enumerate([[1], [1, 3], [1, 7, 2]])
    ]
    predictions_df = severity.train_and_predict(create_df(spark, feed), workspace)
    assert values_of(predictions_df, "eventId", "predicted_severity_id") == [
        ("e900", 1),
        ("e901", 1),
        ("e902", 5),
    ]


def test_predicted_severity_is_null_without_training_data(spark, workspace):
    predictions_df = severity.train_and_predict(
        create_df(spark, [delivery(1, severity={"id": 2})]), workspace
    )
    assert values_of(predictions_df, "split", "predicted_severity_id") == [
        ("test", None)
    ]


def test_unseen_complaint_falls_back_to_available_blocks(spark, workspace):
    seen = {"complaints": [{"id": 1}]}
    unseen = {"complaints": [{"id": 2}]}
    feed = [
        delivery(
            1, "a", 1, "2024-01-01", diagnosis=[condition(1), condition(2)], **seen
        ),
        delivery(2, "b", 1, "2024-01-01", diagnosis=[condition(2)], **seen),
        delivery(3, "c", 1, "2024-03-01", **unseen),
    ]
    suggestions_df = suggestions.train_and_suggest(create_df(spark, feed), workspace)
    assert values_of(suggestions_df, "eventId", "place", "block_code") == [
        ("c", 1, "B2"),
        ("c", 2, "B1"),
    ]


@pytest.mark.parametrize("profiles", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(
    spark, workspace, profiles
):
    feed = [
        delivery(
            tenant,
            f"e{tenant}",
            tenant,
            diagnosis=[condition(min(tenant, profiles - 1))],
        )
        for tenant in range(40)
    ]
    segments_df = segments.segment_tenants(
        create_df(spark, feed), workspace, min_events=1
    )
    assert set(values_of(segments_df, "segment")) == set(range(min(profiles, 5)))


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_lake, workspace
):
    daily_counts_sql = """
        SELECT tenantId, landed_at::DATE AS day, count(DISTINCT delivery_id) AS n
        FROM timeline_events WHERE tenantId IS NOT NULL GROUP BY ALL
    """
    rows = run_sql(daily_counts_sql, sample_lake)
    counts = Counter({(row["tenantId"], row["day"]): row["n"] for row in rows})
    start = date(2024, 5, 1)
    feed_df = lake.deliveries(spark, sample_lake)
    tenants = sorted({tenant for tenant, day in counts if day < start})
    keys = [
        (tenant, start + timedelta(offset))
        for tenant in tenants
        for offset in range(14)
    ]

    backtest_rows = sorted(volume.backtest_volume(feed_df, workspace).collect())
    assert [row[:3] for row in backtest_rows] == [(*key, counts[key]) for key in keys]
    actual, forecast = np.array([row[2:] for row in backtest_rows]).T
    baseline = [
        counts[tenant, start + timedelta((day - start).days % 7 - 7)]
        for tenant, day in keys
    ]
    metrics = {
        "actual": actual.sum(),
        "forecast": forecast.sum(),
        "squared_error": ((forecast - actual) ** 2).sum(),
        "baseline_squared_error": ((baseline - actual) ** 2).sum(),
    }
    assert_same_rows(workspace.table("volume_evaluation").read(), [metrics])
    assert metrics["squared_error"] < metrics["baseline_squared_error"]
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.15
    )

    no_holdout_df = volume.backtest_volume(
        feed_df.filter("landed_at < '2024-05-01'"), workspace
    )
    assert [row.forecast for row in sorted(no_holdout_df.collect())] == pytest.approx(
        forecast
    )


@pytest.mark.parametrize("weeks", [1, 2, 40])
def test_forecast_preserves_weekly_seasonality(spark, weeks):
    def get_daily_count(day: date) -> int:
        return 100 * day.weekday()

    start = date(2024, 5, 1)
    days = [start - timedelta(lag) for lag in range(1, 7 * weeks + 1)]
    rows = [(1, day, get_daily_count(day)) for day in days if get_daily_count(day)] + [
        (2, date(2020, 1, 1), 5)
    ]
    daily_df = spark.createDataFrame(
        rows, "tenantId bigint, day date, deliveries bigint"
    )
    forecast_rows = volume.forecast_volume(daily_df, start).collect()
    assert len(forecast_rows) == 28
    for row in forecast_rows:
        expected = get_daily_count(row.forecast_date) if row.tenantId == 1 else 0
        assert row.forecast == pytest.approx(expected, abs=1e-6)


def test_history_older_than_six_months_affects_forecast(spark):
    def forecast_total(old_count: int) -> float:
        rows = [
            (1, start - timedelta(lag), old_count if lag > 190 else 100)
            for lag in range(1, 400)
        ]
        daily_df = spark.createDataFrame(
            rows, "tenantId bigint, day date, deliveries bigint"
        )
        return sum(values_of(volume.forecast_volume(daily_df, start), "forecast"))

    start = date(2024, 5, 1)
    assert forecast_total(100) == pytest.approx(1400)
    assert forecast_total(10) > 1450
