"""Tests comparing sketch estimates with exact results."""

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, struct

from chartline.plans.analytics import sketches
from chartline.plans.records.times import normalize_updated_at
from tests.support.builders import condition, delivery, create_df
from tests.support.compare import run_sql, values_of


def test_empty_event_id_counts_as_distinct_event(spark):
    sketches_df = sketches.build_event_sketches(create_df(spark, [delivery(1, "")]))
    assert (
        values_of(sketches.estimate_distinct_events(sketches_df), "approx_events")
        == [1] * 4
    )


def assert_quantiles(row, lags):
    assert row["deliveries"] == len(lags)
    for percentile in (50, 90, 99):
        estimate = row[f"p{percentile}_seconds"]
        assert estimate in lags
        assert sum(lag < estimate for lag in lags) <= (percentile + 0.5) / 100 * len(
            lags
        )
        assert sum(lag <= estimate for lag in lags) >= (percentile - 0.5) / 100 * len(
            lags
        )


def test_lag_quantiles_stay_accurate_after_sketch_compression(spark):
    feed_df = spark.range(200_000, numPartitions=16).selectExpr(
        "id AS delivery_id",
        "1 AS tenantId",
        "'2024-01-01T00:00:00Z' AS updatedAt",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * 7919 % 200000) AS landed_at",
    )
    assert_quantiles(sketches.estimate_lag(feed_df).first(), range(200_000))


def assert_common_profiles(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row[:3]: row.approx_rows for row in result_rows}
    assert {row.total_rows for row in result_rows} == {total}
    assert estimates.keys() >= {
        profile for profile, count in exact_counts.items() if count >= total / 1000
    }
    for profile, estimate in estimates.items():
        assert exact_counts[profile] >= total / 2000
        assert abs(estimate - exact_counts[profile]) <= total / 2000


def test_sketch_finds_all_frequent_profiles(spark, any_lake):
    exact_rows = run_sql(
        """
        SELECT event.complaints[1].id AS a, event.diagnosticHypothesis[1].leaf.code AS b,
            event.diagnosis[1].leaf.code AS c, count(*) AS n
        FROM timeline_events WHERE a NOTNULL AND b NOTNULL AND c NOTNULL GROUP BY ALL
        """,
        any_lake,
    )
    result_rows = sketches.approx_frequent_case_profiles(spark, any_lake).collect()
    assert_common_profiles(
        result_rows, {(row["a"], row["b"], row["c"]): row["n"] for row in exact_rows}
    )


def test_frequent_profiles_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    base_delivery = delivery(
        1, diagnosis=[condition(1)], diagnosticHypothesis=[condition(2)]
    )
    row_numbers = sequence(lit(1), lit(400_000))
    numbered_df = create_df(spark, [base_delivery]).withColumn(
        "n", explode(row_numbers)
    )
    complaint_id = expr(
        "CASE WHEN n % 3 = 0 THEN 0 WHEN n % 3 = 1 THEN -(n % 331) ELSE n END"
    )
    feed_df = numbered_df.repartition(5).withColumn(
        "event",
        col("event").withField("complaints", array(struct(complaint_id.alias("id")))),
    )
    counts = feed_df.groupBy(complaint_id).count().collect()
    exact_counts = {(key, "L2", "L1"): count for key, count in counts}
    assert_common_profiles(
        sketches.estimate_common_profiles(feed_df).collect(), exact_counts
    )
