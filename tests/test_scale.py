"""Scalability tests for shuffle counts, column pruning and hot key skew."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from chartline.operators import joins
from chartline.operators.balance import repartition_for_write, ensure_parallelism
from chartline.operators.flatten import flatten
from chartline.operators.versions import dated
from chartline.plans.ingest import merge
from chartline.plans.reports.monthly import build_report
from chartline.plans.reports.scope import DEFAULT_REPORT_SCOPE
from chartline.queries import find_queries
from chartline.schemas import MONTH
from chartline.sinks.merge import plan_merge
from chartline.sources import lake
from chartline.sources.documents import (
    filter_invalid_files,
    explode_documents,
    parse_files,
)
from chartline.sources.folder import read_folder
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    condition,
    delivery,
    document,
    create_df,
    write_folder,
    write_lake,
)
from tests.support.compare import values_of
from tests.support.plans import (
    fields_read,
    count_files_read,
    max_shuffle_partition_rows,
    find_operators,
)

QUERIES = find_queries()
HOT_ROWS = 6000


@pytest.fixture(scope="module")
def hot_lake(tmp_path_factory) -> str:
    """Build a skewed lake on top of the edge-case tables.

    Versions of one event, retries of one delivery and distinct events with identical payloads
    each make up nearly a third of the rows.
    """
    visit = {
        "severity": {"id": 3},
        "complaints": [{"id": 1}],
        "diagnosis": [condition(4), condition(40)],
        "diagnosticHypothesis": [condition(2)],
    }
    tables = generate_edge_case_tables()
    for i in range(HOT_ROWS):
        updated_at = f"{datetime(2024, 3, 5, 10) + timedelta(milliseconds=i):%FT%T.%fZ}"
        tables["timeline_events"] += [
            delivery(10_000 + i, "stuck", 33, updated_at, diagnosis=[condition(i % 3)]),
            delivery(20_000, "retried", **visit),
            delivery(30_000 + i, f"like {i}", **visit),
        ]
    return write_lake(tmp_path_factory.mktemp("hot"), **tables)


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_skew_metric_detects_hot_key(unaided, hot_lake):
    repartitioned_df = lake.deliveries(unaided, hot_lake).repartition("eventId")
    assert max_shuffle_partition_rows(repartitioned_df) > HOT_ROWS / 2


def test_only_skewed_month_is_written_by_multiple_tasks(unaided, hot_lake):
    df = repartition_for_write(dated(lake.deliveries(unaided, hot_lake)), MONTH)
    task_counts_df = (
        df.select(*MONTH, spark_partition_id()).distinct().groupBy(*MONTH).count()
    )
    assert values_of(task_counts_df.filter("count > 1"), *MONTH) == [(2024, 3)]


@pytest.mark.parametrize(
    "limit, join", [(100, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(unaided, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = unaided.range(10).join(joins.broadcast_if_small(unaided.range(3)), "id")
    assert find_operators(joined_df, join)
    assert values_of(joined_df, "id") == [0, 1, 2]


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(scan_df) is scan_df


def test_parsing_and_flattening_shuffle_only_the_file_listing(spark, tmp_path):
    parsed_df = parse_files(
        read_folder(spark, write_folder(tmp_path, {"a": document()}))
    )
    (shuffle,) = find_operators(flatten(explode_documents(parsed_df)), "Exchange")
    assert list(shuffle.schema().names()) == ["path", "modified_at", "size"]


def test_filtering_parsed_files_does_not_parse_them_again(spark, tmp_path):
    def count_json_parses(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    parsed_df = parse_files(
        read_folder(spark, write_folder(tmp_path, {"a": document()}))
    )
    assert (
        count_json_parses(filter_invalid_files(parsed_df).filter("size(documents) > 0"))
        == count_json_parses(parsed_df)
        == 4
    )


def test_report_shuffles_once_and_does_not_explode_rows(spark, hot_lake):
    report_df = build_report(lake.deliveries(spark, hot_lake), DEFAULT_REPORT_SCOPE)
    assert len(find_operators(report_df, "Exchange")) == 1
    assert not find_operators(report_df, "Generate")


@pytest.mark.parametrize("name", ["diagnosis_changes", "cross_tenant_events"])
def test_non_skewed_events_are_shuffled_once(spark, awkward_lake, name):
    assert len(find_operators(QUERIES[name](spark, awkward_lake), "Exchange")) == 1


def test_restore_shuffles_records_once(unaided, awkward_lake):
    restored_df = QUERIES["restore_nested_records"](unaided, awkward_lake)
    assert len(find_operators(restored_df, "Exchange")) == 1


def test_merge_does_not_shuffle_unchanged_rows(spark, awkward_lake, workspace):
    current = workspace.table("current", MONTH)
    records_df = flatten(lake.deliveries(spark, awkward_lake))
    merge.upsert_records(records_df, current, workspace.table("unidentified"))
    updates_df = dated(
        flatten(create_df(spark, [delivery(1, "stuck", 33, "2030-01-01")]))
    )
    plan = plan_merge(current, updates_df)
    assert (plan.winners.count(), plan.gaining, len(plan.losing)) == (1, {(2030, 1)}, 1)
    rewritten_df = plan.rows_after(plan.losing)
    assert not find_operators(rewritten_df, "Exchange")
    assert [
        count_files_read(scan) for scan in find_operators(rewritten_df, "Scan parquet")
    ] == [1]


@pytest.mark.parametrize(
    "name",
    [
        "audit_sample",
        "chapter_monthly_trend",
        "diagnosis_changes",
        "diagnosis_rollup",
        "explode_fanout",
        "field_completeness",
        "hypothesis_agreement",
        "time_to_resolution",
    ],
)
def test_count_queries_prune_title_fields(spark, awkward_lake, name):
    assert "title" not in fields_read(QUERIES[name](spark, awkward_lake))


def test_report_prunes_unused_fields(spark, awkward_lake):
    fields = fields_read(
        build_report(lake.deliveries(spark, awkward_lake), DEFAULT_REPORT_SCOPE)
    )
    assert "title" in fields
    assert fields.isdisjoint(
        {"complaints", "recordAppointmentType", "book", "version", "id"}
    )
