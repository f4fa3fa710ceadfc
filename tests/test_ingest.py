"""Tests for the flat table's ingestion and maintenance jobs. Corrupt files are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartline.operators.flatten import flatten
from chartline.plans.ingest import (
    evolving,
    incremental,
    maintenance,
    merge,
    partitioned,
    raw,
)
from chartline.schemas import DOCUMENT, MONTH, SOURCE_FILE
from chartline.sinks.table import SchemaMismatchError, Table
from chartline.sources import lake
from chartline.storage import sibling_path
from tests.support import by_hand
from tests.support.builders import (
    condition,
    delivery,
    document,
    create_df,
    read_rows,
    source_file,
    write_folder,
)
from tests.support.compare import assert_same_rows, collect_rows, values_of
from tests.support.failures import stopping

FILES = {
    "a.json": document("a", diagnosis=[condition(1), None]),
    "dt=1/by hand/deep/b": [
        document("b", complaints=[]),
        document(None),
        document(None),
    ],
    "cut.json": '[{"eventId": "lost"}, {"even',
    "two.json": '{"eventId": "first"} {"eventId": "second"}',
}
LOADED_EVENT_IDS = [None, None, "a", "b", "first"]


def ingest(job, table: Table, root) -> Table:
    return job(table.spark, table.database, table.name, str(root), table.location)


def data_files(workspace) -> set[Path]:
    return set(Path(workspace.root).rglob("part-*.parquet"))


def stop(*arguments, **options):
    raise InterruptedError


def test_ingest_creates_then_appends_and_quarantines(spark, workspace, tmp_path):
    root = write_folder(tmp_path / "in", FILES)
    table = workspace.table("records")
    assert (
        values_of(ingest(raw.run_ingest, table, root).read(), "eventId")
        == LOADED_EVENT_IDS
    )
    quarantine_df = spark.read.parquet(sibling_path(table.location, "quarantine"))
    assert values_of(quarantine_df, "path", "status", "content") == [
        ("cut.json", "malformed", FILES["cut.json"]),
        ("two.json", "trailing", FILES["two.json"]),
    ]
    assert ingest(raw.run_ingest, table, root).read().count() == 2 * len(
        LOADED_EVENT_IDS
    )


def test_ingest_matches_reference_implementation(spark, any_lake, workspace, tmp_path):
    files = {
        file["path"]: file["content"] for file in read_rows(any_lake, "timeline_files")
    }
    table = ingest(
        raw.run_ingest, workspace.table("records"), write_folder(tmp_path / "in", files)
    )
    documents = [
        doc for content in files.values() for doc in by_hand.documents(content)
    ]
    assert_same_rows(table.read(), [by_hand.flat_record(doc) for doc in documents])
    assert values_of(
        spark.read.parquet(sibling_path(table.location, "quarantine")), "path"
    ) == sorted(
        path
        for path, content in files.items()
        if by_hand.classify_content(content)[0] != "ok"
    )


@pytest.mark.parametrize("job", [raw.run_ingest, incremental.run_incremental_ingest])
def test_rows_are_written_once_and_never_cached(
    spark, workspace, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(type(spark.range(0)), "persist", stop)
    monkeypatch.setattr(Table, "append", stop)
    files = {"_u.json": document("u"), ".d/10:30.json": document("d"), "empty": ""}
    table = ingest(
        job, workspace.table("records"), write_folder(tmp_path / "in", files)
    )
    assert values_of(table.read(), "eventId") == ["d", "u"]
    assert all(file.endswith(".gz.parquet") for file in table.read().inputFiles())
    assert not list(Path(workspace.root).rglob("_staging*"))


def test_ingest_adds_no_rows_when_quarantine_fails(workspace, tmp_path, monkeypatch):
    root = write_folder(tmp_path / "in", FILES)
    table = workspace.table("records")
    ingest(raw.run_ingest, table, root)
    monkeypatch.setattr("chartline.sinks.quarantine.quarantine_files", stop)
    with pytest.raises(InterruptedError):
        ingest(raw.run_ingest, table, root)
    assert values_of(table.read(), "eventId") == LOADED_EVENT_IDS


def test_ingest_rejects_schema_mismatch(spark, workspace, tmp_path):
    table = workspace.table("records")
    table.create(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        ingest(raw.run_ingest, table, write_folder(tmp_path / "in", FILES))
    assert table.read().count() == 1


def test_nested_table_preserves_documents_and_source_paths(workspace, tmp_path):
    table = workspace.table("documents")
    raw.load_nested(write_folder(tmp_path / "in", FILES), table)
    assert collect_rows(table.read().filter("eventId = 'a'")) == [
        {"path": "a.json", **by_hand.typed(FILES["a.json"])}
    ]
    listing_df = raw.list_documents(table.read()).filter("eventId IN ('a', 'b')")
    assert values_of(listing_df, "path", "complaint_count", "diagnosis_count") == [
        ("a.json", None, 2),
        ("dt=1/by hand/deep/b", 0, None),
    ]


def test_incremental_runs_load_each_file_once_even_if_it_is_backdated(
    spark, workspace, tmp_path
):
    root = tmp_path / "in"
    table = workspace.table("records")
    batches = [
        ({}, None),
        (FILES, datetime(2024, 3, 1)),
        ({"later.json": document("later")}, datetime(2024, 4, 1)),
        ({}, None),
        ({"old/backdated.json": document("backdated")}, datetime(2020, 1, 1)),
        ({"a.json": document("touched")}, datetime(2024, 5, 1)),
    ]
    for files, modified_at in batches:
        ingest(
            incremental.run_incremental_ingest,
            table,
            write_folder(root, files, modified_at),
        )
    assert values_of(table.read(), "run_number", "eventId") == [
        *((2, event_id) for event_id in LOADED_EVENT_IDS),
        (3, "later"),
        (5, "backdated"),
    ]
    ledger = incremental.IngestLedger(spark, sibling_path(table.location, "ledger"))
    assert ledger.last_run() == 6
    assert values_of(ledger.read(), "path") == sorted(
        [*FILES, "later.json", "old/backdated.json"]
    )


@pytest.mark.parametrize(
    "step", ["sinks.table.Table.take_over", "storage.Folder.touch"]
)
def test_incremental_ingest_recovers_without_loss_or_duplicates(
    spark, workspace, tmp_path, step
):
    root = tmp_path / "in"
    table = workspace.table("records")
    ingest(
        incremental.run_incremental_ingest,
        table,
        write_folder(root, {"0": document("early")}),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"chartline.{step}", stop)
        ingest(incremental.run_incremental_ingest, table, write_folder(root, FILES))
    ingest(
        incremental.run_incremental_ingest,
        table,
        write_folder(root, {"9": document("since")}),
    )
    assert Counter(values_of(table.read(), "eventId")) == Counter(
        [*LOADED_EVENT_IDS, "early", "since"]
    )
    quarantine_df = spark.read.parquet(sibling_path(table.location, "quarantine"))
    assert values_of(quarantine_df, "path") == ["cut.json", "two.json"]


def test_schema_evolution_adds_columns_for_new_fields(spark, workspace):
    table = workspace.table("records")
    batches = [
        [document("a") | {"channel": 1}],
        [
            document("b", inner=1)
            | {"channel": "web", "Channel": 2, "origin": {"unit": [1]}}
        ],
    ]
    added_fields = [
        evolving.ingest_all_fields(
            create_df(spark, [source_file("f", batch)], SOURCE_FILE), table
        )
        for batch in batches
    ]
    assert added_fields == [["channel"], ["Channel", "origin"]]
    assert values_of(table.read(), "eventId", "channel", "Channel_", "origin") == [
        ("a", "1", None, None),
        ("b", "web", "2", '{"unit":[1]}'),
    ]
    spark.sql(f"DROP TABLE {table.identifier}")
    files_df = create_df(spark, [source_file("f", batches[1])], SOURCE_FILE)
    assert evolving.ingest_all_fields(files_df, table) == []


def test_new_columns_are_unlimited_unless_max_new_columns_is_set(spark, workspace):
    names = [f"field{i:04}" for i in range(2001)]
    table = workspace.table("records")
    files_df = create_df(
        spark, [source_file("f", dict.fromkeys(names, 1))], SOURCE_FILE
    )
    with pytest.raises(ValueError, match="undeclared fields"):
        evolving.ingest_all_fields(files_df, table, max_new_columns=2)
    assert not table.exists()
    assert evolving.ingest_all_fields(files_df, table) == names
    assert values_of(table.read(), names[-1]) == ["1"]


def test_new_column_stats_match_reference_implementation(spark, any_lake):
    first_run, non_null_counts, total_rows = {}, Counter(), 0
    for file in sorted(
        read_rows(any_lake, "timeline_files"), key=lambda row: row["modified_at"]
    ):
        for doc in by_hand.loaded_objects(file["content"]):
            total_rows += 1
            for name in doc.keys() - set(DOCUMENT.names):
                first_run.setdefault(name, 1 if file["modified_at"].year < 2024 else 2)
                non_null_counts[name] += doc[name] is not None
    stats_df = evolving.ingest_new_columns(spark, any_lake)
    assert values_of(stats_df, *stats_df.columns) == sorted(
        (name, run, non_null_counts[name], total_rows)
        for name, run in first_run.items()
    )


@pytest.mark.usefixtures("any_broadcast_limit")
def test_only_missing_versions_are_appended(spark, any_lake, workspace):
    stored_rows = read_rows(any_lake, "stored_records")
    feed = sorted(
        read_rows(any_lake, "timeline_events"), key=lambda row: row["delivery_id"]
    )
    new_versions = {
        (row["eventId"], row["updatedAt"]): by_hand.flat_record(row) for row in feed
    }
    for row in stored_rows:
        new_versions.pop((row["eventId"], row["updatedAt"]), None)

    table = workspace.table("records")
    table.create(lake.stored_records(spark, any_lake))
    for expected_count in (len(new_versions), 0):
        assert (
            merge.append_missing_versions(lake.deliveries(spark, any_lake), table)
            == expected_count
        )
        assert_same_rows(table.read(), [*stored_rows, *new_versions.values()])


@pytest.mark.parametrize("split", [(), MONTH])
def test_upsert_is_idempotent(spark, awkward_lake, workspace, split):
    tables = workspace.table("current", split), workspace.table("unidentified")
    records_df = flatten(lake.deliveries(spark, awkward_lake))
    merge.upsert_records(records_df, *tables)
    snapshots = [collect_rows(table.read()) for table in tables]
    files = data_files(workspace)
    for batch_df in (records_df, records_df.limit(0)):
        merge.upsert_records(batch_df, *tables)
    assert data_files(workspace) == files
    for table, expected in zip(tables, snapshots):
        assert_same_rows(table.read(), expected)
    null_id_df = (
        records_df.filter("eventId IS NULL").drop("delivery_id", "landed_at").distinct()
    )
    assert_same_rows(null_id_df, snapshots[1])


STORED_DELIVERIES = [
    delivery(1, "moves", 33, "2024-01-05"),
    delivery(2, "stays", 33, "2024-01-06"),
    delivery(3, "revised", 33, "2024-02-05"),
    delivery(4, "bystander", 33, "2024-03-05"),
    delivery(5, "dated at last", 33, None),
]
INCOMING_DELIVERIES = [
    delivery(6, "moves", 34, "2024-02-01"),
    delivery(7, "revised", 34, "2024-02-05"),
    delivery(8, "bystander", 34, "2024-03-04"),
    delivery(9, "dated at last", 34, "2024-03-01"),
    delivery(10, "new month", 34, "2024-04-01"),
]
EXPECTED_MERGED_ROWS = [
    ("bystander", 33, 3),
    ("dated at last", 34, 3),
    ("moves", 34, 2),
    ("new month", 34, 4),
    ("revised", 34, 2),
    ("stays", 33, 1),
]


def test_upsert_rewrites_only_partitions_with_superseded_rows(spark, workspace):
    current = workspace.table("current", MONTH)
    unidentified = workspace.table("unidentified")
    merge.upsert_records(
        flatten(create_df(spark, STORED_DELIVERIES)), current, unidentified
    )
    files_before = data_files(workspace)
    merge.upsert_records(
        flatten(create_df(spark, INCOMING_DELIVERIES)), current, unidentified
    )
    assert (
        values_of(current.read(), "eventId", "tenantId", "mes") == EXPECTED_MERGED_ROWS
    )
    assert {file.parent.name for file in files_before & data_files(workspace)} == {
        "mes=3"
    }


@pytest.mark.parametrize("switches", [0, 1])
def test_interrupted_upsert_loses_no_events_and_can_be_retried(
    spark, workspace, switches
):
    current = workspace.table("current", MONTH)
    unidentified = workspace.table("unidentified")
    merge.upsert_records(
        flatten(create_df(spark, STORED_DELIVERIES)), current, unidentified
    )
    with stopping(Table, "_switch", after=switches):
        merge.upsert_records(
            flatten(create_df(spark, INCOMING_DELIVERIES)), current, unidentified
        )
    assert set(values_of(current.read(), "eventId")) == {
        row[0] for row in EXPECTED_MERGED_ROWS
    }
    merge.upsert_records(
        flatten(create_df(spark, INCOMING_DELIVERIES)), current, unidentified
    )
    assert (
        values_of(current.read(), "eventId", "tenantId", "mes") == EXPECTED_MERGED_ROWS
    )


def test_overwrite_month_replaces_or_clears_only_target_partition(spark, workspace):
    def list_other_partition_files():
        return {
            file
            for file in Path(table.location).rglob("part-*")
            if "mes=3" not in str(file)
        }

    stored_rows = [
        delivery(1, "old"),
        delivery(2, "april", 33, "2024-04-01"),
        delivery(3, "no", 33, ""),
    ]
    table = workspace.table("records", MONTH)
    table.create(partitioned.with_month_columns(flatten(create_df(spark, stored_rows))))
    files_before = list_other_partition_files()
    feed = [
        delivery(4, "new"),
        delivery(4, "new"),
        delivery(5, "year before", 33, "2023-03-01"),
    ]
    for _ in range(2):
        partitioned.overwrite_month(create_df(spark, feed), table, 2024, 3)
        assert values_of(table.read(), "eventId") == ["april", "new", "no"]
    partitioned.overwrite_month(create_df(spark, []), table, 2024, 3)
    assert values_of(table.read(), "eventId") == ["april", "no"]
    assert list_other_partition_files() == files_before


def test_overwrite_month_rejects_mismatched_partition_columns(spark, workspace):
    feed_df = create_df(
        spark, [delivery(1, "march"), delivery(2, "april", 33, "2024-04-01")]
    )
    workspace.table("records", ("ano",)).create(
        partitioned.with_month_columns(flatten(feed_df))
    )
    with pytest.raises(SchemaMismatchError, match="split by"):
        partitioned.overwrite_month(feed_df, workspace.table("records", MONTH), 2024, 3)
    assert workspace.table("records").read().count() == 2


def test_compaction_logs_row_counts_and_is_idempotent(spark, awkward_lake, workspace):
    stored_rows = read_rows(awkward_lake, "stored_records")
    distinct_count = len({tuple(row.values()) for row in stored_rows})
    table = workspace.table("records")
    table.create(lake.stored_records(spark, awkward_lake))
    counts = [maintenance.deduplicate_table(table) for _ in range(2)]
    assert counts == [
        (len(stored_rows), distinct_count),
        (distinct_count, distinct_count),
    ]
    log_df = spark.read.json(sibling_path(table.location, "compactions"))
    assert values_of(log_df, "rows_before", "rows_after") == sorted(counts)


@pytest.mark.parametrize("split", [(), MONTH])
def test_purge_physically_deletes_rows_from_all_files(
    spark, awkward_lake, workspace, split
):
    table = workspace.table("records", split)
    tenants_df = lake.tenants(spark, awkward_lake)
    table.create(
        partitioned.with_month_columns(lake.stored_records(spark, awkward_lake))
    )
    maintenance.deduplicate_table(table)
    expected = collect_rows(table.read().filter("tenantId IS DISTINCT FROM 1"))

    summary_df = maintenance.purge_tenants(table, tenants_df, date(2024, 6, 15))
    assert values_of(summary_df.filter("rows_removed > 0"), "tenantId") == [1]
    assert_same_rows(table.read(), expected)
    for file in Path(workspace.root).rglob("*.parquet"):
        assert 1 not in pq.ParquetFile(file).read()["tenantId"].to_pylist()
    rerun_summary_df = maintenance.purge_tenants(table, tenants_df, date(2024, 6, 15))
    assert set(values_of(rerun_summary_df, "rows_removed")) == {0}


@pytest.mark.parametrize("split", [(), MONTH])
def test_retrying_interrupted_purge_deletes_stale_files_without_rewriting_data(
    spark, awkward_lake, workspace, split
):
    table = workspace.table("records", split)
    tenants_df = lake.tenants(spark, awkward_lake)
    table.create(
        partitioned.with_month_columns(lake.stored_records(spark, awkward_lake))
    )
    with stopping(Table, "_empty"):
        maintenance.purge_tenants(table, tenants_df, date(2024, 6, 15))
    files_before_retry = set(table.read().inputFiles())
    maintenance.purge_tenants(table, tenants_df, date(2024, 6, 15))
    assert set(table.read().inputFiles()) == files_before_retry
    for file in data_files(workspace):
        assert 1 not in pq.ParquetFile(file).read()["tenantId"].to_pylist()
