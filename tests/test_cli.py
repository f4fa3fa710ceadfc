"""End-to-end CLI tests, from source files to reports."""

from datetime import datetime

import pytest

from chartline.cli import main
from tests.support.builders import (
    condition,
    delivery,
    document,
    read_rows,
    write_folder,
    write_lake,
)
from tests.support.compare import assert_same_rows, values_of


def run(*args: str, **options) -> None:
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def table(workspace) -> dict:
    return {
        "database": workspace.database,
        "table": "t",
        "output_location": workspace.folder("t"),
    }


def test_files_are_ingested_compacted_and_reported(
    spark, workspace, table, tmp_path, capsys
):
    root = write_folder(
        tmp_path / "in", {"a/b.json": [document("a"), document("b", 34)]}
    )
    for _ in range(2):
        run("ingest", input_root=root, **table)
    run("compact", **table)
    assert capsys.readouterr().out == "4 rows before, 2 after\n"
    run(
        "report",
        input_root=root,
        tenant=34,
        month=3,
        year=2024,
        output_folder=tmp_path / "csv",
    )
    assert values_of(spark.read.csv(f"{tmp_path}/csv", header=True), "eventId") == ["b"]


@pytest.mark.parametrize(
    "job, expected",
    [("append-missing", 2), ("upsert", 1), ("reload-month --year 2024 --month 3", 1)],
)
def test_feed_loads_are_idempotent(workspace, table, tmp_path, job, expected):
    feed = [delivery(1, "a"), delivery(2, "a", 33, "2024-04-01")]
    data_dir = write_lake(tmp_path / "lake", timeline_events=feed)
    for _ in range(2):
        run(*job.split(), data_dir=data_dir, **table)
    assert workspace.table("t").read().count() == expected


def test_queries_and_streams_run_by_name(spark, workspace, tmp_path):
    feed = [delivery(1, diagnosis=[condition(1)])]
    data_dir = write_lake(tmp_path / "lake", timeline_events=feed)
    run("query", "top_diagnoses", data_dir=data_dir, output_folder=tmp_path / "top")
    assert values_of(spark.read.parquet(f"{tmp_path}/top"), "leaf_code") == ["L1"]
    workspace_options = {"database": workspace.database, "work_folder": workspace.root}
    run("stream", "unknown_codes", data_dir=data_dir, **workspace_options)
    assert values_of(
        spark.table(f"{workspace.database}.unknown_codes"), "leaf_code"
    ) == ["L1"]


def test_queries_write_to_configured_workspace(spark, workspace, tmp_path):
    feed = [delivery(1, "a"), delivery(1, "a"), delivery(2, " ", 99)]
    tenants = [{"tenantId": 33, "slug": "main"}]
    data_dir = write_lake(tmp_path / "lake", timeline_events=feed, tenants=tenants)
    workspace_options = {"database": workspace.database, "work_folder": workspace.root}
    for _ in range(2):
        run("query", "validate_events", data_dir=data_dir, **workspace_options)
    accepted_df = workspace.table("accepted_deliveries").read()
    assert_same_rows(accepted_df, read_rows(data_dir, "timeline_events")[:1])
    quarantined_df = workspace.table("quarantined_deliveries").read()
    assert quarantined_df.columns == [*accepted_df.columns, "problems"]
    assert values_of(quarantined_df, "problems") == [["no_event_id", "unknown_tenant"]]

    run(
        "query",
        "sink_csv_report",
        data_dir=data_dir,
        tenant=99,
        month=3,
        **workspace_options,
    )
    assert values_of(
        spark.read.csv(workspace.folder("report"), header=True), "tenantId"
    ) == ["99"]


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"tenant": 1}, "go together"),
        ({"year": 2024}, "--year needs"),
        ({"tenant": 1, "month": 3}, "takes no scope"),
    ],
)
def test_query_rejects_invalid_options(spark, empty_lake, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("query", "top_diagnoses", data_dir=empty_lake, **options)


def test_report_table_is_built_then_refreshed(workspace, table, tmp_path, capsys):
    feed = [
        delivery(1, "a"),
        delivery(2, "a", 34, "2024-03-06", landed=datetime(2024, 5, 1)),
    ]
    run(
        "report-table",
        data_dir=write_lake(tmp_path / "then", timeline_events=feed[:1]),
        **table,
    )
    data_dir = write_lake(tmp_path / "now", timeline_events=feed)
    run("report-table", data_dir=data_dir, built_at="2024-04-01", **table)
    assert capsys.readouterr().out == "2 reports changed\n"
    assert values_of(workspace.table("t").read(), "tenantId") == [34]


def test_ingest_accepts_format_and_table_properties(spark, workspace, table, tmp_path):
    root = write_folder(tmp_path / "in", {"a.json": document("a")})
    run("ingest", input_root=root, format="json", property="format-version=2", **table)
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {workspace.table('t').identifier}")
    assert ("format-version", "2") in properties_df.collect()
    assert values_of(spark.read.json(table["output_location"]), "eventId") == ["a"]


def test_maintenance_requires_existing_table(table):
    with pytest.raises(SystemExit, match="there is no table"):
        run("compact", **table)
