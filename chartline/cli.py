"""The command line: python -m chartline <job> [options]."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chartline.operators.flatten import flatten
from chartline.plans.files.health import classify_files
from chartline.plans.files.repack import pack_by_month, recover_documents
from chartline.plans.ingest.evolving import ingest_all_fields
from chartline.plans.ingest.incremental import run_incremental_ingest
from chartline.plans.ingest.maintenance import purge_tenants, deduplicate_table
from chartline.plans.ingest.merge import append_missing_versions, upsert_records
from chartline.plans.ingest.partitioned import overwrite_month
from chartline.plans.ingest.raw import ingest_files, load_nested
from chartline.plans.ingest.typed import ingest_typed
from chartline.plans.reports.monthly import run_monthly_report
from chartline.plans.reports.requests import serve_requests
from chartline.plans.reports.scope import ReportScope
from chartline.plans.reports.tables import refresh_reports, build_cross_tenant_reports
from chartline.queries import find_queries
from chartline.schemas import MONTH, REPORT
from chartline.session import build_session
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.sources.folder import read_folder
from chartline.storage import sibling_path
from chartline.streaming.clinical import ChapterCounts, UnresolvedEvents
from chartline.streaming.ingest import CurrentRecords, FlatDeliveries
from chartline.streaming.job import read_feed
from chartline.streaming.monitors import FeedGaps, LandingVolume, UnknownCodes
from chartline.workspace import Workspace

STREAMING_JOBS = {
    job.name: job
    for job in (
        FlatDeliveries,
        CurrentRecords,
        ChapterCounts,
        UnresolvedEvents,
        LandingVolume,
        FeedGaps,
        UnknownCodes,
    )
}

_OPTIONS = {
    "database": {
        "help": "database of the table, optionally after its catalog and a dot"
    },
    "table": {"help": "name of the table"},
    "output-location": {"help": "folder that holds the table's files"},
    "format": {
        "help": "data source of the table (default: parquet)",
        "default": "parquet",
    },
    "property": {
        "help": "property of a new table",
        "action": "append",
        "metavar": "KEY=VALUE",
    },
    "input-root": {"help": "folder with the JSON files, at any depth"},
    "output-folder": {"help": "folder to write to"},
    "data-dir": {"help": "folder with the lake's Parquet tables"},
    "work-folder": {
        "help": "folder for the tables and files that the job keeps in the database"
    },
    "quarantine": {"help": "folder for damaged files (default: beside the output)"},
    "tenant": {"help": "tenantId", "type": int},
    "year": {"help": "calendar year", "type": int},
    "month": {
        "help": "calendar month",
        "type": int,
        "choices": range(1, 13),
        "metavar": "1..12",
    },
    "closed-by": {
        "help": "last closing day to erase, as yyyy-mm-dd",
        "type": date.fromisoformat,
    },
    "built-at": {
        "help": "time (UTC) of the table's last build",
        "type": datetime.fromisoformat,
    },
    "interval": {"help": "keep running with this trigger, such as '1 minute'"},
    "files-per-batch": {"help": "most feed files in one batch", "type": int},
    "own-versions": {
        "help": "ignore other tenants' versions of an event",
        "action": "store_true",
    },
    "line-delimited": {
        "help": "each line of a file is a JSON value",
        "action": "store_true",
    },
    "with-path": {
        "help": "keep each document's file in a column",
        "action": "store_true",
    },
    "max-new-columns": {
        "help": "refuse a run that would add more columns",
        "type": int,
    },
}
_TABLE_OPTIONS = ("database", "table", "output-location")
_WORKSPACE_OPTIONS = ("database", "work-folder")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten all JSON files below a root into a table, creating it or appending to it."""
    properties = dict(text.partition("=")[::2] for text in args.property or ())
    table = _table(spark, args, format=args.format, properties=properties)
    ingest_files(_files(spark, args), table, args.quarantine, args.with_path)


def ingest_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest only the files that no earlier run loaded."""
    places = args.input_root, args.output_location, args.quarantine
    run_incremental_ingest(
        spark, args.database, args.table, *places, args.line_delimited
    )


def ingest_new_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all files, adding a text column for each undeclared top-level field."""
    table = _table(spark, args)
    ingest_all_fields(_files(spark, args), table, args.quarantine, args.max_new_columns)


def ingest_typed_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all files, with a column of inferred type for each undeclared top-level field."""
    ingest_typed(_files(spark, args), _table(spark, args), args.quarantine)


def ingest_nested(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a table hold all documents below a root, typed but not flattened."""
    load_nested(
        args.input_root, _table(spark, args), args.quarantine, args.line_delimited
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one tenant's monthly report as CSV; without a year, for that month of every year."""
    scope = ReportScope(args.tenant, args.month, args.year, not args.own_versions)
    run_monthly_report(
        spark,
        args.input_root,
        scope,
        args.output_folder,
        args.quarantine,
        args.line_delimited,
    )


def serve_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every requested report into a folder of its own."""
    readers = (lake.deliveries, lake.report_requests, lake.tenants)
    serve_requests(
        *(read(spark, args.data_dir) for read in readers), args.output_folder
    )


def report_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the table of all monthly reports, or refresh what changed since its last build."""
    deliveries = lake.deliveries(spark, args.data_dir)
    table = _table(spark, args, partition_by=MONTH)
    if args.built_at and table.attach(REPORT):
        print(
            refresh_reports(deliveries, table, args.built_at).count(), "reports changed"
        )
    else:
        table.replace(build_cross_tenant_reports(deliveries))


def append_missing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the feed's event versions that a flat table lacks."""
    append_missing_versions(lake.deliveries(spark, args.data_dir), _table(spark, args))


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into a table of each event's latest version."""
    location = sibling_path(args.output_location, "unidentified")
    unidentified = Table(spark, args.database, f"{args.table}_unidentified", location)
    records = flatten(lake.deliveries(spark, args.data_dir))
    upsert_records(records, _table(spark, args, partition_by=MONTH), unidentified)


def reload_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one month of a flat table that is split by month."""
    deliveries = lake.deliveries(spark, args.data_dir)
    overwrite_month(
        deliveries, _table(spark, args, partition_by=MONTH), args.year, args.month
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove exact copies from a table."""
    before, after = deduplicate_table(_require_existing_table(spark, args))
    print(f"{before} rows before, {after} after")


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the records of closed tenants from a table, and write a receipt as JSON."""
    tenants = lake.tenants(spark, args.data_dir)
    receipt = purge_tenants(
        _require_existing_table(spark, args), tenants, args.closed_by
    )
    receipt.write.json(args.output_folder, mode="append")


def check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the status of every file below a root, and count the files by status."""
    files = classify_files(_files(spark, args), args.output_folder)
    files.groupBy("status").count().orderBy("status").show()


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sound documents of damaged files as files that the ingest can load."""
    recover_documents(_files(spark, args), args.output_folder)


def repack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repack small JSON files into line-delimited files per month of arrival."""
    pack_by_month(_files(spark, args), args.output_folder)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from its checkpoint, until it has caught up or at an interval."""
    workspace = Workspace(spark, args.database, args.work_folder)
    lookups = (
        [lake.code_book(spark, args.data_dir)] if args.name == UnknownCodes.name else []
    )
    feed = read_feed(spark, lake.feed_path(args.data_dir), args.files_per_batch)
    STREAMING_JOBS[args.name](workspace, *lookups).start(
        feed, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over the lake, and show its first rows or write all of them as Parquet."""
    run = find_queries()[args.name]
    options = {}
    if _check_option_group(args, "database", "work_folder"):
        options["workspace"] = Workspace(spark, args.database, args.work_folder)
    if _check_option_group(args, "tenant", "month"):
        options["scope"] = ReportScope(args.tenant, args.month, args.year)
    elif args.year is not None:
        raise SystemExit("--year needs --tenant and --month")
    if unusable := options.keys() - inspect.signature(run).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unusable))}")
    rows = run(spark, args.data_dir, **options)
    if args.output_folder:
        rows.write.parquet(args.output_folder)
    else:
        rows.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartline", description="Jobs on a clinical timeline."
    )
    commands = parser.add_subparsers(metavar="job", required=True)

    def add(job: Callable, required: Sequence[str], optional: Sequence[str] = ()):
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
        command.set_defaults(job=job)
        return command

    source = ["quarantine", "line-delimited"]
    add(
        ingest,
        [*_TABLE_OPTIONS, "input-root"],
        [*source, "with-path", "format", "property"],
    )
    add(
        ingest_new_fields, [*_TABLE_OPTIONS, "input-root"], [*source, "max-new-columns"]
    )
    for job in (ingest_new_files, ingest_typed_fields, ingest_nested):
        add(job, [*_TABLE_OPTIONS, "input-root"], source)
    add(
        report,
        ["input-root", "tenant", "month", "output-folder"],
        ["year", "own-versions", *source],
    )
    add(serve_reports, ["data-dir", "output-folder"])
    add(report_table, [*_TABLE_OPTIONS, "data-dir"], ["built-at"])
    for job in (append_missing, upsert):
        add(job, [*_TABLE_OPTIONS, "data-dir"])
    add(reload_month, [*_TABLE_OPTIONS, "data-dir", "year", "month"])
    add(compact, _TABLE_OPTIONS)
    add(purge, [*_TABLE_OPTIONS, "data-dir", "closed-by", "output-folder"])
    for job in (check_files, recover, repack):
        add(job, ["input-root", "output-folder"], ["line-delimited"])

    streams = add(
        stream, ["data-dir", *_WORKSPACE_OPTIONS], ["interval", "files-per-batch"]
    )
    _add_choice_argument(streams, STREAMING_JOBS)
    queries = add(
        query,
        ["data-dir"],
        ["output-folder", *_WORKSPACE_OPTIONS, "tenant", "month", "year"],
    )
    _add_choice_argument(queries, find_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartline").setLevel(logging.INFO)
    args.job(build_session(f"chartline {args.job.__name__}"), args)


def _add_choice_argument(command: argparse.ArgumentParser, choices: dict) -> None:
    command.add_argument(
        "name", choices=choices, metavar="name", help="one of those below"
    )
    command.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(choice).splitlines()[0]}"
        for name, choice in choices.items()
    )


def _check_option_group(args: argparse.Namespace, *names: str) -> bool:
    given = [getattr(args, name) is not None for name in names]
    if any(given) and not all(given):
        options = (f"--{name.replace('_', '-')}" for name in names)
        raise SystemExit(f"{' and '.join(options)} go together")
    return all(given)


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_folder(spark, args.input_root, args.line_delimited)


def _table(spark: SparkSession, args: argparse.Namespace, **layout) -> Table:
    return Table(spark, args.database, args.table, args.output_location, **layout)


def _require_existing_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    table = _table(spark, args)
    if not table.attach():
        raise SystemExit(
            f"there is no table {table.identifier}, nor files at {table.location}"
        )
    return table
