"""Monthly report: a single CSV of one tenant's events for one month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, posexplode_outer

from chartline.functions.conditions import flatten_condition
from chartline.functions.dates import leading_date
from chartline.functions.text import first_token
from chartline.operators.code_book import get_official_entries
from chartline.operators.joins import broadcast_if_small
from chartline.operators.versions import VERSION_ORDER, dated
from chartline.plans.reports.scope import (
    CONTENT_ORDER,
    DEFAULT_REPORT_SCOPE,
    ReportScope,
    report_columns,
    visit_columns,
)
from chartline.schemas import LEVELS, MONTH, REPORT, SIDES
from chartline.sinks.csv import read_csv, write_csv
from chartline.sinks.quarantine import screened
from chartline.sources import lake
from chartline.sources.documents import parse_files
from chartline.sources.folder import read_folder
from chartline.storage import Folder
from chartline.workspace import Workspace, create_scratch_workspace

_POSITION_COLUMNS = {
    "diagnosis": "diagnosis_pos",
    "diagnosticHypothesis": "hypothesis_pos",
}


def build_report(documents: DataFrame, scope: ReportScope) -> DataFrame:
    """Return one row per event in scope, with its first diagnosis and first hypothesis.

    Timestamp ties are broken by delivery_id, or by row content if that column is absent.
    """
    order_cols = VERSION_ORDER if "delivery_id" in documents.columns else CONTENT_ORDER
    extra_order_cols = (name for name in order_cols if name not in REPORT.names)
    df = dated(documents).select(*extra_order_cols, *report_columns())
    return scope.choose(df, order_cols).select(*REPORT.names)


def build_detail(deliveries: DataFrame, scope: ReportScope) -> DataFrame:
    """Build the detailed report, with one row per diagnosis-hypothesis pair of each event."""
    array_cols = (f"event.{side}" for side in SIDES)
    df = dated(deliveries).select(
        "eventId", "tenantId", *MONTH, *VERSION_ORDER, *visit_columns(), *array_cols
    )
    df = scope.choose(df, VERSION_ORDER)
    for side, position_col in _POSITION_COLUMNS.items():
        df = df.select("*", posexplode_outer(side).alias(position_col, "condition"))
        df = df.select("*", *flatten_condition(col("condition"), f"{side}_")).drop(
            "condition"
        )
    return df.select(*REPORT.names, *_POSITION_COLUMNS.values())


def build_from_records(
    records: DataFrame, code_book: DataFrame, scope: ReportScope
) -> DataFrame:
    """Build the report from flattened records, which store arrays as delimited strings.

    Titles may contain the delimiter, so the first title is looked up in the code book instead of
    split from the stored string. Codes determine titles, so the lookup runs after deduplication.
    """
    level_by_prefix = {f"{side}_{level}": level for side in SIDES for level in LEVELS}
    first_codes = {
        f"{prefix}_code": nullif(first_token(col(f"{prefix}_code")), lit(""))
        for prefix in level_by_prefix
    }
    order_cols = [name for name in CONTENT_ORDER if not name.endswith("_title")]
    df = scope.choose(
        dated(records).withColumns(first_codes).select(*order_cols), order_cols
    )
    titles = broadcast_if_small(
        get_official_entries(code_book).select("level", "code", "title")
    )
    for prefix, level in level_by_prefix.items():
        join_keys = ["level", f"{prefix}_code"]
        df = df.withColumn("level", lit(level))
        df = df.join(titles.toDF(*join_keys, f"{prefix}_title"), join_keys, "left")
    return df.select(*REPORT.names)


def export_report(
    files: DataFrame,
    scope: ReportScope,
    output_folder: str,
    quarantine: str | None = None,
) -> None:
    """Overwrite a folder with the report built from source files, quarantining invalid files."""
    documents_in_month = F.filter(
        "documents", lambda doc: scope.covers(leading_date(doc["updatedAt"]))
    )
    parsed = parse_files(files).withColumn("documents", documents_in_month)
    with screened(parsed, output_folder, quarantine, "overwrite") as validation:
        write_csv(build_report(validation.rows.read(), scope), output_folder)


def run_monthly_report(
    spark: SparkSession,
    input_root: str,
    scope: ReportScope,
    output_folder: str,
    quarantine: str | None = None,
    line_delimited: bool = False,
) -> None:
    """Write one tenant's monthly CSV report from all JSON files under `input_root`.

    The report shows how the tenant's members used the service: one row per event, taken from
    the event's latest version in that month. A rerun overwrites the previous report.
    """
    if Folder(spark, output_folder).contains(Folder(spark, input_root)):
        raise ValueError(
            f"a report in {output_folder} would replace its own source {input_root}"
        )
    export_report(
        read_folder(spark, input_root, line_delimited), scope, output_folder, quarantine
    )


def sink_csv_report(
    spark: SparkSession,
    data_dir: str,
    scope: ReportScope = DEFAULT_REPORT_SCOPE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export the monthly report from the typed feed, which avoids parsing the source files."""
    return _round_trip_csv(
        build_report(lake.deliveries(spark, data_dir), scope), workspace, "report"
    )


def monthly_report_detail(
    spark: SparkSession,
    data_dir: str,
    scope: ReportScope = DEFAULT_REPORT_SCOPE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export the monthly report with all diagnoses and hypotheses, not just the first of each.

    Each event has one row per diagnosis-hypothesis pair, with their array positions. Rows where
    both positions are 0 or null make up the standard report.
    """
    deliveries = lake.deliveries(spark, data_dir, without=("book", "version"))
    return _round_trip_csv(
        build_detail(deliveries, scope), workspace, "detailed_report"
    )


def report_from_stored_records(
    spark: SparkSession,
    data_dir: str,
    scope: ReportScope = DEFAULT_REPORT_SCOPE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export the monthly report from the flat table, which is retained longer than source files."""
    records = lake.stored_records(spark, data_dir)
    code_book = lake.code_book(spark, data_dir)
    return _round_trip_csv(
        build_from_records(records, code_book, scope), workspace, "stored_report"
    )


def _round_trip_csv(
    report: DataFrame, workspace: Workspace | None, name: str
) -> DataFrame:
    """Write a report as CSV to a workspace folder and read it back."""
    folder = (
        workspace or create_scratch_workspace(report.sparkSession, "report")
    ).folder(name)
    write_csv(report, folder)
    return read_csv(report.sparkSession, folder, report.schema)
