"""Ingest JSON event files into the flat table that analysts query with plain SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from chartline.operators.balance import ensure_parallelism
from chartline.operators.flatten import flatten
from chartline.schemas import DOCUMENT, HEADER
from chartline.sinks.quarantine import screened
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.sources.documents import explode_documents, parse_files
from chartline.sources.folder import read_folder
from chartline.workspace import create_scratch_workspace


def ingest_files(
    files_df: DataFrame,
    table: Table,
    quarantine: str | None = None,
    with_path: bool = False,
) -> None:
    """Flatten the files' documents into a table, creating it or appending by column name.

    Malformed files are quarantined, by default next to the table. A column mismatch with the table
    raises an error, and a failed run adds no rows. Each file is read and parsed once, and no
    document is shuffled or cached. `with_path` adds a column with each document's source path.
    """
    parsed_df = parse_files(files_df)
    extra_cols = ["path"] if with_path else []
    if table.attach():
        # Fail fast on a schema mismatch instead of parsing every file first.
        table.check_columns(flatten(explode_documents(parsed_df, *extra_cols)))
    with screened(
        parsed_df, table.location, quarantine, shape=flatten, keep=extra_cols
    ) as staged:
        table.take_over(staged.rows)


def run_ingest(
    spark: SparkSession,
    database: str,
    table: str,
    input_root: str,
    output_location: str,
    quarantine: str | None = None,
    line_delimited: bool = False,
    with_path: bool = False,
) -> Table:
    """Ingest every file under `input_root` into a gzip Parquet table at `output_location`.

    Every run loads the whole folder, so rerunning duplicates the rows. For scheduled loads, use
    run_incremental_ingest, which loads only new files.
    """
    target = Table(spark, database, table, output_location)
    ingest_files(
        read_folder(spark, input_root, line_delimited), target, quarantine, with_path
    )
    return target


def load_nested(
    input_root: str,
    table: Table,
    quarantine: str | None = None,
    line_delimited: bool = False,
) -> None:
    """Create or overwrite a table with the folder's typed, nested documents and their source paths.

    Downstream jobs can then read a few Parquet columns instead of parsing every file again.
    """
    parsed_df = parse_files(read_folder(table.spark, input_root, line_delimited))
    with screened(
        parsed_df, table.location, quarantine, "overwrite", keep=["path"]
    ) as staged:
        if table.attach():
            table.replace(staged.rows.read())
        else:
            table.take_over(staged.rows)


def list_documents(nested_df: DataFrame) -> DataFrame:
    """Return the source path, header fields and array sizes of each nested document."""
    return nested_df.select(
        "path",
        *HEADER,
        array_size("event.complaints.id").alias("complaint_count"),
        array_size("event.diagnosis.version").alias("diagnosis_count"),
        array_size("event.diagnosticHypothesis.version").alias("hypothesis_count"),
    )


def sink_create_or_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored records and the flattened feed in a new catalog table.

    The first write creates the table, and the second appends to it by column name.
    """
    table = create_scratch_workspace(spark, "gather").table("records")
    documents_df = ensure_parallelism(
        lake.deliveries(spark, data_dir).select(*DOCUMENT.names)
    )
    table.create_or_append(lake.stored_records(spark, data_dir))
    table.create_or_append(flatten(documents_df))
    return table.read()
