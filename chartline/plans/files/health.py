"""Source file validation, duplicate detection and control totals for scheduled ingest runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    make_dt_interval,
    next_day,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    weekday,
    when,
)

from chartline.sinks.quarantine import drop_valid_file_content
from chartline.sources import lake
from chartline.sources.documents import OK, parse_files
from chartline.storage import escape_glob
from chartline.workspace import create_scratch_workspace

# The ingest is scheduled at this time of day (UTC), Monday to Friday.
RUN_HOUR, RUN_MINUTE = 1, 25
_FRIDAY = 4


def classify_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return each file's status, document count and size.

    Writes two partitions in a single pass: `verdict=sound` lists the valid files, and
    `verdict=quarantined` stores all others with their raw content.
    """
    parsed = parse_files(files).select(
        "path",
        "status",
        size("documents").cast("bigint").alias("documents"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        "content",
        when(col("status") == OK, "sound").otherwise("quarantined").alias("verdict"),
    )
    drop_valid_file_content(parsed).write.partitionBy("verdict").parquet(output_dir)
    written = files.sparkSession.read.schema(parsed.schema).parquet(
        escape_glob(output_dir)
    )
    return written.drop("content", "verdict")


def compute_run_totals(files: DataFrame) -> DataFrame:
    """Return control totals for every scheduled run from the first to the last with new files."""
    document_count = size("documents")
    aggregations = {
        "new_files": count("*"),
        "new_bytes": F.sum(octet_length("content")),
        "empty_files": count_if(document_count == 0),
        "new_documents": F.sum(document_count),
    }
    nonempty_runs = (
        parse_files(files)
        .groupBy(_next_run_day(col("modified_at")).alias("busy_day"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # The unpartitioned window is safe: there is at most one row per weekday in the date range.
    run_window = Window.orderBy("busy_day")
    idle_until = coalesce(
        date_sub(lead("busy_day").over(run_window), 1), col("busy_day")
    )
    runs = (
        nonempty_runs.withColumn(
            "total_documents", F.sum("new_documents").over(run_window)
        )
        .withColumn("idle_until", idle_until)
        .withColumn("day", explode(sequence("busy_day", "idle_until")))
        .filter(weekday("day") <= _FRIDAY)
    )
    has_new_files = col("day") == col("busy_day")
    return runs.select(
        (col("day").cast("timestamp_ntz") + _run_time()).alias("run_at"),
        *(
            when(has_new_files, col(name)).otherwise(0).alias(name)
            for name in aggregations
        ),
        "total_documents",
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return one row per set of duplicate files. Shuffles the content hash, not the content."""
    arrival_order = struct("modified_at", "path")
    files_by_digest = (
        parse_files(files)
        .groupBy(sha2("content", 256).alias("digest"))
        .agg(
            F.min(arrival_order)["path"].alias("first_path"),
            F.max(arrival_order)["path"].alias("last_path"),
            count("*").alias("files"),
            ((count("*") - 1) * F.max(size("documents"))).alias("surplus_documents"),
        )
    )
    return files_by_digest.filter(col("files") > 1)


def scan_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's status, document count and size, and quarantine corrupt files.

    The status tells the sender what to fix. 'trailing' marks files that appear to load
    successfully but are not fully ingested.
    """
    output_dir = create_scratch_workspace(spark, "health").folder("files")
    return classify_files(lake.read_archived_files(spark, data_dir), output_dir)


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new files, bytes and documents for each scheduled ingest run.

    Use these control totals to reconcile a run's output. Runs with no new files report zeros.
    """
    return compute_run_totals(lake.read_archived_files(spark, data_dir))


def resent_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that were resent under a different path, with their duplicate document counts.

    Even the incremental ingest tracks files only by path, so it loads every copy.
    """
    return find_resent_files(lake.read_archived_files(spark, data_dir))


def _run_time() -> Column:
    return make_dt_interval(hours=lit(RUN_HOUR), mins=lit(RUN_MINUTE))


def _next_run_day(timestamp: Column) -> Column:
    """Return the date of the first scheduled run strictly after `timestamp`."""
    day = date_add((timestamp - _run_time()).cast("date"), 1)
    return when(weekday(day) <= _FRIDAY, day).otherwise(next_day(day, "Monday"))
