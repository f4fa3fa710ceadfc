"""Scheduled incremental ingest: each run loads only files that have not been loaded yet.

A run writes three outputs under its run number: a table partition, a quarantine directory and a
partition of the ingest ledger. The last step commits the ledger partition with a completion marker.
A run that fails before then is retried with the same number and overwrites its partial output, so
no data is lost or duplicated. Runs against the same table must not overlap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from chartline.operators.flatten import flatten
from chartline.sinks.quarantine import screened
from chartline.sinks.table import Table
from chartline.sources.documents import OK, parse_files
from chartline.sources.folder import read_new_files
from chartline.storage import Folder, sibling_path, escape_glob

_COMPLETE_MARKER = "_complete"
_LEDGER_SCHEMA = "path string, modified_at timestamp_ntz, status string, documents int, run_number int"


class IngestLedger:
    """Persistent log of loaded files: path, modification time, status, document count and run."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        markers = self._folder.child(_COMPLETE_MARKER).names()
        return max((int(name) for name in markers), default=0)

    def read(self) -> DataFrame:
        self._folder.create()
        entries_df = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            escape_glob(self._folder.uri)
        )
        return entries_df.filter(col("run_number") <= self.last_run())

    def record(self, files_df: DataFrame, run: int) -> None:
        # A line-delimited file has one status row per line, and is OK only if every line is.
        error_status = F.min(nullif("status", lit(OK)))
        entries_df = files_df.groupBy("path", "modified_at").agg(
            coalesce(error_status, lit(OK)).alias("status"),
            F.sum("documents").cast("int").alias("documents"),
        )
        entries_df.write.parquet(
            self._folder.path(f"run_number={run}"), mode="overwrite"
        )
        self._folder.touch(f"{_COMPLETE_MARKER}/{run}")


def run_incremental_ingest(
    spark: SparkSession,
    database: str,
    table: str,
    input_root: str,
    output_location: str,
    quarantine: str | None = None,
    line_delimited: bool = False,
) -> Table:
    """Flatten new files under `input_root` into a table, adding path and run_number columns."""
    target = Table(
        spark, database, table, output_location, partition_by=("run_number",)
    )
    ledger = IngestLedger(spark, sibling_path(output_location, "ledger"))
    run = ledger.last_run() + 1
    quarantine = (
        f"{quarantine or sibling_path(output_location, 'quarantine')}/run_number={run}"
    )

    parsed_df = parse_files(
        read_new_files(spark, input_root, ledger.read(), line_delimited)
    )
    with screened(
        parsed_df, output_location, quarantine, "overwrite", flatten, ["path"]
    ) as staged:
        if target.attach() and (str(run),) in target.partitions():
            target.replace_partitions(target.read().limit(0), outdated=[(run,)])
        target.take_over(staged.rows, run_number=run)
        ledger.record(staged.files, run)
    return target
