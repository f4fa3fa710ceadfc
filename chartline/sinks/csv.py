"""Spreadsheet-compatible CSV reports that round-trip losslessly.

Null is written as an empty field and an empty string as two quotes. Quotes are escaped by
doubling, and whitespace, commas and line breaks inside values are preserved.

A report is always one file with one header. Lines are formatted in parallel, and a single task only
concatenates them. The finished file then replaces the previous one in a single rename.
"""

import logging
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_csv
from pyspark.sql.types import StructType

from chartline.sinks.ddl import quote_name
from chartline.storage import Folder, escape_glob

_log = logging.getLogger(__name__)

REPORT_FILE = "report.csv"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader distinguishes nulls from quoted empty strings only if nullValue matches no real value.
_NULL_SENTINEL = f"null-{uuid.uuid4()}"
_PUBLISHING_THREADS = 8


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with a single CSV file, including a header."""
    target = Folder(df.sparkSession, folder)
    header = df.sparkSession.range(1, numPartitions=1).select(
        *_format_header(df.columns)
    )
    lines = header.union(df.select(*_format_row(df.columns)))
    with target.parent().staging() as staging:
        sorted_lines = (
            lines.repartition(1).sortWithinPartitions("is_row").select("line")
        )
        sorted_lines.write.mode("append").text(staging.uri)
        _publish(staging, target, header)
    _log.info("wrote %s", target.path(REPORT_FILE))


def write_csv_folders(
    df: DataFrame, folder_col: str, root: str, folders: Collection[str]
) -> None:
    """Write multiple reports like write_csv in one pass, routing rows by `folder_col`.

    Each of `folders` under `root` ends up with only its own rows. An existing report is
    overwritten, with a header-only file if it no longer has rows. Other folders are untouched.
    """
    spark = df.sparkSession
    columns = df.drop(folder_col).columns
    target = Folder(spark, root)
    header = spark.range(1, numPartitions=1).select(*_format_header(columns))
    header_size = len(header.first().line.encode()) + 1
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(set(folders), pa.string())})
    )
    lines = folders_df.select("folder", *_format_header(columns)).union(
        df.select(folder_col, *_format_row(columns))
    )
    repartitioned = lines.repartition(spark.sparkContext.defaultParallelism, "folder")
    sorted_lines = repartitioned.sortWithinPartitions("folder", "is_row").drop("is_row")

    with target.staging() as staging:
        sorted_lines.write.partitionBy("folder").mode("append").text(staging.uri)
        staged_dirs = {
            unquote(name.partition("=")[2]): name for name in staging.names("folder=*")
        }

        def publish(folder: str) -> None:
            source = staging.child(staged_dirs[folder])
            destination = target.child(folder)
            if destination.exists() or source.size("part-*") > header_size:
                _publish(source, destination, header)

        with ThreadPoolExecutor(_PUBLISHING_THREADS) as pool:
            list(pool.map(publish, set(folders)))
    _log.info("served %d reports below %s", len(folders), root)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Recursively read the CSV reports under a folder."""
    reader = spark.read.schema(schema).options(
        header=True, lineSep="\n", **_CSV_OPTIONS
    )
    return reader.csv(
        escape_glob(folder),
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        recursiveFileLookup=True,
    )


def _format_row(columns: list[str]) -> tuple[Column, Column]:
    line = to_csv(struct(*map(quote_name, columns)), _CSV_OPTIONS)
    return lit(True).alias("is_row"), line.alias("line")


def _format_header(columns: list[str]) -> tuple[Column, Column]:
    line = to_csv(struct(*map(lit, columns)), _CSV_OPTIONS)
    return lit(False).alias("is_row"), line.alias("line")


def _publish(staging: Folder, target: Folder, header: DataFrame) -> None:
    """Move the single staged part file to the target folder's report path.

    If the target contains other data files, it is first overwritten with a header-only report.
    """
    if set(target.names("[!_.]*")) - {REPORT_FILE}:
        header.select("line").write.mode("overwrite").text(target.uri)
        target.move_over(*target.names("part-*"), target.path(REPORT_FILE))
    staging.move_over(*staging.names("part-*"), target.path(REPORT_FILE))
