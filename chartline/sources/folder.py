"""Read the source folder: JSON files at any depth, each holding one document or an array of them.

Executors list the folder into a DataFrame, so no single process limits the number of files.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from chartline.functions.json_text import STRICT_JSON
from chartline.schemas import SOURCE_FILE
from chartline.sources.file_access import LISTING_SCHEMA, read, walk
from chartline.storage import Folder, escape_glob
from chartline.workspace import checkpoint, checkpoint_and_count

# How long a listing task runs before deferring its remaining subfolders to other tasks.
WALK_SECONDS = 2.0

_TASK_BYTES = 128 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 32 * 1024


def read_folder(
    spark: SparkSession, root: str, line_delimited: bool = False
) -> DataFrame:
    """Return path (relative to `root`), modified_at and content for every file, whatever its name.

    Only Hadoop marker files are skipped (see MARKER_NAME). Files may be compressed with gzip, bzip2
    or zstd, and use any JSON encoding; content is null if it cannot be decoded. With
    `line_delimited`, each line of a file becomes a separate row.
    """
    return read_files(list_files(spark, root), root, line_delimited)


def read_new_files(
    spark: SparkSession, root: str, known: DataFrame, line_delimited: bool = False
) -> DataFrame:
    """Read like read_folder, but open only the files whose path is not in `known`."""
    new_files_df = list_files(spark, root).join(
        known.select("path"), "path", "left_anti"
    )
    return read_files(new_files_df, root, line_delimited)


def read_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read with Spark's built-in JSON reader and schema inference, to explore an unknown source.

    Inference costs a second pass, and the types depend on the data. Jobs use the declared schema.
    """
    reader = spark.read.options(recursiveFileLookup=True, multiLine=True, **STRICT_JSON)
    return reader.json(escape_glob(root))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return path, modified_at and size for every file currently under `root`."""
    uri = Folder(spark, root).uri
    timeout = WALK_SECONDS

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return walk(
            uri,
            (path for batch in batches for path in batch["path"].to_pylist()),
            timeout,
        )

    schema = from_arrow_schema(LISTING_SCHEMA, prefer_timestamp_ntz=True)
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    files_df = None
    while True:
        listing_df = folders_df.mapInArrow(list_partition, schema)
        entries_df, num_pending = checkpoint_and_count(listing_df, col("is_folder"))
        new_files_df = entries_df.where("NOT is_folder").drop("is_folder")
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        if not num_pending:
            return files_df
        num_partitions = min(num_pending, 4 * spark.sparkContext.defaultParallelism)
        folders_df = (
            entries_df.where("is_folder").select("path").repartition(num_partitions)
        )


def read_files(
    listing_df: DataFrame, root: str, line_delimited: bool = False
) -> DataFrame:
    """Read the listed files, choosing the number of partitions from their total size."""
    uri = Folder(listing_df.sparkSession, root).uri
    observation = Observation()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file.as_py() for batch in batches for file in batch.to_struct_array())
        return read(uri, files, line_delimited)

    cost_bytes = F.sum(col("size") + _OPEN_COST_BYTES)
    listing_df = checkpoint(listing_df.observe(observation, cost_bytes.alias("work")))
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((observation.get["work"] or 0) / _TASK_BYTES)
    )
    return listing_df.repartition(num_partitions, "path").mapInArrow(
        read_partition, SOURCE_FILE
    )
