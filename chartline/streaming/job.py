"""Base classes for streaming jobs, covering the feed source, checkpointing and triggers.

No job sets a watermark, since documents can arrive months late and must still be processed. Spark
may replay a batch after a restart, so every job's writes are idempotent.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from chartline.operators.balance import MIN_ROWS_PER_FILE
from chartline.operators.reuse import reused
from chartline.schemas import DELIVERY
from chartline.storage import escape_glob
from chartline.streaming.keyed_table import KeyedTable
from chartline.workspace import Workspace

# Process a backlog in batches of this size to limit the work lost on a restart.
BYTES_PER_BATCH = 64 * 1024**3


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a single Parquet file or a directory of incoming files."""
    # With the default maxFileAge, Spark would skip new files with timestamps over a week old.
    reader = spark.readStream.schema(DELIVERY).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source only accepts a single file if its path is a glob pattern.
    parent_dir, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


class StreamJob(ABC):
    """Base class for jobs that incrementally update the workspace table `name` from the feed."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Return the streaming DataFrame to write."""

    @abstractmethod
    def create_tables(self, schema: StructType) -> None:
        """Create any missing tables, given the schema of the transformed stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and run at `interval` (e.g. '1 minute') or until caught up."""
        output_df = self.transform(feed)
        self.create_tables(output_df.schema)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            output_df.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.workspace.folder(f"{self.name}_checkpoint")
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(
            read_feed(self.workspace.spark, feed_path, files_per_batch)
        ).awaitTermination()
        return self.read()


class RunningAggregate(StreamJob):
    """Base class for stateful aggregations that upsert the keys updated by each batch."""

    output_mode = "update"

    def __init__(self, workspace: Workspace, table: KeyedTable):
        super().__init__(workspace)
        self.table = table

    def create_tables(self, schema: StructType) -> None:
        self.table.create_if_absent(schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store has a fixed partition count. Coalesce to avoid a small file per partition.
        with reused(batch_df):
            num_files = max(1, batch_df.count() // MIN_ROWS_PER_FILE)
            self.table.upsert(batch_df.coalesce(num_files), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
