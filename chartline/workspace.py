"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from chartline.sinks.table import Table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Give the folder named in spark.checkpoint.dir. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count all rows, or those matching `condition`, in one pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        checkpoint(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


@dataclass(frozen=True)
class Workspace:
    """The database and root directory for a job's tables and files."""

    spark: SparkSession
    database: str
    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        table = Table(self.spark, self.database, name, self.folder(name), partition_by)
        table.create_database(self.root)
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the workspace table `name` with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()


def create_scratch_workspace(spark: SparkSession, purpose: str) -> Workspace:
    """Create a unique workspace under the checkpoint directory for runs with no output location."""
    name = f"chartline_{purpose}_{uuid.uuid4().hex[:12]}"
    return Workspace(spark, name, f"{get_checkpoint_dir(spark)}/{name}")
