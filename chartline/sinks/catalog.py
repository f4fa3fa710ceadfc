"""Access to a table's identifier, metadata and partitions in the Spark catalog."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from chartline.sinks import ddl
from chartline.storage import Folder

# Partition column values, as strings.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CatalogEntry:
    """A reference to a catalog table. `database` may be qualified as `catalog.database`."""

    spark: SparkSession
    database: str
    name: str

    @property
    def namespace(self) -> str:
        return ".".join(map(ddl.quote_name, self.database.split(".")))

    @property
    def identifier(self) -> str:
        return f"{self.namespace}.{ddl.quote_name(self.name)}"

    def exists(self) -> bool:
        """Check whether the table exists, ignoring temporary views with the same name."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def describe(self, partition_clause: str = "") -> dict:
        """Return metadata for the table, or for the partition given by `partition_clause`."""
        result = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} {partition_clause} AS JSON"
        )
        return json.loads(result.collect()[0][0])

    def partition_columns(self) -> list[str]:
        return self.describe().get("partition_columns", [])

    def partitions(self) -> dict[Partition, str]:
        """Map each partition to its path relative to the table location."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {parse_partition_path(path): path for (path,) in rows}

    def folder(self) -> Folder:
        """Return the table's current location."""
        return Folder(self.spark, self.describe()["location"])

    def folders_of(self, partitions: Iterable[Partition]) -> dict[Partition, Folder]:
        """Return the given partitions' current locations; () denotes an unpartitioned table."""
        partition_cols = self.partition_columns()
        clauses = {
            values: ddl.partition(partition_cols, values) if partition_cols else ""
            for values in partitions
        }
        return {
            values: Folder(self.spark, self.describe(clause)["location"])
            for values, clause in clauses.items()
        }

    def add_partitions(self, folders: Mapping[Partition, Folder]) -> None:
        if folders:
            partition_cols = self.partition_columns()
            clauses = (
                f"{ddl.partition(partition_cols, values)} {ddl.location(folder.uri)}"
                for values, folder in folders.items()
            )
            self.alter(f"ADD {' '.join(clauses)}")

    def drop(self) -> None:
        """Drop the table from the catalog. An external table's files are not deleted."""
        self.spark.sql(f"DROP TABLE {self.identifier}")

    def create_database(self, location: str | None = None) -> None:
        if not self.spark.catalog.databaseExists(self.namespace):
            location_clause = (
                ddl.location(Folder(self.spark, location).uri) if location else ""
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace} {location_clause}"
            )

    def alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting the table. The new columns are null for existing rows."""
        self.alter(f"ADD COLUMNS ({ddl.format_column_definitions(columns)})")

    def recover_partitions(self) -> None:
        """Register the partitions that have files but are not in the catalog."""
        self.spark.catalog.recoverPartitions(self.identifier)


def as_partition(values: Iterable) -> Partition:
    return tuple(None if value is None else str(value) for value in values)


def parse_partition_path(path: str) -> Partition:
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def in_partitions(
    partition_cols: Sequence[str], partitions: Iterable[Sequence]
) -> Column:
    """Build a predicate that matches the given partitions and allows partition pruning."""
    row_values = (
        coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        for name in partition_cols
    )
    target_keys = (
        "/".join(
            _NULL_PARTITION if value is None else value
            for value in as_partition(values)
        )
        for values in partitions
    )
    return concat_ws("/", *row_values).isin(list(target_keys))
