"""Merge-on-read storage for running aggregates, with write cost proportional to the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructType

from chartline.operators.versions import max_row_per_key
from chartline.sinks.ddl import format_identifiers
from chartline.workspace import Workspace

# Number of batches between compactions, which remove obsolete rows from the changelog.
COMPACT_EVERY = 50


class KeyedTable:
    """A view `name` over the changelog table `name`_changes, to which each batch appends.

    The view returns the latest row per key by batch ID, if it satisfies the SQL predicate `live`.
    Replaying a batch only appends duplicates, which the view removes on read.
    """

    def __init__(
        self, workspace: Workspace, name: str, key: Sequence[str], live: str = "true"
    ):
        self.identifier = workspace.table(name).identifier
        self._changes = workspace.table(f"{name}_changes")
        self._key, self._live = key, live

    def create_if_absent(self, schema: StructType) -> None:
        self._changes.create_if_absent(
            StructType([*schema]).add("batch_id", LongType())
        )
        self._changes.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.identifier} AS
            SELECT {format_identifiers(schema.names)}
            FROM (
                SELECT latest.*
                FROM (
                    SELECT max_by(struct(*), batch_id) AS latest
                    FROM {self._changes.identifier}
                    GROUP BY {format_identifiers(self._key)}
                )
            )
            WHERE {self._live}
            """)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows by key, periodically compacting the changelog first."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            latest_df = max_row_per_key(self._changes.read(), self._key, ["batch_id"])
            self._changes.replace(latest_df.filter(self._live))
        self._changes.append(
            updates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        spark = self._changes.spark
        spark.catalog.refreshTable(self._changes.identifier)
        return spark.table(self.identifier)
