"""Streaming ingestion into the flattened deliveries table and the current records table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from chartline.functions.dates import month_start, utc_literal
from chartline.operators.balance import repartition_for_write
from chartline.operators.flatten import flatten
from chartline.operators.reuse import reused
from chartline.operators.versions import dated, max_row_per_key, filter_with_event_id
from chartline.plans.reports.scope import report_columns
from chartline.schemas import MONTH, REPORT
from chartline.sinks.merge import plan_merge
from chartline.sources.lake import feed_path
from chartline.streaming.job import StreamJob
from chartline.workspace import Workspace, create_scratch_workspace

_VERSION_COLUMNS = ("updatedAt", "delivery_id")


class FlatDeliveries(StreamJob):
    """Appends each delivery to a flattened table exactly once, however late its retries arrive.

    A retry is an exact duplicate, including landed_at. Each batch is therefore deduplicated only
    against stored IDs in its own landed_at range, which avoids keeping every ID in streaming state.
    """

    name = "flat_deliveries"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._table = workspace.table(self.name, partition_by=("landed_month",))

    def transform(self, feed: DataFrame) -> DataFrame:
        return flatten(feed).withColumn("landed_month", month_start(col("landed_at")))

    def create_tables(self, schema: StructType) -> None:
        self._table.create_if_absent(schema)
        # A previous run may have stopped after writing a new partition but before registering it.
        self._table.recover_partitions()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            months, min_landed_at, max_landed_at = batch_df.agg(
                collect_set("landed_month"), F.min("landed_at"), F.max("landed_at")
            ).first()
            if not months:
                return
            existing_df = self._table.read().filter(
                col("landed_month").isin(months)
                & col("landed_at").between(
                    utc_literal(min_landed_at), utc_literal(max_landed_at)
                )
            )
            deduped_df = max_row_per_key(batch_df, ["delivery_id"], ())
            new_df = deduped_df.join(existing_df, "delivery_id", "left_anti")
            # A typical batch spans one or two months and needs no repartitioning.
            self._table.append(
                repartition_for_write(new_df, ["landed_month"], batch_df)
                if len(months) > 2
                else new_df
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("landed_month")


class CurrentRecords(StreamJob):
    """Maintains the latest report row for each event, by version rather than arrival order.

    The table is partitioned by month, so reads benefit from partition pruning and a batch rewrites
    only the partitions in which it replaces a row.
    """

    name = "current_records"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._table = workspace.table(self.name, MONTH)

    def transform(self, feed: DataFrame) -> DataFrame:
        return dated(filter_with_event_id(feed)).select(
            *report_columns(), *_VERSION_COLUMNS
        )

    def create_tables(self, schema: StructType) -> None:
        self._table.create_if_absent(schema)
        self._table.recover_partitions()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        plan_merge(self._table, batch_df).apply()

    def read(self) -> DataFrame:
        return self._table.read().select(*REPORT.names, *_VERSION_COLUMNS)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the flattened table, writing each delivery exactly once.

    This cuts the table's latency from a day to one batch. All resends and versions are retained.
    """
    return FlatDeliveries(create_scratch_workspace(spark, "stream")).catch_up(
        feed_path(data_dir)
    )


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each event's latest report row.

    This lets tenants query month-to-date data at any time, without waiting for the report.
    """
    return CurrentRecords(create_scratch_workspace(spark, "stream")).catch_up(
        feed_path(data_dir)
    )
