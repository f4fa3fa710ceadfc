"""Idempotent append and upsert jobs for loading deliveries.

Both jobs assume a large target table and few new records, and skip the write if there are none.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, struct

from chartline.operators.flatten import RECORD_COLUMNS, flatten
from chartline.operators.joins import is_broadcastable
from chartline.operators.versions import dated, max_row_per_key
from chartline.schemas import MONTH
from chartline.sinks.merge import plan_merge
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.workspace import checkpoint_and_count, create_scratch_workspace

_VERSION_KEY = ("eventId", "updatedAt")


def find_missing_deliveries(
    deliveries_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the maximum delivery_id for each (eventId, updatedAt) missing from `stored_df`."""
    versions_df = deliveries_df.select(*_VERSION_KEY, "delivery_id").unionByName(
        stored_df.select(*_VERSION_KEY), allowMissingColumns=True
    )
    version_status_df = versions_df.groupBy(*_VERSION_KEY).agg(
        bool_or(col("delivery_id").isNull()).alias("is_stored"),
        F.max("delivery_id").alias("delivery_id"),
    )
    return version_status_df.filter(~col("is_stored")).select("delivery_id")


def append_missing_versions(deliveries_df: DataFrame, table: Table) -> int:
    """Append one flat row per event version missing from the table and return the row count.

    Existing rows are not modified. Missing versions are determined from the table itself, so a
    failed run is safe to retry. If none are missing, only the documents' key columns are read.
    """
    records_df = flatten(deliveries_df).select("delivery_id", *RECORD_COLUMNS)
    table.create_if_absent(records_df.drop("delivery_id").schema)
    missing_df, count = checkpoint_and_count(
        find_missing_deliveries(deliveries_df, table.read())
    )
    if count == 0:
        return 0
    if is_broadcastable(missing_df):
        new_df = records_df.join(
            broadcast(missing_df), "delivery_id", "left_semi"
        ).distinct()
    else:
        # Deduplicate retries first, so the join avoids key skew and reuses the same shuffle.
        deduplicated_df = max_row_per_key(records_df, ["delivery_id"], ())
        new_df = deduplicated_df.join(missing_df, "delivery_id")
    table.append(new_df.drop("delivery_id"))
    return count


def upsert_records(
    records: DataFrame, current_table: Table, null_id_table: Table
) -> None:
    """Upsert flat records into a table that keeps only the latest version of each event.

    The table also has ano and mes columns. If it is partitioned by them, only months in which an
    event is replaced are rewritten. Records without an eventId are deduplicated and stored in
    `null_id_table`.
    """
    versions_df = dated(records)
    has_id = col("eventId").isNotNull()
    current_table.create_if_absent(versions_df.select(*RECORD_COLUMNS, *MONTH).schema)
    if current_table.partition_columns():
        # A previous run may have failed between writing a new partition's files and registering it.
        current_table.recover_partitions()
    null_id_df = records.filter(~has_id).select(*RECORD_COLUMNS)
    # Write the few null-ID rows concurrently, since on their own they would leave the cluster idle.
    with ThreadPoolExecutor(max_workers=1) as pool:
        append_future = pool.submit(_append_new_records, null_id_df, null_id_table)
        plan_merge(current_table, versions_df.filter(has_id)).apply()
        append_future.result()


def idempotent_append(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load the full feed `runs` times into a working copy of the stored records and return it.

    The first run adds the missing versions. Unlike plain appends, subsequent runs are no-ops.
    """
    table = create_scratch_workspace(spark, "append").table("records")
    table.create(lake.stored_records(spark, data_dir))
    for _ in range(runs):
        append_missing_versions(lake.deliveries(spark, data_dir), table)
    return table.read()


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with the latest row per event from the stored records and the feed.

    Counts on this table need no deduplication. The stored records provide the initial load, and
    the feed is then upserted like any later batch.
    """
    workspace = create_scratch_workspace(spark, "upsert")
    current_table = workspace.table("current_records", MONTH)
    null_id_table = workspace.table("unidentified")
    upsert_records(lake.stored_records(spark, data_dir), current_table, null_id_table)
    upsert_records(
        flatten(lake.deliveries(spark, data_dir)), current_table, null_id_table
    )
    return current_table.read().select(*RECORD_COLUMNS)


def _append_new_records(records: DataFrame, table: Table) -> None:
    """Append distinct records not already in the table. If there are none, no file is written."""
    table.create_if_absent(records.schema)
    incoming_df, stored_df = (
        df.select(struct(*RECORD_COLUMNS).alias("row"))
        for df in (records, table.read())
    )
    new_df, count = checkpoint_and_count(
        incoming_df.distinct().join(stored_df, "row", "left_anti")
    )
    if count:
        table.append(new_df.select("row.*"))
