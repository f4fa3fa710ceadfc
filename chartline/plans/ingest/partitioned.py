"""Partition the flat table by year and month, so each month can be read or reloaded separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from chartline.functions.dates import leading_date
from chartline.operators.balance import repartition_for_write
from chartline.operators.flatten import RECORD_COLUMNS, flatten
from chartline.operators.versions import dated, in_month, deduplicate_deliveries
from chartline.schemas import MONTH
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace


def with_month_columns(records_df: DataFrame) -> DataFrame:
    """Return the flat columns plus ano and mes, which are null for undated records."""
    return dated(records_df).select(*RECORD_COLUMNS, *MONTH)


def write_by_month(records_df: DataFrame, table: Table) -> None:
    """Overwrite an entire month-partitioned table with the given flat records."""
    table.replace(repartition_for_write(with_month_columns(records_df), MONTH))


def describe_months(table: Table) -> DataFrame:
    """Count the rows, events, diagnosed rows and data files in each monthly partition."""
    df = table.read().withColumn("opens_file", col("_metadata.row_index") == 0)
    return df.groupBy(*MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("eventId").alias("events"),
        count_if(col("diagnosis_leaf_code") != "").alias("diagnosed_rows"),
        count_if("opens_file").alias("file_count"),
    )


def overwrite_month(
    deliveries_df: DataFrame, table: Table, year: int, month: int
) -> None:
    """Overwrite a monthly partition with its deduplicated deliveries, which may leave it empty."""
    month_df = deliveries_df.filter(in_month(leading_date("updatedAt"), month, year))
    records_df = with_month_columns(
        deduplicate_deliveries(flatten(month_df), *RECORD_COLUMNS, bulky=True)
    )
    table.create_if_absent(records_df.schema)
    table.replace_partitions(records_df, outdated=[(year, month)])


def partitioned_flat_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the flattened feed to the monthly_records table and return per-month statistics.

    Filters on ano and mes then benefit from partition pruning. Undated rows get their own partition.
    """
    table = (workspace or create_scratch_workspace(spark, "months")).table(
        "monthly_records", MONTH
    )
    write_by_month(flatten(lake.deliveries(spark, data_dir)), table)
    return describe_months(table)


def reload_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Reload one month from the feed into a working copy of the stored records.

    Use this to repair a month that was loaded incorrectly. Returns the whole table.
    """
    table = create_scratch_workspace(spark, "reload").table("records", MONTH)
    write_by_month(lake.stored_records(spark, data_dir), table)
    overwrite_month(lake.deliveries(spark, data_dir), table, year, month)
    return table.read()
