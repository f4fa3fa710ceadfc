"""Flat table maintenance: remove exact duplicates and purge closed tenants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from chartline.operators.balance import repartition_for_write
from chartline.operators.joins import broadcast_if_small, null_safe_join
from chartline.sinks.catalog import in_partitions
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.storage import sibling_path
from chartline.workspace import checkpoint, create_scratch_workspace

PURGE_DATE = date(2024, 6, 15)


def deduplicate_table(table: Table) -> tuple[int, int]:
    """Rewrite a table without exact duplicate rows.

    Returns the row counts before and after, which are also logged to a sibling directory.
    """
    df = table.read()
    rows_before = df.count()
    table.replace(
        repartition_for_write(df.distinct(), table.partition_columns(), source=df)
    )
    rows_after = table.read().count()
    table.spark.range(1, numPartitions=1).select(
        current_timestamp().alias("compacted_at"),
        lit(rows_before).cast("bigint").alias("rows_before"),
        lit(rows_after).cast("bigint").alias("rows_after"),
    ).write.json(sibling_path(table.location, "compactions"), mode="append")
    return rows_before, rows_after


def purge_tenants(table: Table, tenants_df: DataFrame, closed_by: date) -> DataFrame:
    """Delete the rows of tenants closed on or before `closed_by` and return a per-tenant audit.

    Only affected partitions are rewritten, or the whole table if it is unpartitioned. No previous
    copy of the data is retained. The audit counts are computed from the table itself.
    """

    def count_by_tenant(alias: str) -> DataFrame:
        return table.read().groupBy("tenantId").agg(count("*").alias(alias))

    closed_df = broadcast_if_small(
        tenants_df.filter(col("closed_on") <= closed_by).select("tenantId")
    )
    counts_before_df = checkpoint(count_by_tenant("rows_before"))
    df = table.read()
    partition_cols = table.partition_columns()
    affected_partitions = (
        df.join(closed_df, "tenantId", "left_semi")
        .select(*partition_cols)
        .distinct()
        .collect()
    )
    retained_df = df.filter(in_partitions(partition_cols, affected_partitions)).join(
        closed_df, "tenantId", "left_anti"
    )
    if affected_partitions and partition_cols:
        table.replace_partitions(retained_df, affected_partitions)
    elif affected_partitions:
        table.replace(retained_df)
    table.forget_previous_content()
    audit_df = null_safe_join(
        counts_before_df, count_by_tenant("rows_after"), ["tenantId"], "left"
    )
    return audit_df.fillna(0, "rows_after").withColumn(
        "rows_removed", col("rows_before") - col("rows_after")
    )


def compact_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated appends from a working copy of the stored records.

    Rows are duplicates only if all 28 columns match, so no information is lost.
    """
    table = _create_working_copy(spark, data_dir)
    deduplicate_table(table)
    return table.read()


def purge_closed_tenants(
    spark: SparkSession, data_dir: str, closed_by: date = PURGE_DATE
) -> DataFrame:
    """Purge closed tenants from a working copy of the stored records and return an audit report.

    Medical records must not be retained once their tenant is no longer a customer. The report lists
    every tenant's row count before and after, which also confirms that other tenants lost no rows.
    """
    return purge_tenants(
        _create_working_copy(spark, data_dir), lake.tenants(spark, data_dir), closed_by
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> Table:
    table = create_scratch_workspace(spark, "maintenance").table("records")
    table.create(lake.stored_records(spark, data_dir))
    return table
