"""Ingest with schema evolution: every new top-level field becomes a column.

New columns store values as strings, with objects and arrays serialized as JSON. A producer that
later changes a field's type therefore cannot break the table or cause data loss.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from chartline.functions.dates import utc_literal
from chartline.functions.json_text import top_level_fields
from chartline.operators.flatten import RECORD_COLUMNS, flatten
from chartline.schemas import DOCUMENT
from chartline.sinks.quarantine import screened
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.sources.documents import parse_files
from chartline.workspace import create_scratch_workspace

RUN_TIMES = (datetime(2024, 1, 1),)


def added_columns(table: Table) -> dict[str, str]:
    """Map each undeclared field to its column, whose comment stores the original field name."""
    columns = (
        column for column in table.read().schema if column.name not in RECORD_COLUMNS
    )
    return {
        column.metadata.get("comment", column.name): column.name for column in columns
    }


def ingest_all_fields(
    files_df: DataFrame,
    table: Table,
    quarantine: str | None = None,
    max_new_columns: int | None = None,
) -> list[str]:
    """Evolve the table schema, append the files' documents and return the new field names.

    If `max_new_columns` is set, a run with more new fields than that raises ValueError.
    """

    def with_undeclared_fields(document: Column, fields: Column) -> Column:
        undeclared = map_filter(fields, lambda name, _: ~name.isin(DOCUMENT.names))
        return document.withField("undeclared", undeclared)

    fields = when(size("documents") > 0, top_level_fields(F.col("content")))
    documents = zip_with("documents", coalesce(fields, array()), with_undeclared_fields)
    parsed_df = parse_files(files_df).withColumn("documents", documents)
    with screened(parsed_df, table.location, quarantine, shape=flatten) as staged:
        records_df = staged.rows.read()
        existing_columns = added_columns(table) if table.attach() else {}
        field_rows = (
            records_df.select(explode(map_keys("undeclared"))).distinct().collect()
        )
        new_fields = sorted(
            name for (name,) in field_rows if name not in existing_columns
        )
        if max_new_columns is not None and len(new_fields) > max_new_columns:
            raise ValueError(
                f"the documents have {len(new_fields)} new undeclared fields"
            )

        new_columns = column_names(
            new_fields, taken=[*RECORD_COLUMNS, *existing_columns.values()]
        )
        field_exprs = (
            F.col("undeclared")[name].alias(column, metadata={"comment": name})
            for name, column in (existing_columns | new_columns).items()
        )
        output_df = records_df.select(*RECORD_COLUMNS, *field_exprs)
        if new_columns and table.exists():
            table.add_columns(
                StructType([output_df.schema[col] for col in new_columns.values()])
            )
        table.create_or_append(output_df)
    return new_fields


def ingest_new_columns(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Replay the file archive in batches and report each new column's first run and non-null count.

    A new run starts at each of `run_times`. The result has one row per undeclared top-level field,
    which helps identify fields common enough to add to the declared schema.
    """
    files_df = lake.read_archived_files(spark, data_dir)
    table = create_scratch_workspace(spark, "evolving").table("records")
    first_run_by_field = {}
    for run, (start, end) in enumerate(
        pairwise((datetime.min, *run_times, datetime.max)), start=1
    ):
        modified = F.col("modified_at")
        batch_df = files_df.filter(
            (modified >= utc_literal(start)) & (modified < utc_literal(end))
        )
        first_run_by_field |= dict.fromkeys(ingest_all_fields(batch_df, table), run)

    column_stats = (
        struct(lit(name), lit(first_run_by_field[name]), count(column), count("*"))
        for name, column in added_columns(table).items()
    )
    schema = "array<struct<column_name:string,first_run:int,filled_rows:bigint,total_rows:bigint>>"
    return (
        table.read()
        .agg(array(*column_stats).cast(schema).alias("usage"))
        .select(inline("usage"))
    )


def column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map each field to a unique, sanitized column name.

    Catalogs are case-insensitive and reject most punctuation.
    """
    used_names = {name.lower() for name in taken}
    columns = {}
    for field in fields:
        name = re.sub(r"\W", "_", field, flags=re.ASCII) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[field] = name
    return columns
