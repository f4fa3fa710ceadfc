"""Tests for catalog table create, append and replace operations, including failure recovery."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, lit, nullif

from chartline.sinks.table import SchemaMismatchError, Table
from tests.support.compare import values_of
from tests.support.failures import stopping


def create_range_df(spark, *bounds):
    partition_col = nullif(col("id") % 3, lit(2))
    return spark.range(*bounds, numPartitions=4).withColumn("part", partition_col)


def inject_failure_at(df, failing_id):
    return df.filter(
        assert_true(col("id") != failing_id, "stopped on purpose").isNull()
    )


def test_create_or_append_matches_columns_by_name_and_writes_gzip(spark, workspace):
    table = workspace.table("t")
    assert not table.exists()
    table.create_or_append(create_range_df(spark, 2))
    table.create_or_append(create_range_df(spark, 3, 5).select("PART", "id"))
    assert values_of(table.read(), "id", "part") == [(0, 0), (1, 1), (3, 0), (4, 1)]
    assert {
        "".join(file.suffixes[-2:]) for file in Path(table.location).glob("part-*")
    } == {".gz.parquet"}


def test_exists_ignores_temp_views(spark, workspace):
    spark.range(1).createOrReplaceTempView("shadowed")
    assert not workspace.table("shadowed").exists()


def test_create_fails_if_table_exists(spark, workspace):
    table = workspace.table("t")
    table.create(create_range_df(spark, 2))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.create(create_range_df(spark, 2))


def test_append_rejects_schema_mismatch(spark, workspace):
    table = workspace.table("t")
    df = create_range_df(spark, 2)
    table.create(df)
    wrong_type_df = df.withColumn("id", col("id").cast("string"))
    for mismatched_df in (
        df.drop("part"),
        df.withColumn("more", lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)
    assert table.read().count() == 2


@pytest.mark.parametrize("split", [(), ("part",)])
@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, workspace, split, write
):
    table = workspace.table("t", split)
    table.create(create_range_df(spark, 3))
    with pytest.raises(Exception, match="stopped on purpose"):
        getattr(table, write)(inject_failure_at(create_range_df(spark, 10, 50), 49))
    assert values_of(table.read(), "id") == [0, 1, 2]
    getattr(table, write)(create_range_df(spark, 10, 11))
    assert values_of(table.read(), "id") == (
        [0, 1, 2, 10] if write == "append" else [10]
    )


@pytest.mark.parametrize("split", [(), ("part",)])
def test_table_can_be_replaced_from_itself_and_reregistered(spark, workspace, split):
    table = workspace.table("t", split)
    table.create(create_range_df(spark, 4))
    for row_count in (3, 2, 1):
        table.replace(table.read().filter(col("id") < row_count))
        spark.sql(f"DROP TABLE {table.identifier}")
        table.create_if_absent(create_range_df(spark, 0).schema)
        assert values_of(table.read(), "id") == list(range(row_count))
        assert table.read().dtypes == create_range_df(spark, 0).dtypes
        files = Path(workspace.root).rglob("part-*")
        assert (
            sum(pq.ParquetFile(file).metadata.num_rows for file in files) == row_count
        )


@pytest.mark.parametrize(
    "forgetful", [False, True], ids=["same catalog", "new catalog"]
)
@pytest.mark.parametrize("step, after", [("_switch", 0), ("_switch", 2), ("_empty", 0)])
def test_interrupted_partition_swap_does_not_lose_data(
    spark, workspace, step, after, forgetful
):
    table = workspace.table("t", ("part",))
    table.create(create_range_df(spark, 6).union(create_range_df(spark, 6)))
    with stopping(Table, step, after):
        table.replace(table.read().distinct())
    if forgetful:
        table.drop()
        assert table.attach(create_range_df(spark, 0).schema)
    assert set(values_of(table.read(), "id")) == set(range(6))
    table.replace(table.read().distinct())
    assert values_of(table.read(), "id") == list(range(6))


@pytest.mark.parametrize("write", ["create", "create_or_append", "replace"])
def test_failed_initial_load_leaves_no_table(spark, workspace, write):
    table = workspace.table("t")
    with pytest.raises(Exception, match="stopped on purpose"):
        getattr(table, write)(inject_failure_at(create_range_df(spark, 50), 49))
    assert not table.attach()
    table.create(create_range_df(spark, 2))
    assert table.read().count() == 2


def test_iceberg_table_sets_gzip_compression_property(spark, workspace, monkeypatch):
    statements = []
    table = replace(workspace.table("t"), format="iceberg")
    monkeypatch.setattr(spark, "sql", statements.append)
    table.create_if_absent(create_range_df(spark, 0).schema)
    assert (
        "TBLPROPERTIES ('write.parquet.compression-codec' = 'gzip')" in statements[-1]
    )


def test_writes_to_externally_created_table_preserve_other_partitions_and_use_gzip(
    spark, workspace
):
    table = workspace.table("t")
    create_range_df(spark, 6).write.saveAsTable(
        table.identifier, path=table.location, partitionBy="part"
    )
    existing_files = set(Path(workspace.root).rglob("part-*"))
    table.replace_partitions(create_range_df(spark, 7, 8), outdated=[(None,), (1,)])
    table.append(create_range_df(spark, 9, 10))
    assert values_of(table.read(), "id") == [0, 3, 7, 9]
    new_files = set(Path(workspace.root).rglob("part-*")) - existing_files
    assert sorted(pq.ParquetFile(file).metadata.num_rows for file in new_files) == [
        1,
        1,
    ]
    assert all(file.name.endswith(".gz.parquet") for file in new_files)


def test_create_applies_format_and_table_properties(spark, workspace):
    table = replace(
        workspace.table("t"), format="json", properties={"format-version": "2"}
    )
    table.create(create_range_df(spark, 2))
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.identifier}").collect())
    assert properties["format-version"] == "2"
    assert list(Path(table.location).glob("*.json.gz"))
    assert values_of(table.read(), "id") == [0, 1]
