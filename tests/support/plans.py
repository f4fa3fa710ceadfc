"""Helpers for inspecting Spark physical plans and execution metrics."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def get_executed_operators(df: DataFrame) -> list:
    """Execute a DataFrame and return the operators in its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_walk_plan(execution.executedPlan()))


def find_operators(df: DataFrame, name_prefix: str) -> list:
    return [
        node
        for node in get_executed_operators(df)
        if node.nodeName().startswith(name_prefix)
    ]


def fields_read(df: DataFrame) -> set[str]:
    """Return the names of the fields a DataFrame reads from Parquet, including nested fields."""
    scans = find_operators(df, "Scan parquet")
    assert scans
    schemas = (scan.requiredSchema().catalogString() for scan in scans)
    return set(re.findall(r"(\w+):", "".join(schemas)))


def count_files_read(scan) -> int:
    return scan.metrics().apply("numFiles").value()


def rows_shuffled(exchange) -> int:
    return exchange.metrics().apply("shuffleRecordsWritten").value()


def max_shuffle_partition_rows(df: DataFrame) -> float:
    """Estimate the row count of the largest shuffle partition, assuming a uniform row size."""
    max_rows = 0
    for stage in find_operators(df, "ShuffleQueryStage"):
        sizes = list(stage.mapStats().get().bytesByPartitionId())
        if sum(sizes):
            max_rows = max(
                max_rows, rows_shuffled(stage.shuffle()) * max(sizes) / sum(sizes)
            )
    return max_rows


def count_jobs_started(spark: SparkSession) -> int:
    """Return the number of Spark jobs started so far across all threads."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
