"""Schema-agnostic helpers for building DataFrame query plans."""

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    min_by,
    to_json,
    transform,
    xxhash64,
)

from chartline.workspace import checkpoint

# Maximum serialized size of a value broadcast to the Python workers.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_ROWS_PER_TASK = 50_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing ones, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    field_columns = {name: col(temp_column)[name] for name in fields}
    return (
        df.withColumn(temp_column, struct).withColumns(field_columns).drop(temp_column)
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column], id_column: str, descending: bool = False
) -> DataFrame:
    """Keep the first row per key, ordered by ID (nulls last) and then by a hash of all columns.

    Map-side aggregation deduplicates before the shuffle, so heavily skewed keys are safe.
    """
    nulls_last = isnotnull(id_column) if descending else isnull(id_column)
    sort_key = F.struct(
        nulls_last.alias("a"), col(id_column).alias("b"), _row_hash().alias("c")
    )
    keyed_df = df.select(F.struct(*keys), F.struct("*"), sort_key).toDF(
        "key", "row", "order"
    )
    first_row = (max_by if descending else min_by)("row", "order")
    return keyed_df.groupBy("key").agg(first_row.alias("row")).select("row.*")


def _row_hash() -> Column:
    # Serialize to JSON first because Spark cannot hash map columns directly.
    return xxhash64(to_json(F.struct("*")))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result, delete its shuffle files and coalesce its partitions.

    This frees disk space immediately during long jobs. Coalescing by row count saves downstream
    tasks, since a filtered result may need far fewer partitions than were used to compute it.
    """
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    checkpointed_df = checkpoint(observed_df)
    observed_df.rdd.cleanShuffleDependencies(blocking=True)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed_df.coalesce(
        max(parallelism, observation.get["rows"] // _ROWS_PER_TASK)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so it is not inlined and recomputed in loops."""
    return transform(array(value), lambda x: body(x))[0]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model after a size check. Each worker deserializes it once for all its tasks."""
    serialized = cloudpickle.dumps(value)
    if len(serialized) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(serialized)} bytes are too many to send to every worker"
        )
    return spark.sparkContext.broadcast(_PickledValue(serialized))


class _PickledValue:
    """Wrapper for a cloudpickle payload that unpickles to the original value.

    A plain broadcast would require the value's class to be importable on the workers.
    """

    def __init__(self, serialized: bytes):
        self._packed = serialized

    def __reduce__(self):
        return pickle.loads, (self._packed,)
