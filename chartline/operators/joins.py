"""Size-checked broadcasts and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

# Maximum broadcast size, measured as uncompressed JSON.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit. Runs a job, so checkpoint expensive inputs."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table to avoid shuffling a hot key to one task.

    A table over the size limit is returned without the hint. The join then shuffles, and adaptive
    query execution splits the skewed partition.
    """
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality, keeping the left side's join keys."""
    right_names = {name: f"right_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(right_name))
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), join_conditions, how).drop(
        *right_names.values()
    )
