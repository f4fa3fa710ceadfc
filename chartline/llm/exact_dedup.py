"""Exact deduplication: group texts by a 128-bit hash and confirm matches byte for byte.

Only built-in functions are used. Rows are grouped by hash and bytes with map-side aggregation, so
even a heavily duplicated text is shuffled only once per task. Hashes are counted first, and if the
set of duplicate hashes is small enough to broadcast, the other texts are not shuffled at all.

Both operators treat null and empty texts as equal and apply no other normalization. Texts are
compared in full, regardless of length. Empty input produces empty output.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    md5,
    struct,
    unhex,
)

from chartline.llm.frames import deduplicate_by_key, unique_column_name
from chartline.operators.joins import broadcast_if_small, is_broadcastable
from chartline.workspace import checkpoint

KeepStrategy = Literal["smallest", "largest"]

_DESCENDING = {"smallest": False, "largest": True}


def mark_copies(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    A null ID is kept only if its group has no non-null ID. Identical rows all count toward the
    group size and get the same annotations. Existing columns with these three names are
    overwritten; all others are preserved.
    """
    agg_fn = F.max if _DESCENDING[keep] else F.min
    digest, content, group = (
        unique_column_name(docs, name) for name in ("digest", "content", "group")
    )
    hashed_df = docs.withColumns(
        {digest: _digest(text_column), content: _text_as_binary(text_column)}
    )
    _, candidates_df = _split_duplicate_candidates(hashed_df, digest)
    groups_df = candidates_df.groupBy(digest, content).agg(
        struct(agg_fn(id_column).alias("id"), count("*").alias("size")).alias(group)
    )

    # The join key only needs the text bytes if there is a hash collision. Checkpointing the
    # groups lets Spark apply skew join handling to that join for heavily duplicated texts.
    digest_groups_df = checkpoint(groups_df.drop(content))
    if digest_groups_df.groupBy(digest).count().filter("count > 1").isEmpty():
        duplicate_groups_df = broadcast_if_small(
            digest_groups_df.filter(col(group)["size"] > 1)
        )
        joined_df = hashed_df.join(duplicate_groups_df, digest, "left")
    else:
        joined_df = hashed_df.join(checkpoint(groups_df), [digest, content], "left")

    keep_id = coalesce(col(group)["id"], id_column)
    output_columns = {
        "keep_id": keep_id,
        "group_size": coalesce(col(group)["size"], lit(1)),
        "kept": keep_id.eqNullSafe(col(id_column)),
    }
    return joined_df.withColumns(output_columns).drop(digest, content, group)


def drop_copies(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns regardless of their names.

    A null ID is kept only if its group has no non-null ID. Ties on ID, including identical rows,
    are broken by a hash of all columns so that the result is deterministic.
    """
    digest = unique_column_name(docs, "digest")
    unique_df, candidates_df = _split_duplicate_candidates(
        docs.withColumn(digest, _digest(text_column)), digest
    )
    keys = [col(digest), _text_as_binary(text_column)]
    return unique_df.union(
        deduplicate_by_key(candidates_df, keys, id_column, _DESCENDING[keep])
    ).drop(digest)


def _text_as_binary(text_column: str) -> Column:
    return coalesce(col(text_column), lit("")).cast("binary")


def _digest(text_column: str) -> Column:
    return unhex(md5(_text_as_binary(text_column)))


def _split_duplicate_candidates(
    df: DataFrame, digest: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into known-unique rows and duplicate candidates, shuffling only hashes.

    If the set of duplicate hashes is too large to broadcast, every row is a candidate.
    """
    duplicate_hashes_df = checkpoint(
        df.groupBy(digest).count().filter("count > 1").select(digest)
    )
    if not is_broadcastable(duplicate_hashes_df):
        return df.limit(0), df
    broadcast_df = broadcast(duplicate_hashes_df)
    return df.join(broadcast_df, digest, "left_anti"), df.join(
        broadcast_df, digest, "left_semi"
    )
