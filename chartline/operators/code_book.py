"""Lookups derived from the code book, the classification that documents reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from chartline.schemas import LEVELS
from chartline.workspace import checkpoint_and_count


def get_official_entries(code_book: DataFrame) -> DataFrame:
    """Return the level, code, title and parent code of every chapter, block and leaf.

    The code book is denormalised: each leaf row repeats its chapter and block. Conflicting values
    are resolved by taking the minimum.
    """
    parents = (lit(None), *(col(f"{level}_code") for level in LEVELS))
    entries = (
        struct(lit(level), f"{level}_code", f"{level}_title", parent).cast(
            "struct<level:string,code:string,title:string,parent:string>"
        )
        for level, parent in zip(LEVELS, parents)
    )
    return (
        code_book.select(inline(array(*entries)))
        .groupBy("level", "code")
        .agg(F.min("title").alias("title"), F.min("parent").alias("parent"))
    )


def resolve_current_codes(code_book: DataFrame) -> DataFrame:
    """Follow replaced_by to resolve each leaf_code to its current_code and hop count.

    Both are null if the chain has a cycle or references a code missing from the code book. Uses
    pointer jumping: each self-join doubles the distance covered, so a chain of n codes takes about
    log2(n) iterations.
    """
    is_retired = col("replaced_by").isNotNull()
    chains = code_book.select(
        "leaf_code",
        coalesce("replaced_by", "leaf_code").alias("reached"),
        is_retired.cast("bigint").alias("hops"),
        (~is_retired).alias("ended"),
    )
    previous_resolved_count = None
    while True:
        next_hops = chains.toDF("reached", "further", "more_hops", "ends")
        chains, resolved_count = checkpoint_and_count(
            chains.join(next_hops, "reached").select(
                "leaf_code",
                col("further").alias("reached"),
                (col("hops") + col("more_hops")).alias("hops"),
                col("ends").alias("ended"),
            ),
            col("ended"),
        )
        # Each iteration resolves at least one more code until all valid chains are resolved.
        if resolved_count == previous_resolved_count:
            break
        previous_resolved_count = resolved_count
    resolved = chains.filter("ended").select(
        "leaf_code", col("reached").alias("current_code"), col("hops").cast("int")
    )
    return code_book.select("leaf_code").join(resolved, "leaf_code", "left")
