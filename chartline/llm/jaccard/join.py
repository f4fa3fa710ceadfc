"""Near-duplicate detection using connected components of the document similarity graph.

No similar pair is missed, and every match is verified against the actual words. The only possible
source of error is a 64-bit hash collision between two shingles of the same text.

In all operators, a text that is null or has no words has no shingles and matches nothing, not even
another empty text. Texts are never truncated. The threshold is inclusive. Exact duplicates,
including repeated rows, are compared only once. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from chartline.llm.frames import (
    deduplicate_by_key,
    checkpoint_and_cleanup,
    unique_column_name,
)
from chartline.llm.jaccard.index import build_candidate_cells, screen_candidates
from chartline.llm.jaccard.signatures import Similarity
from chartline.llm.jaccard.verify import find_all_edges, find_similar_components
from chartline.operators.joins import broadcast_if_small

DEFAULT_SIMILARITY = Similarity()


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, other_id, jaccard) for every pair of distinct, similar texts.

    Exact duplicates are represented by their minimum ID, and doc_id is the smaller ID of the pair
    (nulls first). Other columns are not read. The number of pairs is quadratic in the size of a
    near-duplicate group, so prefer mark_near_duplicates if only the groups are needed.
    """
    digest_stats, nodes, cells, candidates = _generate_candidates(
        docs, similarity, id_column, text_column
    )
    node_attrs = struct("first_id", "n_shingles")
    endpoints = checkpoint_and_cleanup(
        nodes.join(digest_stats, "digest").select("node", node_attrs)
    )
    edges = find_all_edges(cells, candidates, similarity)
    pairs = edges.join(endpoints.toDF("a", "one"), "a").join(
        endpoints.toDF("b", "other"), "b"
    )
    union_size = col("one.n_shingles") + col("other.n_shingles") - col("common")
    return pairs.select(
        least("one", "other")["first_id"].alias("doc_id"),
        greatest("one", "other")["first_id"].alias("other_id"),
        (col("common") / union_size).alias("jaccard"),
    )


def mark_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add n_shingles, component_id (the connected component's minimum ID) and component_size.

    component_id is null only if every ID in the component is null. Existing columns with these
    three names are overwritten, and all others are preserved.
    """
    digest_col = unique_column_name(docs, "digest")
    stats_col = unique_column_name(docs, "found")
    groups = _find_duplicate_groups(docs, similarity, id_column, text_column)
    stats = struct("n_shingles", "first_id", "rows")
    stats_by_digest = groups.select("digest", stats).toDF(digest_col, stats_col)
    is_empty = col(stats_col)["n_shingles"] == 0
    output_columns = {
        "n_shingles": col(stats_col)["n_shingles"],
        "component_id": when(is_empty, col(id_column)).otherwise(
            col(stats_col)["first_id"]
        ),
        "component_size": when(is_empty, 1).otherwise(col(stats_col)["rows"]),
    }
    joined = docs.withColumn(digest_col, _digest(text_column)).join(
        stats_by_digest, digest_col
    )
    return joined.withColumns(output_columns).drop(digest_col, stats_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, preserving all columns regardless of their names.

    The row with the smallest ID is kept (nulls last). Ties are broken by a hash of all columns.
    """
    digest_col = unique_column_name(docs, "digest")
    component_col = unique_column_name(docs, "component")
    groups = _find_duplicate_groups(docs, similarity, id_column, text_column).filter(
        "n_shingles > 0 AND rows > 1"
    )
    lookup = broadcast_if_small(
        groups.select("digest", "component").toDF(digest_col, component_col)
    )
    hashed = docs.withColumn(digest_col, _digest(text_column))
    singletons = hashed.join(lookup, digest_col, "left_anti").drop(digest_col)
    deduped = deduplicate_by_key(
        hashed.join(lookup, digest_col), [col(component_col)], id_column
    )
    return singletons.union(deduped.drop(digest_col, component_col))


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return per-digest stats, each text's node, the candidate cells and the candidate texts."""
    rows = docs.select(_digest(text_column), text_column, id_column).toDF(
        "digest", "text", "id"
    )
    digest_stats = checkpoint_and_cleanup(
        rows.groupBy("digest").agg(
            F.min("id").alias("first_id"),
            count("*").alias("rows"),
            F.max(octet_length("text")).alias("bytes"),
        )
    )
    nodes = screen_candidates(
        rows.drop("id"), digest_stats.agg(F.sum("bytes")).first()[0] or 0, similarity
    )
    candidates = nodes.select("node", "text").dropna()
    return (
        digest_stats,
        nodes,
        build_candidate_cells(candidates, similarity),
        candidates,
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return (digest, n_shingles, component) per text, with the component's first_id and rows."""
    digest_stats, nodes, cells, candidates = _generate_candidates(
        docs, similarity, id_column, text_column
    )
    components = find_similar_components(cells, candidates, similarity)
    members = (
        nodes.drop("text").join(components, "node", "left").join(digest_stats, "digest")
    )
    members = checkpoint_and_cleanup(
        members.withColumn("component", coalesce("component", "node"))
    )
    totals = members.groupBy("component").agg(
        F.min("first_id").alias("first_id"), F.sum("rows").alias("rows")
    )
    # Checkpoint both sides so Spark can split the join when a very large component skews it.
    texts = members.select("digest", "n_shingles", "component")
    return checkpoint_and_cleanup(
        texts.join(checkpoint_and_cleanup(totals), "component")
    )


def _digest(text_column: str) -> Column:
    # The digest is non-nullable, so joins add no null filter and can reuse one shuffle of the texts.
    return coalesce(unhex(sha2(text_column, 256)), lit(b""))
