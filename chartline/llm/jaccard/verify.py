"""Verify each cell's candidate pairs exactly and merge the edges into connected components.

A cell's probe side (`probes`) and indexed side (`listed`) are each split into chunks of bounded size
(the `*_lot` columns). A *tile* pairs one chunk from each side and counts their common shingles by
matrix multiplication. When computing components, a tile emits only enough edges to preserve its
connectivity.

The number of tiles is quadratic in cell size, so large cells are pruned in two ways that do not
affect the components. Texts with too many unique shingles to match any other are dropped, such as
pages that share only a template. The rest are first compared with one chunk of anchors, which
connects the bulk of a near-duplicate group, and pairs within that bulk are then skipped. All other
pairs are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from chartline.llm.arrays import lengths_to_run_ids
from chartline.llm.frames import checkpoint_and_cleanup
from chartline.llm.jaccard.index import count_shared_shingles
from chartline.llm.jaccard.shingles import ShingleSets, numbered_sets
from chartline.llm.jaccard.signatures import Similarity
from chartline.llm.memory import release_unused_memory
from chartline.operators.graph import connected_components
from chartline.operators.joins import broadcast_if_small

CHUNK_BYTES = 1024 * 1024
LOT_TEXTS = 1024

_SHINGLES_PER_BATCH = 4096


def find_similar_components(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, component) for every text with a match, given cells and (node, text) rows."""
    chunks = _assign_chunks(_with_chunk_load(cells, texts))
    edges = _find_spanning_edges(
        chunks.filter("listed_lots = 1"), texts, similarity
    ).drop("cell")
    large_cells = chunks.filter("listed_lots > 1").select(*cells.columns, "load")
    if not large_cells.isEmpty():
        candidates = _prune_candidates(large_cells, texts, similarity)
        edges = edges.union(_find_edges_two_pass(candidates, texts, similarity))
    return connected_components(edges)


def find_all_edges(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one edge (a, b) per similar pair, with its `common` shingle count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, (sizes, left, right, common) = tile[
            "node"
        ].to_numpy(), _verify_tile_pairs(tile, similarity)
        # Emit each pair from its larger set, which always finds the other and probes only one cell.
        rank = np.lexsort((nodes, sizes)).argsort()
        keep = rank[left] > rank[right]
        return pa.table(
            {"a": nodes[left[keep]], "b": nodes[right[keep]], "common": common[keep]}
        )

    tiles = _group_by_tile(_assign_chunks(_with_chunk_load(cells, texts)), texts)
    return tiles.applyInArrow(verify_tile, "a long, b long, common long")


def _with_chunk_load(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `load`, the fraction of a chunk that a text uses, capped so any two fit in one chunk."""
    load = least(
        greatest(octet_length("text") / CHUNK_BYTES, lit(1 / LOT_TEXTS)), lit(0.5)
    )
    return cells.join(texts.select("node", load.alias("load")), "node")


def _assign_chunks(cells: DataFrame) -> DataFrame:
    """Add the cell's chunk count and the row's chunk ID for both the probe and indexed sides.

    Cells with an empty side have no pairs and are dropped.
    """

    def count_chunks(role: str) -> Column:
        return ceil(F.sum(col("load") * col(role).cast("int"))).alias(f"{role}_lots")

    cells = checkpoint_and_cleanup(cells)
    roles = ("probes", "listed")
    chunk_counts = cells.groupBy("cell").agg(*map(count_chunks, roles))
    with_counts = _join_cell_stats(
        cells, chunk_counts.filter("probes_lots * listed_lots <> 1")
    )
    with_counts = with_counts.fillna(1, [f"{role}_lots" for role in roles])
    chunk_ids = {
        f"{role}_lot": pmod(xxhash64("node"), f"{role}_lots") for role in roles
    }
    return with_counts.filter("probes_lots * listed_lots > 0").withColumns(chunk_ids)


def _join_cell_stats(rows: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Left-join per-cell stats, checkpointed to avoid shuffling a whole cell into one partition."""
    return rows.join(
        broadcast_if_small(checkpoint_and_cleanup(cell_stats)), "cell", "left"
    )


def _prune_candidates(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep texts that could match given the size of their cell's smallest text, and flag that text."""
    counts = count_shared_shingles(
        checkpoint_and_cleanup(texts.join(cells, "node", "left_semi")), similarity
    )
    with_counts = checkpoint_and_cleanup(cells.join(counts, "node"))
    smallest = with_counts.groupBy("cell").agg(
        F.min(struct("n_shingles", "node")).alias("smallest")
    )
    shared = col("shared")
    size = col("n_shingles")
    may_match = similarity.holds(shared, size, greatest("smallest.n_shingles", shared))
    is_smallest = (col("node") == col("smallest.node")).alias("is_smallest")
    return (
        _join_cell_stats(with_counts, smallest)
        .filter(may_match)
        .select(*cells.columns, is_smallest)
    )


def _find_edges_two_pass(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges in large cells by comparing texts with anchors, then checking unresolved pairs."""
    all_probes = _assign_chunks(
        cells.withColumns({"looks_up": col("probes"), "probes": lit(True)})
    )
    is_anchor = col("is_smallest") | (col("listed") & (col("listed_lot") == 0))
    anchor_edges = _find_spanning_edges(
        all_probes.withColumn("listed", is_anchor), texts, similarity
    )

    root_degrees = anchor_edges.groupBy("cell", "a").count()
    centres = root_degrees.groupBy("cell").agg(
        F.max(struct("count", "a"))["a"].alias("centre")
    )
    centre_edges = _join_cell_stats(anchor_edges, centres).filter("a = centre")
    bulk_nodes = centre_edges.selectExpr("cell", "b AS node", "centre")
    second_pass = all_probes.join(bulk_nodes, ["cell", "node"], "left").withColumns(
        {"probes": col("looks_up"), "listed": col("listed") & ~is_anchor}
    )
    chunks = _assign_chunks(
        _exclude_bulk_pairs(second_pass, inside=col("centre").isNotNull())
    )
    return anchor_edges.drop("cell").union(
        _find_spanning_edges(chunks, texts, similarity).drop("cell")
    )


def _exclude_bulk_pairs(cells: DataFrame, inside: Column) -> DataFrame:
    """Split each cell into two that cover all its pairs except those within the connected bulk.

    In one, texts outside the bulk probe all indexed texts. In the other, texts inside the bulk
    probe the indexed texts outside it.
    """
    from_inside = col("from_inside")
    return cells.withColumn("from_inside", explode(lit([False, True]))).select(
        xxhash64("cell", from_inside).alias("cell"),
        "node",
        "load",
        (col("probes") & (inside == from_inside)).alias("probes"),
        (col("listed") & ~(inside & from_inside)).alias("listed"),
    )


def _find_spanning_edges(
    chunks: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (cell, a, b) edges connecting each node b to its component's root a within a tile.

    The root is the component's first row. Indexed texts sort first, so tiles that share them also
    share their roots.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("listed", "descending"), ("node", "ascending")])
        nodes, (_, left, right, _) = tile["node"].to_numpy(), _verify_tile_pairs(
            tile, similarity
        )
        roots = _component_roots(len(nodes), left, right)
        is_child = roots != np.arange(len(nodes))
        cell = tile["cell"].filter(is_child)
        return pa.table(
            {"cell": cell, "a": nodes[roots[is_child]], "b": nodes[is_child]}
        )

    return checkpoint_and_cleanup(
        _group_by_tile(chunks, texts).applyInArrow(
            verify_tile, "cell long, a long, b long"
        )
    )


def _group_by_tile(chunks: DataFrame, texts: DataFrame) -> GroupedData:
    """Replicate each text to its chunks' tiles, with per-tile roles, and group by (cell, tile)."""

    def get_tile_ids(role: str, other_role: str) -> Column:
        def to_tile_id(other_chunk: Column) -> Column:
            chunk_ids = {role: col(f"{role}_lot"), other_role: other_chunk}
            return chunk_ids["probes"] * col("listed_lots") + chunk_ids["listed"]

        tiles = transform(sequence(lit(0), col(f"{other_role}_lots") - 1), to_tile_id)
        return when(col(role), tiles).otherwise(array())

    tile_ids = array_union(
        get_tile_ids("probes", "listed"), get_tile_ids("listed", "probes")
    )
    exploded = chunks.filter("probes OR listed").withColumn("tile", explode(tile_ids))
    roles = exploded.selectExpr(
        "cell",
        "tile",
        "node",
        "probes AND tile DIV listed_lots = probes_lot AS probes",
        "listed AND tile % listed_lots = listed_lot AS listed",
    )
    return roles.join(texts, "node").groupBy("cell", "tile")


def _verify_tile_pairs(
    tile: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return a tile's set sizes and the probe row, indexed row and overlap of each similar pair."""
    release_unused_memory()
    probes, indexed = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "listed")
    )
    sets = numbered_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    common = _common_shingles(sets, probes, indexed)
    left, right = similarity.holds(
        common, sets.sizes[probes, None], sets.sizes[indexed]
    ).nonzero()
    return sets.sizes, probes[left], indexed[right], common[left, right]


def _common_shingles(
    sets: ShingleSets, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the `rows` by `columns` matrix of intersection sizes. Not valid for self-pairs."""
    is_shared = np.bincount(sets.elements) > 1
    keep = is_shared[sets.elements]
    set_ids = lengths_to_run_ids(sets.sizes)[keep]
    shingle_ids = (np.cumsum(is_shared) - 1)[sets.elements[keep]]
    num_shared = np.count_nonzero(is_shared)
    common = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, num_shared, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, num_shared)
        in_batch = (shingle_ids >= start) & (shingle_ids < end)
        incidence = np.zeros((len(sets.sizes), end - start), np.float32)
        incidence[set_ids[in_batch], shingle_ids[in_batch] - start] = 1
        common += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return common


def _component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
