"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from chartline.workspace import checkpoint, checkpoint_and_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node and component for every endpoint of the undirected edges (a, b).

    Node ids may be strings or longs, and each component is labelled with one of its nodes. Each
    iteration assigns new pseudo-random ranks, merges every node into the lowest-ranked node known
    to be connected to it, and continues on the contracted graph. A constant fraction of nodes is
    eliminated each time, so a chain of n nodes takes about log n iterations. No task holds more
    than one Arrow batch of edges.
    """
    components, iteration = None, 0
    while True:
        iteration += 1
        leaders = checkpoint(_assign_leaders(edges, iteration))
        if components is None:
            components = leaders
        else:
            with_leaders = components.join(
                leaders.toDF("component", "leader"), "component", "left"
            )
            components = checkpoint(
                with_leaders.select(
                    "node", coalesce("leader", "component").alias("component")
                )
            )
        contracted_edges = (
            edges.join(leaders.toDF("a", "a_leader"), "a")
            .join(leaders.toDF("b", "b_leader"), "b")
            .filter(col("a_leader") != col("b_leader"))
            .select(
                least("a_leader", "b_leader").alias("a"),
                greatest("a_leader", "b_leader").alias("b"),
            )
        )
        edges, edge_count = checkpoint_and_count(contracted_edges.distinct())
        if edge_count == 0:
            return components


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.hint("rebalance", "a").select(
        "a",
        "b",
        *(xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_leaders = ranked.mapInArrow(
        _merge_batches, f"node {node_type}, leader {node_type}, rank bigint"
    )
    min_rank_leader = F.min(struct("rank", "leader"))["leader"]
    return local_leaders.groupBy("node").agg(min_rank_leader.alias("component"))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch, mapping each node to the lowest-ranked node in its component."""
    for batch in batches:
        parents = {}
        for a, b, a_rank, b_rank in zip(*batch.to_pydict().values()):
            low_root, high_root = sorted(
                (_find_root(parents, (a_rank, a)), _find_root(parents, (b_rank, b)))
            )
            parents[high_root] = low_root
        if parents:
            ranks, leaders = zip(*(_find_root(parents, node) for node in parents))
            nodes = [node_id for _, node_id in parents]
            yield pa.record_batch({"node": nodes, "leader": leaders, "rank": ranks})


def _find_root(parents: dict, node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node
