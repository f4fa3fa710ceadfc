"""Exact top-k inner product search using an impact-ordered index.

Vectors are hash-partitioned into shards, and each shard is indexed independently. A component's
*impact* is its value quantised to a few levels, and a *segment* is the posting list for one impact
in one dimension. Queries are evaluated score-at-a-time (Anh and Moffat, 2006), accumulating
segments in descending order of absolute impact. By the Cauchy-Schwarz inequality, a vector's
remaining score is bounded by its residual norm times the query norm. A query terminates early once
this bound prunes all but a few top-k candidates, which are then rescored exactly.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chartline.llm.arrays import lengths_to_run_ids, concat_ranges, run_starts

TASK_COMPONENTS = 2**21

_LEVELS = 31
# Impact levels after which each query checks for early termination.
_PROOF_LEVELS = (8, 5, 3, 2, 1)
# Up to this many candidates per result, rescoring is cheaper than scanning more postings.
_RESCORE_FACTOR = 16
_ACCUMULATORS = 2**21
_RESCORE_BATCH_COMPONENTS = 2**20

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise(vector_column: str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    vector = col(vector_column).cast("array<double>")
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(vector, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    task_components: int = TASK_COMPONENTS,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top k integer inner products.

    Both inputs need an integer id and an integer vector. Every query block is searched against
    every shard, each holding at most roughly `task_components` components. Both are partitioned by
    id hash, so duplicate vectors are spread evenly, and a shard emits at most k matches per query.

    Ties are broken by the smaller id, and a query with fewer than k candidates returns them all.
    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded. Duplicate ids resolve to the lexicographically smallest vector. Scores are
    clamped to the int64 range. Other columns are ignored, regardless of their names. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    (query_count, query_dim), (vector_count, vector_dim) = map(
        _count_and_dimension, (queries, vectors)
    )
    rows_per_task = max(task_components // max(query_dim, vector_dim, 1), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = query_count // rows_per_task + 1
    num_shards = max(vector_count // rows_per_task + 1, parallelism)
    # Partitions are small but CPU-heavy, so set their count to stop AQE coalescing them by size.
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        4 * num_blocks * num_shards, max(4 * parallelism, shuffle_partitions)
    )

    def group_by_block_and_shard(
        rows: DataFrame,
        hash_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        bucketed = rows.withColumn(
            hash_column, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        max_dim = max(_max_dimension(block), _max_dimension(shard), 1)
        index, (ids, matrix) = ImpactIndex(*_to_matrix(shard, max_dim)), _to_matrix(
            block, max_dim
        )
        batch_size = _ACCUMULATORS // len(shard) + 1
        batches = (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        )
        return pa.concat_tables(
            index.search(ids[batch], matrix[batch], k, skip_own_id) for batch in batches
        )

    matches = (
        group_by_block_and_shard(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            group_by_block_and_shard(vectors, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class ImpactIndex:
    """Impact-ordered inverted index for one shard. Ids must be unique and sorted ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self.postings_read = 0

        values = vectors.astype(float)
        self._largest = np.abs(values).max()
        self._step = max(math.ceil(self._largest / _LEVELS), 1)
        values /= self._step
        impacts = np.rint(values).astype(np.int8)

        rows, dimensions = impacts.nonzero()
        posting_impacts = impacts[rows, dimensions]
        order = np.lexsort((dimensions, posting_impacts, -np.abs(posting_impacts)))
        rows, dimensions, posting_impacts = (
            rows[order],
            dimensions[order],
            posting_impacts[order],
        )
        segments = [
            (int(posting_impacts[start]), dimensions[start], rows[start:end])
            for start, end in pairwise(
                [*run_starts(posting_impacts, dimensions).tolist(), len(rows)]
            )
        ]

        # A tier holds the segments between two termination checks and the residual norms after
        # them, including quantisation error. The margin covers rounding error in the accumulators.
        margin = (
            (np.linalg.norm(values, axis=1) + 1) * (vectors.shape[1] + 8) * 2.0**-21
        )
        self._tiers = []
        for upper, lower in pairwise((math.inf, *_PROOF_LEVELS)):
            residual_norms = np.linalg.norm(
                values - impacts * (np.abs(impacts) >= lower), axis=1
            )
            tier_segments = [
                segment for segment in segments if lower <= abs(segment[0]) < upper
            ]
            self._tiers.append(
                (tier_segments, (residual_norms + margin).astype(np.float32))
            )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> pa.Table:
        """Return the top k matches in this shard for each query."""
        # Fetch one extra result so that k remain after dropping a self-match.
        query_idx, row_idx = self._possible_members(
            queries, min(k + skip_own_id, len(self._ids))
        )
        if skip_own_id:
            not_self = ids[query_idx] != self._ids[row_idx]
            query_idx = query_idx[not_self]
            row_idx = row_idx[not_self]
        scores = self._exact_scores(queries, query_idx, row_idx)
        order = np.lexsort((row_idx, ~scores, query_idx))
        top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
        return pa.table(
            [ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]],
            _MATCH_SCHEMA,
        )

    def _possible_members(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) indices guaranteed to include each query's top k.

        Queries are normalised to unit length, and accumulators are in impact units.
        """
        query_norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
        weights = np.ascontiguousarray((queries.T / query_norms).astype(np.float32))
        accumulators = np.zeros((len(self._ids), len(queries)), np.float32)
        active_queries = np.arange(len(queries))
        pairs = []

        for tier_number, (segments, residual_norms) in enumerate(self._tiers, 1):
            for impact, dimension, rows in segments:
                accumulators[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(active_queries)

            # The lowest exact score in the current top k is a lower bound on the final k-th score.
            partial_scores = np.ascontiguousarray(accumulators.T)
            top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
            scores = self._exact_scores(
                queries, np.repeat(active_queries, k), top_rows.ravel()
            )
            lower_bounds = scores.reshape(-1, k).min(axis=1)
            thresholds = np.where(
                lower_bounds > -(2**63),
                lower_bounds / query_norms[active_queries] / self._step,
                -np.inf,
            )
            is_candidate = partial_scores + residual_norms >= thresholds[
                :, None
            ].astype(np.float32)

            can_rescore = np.count_nonzero(is_candidate, axis=1) <= _RESCORE_FACTOR * k
            done = can_rescore | (tier_number == len(self._tiers))
            query_idx, row_idx = is_candidate[done].nonzero()
            pairs.append((active_queries[done][query_idx], row_idx))
            if done.all():
                break
            active_queries = active_queries[~done]
            weights = weights.compress(~done, axis=1)
            accumulators = accumulators.compress(~done, axis=1)
        return tuple(map(np.concatenate, zip(*pairs)))

    def _exact_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        dim = queries.shape[1]
        may_overflow = (
            np.abs(queries.astype(float)).max() * self._largest * dim >= 2.0**62
        )
        query_values = queries.astype(object) if may_overflow else queries
        scores = np.zeros(len(row_idx), np.int64)
        batch_size = _RESCORE_BATCH_COMPONENTS // dim + 1
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            products = query_values[query_idx[batch]] * self._vectors[row_idx[batch]]
            scores[batch] = products.sum(axis=1).clip(-(2**63), 2**63 - 1)
        return scores


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    return typed.toDF("id", "vector").dropna().filter(forall("vector", isnotnull))


def _count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.agg(count("*"), zeroifnull(F.max(size("vector")))).first())


def _max_dimension(rows: pa.Table) -> int:
    return int(rows["vector"].combine_chunks().value_lengths().to_numpy().max())


def _to_matrix(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order and a zero-padded matrix with one row per id."""
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), dim), np.int64)
    matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*matrix.T[::-1], ids)) if has_duplicates else np.argsort(ids)
    first_idx = order[run_starts(ids[order])]
    return ids[first_idx], matrix[first_idx]
