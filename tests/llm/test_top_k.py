"""Test top-k search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest

from chartline.llm import queries
from chartline.llm.top_k import ImpactIndex, quantise, top_k_search
from chartline.sql import equivalent_sql
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, run_statement, values_of

VECTOR_SCHEMA = "vec_id long, vector array<long>"
VECTOR_GENERATORS = {
    "normal": lambda rng: rng.normal(0, 30, (300, 16)),
    "ties": lambda rng: rng.integers(-1, 2, (300, 3)),
    "sparse": lambda rng: rng.integers(0, 999, (300, 40))
    * (rng.random((300, 40)) < 0.05),
    "heavy tails": lambda rng: rng.standard_cauchy((300, 8)) * 1000,
    "overflowing": lambda rng: rng.normal(0, 4e9, (40, 2)),
    "fewer than k": lambda rng: rng.normal(0, 9, (3, 4)),
}


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            vec_id: min(
                max(sum(x * y for x, y in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [(query_id, vec_id, scores[vec_id]) for vec_id in top_ids]
    return matches


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_index_search_matches_brute_force(shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(0)).astype(np.int64)
    ids = np.arange(len(vectors))
    actual = ImpactIndex(ids, vectors).search(ids, vectors, k=4, skip_own_id=True)
    expected = reference_top_k(dict(enumerate(vectors.tolist())), k=4)
    assert list(zip(*actual.to_pydict().values())) == expected


def test_early_termination_skips_low_impact_postings():
    vectors = np.random.default_rng(0).normal(0, 30, (2000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(2000), vectors)
    index.search(np.arange(50), vectors[:50], k=5, skip_own_id=True)
    assert index.postings_read < 0.75 * 50 * vectors.size


def test_search_handles_edge_cases_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_vectors = {i - 5: rng.integers(-9, 9, 6).tolist() for i in range(60)}
    valid_vectors |= dict.fromkeys(range(100, 130), [9] * 6) | {
        200: [],
        201: [7],
        202: [1] * 5000,
    }
    excluded_rows = [
        (None, [1]),
        (300, None),
        (301, [9, None]),
        (100, [9] * 6),
        (201, [8]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*valid_vectors.items(), *excluded_rows], VECTOR_SCHEMA),
        "id",
        "shard",
    )
    result_df = top_k_search(vectors_df, vectors_df, k=3, task_components=40 * 5000)
    ranked = values_of(result_df, "query_id", "rank", "vec_id", "score")
    assert [(query_id, *match) for query_id, _, *match in ranked] == reference_top_k(
        valid_vectors, 3
    )


def test_self_matches_can_be_enabled_and_empty_inputs_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [1])], VECTOR_SCHEMA)
    result_df = top_k_search(vectors_df, vectors_df, k=1, skip_own_id=False)
    assert values_of(result_df, "query_id", "vec_id") == [(1, 1), (2, 1)]
    assert top_k_search(vectors_df, vectors_df.limit(0), k=1).collect() == []
    assert top_k_search(vectors_df.limit(0), vectors_df, k=1).collect() == []


def test_only_finite_vectors_are_quantised(spark):
    rows = [[0.5, -0.001], [1e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = spark.createDataFrame(
        [(row,) for row in rows], "embedding array<float>"
    )
    actual = [
        row[0] for row in embeddings_df.select(quantise("embedding", 256)).collect()
    ]
    assert actual == [[128, -1], [2**63 - 1], [], None, None, None, None]


def test_nearest_vectors_matches_equivalent_sql(spark, sample_lake):
    expected = run_statement(equivalent_sql(queries.nearest_vectors), sample_lake)
    assert_same_rows(queries.nearest_vectors(spark, sample_lake), expected)
