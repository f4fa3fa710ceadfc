"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartline.llm import queries
from chartline.llm.jaccard import index, signatures, verify
from chartline.llm.jaccard.join import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_similar_pairs,
)
from chartline.llm.jaccard.shingles import ShingleSets, hashed_sets, numbered_sets
from chartline.llm.jaccard.signatures import Segments, Similarity
from tests.llm.support import (
    reference_components,
    corpus,
    apply_random_edits,
    generate_text,
    reference_shingles,
    with_conflicting_columns,
)
from tests.support.builders import read_rows
from tests.support.compare import values_of


def numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{number}" for number in range(first, last + 1))


def assert_equals_all_pairs(spark, texts, width=5, threshold_pct=75):
    marked_df = mark_near_duplicates(
        corpus(spark, enumerate(texts)), Similarity(width, threshold_pct / 100)
    )
    expected = reference_components(texts, width, threshold_pct)
    assert 1 < len(set(expected)) < len(set(texts))
    assert values_of(marked_df, "doc_id", "component_id") == list(enumerate(expected))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1f\xa0"), min_size=1),
    st.integers(1, 5),
)
def test_shingle_sets_match_reference(texts, width):
    expected = [reference_shingles(text, width) for text in texts]
    for build_sets in (hashed_sets, numbered_sets):
        sets = build_sets(pa.array(texts, pa.string()), width)
        actual = [
            set(shingles)
            for shingles in np.split(sets.elements, np.cumsum(sets.sizes))[:-1]
        ]
        assert [len(shingles) for shingles in actual] == [
            len(shingles) for shingles in expected
        ]
        assert [len(shingles & actual[0]) for shingles in actual] == [
            len(shingles & expected[0]) for shingles in expected
        ]


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
def test_worst_case_allocation_finds_pair_at_threshold(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), 512, 683, 5000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        only_in_smaller = rng.integers(num_differences // 2 + 1)
        smaller = hashes[num_differences - only_in_smaller :]
        larger = hashes[: union_size - only_in_smaller]
        sizes = np.array([len(smaller), len(larger)])
        sets = ShingleSets(np.concatenate([np.sort(smaller), np.sort(larger)]), sizes)

        segments = Segments(sets, Similarity(threshold=percent / 100))
        is_larger, (segment_indices, deletion_keys) = (
            segments.text[segments.seat] == 1,
            segments.deletions(),
        )
        exact_match = np.isin(segments.keys, segments.keys[~is_larger])
        one_edit_match = np.isin(
            segments.keys, deletion_keys[~is_larger[segment_indices]]
        )
        one_edit_match[
            segment_indices[np.isin(deletion_keys, segments.keys[~is_larger])]
        ] = True

        # Only lookups that match the smaller set have a cost, so the allocator picks them last.
        steps = segments.allocate(exact_match.astype(int), one_edit_match.astype(int))
        assert (
            is_larger & (((steps > 0) & exact_match) | ((steps > 1) & one_edit_match))
        ).any()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, ""),
    (5, "Two words"),
    (6, "two\tWORDS "),
]
EDGE_CASE_ROWS += [
    (7, "two words more"),
    (8, "É"),
    (9, "é"),
    (None, "two words"),
    *[(10, "twice")] * 2,
]
# Jaccard 12/16 is exactly at the threshold, 16/21 adds a transitive match, and 11/15 is too low.
EDGE_CASE_ROWS += [
    (20, numbered_words(1, 25)),
    (21, numbered_words(1, 16)),
    (22, numbered_words(1, 20)),
]
EDGE_CASE_ROWS += [(23, numbered_words(101, 115)), (24, numbered_words(101, 119))]
EDGE_CASE_ROWS += [
    (30, numbered_words(1000, 200_000)),
    (31, numbered_words(9000, 210_000)),
]


def test_assigns_components_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "digest", "found", "node", "Component_ID"
    )
    marked_df = mark_near_duplicates(docs)
    assert values_of(
        marked_df, "doc_id", "n_shingles", "component_id", "component_size"
    ) == [
        (None, 1, 5, 3),
        *((doc_id, 0, doc_id, 1) for doc_id in (1, 2, 3, 4)),
        (5, 1, 5, 3),
        (6, 1, 5, 3),
        *((doc_id, 1, doc_id, 1) for doc_id in (7, 8, 9)),
        *[(10, 1, 10, 2)] * 2,
        (20, 21, 20, 3),
        (21, 12, 20, 3),
        (22, 16, 20, 3),
        (23, 11, 23, 1),
        (24, 15, 24, 1),
        (30, 198_997, 30, 2),
        (31, 200_997, 30, 2),
    ]
    assert len(marked_df.columns) == len(docs.columns) + 2


def test_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "digest", "component", "row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values_of(deduped_df, "doc_id") == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        20,
        23,
        24,
        30,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(corpus(spark, [])).collect() == []


@pytest.fixture
def hard_texts(monkeypatch) -> list[str]:
    """Return a large loose cluster, texts sharing a passage, and near-duplicates of varying length.

    Size limits are lowered so that the texts span many blocks and tiles.
    """
    monkeypatch.setattr(index, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(verify, "LOT_TEXTS", 12)
    rng = random.Random(0)
    passage = generate_text(40, "passage")
    texts = [
        apply_random_edits(generate_text(130), rng.randrange(100) ** 2 // 120, seed)
        for seed in range(150)
    ]
    texts += [
        f"{passage} {generate_text(rng.randrange(60), seed)}" for seed in range(100)
    ]
    for size in range(1, 100):
        texts += [
            apply_random_edits(generate_text(size, size), rng.randrange(4), seed)
            for seed in range(3)
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 45)])
def test_components_match_brute_force(spark, hard_texts, width, percent):
    assert_equals_all_pairs(spark, hard_texts, width, percent)


@pytest.mark.parametrize("fan_in", [index.FAN_IN, 3], ids=["direct", "through relays"])
def test_returns_each_similar_pair_once(spark, hard_texts, monkeypatch, fan_in):
    monkeypatch.setattr(index, "FAN_IN", fan_in)
    sets = {
        hard_texts.index(text): reference_shingles(text) for text in hard_texts if text
    }
    expected = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sets, 2)
    ]
    pairs_df = find_similar_pairs(corpus(spark, enumerate([*hard_texts, None])))
    assert values_of(pairs_df, *pairs_df.columns) == [
        pair for pair in expected if pair[2] >= 0.75
    ]


def test_avoids_quadratic_comparisons_for_near_duplicates_and_templates(
    spark, monkeypatch
):
    monkeypatch.setattr(verify, "LOT_TEXTS", 20)
    num_comparisons = spark.sparkContext.accumulator(0)
    common_shingles = verify._common_shingles

    def count_comparisons(sets, rows, columns):
        num_comparisons.add(len(rows) * len(columns))
        return common_shingles(sets, rows, columns)

    monkeypatch.setattr(verify, "_common_shingles", count_comparisons)
    texts = [f"{numbered_words(1, 100)} copy{number}" for number in range(2000)]
    texts += [
        f"{numbered_words(201, 300)} {numbered_words(n, n + 19)}"
        for n in range(1000, 41_000, 20)
    ]
    marked_df = mark_near_duplicates(corpus(spark, enumerate(texts)))
    assert values_of(marked_df, "component_id") == [0] * 2000 + list(range(2000, 4000))
    assert num_comparisons.value < 100 * len(texts)


def test_join_is_correct_with_too_few_segments(spark, monkeypatch):
    monkeypatch.setattr(signatures, "_MIN_SEGMENTS", 2)
    monkeypatch.setattr(signatures, "_SEGMENTS_PER_DIFFERENCE", 0)
    texts = [
        apply_random_edits(generate_text(size, size), 2, seed)
        for size in range(20, 90, 3)
        for seed in range(3)
    ]
    assert_equals_all_pairs(spark, texts)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)


def test_query_matches_brute_force_on_sample_data(spark, sample_lake):
    rows = sorted(read_rows(sample_lake, "documents"), key=lambda row: row["doc_id"])
    root_indices = reference_components([row["text"] for row in rows])
    result_df = queries.near_copies(spark, sample_lake)
    assert values_of(result_df, "doc_id", "n_shingles", "component_id") == [
        (
            row["doc_id"],
            len(reference_shingles(row["text"])),
            rows[root_index]["doc_id"],
        )
        for row, root_index in zip(rows, root_indices)
    ]
