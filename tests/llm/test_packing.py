"""Tests for sequence packing: subset-sum selection against brute force, and round trips."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartline.llm import queries, recipe
from chartline.llm.packing import (
    PackingConfig,
    Piece,
    fill_windows,
    solve_subset_sum,
    pack_documents,
)
from chartline.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    corpus,
    reference_token_ids,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import read_rows
from tests.support.compare import collect_rows
from tests.support.plans import find_operators


def pack_lengths(lengths: list[int], config: PackingConfig) -> list[list[int]]:
    pieces = (
        Piece(doc_id, length, 0, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window] for window in fill_windows(pieces, config)
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 120),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    totals = (
        sum(length * count for length, count in zip(length_counts, choice))
        for choice in choices
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_finds_exact_fit_missed_by_greedy_longest_first():
    assert pack_lengths([5, 4, 3, 3, 3, 2], PackingConfig(10, end_id=0)) == [
        [5, 2, 3],
        [4, 3, 3],
    ]


def test_splits_documents_only_when_padding_would_exceed_limit():
    assert pack_lengths([6] * 3, PackingConfig(10, end_id=0, max_padding=0.4)) == [
        [6],
        [6],
        [6],
    ]
    assert pack_lengths([6] * 3, PackingConfig(10, end_id=0)) == [[6, 4], [6, 2]]


@pytest.mark.parametrize("longest", [3, 60, 250])
def test_only_last_window_is_underfilled_with_small_pool(longest):
    lengths = (
        np.random.default_rng(0)
        .integers(longest // 2, longest, 500, endpoint=True)
        .tolist()
    )
    window_sizes = list(
        map(sum, pack_lengths(lengths, PackingConfig(100, end_id=0, pool_sequences=3)))
    )
    assert sum(window_sizes) == sum(lengths)
    assert set(window_sizes[:-1]) <= {99, 100}


def test_edge_case_rows_can_be_reconstructed_from_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3000)),
        (None, generate_text(9)),
        *[(4, generate_text(20))] * 2,
    ]
    rows += [(10 + i, generate_text(i, i)) for i in range(40)]
    docs = with_conflicting_columns(
        corpus(spark, rows), "sequence_id", "pieces", "start"
    )
    config = PackingConfig(128, end_id=2, pad_id=7)
    sequences_df = pack_documents(
        docs, tokenizer_path(recipe.TRAINING_TOKENIZER), config
    )

    actual = Counter()
    sequences = collect_rows(sequences_df)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence["input_ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            indexed_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            actual.update(
                (piece["doc_id"], piece["doc_tokens"], *entry)
                for entry in indexed_tokens
            )
            offset += piece["length"]
        assert sequence["n_tokens"] == offset
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (128 - offset))

    expected = [(doc_id, [*reference_token_ids(text), 2]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert not find_operators(sequences_df, "Exchange")


def test_empty_input_returns_no_sequences(spark):
    path = tokenizer_path(recipe.TRAINING_TOKENIZER)
    assert pack_documents(corpus(spark, []), path, recipe.PACKING_CONFIG).isEmpty()


def test_config_rejects_zero_capacity():
    with pytest.raises(ValueError, match="capacity"):
        PackingConfig(0, end_id=0)


def test_sample_is_packed_losslessly_with_low_padding(spark, sample_lake):
    pieces = collect_rows(queries.packed_pieces(spark, sample_lake))
    by_document = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        by_document[piece["doc_id"]].append(piece)
    for row in read_rows(sample_lake, "documents"):
        ids, doc_pieces = (
            np.array([*reference_token_ids(row["text"]), 2], "<u4"),
            by_document[row["doc_id"]],
        )
        bounds = [0, *accumulate(piece["length"] for piece in doc_pieces)]
        assert bounds == [*(piece["start"] for piece in doc_pieces), len(ids)]
        assert [piece["ids_crc32"] for piece in doc_pieces] == [
            *map(zlib.crc32, np.split(ids, bounds[1:-1]))
        ]
    assert max(piece["offset"] + piece["length"] for piece in pieces) == 4096
    total_capacity = 4096 * len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.99 * total_capacity
