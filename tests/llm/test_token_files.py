"""Round-trip and binary format tests for token files."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartline.llm import queries, recipe
from chartline.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_token_files,
    write_token_files,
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
from tests.support.compare import values_of

RANKS = st.sampled_from(
    [0, 255, 256, 2**16 - 1, 2**16, 2**24, 2**32 - 1]
) | st.integers(0, 70_000)


def write(docs, output_dir, **options) -> str:
    path = tokenizer_path(recipe.TRAINING_TOKENIZER)
    write_token_files(docs, str(output_dir), path, **{"end_id": 1, **options})
    return str(output_dir)


def test_encoded_bytes_match_format():
    control, data = encode_ranks(
        np.array([1, 258, 2**16, 2**24, 5], "<u4"), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([1, 2, 1, 0, 0, 1, 0, 0, 0, 1, 5, 0, 0, 0])]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(RANKS), min_size=1))
def test_documents_decode_independently(documents):
    lengths = np.array([len(ranks) for ranks in documents])
    control, data = encode_ranks(np.array(sum(documents, []), "<u4"), lengths)
    for doc_slice in (slice(None), slice(1, None), slice(1, 2)):
        decoded = decode_ranks(control[doc_slice], data[doc_slice], lengths[doc_slice])
        assert decoded.tolist() == sum(documents[doc_slice], [])


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    rows = [
        (None, generate_text(5)),
        (-7, None),
        (0, ""),
        *[(1, generate_text(30))] * 2,
        (2, generate_text(9000)),
    ]
    rows += [(2**40 + i, generate_text(100, i)) for i in range(60)]
    docs = with_conflicting_columns(
        corpus(spark, rows[::-1]), "shard", "ids", "n_tokens"
    )
    output_dir = write(docs, tmp_path / "tokens [1]", end_id=end_id, shard_tokens=4000)

    expected_ids = [[*reference_token_ids(text), end_id] for _, text in rows]
    starts = [0, *accumulate(map(len, expected_ids))]
    actual = values_of(read_token_files(spark, output_dir), "start", "doc_id", "ids")
    assert [
        (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in actual
    ] == [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(starts, rows, expected_ids)
    ]

    shards = [
        pq.read_table(file)
        for file in sorted(Path(output_dir, "tokens").glob("part-*"))
    ]
    assert len(shards) > 2
    stored_doc_ids = [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [doc_id for doc_id, _ in rows]
    counts = Counter(token for ids in expected_ids for token in ids)
    ranked_ids = (
        pq.read_table(Path(output_dir, "ranks")).sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids[: len(counts)] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert sorted(entry.name for entry in Path(output_dir).iterdir()) == [
        "ranks",
        "shards",
        "tokens",
    ]


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    assert read_token_files(spark, write(corpus(spark, []), tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(corpus(spark, []), tmp_path)


def test_sample_tokens_round_trip(spark, sample_lake):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_lake, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result_df = queries.stored_tokens(spark, sample_lake)
    assert values_of(result_df, *result_df.columns) == expected
