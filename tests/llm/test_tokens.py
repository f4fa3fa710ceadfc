"""Test chunked tokenization and token counts against the tokenizer library run on full texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartline.llm import queries, recipe, tokenizer
from chartline.llm.token_counts import count_tokens
from chartline.llm.tokenizer import ColumnTokenizer, tokenizer_path
from tests.llm.support import (
    corpus,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import read_rows
from tests.support.compare import values_of
from tests.support.plans import find_operators

TOKENIZER_NAMES = [recipe.TRAINING_TOKENIZER, recipe.COUNTING_TOKENIZER]
FRAGMENTS = [
    *"aZs7.,!'~ \n\r\t\x0b\x1c\0éΣİ語",
    "  ",
    "'ll",
    "'S",
    " ~",
    "word",
    "J\u030c",
]
FRAGMENTS += [*"\x85\xa0\u0301\u2028\u3000\N{FACE WITH THERMOMETER}"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|"]


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


def encode_texts(column_tokenizer: ColumnTokenizer, texts: list) -> list[list[int]]:
    ids, offsets = column_tokenizer.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=9
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_chunked_tokenization_matches_full_text_tokenization(monkeypatch, name):
    # Use tiny limits so batches end mid-text and the memoization cache overflows repeatedly.
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 48)
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 20_000)
    column_tokenizer = ColumnTokenizer(read_tokenizer_definition(name))
    assert column_tokenizer.cuts_texts
    assert column_tokenizer.folds_texts == (name == recipe.TRAINING_TOKENIZER)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        )
    )
    def assert_matches_reference(texts):
        expected = [reference_token_ids(text, name) for text in texts]
        assert encode_texts(column_tokenizer, texts) == [[*ids, 9] for ids in expected]
        assert column_tokenizer.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


def test_chunking_is_disabled_when_tokens_can_span_words():
    definition = json.loads(read_tokenizer_definition(recipe.COUNTING_TOKENIZER))
    definition["pre_tokenizer"]["use_regex"] = False
    column_tokenizer = ColumnTokenizer(json.dumps(definition))
    assert not column_tokenizer.cuts_texts
    assert encode_texts(column_tokenizer, ["a\n\nb", None]) == [[64, 628, 65, 9], [9]]


def test_count_tokens_handles_edge_cases_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 4096)
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        generate_text(50_000),
        "語" * 5000,
        "a <|endoftext|> b",
    ]
    docs = with_conflicting_columns(
        corpus(spark, [(None, text) for text in texts]), "N_TOKENS"
    )
    result_df = count_tokens(docs, tokenizer_path(recipe.COUNTING_TOKENIZER))
    expected = [
        len(reference_token_ids(text, recipe.COUNTING_TOKENIZER)) for text in texts
    ]
    assert values_of(result_df, "n_tokens") == sorted(expected)
    assert len(result_df.columns) == len(docs.columns)
    assert not find_operators(result_df, "Exchange")


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        corpus(spark, []), tokenizer_path(recipe.COUNTING_TOKENIZER)
    ).isEmpty()


def test_sample_token_lengths_match_reference(spark, sample_lake):
    expected = []
    for row in read_rows(sample_lake, "documents"):
        num_tokens = len(reference_token_ids(row["text"], recipe.COUNTING_TOKENIZER))
        expected.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                num_tokens,
                num_tokens > 1024,
            )
        )
    result_df = queries.token_lengths(spark, sample_lake)
    assert values_of(result_df, *result_df.columns) == sorted(expected)


def test_tokenizer_path_requires_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert tokenizer_path("a.json", "/models") == "/models/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path("a.json")
