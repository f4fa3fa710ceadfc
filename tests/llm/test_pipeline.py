"""End-to-end pipeline tests on a corpus seeded with known edge cases."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    corpus,
    corpus_table,
    apply_random_edits,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, values_of


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    languages = ["aa", "bb"]
    sources = ["x", "y", None]
    clean_rows = [
        (n, generate_text(200, n, languages[n % 2]), languages[n % 2], sources[n % 3])
        for n in range(90)
    ]
    clean_rows += [
        (None, generate_text(200, "no id")),
        (90, generate_text(6000, "long"), None, "y"),
    ]
    no_language_rows = [(100, None, "aa"), (101, ""), (102, "12 34", "bb")]
    duplicates = [(110, clean_rows[0][1]), clean_rows[1], (None, clean_rows[2][1])]
    near_duplicates = [
        (120, f"{apply_random_edits(clean_rows[3][1], 2, 0)} more"),
        (121, clean_rows[4][1].upper()),
    ]
    docs = corpus(
        spark, [*near_duplicates, *duplicates, *no_language_rows, *clean_rows]
    )
    docs = with_conflicting_columns(
        docs, "score", "digest", "component", "shard", "pieces"
    )

    columns, input_doc_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        input_doc_ids[name] = Counter(values_of(docs, "doc_id"))
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")

    assert input_doc_ids["language_id"] - input_doc_ids["exact_dedup"] == Counter(
        [100, 101, 102]
    )
    assert input_doc_ids["exact_dedup"] - input_doc_ids["jaccard_join"] == Counter(
        [110, 1, None]
    )
    assert input_doc_ids["jaccard_join"] - input_doc_ids["source_mix"] == Counter(
        [120, 121]
    )
    assert input_doc_ids["source_mix"] == Counter(row[0] for row in clean_rows)

    by_id = {row["doc_id"]: row for row in corpus_table(clean_rows).to_pylist()}
    word_counts, expected_token_counts = Counter(), {}
    for doc_id, repeats in input_doc_ids["packing"].items():
        word_counts[by_id[doc_id]["source"]] += repeats * len(
            by_id[doc_id]["text"].split()
        )
        expected_token_counts[doc_id] = repeats * (
            len(reference_token_ids(by_id[doc_id]["text"])) + 1
        )
    assert (
        abs(word_counts["x"] - 24_200 / 6) <= 100
        and abs(word_counts[None] - 24_200 / 2) <= 100
    )

    packed_token_counts = Counter()
    for piece in (
        piece for sequence in collect_rows(docs) for piece in sequence["pieces"]
    ):
        packed_token_counts[piece["doc_id"]] += piece["length"]
    assert packed_token_counts == expected_token_counts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(corpus_table([]), tmp_path / "documents.parquet")
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.columns == [
        "sequence_id",
        "n_tokens",
        "input_ids",
        "pieces",
        "doc_ids",
    ]
    assert sequences_df.collect() == []
