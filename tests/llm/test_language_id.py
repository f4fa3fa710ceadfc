"""Tests for language identification on held-out documents and mixtures of known proportions."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from chartline.llm import language_id, queries, recipe
from chartline.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    predict,
)
from tests.llm.support import SYLLABLES, corpus, generate_text, with_conflicting_columns
from tests.support.builders import read_rows
from tests.support.compare import collect_rows, values_of
from tests.support.plans import find_operators


def mixture(**word_counts: int) -> str:
    return "\n".join(
        generate_text(count, "unseen", language)
        for language, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(300, n, language), language)
        for n in range(8)
        for language in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "dd"),
        (None, "12 34", "ee"),
        (None, generate_text(50), None),
    ]
    return fit_language_model(corpus(spark, rows + invalid_rows))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


@pytest.mark.parametrize(
    "words",
    [
        {"bb": 200},
        {"aa": 140, "bb": 60},
        {"aa": 20, "cc": 180},
        {"aa": 50, "bb": 90, "cc": 60},
    ],
)
def test_predicts_languages_and_shares_for_mixed_text(model, words):
    (prediction,) = predict(pa.array([mixture(**words)]), model, penalty=2).to_pylist()
    expected_shares = {language: count / 200 for language, count in words.items()}
    assert dict(prediction["lang_shares"]) == pytest.approx(expected_shares, abs=0.03)
    assert prediction["lang_pred"] == max(words, key=words.get)
    assert prediction["score"] == pytest.approx(max(expected_shares.values()), abs=0.03)


def test_single_foreign_word_adds_language_only_without_penalty(model):
    texts = pa.array([mixture(aa=200, cc=1)])
    lang_shares = [
        dict(predict(texts, model, penalty)[0]["lang_shares"].as_py())
        for penalty in (2, 0)
    ]
    assert [list(shares) for shares in lang_shares] == [["aa"], ["aa", "cc"]]


def test_batch_predictions_match_individual_predictions(model):
    texts = [mixture(aa=30, bb=20), None, "ne", "NE, ne!", mixture(cc=3)]
    expected = [
        predict(pa.array([text], pa.string()), model, 2)[0].as_py() for text in texts
    ]
    assert predict(pa.array(texts), model, 2).to_pylist() == expected


def test_identifies_edge_case_rows_using_full_text(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12, 34 \u0301!",
        mixture(aa=2000, bb=300_000),
        *[mixture(cc=9).upper()] * 2,
    ]
    docs = with_conflicting_columns(
        corpus(spark, [(None, text) for text in texts]), "SCORE", "fields"
    )
    result_df = identify_languages(docs, model)
    assert [
        (lang, round(score, 1))
        for lang, score in values_of(result_df, "lang_pred", "score")
    ] == [
        ("bb", 1),
        *[("cc", 1)] * 2,
        *[("und", 0)] * 4,
    ]
    assert len(result_df.columns) == len(docs.columns) + 2
    assert not find_operators(result_df, "Exchange")


def test_filter_keeps_rows_unchanged_and_evaluates_udf_once(spark, model):
    texts = [
        mixture(aa=9),
        mixture(bb=9),
        mixture(aa=70, bb=60, cc=60),
        None,
        "42",
        "λόγος 語",
    ]
    docs = with_conflicting_columns(
        corpus(spark, enumerate(texts)), "score", "lang_pred"
    )
    filtered_df = filter_by_language(docs, model)
    assert values_of(filtered_df, "doc_id", "score") == [(0, "mine"), (1, "mine")]
    assert [
        node.udfs().size() for node in find_operators(filtered_df, "ArrowEvalPython")
    ] == [1]
    assert values_of(filter_by_language(docs, model, languages=["bb"]), "doc_id") == [1]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(corpus(spark, [(1, "same", "y"), (2, "same", "x")]))
    (prediction,) = predict(pa.array(["same"]), tied_model, 2).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("x", 0.5)


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(corpus(spark, []))
    docs = corpus(spark, [(1, "word"), (2, "42")])
    assert values_of(identify_languages(docs, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values_of(filter_by_language(docs, empty_model), "doc_id") == [1]
    assert identify_languages(corpus(spark, []), empty_model).collect() == []


def test_rejects_model_exceeding_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(corpus(spark, [(1, "a", "x"), (2, "b", "y")]))


def test_excludes_held_out_documents_from_training(spark):
    rows = [
        (n, "word", "held" if zlib.crc32(b"%d" % n) % 5 == 0 else "seen")
        for n in range(-9, 30)
    ]
    assert recipe.train_language_model(corpus(spark, rows)).languages == ("seen",)


def test_held_out_accuracy_on_sample_data(spark, sample_lake):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_lake, "documents")}
    predictions = collect_rows(queries.document_languages(spark, sample_lake))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(is_correct) > len(predictions) / 8 and np.mean(is_correct) > 0.98
