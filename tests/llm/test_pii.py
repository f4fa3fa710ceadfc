"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartline.llm import queries
from chartline.llm.pii import BASE_RECOGNIZERS, detect_pii, find_spans, redact
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support.builders import read_rows
from tests.support.compare import values_of
from tests.support.plans import find_operators

FRAGMENTS = [
    *"a@._%+-() 0159é\n",
    "255",
    "256",
    "10.0.",
    "b.org",
    "4111 1111 1111 1111",
    " test ",
]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    values = [
        doubled[digit] if i % 2 else digit
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(values) <= 19 and sum(values) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_base_recognizers_match_reference_regardless_of_context(text):
    spans = find_spans(text, recognizers=BASE_RECOGNIZERS)
    assert [span[:3] for span in spans] == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("a@b.c_d@e.f!", "<EMAIL><EMAIL>!"),
        ("10.0.0.255 10.0.0.256 999.1.2.3.4", "<IP> 10.0.0.256 999.1.2.3.4"),
        ("4111-1111-1111-1111, 4111111111111112", "<CARD>, 4111111111111112"),
        ("+1 (017) 555-0100 or +1 555", "<PHONE> or +1 555"),
        (
            "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
            "<IBAN>, GB83WEST12345698765432",
        ),
        (
            "123.456.789-09 123.456.789-08 111.111.111-11",
            "<CPF> 123.456.789-08 111.111.111-11",
        ),
        ("SSN: 219-09-9999", "SSN: <SSN>"),
        ("part 219-09-9999", "part 219-09-9999"),
        ("root@10.0.0.1 logs in", "<EMAIL> logs in"),
    ],
)
def test_redacts_only_validated_spans(text, redacted):
    assert redact(text, find_spans(text)) == redacted


def test_context_words_adjust_score():
    contexts = ["", "Visa ", "invoice ", "visa " + "far " * 20]
    scores = [find_spans(f"{context}4111111111111111")[0].score for context in contexts]
    assert scores == [0.7, 1.0, 0.5, 0.7]


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a@", "+1"])
def test_long_repetitive_input_avoids_quadratic_runtime(run):
    start_time = time.process_time()
    assert find_spans(f"{run * 200_000}; a@b.org")[0].kind == "email"
    assert time.process_time() - start_time < 10


def test_detect_pii_handles_edge_cases_with_code_point_offsets(spark):
    long_text = generate_text(200_000)
    texts = [
        None,
        "",
        "no 1",
        *["\N{FACE WITH THERMOMETER} a@b.org"] * 2,
        f"{long_text} 10.0.0.1",
    ]
    docs = with_conflicting_columns(
        corpus(spark, enumerate(texts)), "found", "PII_SPANS"
    )
    result_df = detect_pii(docs)
    assert values_of(result_df, "doc_id", "pii_spans.start", "redacted_text") == [
        (0, [], None),
        (1, [], ""),
        (2, [], "no 1"),
        (3, [2], "\N{FACE WITH THERMOMETER} <EMAIL>"),
        (4, [2], "\N{FACE WITH THERMOMETER} <EMAIL>"),
        (5, [len(long_text) + 1], f"{long_text} <IP>"),
    ]
    assert len(result_df.columns) == len(docs.columns) + 1
    assert not find_operators(result_df, "Exchange")
    assert detect_pii(corpus(spark, [])).collect() == []


def test_sample_spans_match_reference(spark, sample_lake):
    expected = []
    for row in read_rows(sample_lake, "documents"):
        spans = reference_base_spans(row["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result_df = queries.personal_data(spark, sample_lake).drop("spans", "top_score")
    assert values_of(result_df, *result_df.columns) == sorted(expected)
