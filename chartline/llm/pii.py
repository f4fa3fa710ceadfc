"""PII detection and redaction using regex patterns, validators and context-based scoring."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when
from pyspark.sql.pandas.types import from_arrow_type

from chartline.llm.frames import unique_column_name

MIN_SCORE = 0.4

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2

_NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy fake test version build release order invoice serial isbn sku".split()
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_FINDINGS_TYPE = pa.struct({"spans": _SPANS_TYPE, "redacted": pa.string()})


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A recognizer for one PII entity type. Every match must contain a digit or an '@'.

    pattern: the regex whose leftmost non-overlapping matches are the candidates.
    confirms: the validator for a match. Invalid matches are dropped without a retry.
    score: the base confidence of a valid match.
    context: space-separated keywords that boost the confidence when found nearby.
    leading_run: the repeated character class that the pattern starts with. The search skips
        positions inside such a run, to avoid quadratic time on long runs.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    leading_run: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        for match in self._matches(text):
            if self.confirms(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _matches(self, text: str) -> Iterator[re.Match]:
        lookbehind = f"(?<!{self.leading_run})" if self.leading_run else ""
        regex = re.compile(self.pattern)
        guarded_regex = re.compile(lookbehind + self.pattern)
        position = 0
        while match := regex.match(text, position) or guarded_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        context_text = f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}"
        words = set(re.findall(r"[^\W\d_]+", context_text.lower()))
        has_positive = not words.isdisjoint(self.context.split())
        has_negative = not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(self.score + _SUPPORT * has_positive - _DOUBT * has_negative, 1.0), 2
        )


def _extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Validate the length and Luhn checksum, which doubles every second digit from the right."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_iban(match: str) -> bool:
    """Validate the length and mod-97 checksum (first four characters moved to the end, A = 10)."""
    iban = match.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _is_cpf(match: str) -> bool:
    """Validate both mod-11 check digits of a Brazilian taxpayer number (CPF)."""
    digits = _extract_digits(match)
    weighted_sums = (
        sum(digits[i] * (count + 1 - i) for i in range(count)) for count in (9, 10)
    )
    return (
        len(set(digits)) > 1
        and [10 * total % 11 % 10 for total in weighted_sums] == digits[9:]
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# These four recognizers score at least MIN_SCORE even with negative context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "email mail contact write courriel correo",
        leading_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _is_ip_address,
        0.6,
        "ip address host client server login",
        leading_run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9]+(?:[ -][0-9]+)*",
        _is_card_number,
        0.7,
        "card credit debit visa mastercard amex carte karte tarjeta cartão",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.6,
        "phone tel call mobile fax téléphone telefon teléfono telefone",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        "iban account bank transfer compte konto cuenta conta",
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        _is_cpf,
        0.5,
        "cpf taxpayer patient paciente documento",
    ),
    # SSNs have no check digit, so a match needs a context keyword to reach MIN_SCORE.
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.2,
        "ssn social security",
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_column: str = "text",
) -> DataFrame:
    """Add pii_spans (kind, start, end, score) and redacted_text, with spans replaced by <KIND>.

    Spans are ordered by recognizer, then by start offset. Spans of different kinds may overlap, in
    which case they are redacted as one and labelled by the earliest, with ties broken by recognizer
    order. No shuffle is needed. Only texts containing a digit or an '@' are sent to Python, where
    they are scanned in full in linear time.

    Null or empty texts have no spans and are unchanged. All rows, including duplicates, and all
    columns are preserved; existing columns with an output name are overwritten. Empty input
    returns an empty DataFrame.
    """

    def scan_text(text: bytes | None) -> tuple[list[Span], str | None]:
        if text is None:
            return [], None
        decoded = text.decode(errors="replace")
        spans = find_spans(decoded, min_score, recognizers)
        return spans, redact(decoded, spans) if spans else None

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_for_pii(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, texts.to_pylist()), _FINDINGS_TYPE)

    text = col(text_column)
    findings_col = unique_column_name(docs, "found")
    candidate_text = when(text.rlike("[0-9@]"), text.cast("binary"))
    output_columns = {
        "pii_spans": col(findings_col)["spans"],
        "redacted_text": coalesce(col(findings_col)["redacted"], text),
    }
    return (
        docs.withColumn(findings_col, scan_for_pii(candidate_text))
        .withColumns(output_columns)
        .drop(findings_col)
    )


def find_spans(
    text: str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the validated PII spans in `text` that score at least `min_score`."""
    candidates = (span for recognizer in recognizers for span in recognizer.spans(text))
    return [span for span in candidates if span.score >= min_score]


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a <KIND> placeholder, merging overlapping spans."""
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
