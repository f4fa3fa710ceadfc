"""Tests for column functions and flattening, using explicit expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode_outer

from chartline.functions.conditions import first_condition_columns
from chartline.functions.dates import hour_start, leading_date, utc_instant, utc_literal
from chartline.functions.text import join_values, lenient_int
from chartline.operators.flatten import RECORD_COLUMNS, FlattenRule, flatten
from chartline.schemas import CLASSIFICATION_COLUMNS, DOCUMENT
from chartline.sources import lake
from tests.support import by_hand
from tests.support.builders import condition, document, create_df, read_rows
from tests.support.compare import assert_same_rows, collect_rows

DATES = {
    "2024-03-05T10:00:00Z": date(2024, 3, 5),
    "2023-03-31T23:59:59-03:00": date(2023, 3, 31),
    "2024-3-6": date(2024, 3, 6),
    "2024-02-29 noon": date(2024, 2, 29),
    **dict.fromkeys(
        ["2023-02-29", "2024-13-06", "2024-03-0510:00", " 2024-03-05", "24-03-05"]
    ),
    **dict.fromkeys(["05/03/2024", "1709632800000", "0000-01-01", "2024-03", "", None]),
}
INSTANTS = {
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    "2024-03-31T23:59:59.5-03:00": datetime(2024, 4, 1, 2, 59, 59, 500000),
    "2024-03-01T00:10:00.123456+05:30": datetime(2024, 2, 29, 18, 40, 0, 123456),
    "2024-03-01T00:00:00-00:30": datetime(2024, 3, 1, 0, 30),
    **dict.fromkeys(
        ["2024-03-05T10:00:00", "2024-03-05 10:00:00Z", "2024-03-05T24:00:00Z"]
    ),
    **dict.fromkeys(
        ["2024-02-30T10:00:00Z", "2024-03-05T10:00:00.1234567Z", "2024-03-05T10:00Z"]
    ),
    **dict.fromkeys(["2024-03-05T10:00:00Z\n", "2024-03-05T10:00:60Z", "", None]),
}
INTEGERS = {
    **dict.fromkeys(["11", "11.0", "11.9", " 11 ", "+011", "11."], 11),
    "-3.": -3,
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", "1e1", "abc", ".5", "\t1", "1\n", "1 1", "", None]),
}


@pytest.mark.parametrize("ansi, parser", [("true", "EXCEPTION"), ("false", "LEGACY")])
@pytest.mark.parametrize(
    "parse, expected",
    [(leading_date, DATES), (utc_instant, INSTANTS), (lenient_int, INTEGERS)],
)
def test_parsing_is_independent_of_session_config(spark, ansi, parser, parse, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.legacy.timeParserPolicy", parser)
    input_df = session.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse(col("text"))).collect()) == expected


def test_hour_start_preserves_hour_in_session_dst_gap(spark):
    timestamp = utc_literal(datetime(2024, 3, 10, 2, 59, 59))
    assert spark.range(1).select(hour_start(timestamp)).first()[0] == datetime(
        2024, 3, 10, 2
    )


def test_flatten_distinguishes_null_and_empty_arrays(spark):
    documents = [
        document(
            "full",
            complaints=[{"id": 7, "name": "cough"}, None, {"id": 8, "name": ""}],
            diagnosis=[
                condition(1, book=None, version=None),
                condition(2, book="a,b, c"),
            ],
            diagnosticHypothesis=[
                condition(3, book="a,b, c", version="11,5"),
                condition(4),
            ],
        ),
        document("empty", complaints=[], diagnosis=[], diagnosticHypothesis=[None]),
        document("null") | {"event": None},
    ]
    flat_df = flatten(create_df(spark, documents, DOCUMENT))
    records = {row["eventId"]: row for row in collect_rows(flat_df)}
    expected = {
        "complaints_id": ("7, 8", "", ""),
        "complaints_name": ("cough, ", "", ""),
        "diagnosis_book": ("a,b", "", None),
        "diagnosis_version": (10, None, None),
        "diagnosis_chapter_code": ("C1, C2", "", None),
        "diagnosticHypothesis_book": ("a", "", None),
        "diagnosticHypothesis_version": (11, None, None),
    }
    assert tuple(flat_df.columns) == RECORD_COLUMNS
    for column, values in expected.items():
        assert (
            tuple(records[event_id][column] for event_id in ("full", "empty", "null"))
            == values
        )


def test_flatten_matches_reference_implementation(spark, awkward_lake):
    expected = [
        by_hand.flat_record(row) for row in read_rows(awkward_lake, "timeline_events")
    ]
    flat_df = flatten(lake.deliveries(spark, awkward_lake))
    assert_same_rows(flat_df.select(*RECORD_COLUMNS), expected)


def test_flatten_supports_custom_rules(spark):
    orders_df = spark.sql(
        "SELECT 1 AS id, struct(array(struct(5 AS sku)) AS lines) AS body"
    )
    flat_df = flatten(orders_df, [FlattenRule("lines.sku", join_values)], nested="body")
    assert collect_rows(flat_df) == [{"id": 1, "lines_sku": "5"}]


def test_first_condition_columns_match_first_row_after_exploding_all_arrays(spark):
    documents = [
        document(
            "a",
            diagnosis=[condition(1), condition(2)],
            diagnosticHypothesis=[None, None],
        ),
        document(
            "b",
            diagnosis=[condition(3, leaf=None), condition(4)],
            diagnosticHypothesis=[],
        ),
    ]
    nested_df = exploded_df = create_df(spark, documents, DOCUMENT)
    for name in CLASSIFICATION_COLUMNS:
        exploded_df = exploded_df.withColumn(
            name, explode_outer(f"event.{name.replace('_', '.')}")
        )
    exploded_rows = collect_rows(exploded_df.select("eventId", *CLASSIFICATION_COLUMNS))
    first_rows = {row["eventId"]: row for row in reversed(exploded_rows)}
    assert len(exploded_rows) == 4**6 + 2**6
    assert_same_rows(
        nested_df.select("eventId", *first_condition_columns()),
        list(first_rows.values()),
    )
