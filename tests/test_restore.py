"""Tests that documents round-trip through flatten and restore when the text is unambiguous."""

from chartline.operators.flatten import flatten
from chartline.plans.records.restore import restore_documents, restore_nested_records
from chartline.schemas import CODE_BOOK, DOCUMENT, LEVELS, SIDES
from chartline.sources import lake
from tests.support import by_hand
from tests.support.builders import book_entry, condition, document, create_df, read_rows
from tests.support.compare import assert_same_rows, collect_rows, values_of

BOOK = [book_entry(1, leaf_title="acute, severe"), book_entry(2), book_entry(3)]


def condition_with_title(number: int, title: str | None) -> dict:
    return condition(number, leaf={"code": f"L{number}", "title": title})


def restore(spark, documents):
    records_df = flatten(create_df(spark, documents * 2, DOCUMENT))
    return restore_documents(records_df, create_df(spark, BOOK, CODE_BOOK))


def test_restore_handles_embedded_delimiters_and_nulls(spark):
    cough = {"id": 7, "name": "cough, dry"}
    free_text = {"id": 999, "name": "fell, hit head, dizzy"}
    events = [
        {
            "diagnosis": [condition_with_title(1, "ACUTE, SEVERE"), condition(2)],
            "severity": {"id": 3},
        },
        {
            "diagnosis": [condition(2, leaf=None), condition(3)],
            "diagnosticHypothesis": [],
        },
        {
            "diagnosticHypothesis": [
                condition(2),
                condition_with_title(8, "not, in, the book"),
                condition(3),
            ]
        },
        {"diagnosis": [condition_with_title(2, None), condition_with_title(3, None)]},
        {"complaints": [cough]},
        {"complaints": [cough, free_text, cough]},
    ]
    documents = [
        document(f"e{n}", **{"complaints": [], **event})
        for n, event in enumerate(events)
    ]
    expected = [{**by_hand.typed(doc), "faithful": True} for doc in documents]
    assert_same_rows(restore(spark, documents), expected)


def test_ambiguous_titles_fall_back_to_code_book(spark):
    restored_df = restore(
        spark,
        [
            document(
                diagnosis=[
                    condition_with_title(2, "a, b"),
                    condition_with_title(3, "c"),
                ]
            )
        ],
    )
    assert values_of(restored_df, "event.diagnosis.leaf.title", "faithful") == [
        (["leaf 2", "leaf 3"], False)
    ]


def test_all_distinct_records_are_restored_and_faithful_flag_matches_round_trip(
    spark, any_lake
):
    stored_rows = {
        frozenset(row.items()) for row in read_rows(any_lake, "stored_records")
    }
    restored_rows = collect_rows(restore_nested_records(spark, any_lake))
    assert len(restored_rows) == len(stored_rows)
    for row in restored_rows:
        assert row["faithful"] == (
            frozenset(by_hand.flat_record(row).items()) in stored_rows
        )


def test_round_trip_preserves_code_title_pairs_for_most_sample_records(
    spark, sample_lake
):
    def extract_pairs(row: dict) -> list:
        complaints = by_hand.at(row, "event.complaints") or []
        conditions = [
            entry for side in SIDES for entry in by_hand.at(row, f"event.{side}") or []
        ]
        return [entry for entry in complaints if entry] + [
            [
                by_hand.at(entry, f"{level}.{field}")
                for level in LEVELS
                for field in ("code", "title")
            ]
            for entry in conditions
            if entry
        ]

    feed_df = lake.deliveries(spark, sample_lake)
    records_df = flatten(
        feed_df.withColumn("eventId", feed_df.delivery_id.cast("string"))
    )
    source_rows = read_rows(sample_lake, "timeline_events")
    expected = {str(row["delivery_id"]): extract_pairs(row) for row in source_rows}
    restored_rows = collect_rows(
        restore_documents(records_df, lake.code_book(spark, sample_lake))
    )
    assert sum(
        extract_pairs(row) == expected[row["eventId"]] for row in restored_rows
    ) >= 0.95 * len(expected)
