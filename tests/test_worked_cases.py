"""Test exact queries against hand-computed results on small datasets with ties and nulls."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

import pytest

from chartline.queries import find_queries
from chartline.schemas import REPORT_REQUEST, SIDES
from tests.support.builders import (
    DEFAULT_LANDED_AT,
    book_entry,
    condition,
    delivery,
    write_lake,
)
from tests.support.compare import assert_same_rows

QUERIES = find_queries()
FOUND, SUSPECTED = SIDES
LATER = datetime(2024, 4, 20)


@dataclass(frozen=True)
class Case:
    """Input feed, additional tables and expected rows for the selected columns (all by default)."""

    feed: list[dict]
    expected: list[tuple]
    tables: dict = field(default_factory=dict)
    columns: tuple[str, ...] = ("*",)


def visit(
    number, event, tenant=1, day="2024-03-05", found=None, suspected=None, **fields
) -> dict:
    """Build a delivery, expanding integer shorthand into conditions or structs with that id."""
    for side, conditions in zip(SIDES, (found, suspected)):
        fields[side] = conditions and [
            condition(item) if type(item) is int else item for item in conditions
        ]
    event_fields = {
        name: {"id": value} if type(value) is int else value
        for name, value in fields.items()
    }
    return delivery(number, event, tenant, day, **event_fields)


def visits(start_id: int, count: int, *args, **fields) -> list[dict]:
    return [
        visit(number, f"e{number}", *args, **fields)
        for number in range(start_id, start_id + count)
    ]


def stored(event, tenant=1, day="2024-03-05", **columns) -> dict:
    return {"eventId": event, "tenantId": tenant, "updatedAt": day, **columns}


def expected_rollup_rows(tenant, side, number, *counts) -> list[tuple]:
    return [
        (tenant, side, "chapter", f"C{number}", None, None, *counts),
        (tenant, side, "block", f"C{number}", f"B{number}", None, *counts),
        (tenant, side, "leaf", f"C{number}", f"B{number}", f"L{number}", *counts),
    ]


# Covers two versions tie-broken by delivery id, a retry, and events missing a tenant, date or id.
FEED = [
    *[visit(2, "a", found=[1, 1, None], suspected=[1], severity=2, resolution=1)] * 2,
    visit(1, "a", found=[9], severity=5),
    visit(3, "b", 1, "2024-03-06", found=[2], suspected=[1], severity=2),
    visit(4, "c", None, "2024-04-01", found=[1]),
    visit(5, "d", 1, "soon", suspected=[2]),
    visit(6, None, 1, "2024-03-07", found=[1]),
]
# The date without zero padding would sort last if compared as a string.
REVISIONS = [
    visit(9, "a", 1, "2024-3-9", found=[1, 2], severity=1),
    visit(2, "a", 2, "2024-03-10", found=[3, None, 2, 2]),
    visit(1, "a", 1, "2024-03-10", found=[9]),
    *[visit(3, "a", None, "2024-03-11", resolution=4)] * 2,
    visit(4, "a", 1, None, found=[8]),
    visit(5, None),
]
BOOK = {"code_book": [book_entry(1), book_entry(2, replaced_by="L1")]}
SAMPLED_EVENT_NUMBERS = sorted(
    range(100, 125), key=lambda number: hashlib.sha256(b"e%d" % number).digest()
)[:20]

CASES = {
    "diagnosis_rollup": Case(
        FEED,
        [
            (None, FOUND, "total", None, None, None, 1, 1),
            *expected_rollup_rows(None, FOUND, 1, 1, 1),
            (1, FOUND, "total", None, None, None, 3, 2),
            *expected_rollup_rows(1, FOUND, 1, 2, 1),
            *expected_rollup_rows(1, FOUND, 2, 1, 1),
            (1, SUSPECTED, "total", None, None, None, 3, 3),
            *expected_rollup_rows(1, SUSPECTED, 1, 2, 2),
            *expected_rollup_rows(1, SUSPECTED, 2, 1, 1),
        ],
    ),
    "top_diagnoses": Case(
        FEED,
        [
            (None, 2024, 4, 1, "L1", "leaf 1", 1, 1.0),
            (1, 2024, 3, 1, "L1", "leaf 1", 1, 0.5),
            (1, 2024, 3, 2, "L2", None, 1, 0.5),
        ],
        {"code_book": [book_entry(1)]},
    ),
    "chapter_monthly_trend": Case(
        [
            *FEED,
            *visits(7, 2, 1, "2024-02-01", [1]),
            visit(9, "old", 1, "2023-03-01", [1]),
        ],
        [
            (None, "C1", 2024, 4, 1, 0, 0, 1, None),
            (1, "C1", 2023, 3, 1, 0, 0, 1, None),
            (1, "C1", 2024, 2, 2, 0, 0, 2, None),
            (1, "C1", 2024, 3, 1, 2, 1, 3, 0.5),
            (1, "C2", 2024, 3, 1, 0, 0, 1, None),
        ],
    ),
    "tenant_case_mix": Case(
        [*FEED, visit(7, "e", 2, found=[1])],
        [
            (1, "C1", 1, 0.5, 1.0, 0.5),
            (1, "C2", 1, 0.5, 0.0, None),
            (2, "C1", 1, 1.0, 0.5, 2.0),
            (2, "C2", 0, 0.0, 0.5, 0.0),
        ],
    ),
    # B2 is exactly three times its baseline, so it does not exceed the spike threshold.
    "weekly_diagnosis_spikes": Case(
        [
            *(
                visit(n, f"w{n}", 1, str(date(2024, 3, 10) - timedelta(7 * n)), [2])
                for n in range(1, 9)
            ),
            visit(9, "once", 1, "2024-02-01", [1]),
            *visits(10, 2, 1, "2024-03-04", [1, 1, 2]),
            visit(12, "sunday", None, "2024-03-10", [2, None, 1]),
        ],
        [("B1", date(2024, 3, 4), 3, 0.125, 1)],
    ),
    "recode_retired_diagnoses": Case(
        [visit(2, "a", found=[3, None, 1, 4, 9]), visit(1, "a", found=[2])],
        [
            ("a", 0, "L3", "recoded", "L1", 2),
            ("a", 2, "L1", "current", "L1", 0),
            ("a", 3, "L4", "broken", None, None),
            ("a", 4, "L9", "unknown", None, None),
        ],
        {
            "code_book": [
                *BOOK["code_book"],
                book_entry(3, replaced_by="L2"),
                book_entry(4, replaced_by="L4"),
            ]
        },
    ),
    "hypothesis_agreement": Case(
        [*FEED, *visits(7, 2, found=[condition(1, leaf=None)], suspected=[1])],
        [
            (None, 2024, 4, "diagnosis_only", 1, 1.0),
            (1, None, None, "hypothesis_only", 1, 1.0),
            (1, 2024, 3, "leaf", 1, 0.25),
            (1, 2024, 3, "block", 2, 0.5),
            (1, 2024, 3, "different", 1, 0.25),
        ],
    ),
    "hypothesis_outcomes": Case(
        [*FEED, visit(7, "e", found=[3], suspected=[1, 1])],
        [("L1", 3, 3, 1, 1 / 3, "L2", 1), ("L2", 1, 0, 0, None, None, 0)],
    ),
    "complaint_diagnosis_lift": Case(
        [
            *FEED,
            *visits(10, 3, found=[1, 1], complaints=[{"id": 1}, None, {"id": 1}]),
            *(
                visit(20 + n, f"other {n}", found=[2], complaints=[{"id": n}])
                for n in (1, 2)
            ),
        ],
        [(1, "L1", 3, 4, 3, 0.75, 1.25)],
    ),
    "diagnosis_clusters": Case(
        [
            *FEED,
            *visits(10, 2, found=[2, 1]),
            *visits(20, 2, found=[2, 3]),
            visit(30, "e", found=[3, 4]),
        ],
        [
            ("L1", 4, 1, "L1", 3),
            ("L2", 5, 2, "L1", 3),
            ("L3", 3, 1, "L1", 3),
            ("L4", 1, 0, "L4", 1),
        ],
    ),
    "frequent_diagnosis_sets": Case(
        [*FEED, *visits(10, 3, found=[2, 1, None, 3, 1]), *visits(20, 2, found=[1, 4])],
        [
            *((codes, 2, 3, 3 / 8) for codes in ("L1, L2", "L1, L3", "L2, L3")),
            ("L1, L2, L3", 3, 3, 3 / 8),
        ],
    ),
    "severity_resolution_mix": Case(
        FEED,
        [
            (None, None, None, None, 1, 1.0),
            (1, None, None, None, 1, 1.0),
            (1, None, 2, None, 1, 0.5),
            (1, None, 2, 1, 1, 0.5),
        ],
    ),
    "time_to_resolution": Case(
        [
            *FEED,
            visit(7, "b", 1, "2024-03-10", resolution=1),
            visit(8, "b", 1, "2024-03-20", severity=2),
            visit(9, "open", severity=2),
        ],
        [(None, None, 1, 0, None, None, None), (1, 2, 3, 2, 2.0, 0, 4)],
    ),
    "audit_sample": Case(
        [*FEED[:3], *FEED[4:], *visits(100, 25, 7)],
        [
            ("a", 1, 2, 1, 2, 1, 1.0),
            ("c", None, None, 1, 4, 1, 1.0),
            ("d", 1, None, 1, 5, 1, 1.0),
            *(
                (f"e{n}", 7, None, rank, n, 25, 1.25)
                for rank, n in enumerate(SAMPLED_EVENT_NUMBERS, start=1)
            ),
        ],
    ),
    "event_version_history": Case(
        REVISIONS,
        [
            ("a", 1, "2024-3-9", "2024-03-10", False, 9, 1, 1, None),
            ("a", 2, "2024-03-10", "2024-03-11", False, 2, 2, None, None),
            ("a", 3, "2024-03-11", None, True, 3, None, None, 4),
        ],
    ),
    "diagnosis_changes": Case(
        REVISIONS,
        [
            ("a", "2024-03-10", "L1", 2, "removed"),
            ("a", "2024-03-10", "L3", 2, "added"),
            ("a", "2024-03-11", "L2", None, "removed"),
            ("a", "2024-03-11", "L3", None, "removed"),
        ],
    ),
    "lookup_dimensions": Case(
        [
            *[
                visit(
                    1,
                    "a",
                    complaints=[{"id": 1, "name": "cough"}, None, {"name": "no id"}],
                )
            ]
            * 2,
            visit(
                2,
                None,
                landed=LATER,
                severity=3,
                complaints=[{"id": 1, "name": "Cough"}],
            ),
            visit(3, "a", complaints=[{"id": 1, "name": ""}] * 2),
        ],
        [
            ("complaints", 1, "Cough", 2, 4, DEFAULT_LANDED_AT, LATER),
            ("severity", 3, None, 0, 1, LATER, LATER),
        ],
    ),
    "field_completeness": Case(
        [
            *[
                visit(
                    1,
                    "",
                    None,
                    " ",
                    found=[],
                    suspected=[None],
                    severity={},
                    resolution=1,
                )
            ]
            * 2,
            visit(2, None, None) | {"event": None},
        ],
        [
            (None, "eventId", 2, 1, 1, 0.0),
            (None, "updatedAt", 2, 0, 0, 1.0),
            (None, "eventTypeName", 2, 0, 0, 1.0),
            (None, "recordAppointmentType", 2, 2, 0, 0.0),
            (None, "resolution", 2, 1, 0, 0.5),
            (None, "severity", 2, 1, 1, 0.0),
            (None, "complaints", 2, 2, 0, 0.0),
            (None, FOUND, 2, 1, 1, 0.0),
            (None, SUSPECTED, 2, 1, 0, 0.5),
        ],
    ),
    "code_book_violations": Case(
        [
            *[visit(3, "a", found=[1, 2, 2, None, 9])] * 2,
            visit(
                2, "a", None, found=[2], suspected=[condition(1, leaf={"code": " l1 "})]
            ),
            visit(4, "b", found=[condition(2, leaf={"code": "L1", "title": "other"})]),
            visit(
                5,
                "c",
                found=[
                    condition(2, block=None, leaf={"code": "L2", "title": "Leaf 2"})
                ],
            ),
        ],
        [
            (FOUND, "L2", "retired", 3, 1, 2),
            (FOUND, "L9", "unknown", 1, 1, 3),
            (SUSPECTED, " l1 ", "misspelled", 1, 0, 2),
            (FOUND, "L1", "wrong_parent", 1, 1, 4),
            (FOUND, "L2", "wrong_title", 1, 1, 5),
        ],
        BOOK,
    ),
    "undated_deliveries": Case(
        [
            *(visit(1, "a", 1, "05/03/2024") for _ in range(2)),
            visit(2, "b", 1, "1709683200000"),
            visit(3, "c", 1, "2024-03-0710:00"),
            visit(4, "d", 1, "22/03/2024"),
            visit(5, None, None, None),
            visit(6, "dated"),
        ],
        [
            (1, "day_first", date(2024, 3, 5)),
            (2, "epoch_millis", date(2024, 3, 6)),
            (3, "time_attached", date(2024, 3, 7)),
            (4, "landing_day", date(2024, 3, 20)),
            (5, "landing_day", date(2024, 3, 20)),
        ],
        columns=("delivery_id", "reading", "proposed_date"),
    ),
    "duplicate_delivery_audit": Case(
        [
            *FEED,
            FEED[3] | {"delivery_id": 7},
            visit(8, None, 1, "2024-03-07", found=[]),
        ],
        [(None, 1, 0, 0, 1, 0), (1, 8, 1, 1, 6, 1)],
    ),
    "cross_tenant_events": Case(
        [*REVISIONS, visit(6, "", 2), visit(7, "", 1), visit(8, "", 2, "2024-04-01")],
        [
            (2024, 3, "a", 1, None, 3, 2),
            (2024, 3, "a", 2, None, 3, 1),
            (2024, 3, "", 2, 1, 7, 1),
        ],
    ),
    "event_id_spellings": Case(
        [
            *FEED,
            visit(7, " A"),
            visit(8, "B"),
            visit(9, "D", 2),
            visit(10, " "),
            visit(11, ""),
        ],
        [(1, "a", 2, "a", 1), (1, "b", 2, "B", 1)],
    ),
    "flatten_loss_audit": Case(
        [
            *FEED,
            visit(
                7,
                None,
                found=[condition(1, book="a,b")],
                suspected=[condition(1, book="a,b"), 2],
            ),
            visit(
                8,
                "e",
                found=[
                    1,
                    condition(2, version="11", leaf={"code": "x", "title": "a, b"}),
                ],
            ),
        ],
        [
            (2, FOUND, "skipped_value", "a", 3),
            (7, SUSPECTED, "book_cut", None, 2),
            (7, SUSPECTED, "mixed_books", None, 2),
            (8, FOUND, "mixed_versions", "e", 2),
            (8, FOUND, "separator_in_value", "e", 2),
        ],
    ),
    "reconcile_source_and_table": Case(
        FEED,
        [
            (None, 2024, 4, 0, 1, 0, 0),
            (1, None, None, 0, 1, 1, 0),
            (1, 2024, 3, 2, 1, 0, 2),
        ],
        {
            "stored_records": [
                *[stored("a")] * 3,
                stored(None, 1, "2024-03-07"),
                stored("d", 1, None),
            ]
        },
    ),
    "stored_code_counts": Case(
        [],
        [
            (None, SUSPECTED, "L1,L2", 1, 1),
            (1, FOUND, "L1", 2, 1),
            (1, FOUND, "L2", 2, 2),
        ],
        {
            "stored_records": [
                *[stored("a", diagnosis_leaf_code=", L1, L2, L1")] * 2,
                stored("a", diagnosis_leaf_code="L2"),
                stored("b", diagnosis_leaf_code="L2, L1"),
                stored("c", None, diagnosticHypothesis_leaf_code="L1,L2"),
                stored(None, diagnosis_leaf_code="L9"),
            ]
        },
    ),
    "monthly_report_detail": Case(
        [
            visit(2, "a", 33, found=[1, None], suspected=[2, 2]),
            visit(1, "a", 33, found=[9]),
            visit(3, None, 33, "2023-03-01", found=[]),
            visit(4, "moved", 33),
            visit(5, "moved", 34),
        ],
        [
            (None, None, None, None, None),
            *(("a", 0, "L1", pos, "L2") for pos in (0, 1)),
            *(("a", 1, None, pos, "L2") for pos in (0, 1)),
        ],
        columns=(
            "eventId",
            "diagnosis_pos",
            f"{FOUND}_leaf_code",
            "hypothesis_pos",
            f"{SUSPECTED}_leaf_code",
        ),
    ),
    "report_from_stored_records": Case(
        [],
        [(None, None, None), ("a", "L2", "leaf 2"), ("b", "L9", None)],
        {
            **BOOK,
            "stored_records": [
                stored("a", 33, diagnosis_leaf_code="L1, L9"),
                *[
                    stored(
                        "a",
                        33,
                        diagnosis_leaf_code="L2, L1",
                        diagnosis_leaf_title="x, y, z",
                    )
                ]
                * 2,
                stored("b", 33, diagnosis_leaf_code="L9"),
                stored(None, 33, diagnosis_leaf_code=", L1"),
                stored("moved", 33),
                stored("moved", 34),
            ],
        },
        ("eventId", "diagnosis_leaf_code", "diagnosis_leaf_title"),
    ),
    "report_restatement": Case(
        [
            *FEED,
            visit(7, "a", 2, landed=LATER),
            visit(8, "b", 1, "2024-03-08", landed=LATER),
            visit(9, "late", 1, "2023-03-01", landed=LATER),
        ],
        [
            (0, 2, 1, 0, 1, 1),
            (1, 2, 2, 1, 1, 1),
            (2, 1, 1, 0, 0, 0),
            (3, 0, 0, 0, 0, 0),
        ],
        {
            "report_requests": [
                dict(zip(REPORT_REQUEST.names, request))
                for request in [
                    (0, 1, 2024, 3, DEFAULT_LANDED_AT),
                    (1, 1, None, 3, DEFAULT_LANDED_AT),
                    (2, 2, 2024, 3, LATER),
                    (3, None, 2024, 4, LATER),
                ]
            ]
        },
    ),
    "release_safe_report": Case(
        [
            *FEED,
            *visits(10, 4, found=[1, 2]),
            *visits(20, 4, found=[condition(2, leaf=None)]),
            *visits(30, 5, found=[condition(3, block=None)]),
            *visits(40, 3, found=[condition(1, leaf={"code": "rare"})]),
            *visits(50, 2),
            *visits(60, 4, 2, found=[1]),
        ],
        [
            (1, 2024, 3, "leaf", "C1", "B1", "L1", 5),
            (1, 2024, 3, "block", "C2", "B2", None, 5),
            (1, 2024, 3, "chapter", "C3", None, None, 5),
            (1, 2024, 3, "other", None, None, None, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    root = tmp_path_factory.mktemp("worked")

    def run_case(name: str):
        case = CASES[name]
        data_dir = write_lake(root / name, timeline_events=case.feed, **case.tables)
        return QUERIES[name](spark, data_dir).select(*case.columns).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_case, name)
        for name in (item.callspec.id for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[name].expected
    ]
    assert_same_rows(actual.to_pylist(), expected)
