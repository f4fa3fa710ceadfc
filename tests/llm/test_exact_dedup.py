"""Tests for exact deduplication against equivalent SQL and hand-computed results."""

import pytest
from pyspark.sql.functions import concat_ws, length

from chartline.llm import exact_dedup, queries
from chartline.llm.exact_dedup import drop_copies, mark_copies
from chartline.sql import equivalent_sql
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, run_statement, values_of
from tests.support.plans import get_executed_operators, max_shuffle_partition_rows

LONG_TEXT = generate_text(200_000)
ROWS = [
    (1, "a"),
    (2, "A"),
    (3, "a "),
    (4, "a"),
    (None, "a"),
    (5, None),
    (6, ""),
    (None, "alone"),
]
ROWS += [
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (9, LONG_TEXT),
    (10, "twice"),
    (10, "twice"),
]


@pytest.fixture(params=["128 bits", "colliding"])
def any_hash(request, monkeypatch):
    if request.param == "colliding":
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda text: length(concat_ws("", text)) % 2
        )


@pytest.mark.usefixtures("any_hash", "any_broadcast_limit")
def test_marks_edge_case_duplicates_despite_hash_collisions(spark):
    docs = with_conflicting_columns(
        corpus(spark, ROWS), "digest", "content", "group", "count", "KEPT"
    )
    marked_df = mark_copies(docs)
    assert values_of(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 1, 3, False),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
        (10, 10, 2, True),
        (10, 10, 2, True),
    ]
    assert len(marked_df.columns) == len(docs.columns) + 2


@pytest.mark.usefixtures("any_hash", "any_broadcast_limit")
@pytest.mark.parametrize(
    "keep, expected",
    [("smallest", [1, 2, 3, 5, 7, 8, 10]), ("largest", [2, 3, 4, 6, 8, 9, 10])],
)
def test_keeps_exactly_one_row_per_text(spark, keep, expected):
    docs = with_conflicting_columns(
        corpus(spark, ROWS), "digest", "row", "key", "order"
    )
    deduped_df = drop_copies(docs, keep)
    assert deduped_df.columns == docs.columns
    assert values_of(deduped_df, "doc_id", "digest") == [
        (doc_id, "mine") for doc_id in (None, *expected)
    ]


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus(spark, [])).collect() == []


@pytest.mark.usefixtures("any_broadcast_limit")
def test_heavily_duplicated_text_does_not_skew_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    deduped_df = drop_copies(docs)
    assert max_shuffle_partition_rows(deduped_df) < 5000
    assert deduped_df.count() == 20_001


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_lake):
    result_df = queries.exact_copies(spark, sample_lake)
    assert_same_rows(
        result_df, run_statement(equivalent_sql(queries.exact_copies), sample_lake)
    )
    node_names = " ".join(node.nodeName() for node in get_executed_operators(result_df))
    assert "Python" not in node_names and "Arrow" not in node_names
