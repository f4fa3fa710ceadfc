"""Tests for the iterative and skew-resistant operators on worst-case inputs."""

import random

import pytest
from pyspark.sql.functions import collect_list, greatest, lit, sort_array

from chartline.operators.balance import detect_skewed_keys
from chartline.operators.code_book import resolve_current_codes
from chartline.operators.graph import connected_components
from chartline.operators.sequence import sequence_versions
from chartline.operators.versions import dated
from chartline.schemas import CODE_BOOK
from chartline.workspace import get_checkpoint_dir
from tests.support import by_hand
from tests.support.builders import book_entry, create_df
from tests.support.compare import values_of


def test_connected_components_are_merged_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    nodes = [f"n{number}" for number in random.Random(0).sample(range(1000), 330)]
    chain = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(ring, ring[-1:] + ring)
    components_df = connected_components(
        session.createDataFrame(edges * 2, "a string, b string")
    )
    grouped_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values_of(grouped_df, "nodes") == sorted(map(sorted, (chain, star, ring)))


def test_long_code_chains_resolve_and_cyclic_or_dangling_chains_return_null(spark):
    successors = {0: None} | {number: f"L{number - 1}" for number in range(1, 300)}
    invalid_links = {400: "L400", 401: "L402", 402: "L403", 403: "L401", 404: "L401"}
    invalid_links |= {405: "L406", 406: "?"}
    code_book = [
        book_entry(number, replaced_by=code)
        for number, code in (successors | invalid_links).items()
    ]
    resolved_df = resolve_current_codes(create_df(spark, code_book, CODE_BOOK))
    assert values_of(resolved_df, "leaf_code", "current_code", "hops") == sorted(
        [(f"L{number}", "L0", number) for number in successors]
        + [(f"L{number}", None, None) for number in invalid_links]
    )


def test_skew_detection_flags_only_hot_keys(spark):
    keys_df = spark.range(6000).withColumn("key", greatest("id", lit(2000)))
    assert detect_skewed_keys(keys_df, "id") is None
    assert set(
        values_of(keys_df.filter(detect_skewed_keys(keys_df, "key")), "key")
    ) == {2000}


def test_skew_detection_ignores_uniformly_distributed_keys(spark, monkeypatch):
    # At these sizes, some buckets exceed the minimum row count for skew detection.
    monkeypatch.setattr("chartline.operators.balance._BUCKETS", 64)
    for size in (62_000, 64_000, 200_000):
        assert detect_skewed_keys(spark.range(size), "id") is None


@pytest.mark.parametrize("look_ahead", [False, True])
def test_skewed_event_versions_are_ordered_across_partitions(spark, look_ahead):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamps = [
        f"{day}{time_suffix}"
        for day in ("2024-3-9", "2024-03-09", "2024-03-10", "2023-12-31")
        for time_suffix in (
            "",
            " 10:00",
            *(f"T10:0{m}:{s:02}Z" for m in range(3) for s in range(40)),
        )
    ]
    events = {"stuck": timestamps, "calm": timestamps[:2], "single": timestamps[:1]}
    rows = [
        (event_id, ts, n)
        for event_id, versions in events.items()
        for ts in versions
        for n in range(3)
    ]
    deliveries_df = dated(
        session.createDataFrame(
            rows, "eventId string, updatedAt string, delivery_id int"
        )
    )
    assert detect_skewed_keys(deliveries_df, "eventId") is not None
    sequenced_df = sequence_versions(deliveries_df, "updatedAt", look_ahead)

    expected = []
    for event_id in sorted(events):
        ordered = sorted(
            events[event_id], key=lambda ts: (by_hand.parse_date_prefix(ts), ts)
        )
        neighbours = [*ordered[1:], None] if look_ahead else [None, *ordered]
        expected += [
            (event_id, n, *pair)
            for n, pair in enumerate(zip(ordered, neighbours), start=1)
        ]
    assert (
        values_of(sequenced_df, "eventId", "version_number", "updatedAt", "neighbour")
        == expected
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
