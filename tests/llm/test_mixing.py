"""Tests for source mixing: hand-computed targets, quota distribution and the mixed output."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from chartline.llm import mixing, queries
from chartline.llm.mixing import MixConfig, capped_targets, mix_sources, split_quotas
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support.builders import read_rows
from tests.support.compare import collect_rows, values_of


def test_capped_targets_redistributes_excess_until_all_sources_are_within_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, None: 500, "unweighted": 500}
    weights = {"a": 3, "b": 1, "c": 2, "empty": 9, None: 2}
    assert capped_targets(sizes, weights, Fraction(2000), max_epochs=3) == {
        "a": 30,
        "b": 300,
        "c": 835,
        "empty": 0,
        None: 835,
        "unweighted": 0,
    }


def test_split_quotas_assigns_each_draw_once_to_balanced_shards():
    quotas = np.array([700, 0, 299, 1])
    leaves = list(split_quotas(quotas, 13, range(13), seed=0))
    assert {counts.sum() for _, _, counts in leaves} == {76, 77}
    assigned = np.zeros_like(quotas)
    for shard, offsets, counts in leaves:
        assert (offsets == assigned).all()
        assigned += counts
        ((_, _, single_shard_counts),) = split_quotas(
            quotas, 13, range(shard, shard + 1), seed=0
        )
        assert (single_shard_counts == counts).all()
    assert (assigned == quotas).all()


def test_shard_counts_follow_hypergeometric_distribution():
    quotas = np.array([30, 70])
    samples = [
        next(split_quotas(quotas, 5, range(3, 4), seed))[2][0] for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


def test_mix_meets_targets_and_interleaves_sources_regardless_of_partitioning(spark):
    sources = ["hot"] * 2600 + ["rare"] * 100 + [None] * 300
    docs = corpus(
        spark,
        [(n, generate_text(10, n), None, source) for n, source in enumerate(sources)],
    )
    config = MixConfig({"hot": 3, "rare": 4, None: 1}, block_words=100, shard_blocks=64)

    def collect_mix(df, config) -> list:
        mixed_df = mix_sources(df, config)
        return mixed_df.select(
            spark_partition_id().alias("shard"), "source", "doc_id"
        ).collect()

    mixed_rows = collect_mix(docs, config)
    assert Counter(row.source for row in mixed_rows) == {
        "hot": 2025,
        "rare": 300,
        None: 675,
    }
    repeat_counts = defaultdict(set)
    for (source, _), count in Counter(row[1:] for row in mixed_rows).items():
        repeat_counts[source].add(count)
    assert repeat_counts == {"hot": {1}, "rare": {3}, None: {2, 3}}

    for shard in range(5):
        shard_sources = [row.source for row in mixed_rows if row.shard == shard]
        assert 450 < len(shard_sources) < 750 and len(set(shard_sources[:60])) == 3
    assert collect_mix(docs.repartition(5), config) == mixed_rows
    assert set(collect_mix(docs, replace(config, seed=1))) != set(mixed_rows)


@pytest.mark.usefixtures("any_broadcast_limit")
def test_edge_case_rows_are_sampled_whole_and_unchanged(spark):
    rows = [(None, generate_text(100_000), None, "long"), (1, None, None, "wordless")]
    rows += [(2, "a b"), (2, "a b"), (3, None), (4, " \x0b")]
    docs = with_conflicting_columns(
        corpus(spark, rows), "mix_shard", "MIX_EPOCH", "size", "number", "plan"
    )
    config = MixConfig(
        lambda sources: dict.fromkeys(sources, 1), budget=9, max_epochs=2
    )
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    assert Counter(values_of(mixed_df, "doc_id", "mix_shard")) == {
        (doc_id, "mine"): count for doc_id, count in {None: 2, 2: 4, 3: 2, 4: 2}.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(corpus(spark, []), MixConfig({})).collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        mix_sources(corpus(spark, [(1, "a", None, "x"), (2, "b")]), MixConfig({}))


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_lake):
    docs = {row["doc_id"]: row for row in read_rows(sample_lake, "documents")}
    actual = collect_rows(queries.source_mix(spark, sample_lake))
    by_source = defaultdict(list)
    assert sorted(row["doc_id"] for row in actual) == sorted(docs)
    for row in actual:
        assert row["size"] == len((docs[row["doc_id"]]["text"] or "").encode().split())
        assert row["taken"] <= 3 * row["size"]
        by_source[docs[row["doc_id"]]["source"]].append(row)
    for rows in by_source.values():
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        deviation = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert deviation <= max(row["size"] for row in rows) / 2
    targets = [by_source[source][0]["target"] for source in sorted(by_source)]
    assert sum(targets) == pytest.approx(sum(row["size"] for row in actual))
    assert np.array(targets[:4]) / targets[0] == pytest.approx([1, 2, 3, 1])
