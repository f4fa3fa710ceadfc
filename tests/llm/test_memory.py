"""Off-heap memory usage of the corpus operators. All test texts are synthetic."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chartline.llm import language_id, packing
from chartline.llm.arrays import slices_by_bytes
from chartline.llm.jaccard import index, verify
from chartline.llm.jaccard.join import DEFAULT_SIMILARITY
from tests.llm.support import generate_text
from tests.support.compare import values_of

MB = 1024 * 1024


@pytest.mark.parametrize(
    "stage, module",
    [("language_id", language_id), ("jaccard_join", index), ("packing", packing)],
)
def test_stage_receives_texts_in_small_batches(
    spark, tmp_path, monkeypatch, stage, module
):
    def spy_slices_by_bytes(texts, size):
        with open(tmp_path / "batches", "a") as log_file:
            print(texts.nbytes, file=log_file)
        return slices_by_bytes(texts, size)

    monkeypatch.setattr(module, "slices_by_bytes", spy_slices_by_bytes)
    docs = spark.range(600, numPartitions=1).select(
        "id", lit(generate_text(1200)), lit("aa")
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs.toDF("doc_id", "text", "lang"), ""
    )
    assert result.count() > 0

    batch_sizes = list(map(int, (tmp_path / "batches").read_text().split()))
    assert sum(batch_sizes) > 4 * MB and max(batch_sizes) < 1.1 * MB


@pytest.mark.parametrize(
    "work",
    [
        lambda table: list(language_id._count_ngrams(table.to_batches())),
        lambda table: list(index._deduplicate_batches(table.to_batches())),
        lambda table: index._shingle_sets(table, DEFAULT_SIMILARITY),
        lambda table: verify._verify_tile_pairs(table, DEFAULT_SIMILARITY),
    ],
    ids=["counting", "thinning", "indexing", "verifying"],
)
def test_task_releases_freed_memory_to_os(spark, work):
    row = {
        "text": generate_text(20),
        "lang": "aa",
        "digest": b"",
        "probes": True,
        "listed": True,
    }

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def measure_released_memory(batches):
        for _ in batches:
            # Retain a few allocations so the allocator cannot shrink its heap automatically.
            retained = [b"x" * size for size in [100_000] * 1500][49::50]
            rss_before = get_rss_bytes()
            work(pa.Table.from_pylist([row]))
            yield pa.record_batch(
                {"bytes": [rss_before - get_rss_bytes()], "pieces": [len(retained)]}
            )

    metrics_df = spark.range(1, numPartitions=1).mapInArrow(
        measure_released_memory, "bytes long, pieces long"
    )
    assert values_of(metrics_df, "bytes")[0] > 80 * MB


@pytest.mark.parametrize("held, rows_per_bucket", [(3, 1), (1, 4)])
def test_ngram_counts_aggregate_across_batches_up_to_buffer_limit(
    monkeypatch, held, rows_per_bucket
):
    monkeypatch.setattr(language_id, "_HELD_LANGUAGES", held, raising=False)
    languages = ["aa", "bb", "cc"]
    batch = pa.record_batch(
        {"lang": languages, "text": [generate_text(50, 0, lang) for lang in languages]}
    )

    def aggregate_counts(num_batches: int) -> tuple[int, Counter]:
        table = pa.Table.from_batches(language_id._count_ngrams([batch] * num_batches))
        totals = Counter()
        for language, bucket, occurrences in zip(*table.to_pydict().values()):
            totals[language, bucket] += occurrences
        return len(table), totals

    num_buckets, batch_counts = aggregate_counts(1)
    assert aggregate_counts(4) == (
        rows_per_bucket * num_buckets,
        {key: 4 * n for key, n in batch_counts.items()},
    )
