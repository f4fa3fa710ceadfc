"""Tests that per-task memory stays bounded as the input grows. All documents are synthetic."""

import gzip
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, posexplode

from chartline.operators import versions
from chartline.plans.models import suggestions
from chartline.plans.quality.validation import split_feed
from chartline.plans.records.lists import explode_conditions
from chartline.sources.file_access import read, walk
from chartline.workspace import checkpoint
from tests.support.builders import condition, delivery, create_df, write_folder
from tests.support.compare import values_of
from tests.support.plans import rows_shuffled, find_operators

SETS, BLOCKS = 200, 50
MEGABYTE = 1024 * 1024


def find_shuffles_with_column(column: str, *dfs) -> list:
    exchanges = (node for df in dfs for node in find_operators(df, "Exchange"))
    return [node for node in exchanges if column in list(node.schema().names())]


def score_sets(spark, monkeypatch) -> list:
    """Verify suggestions for complaint sets matching every block and return checkpoint inputs."""
    checkpoint_inputs = []

    def checkpoint_spy(df):
        checkpoint_inputs.append(df.select("*"))
        return checkpoint(df)

    monkeypatch.setattr(suggestions, "checkpoint", checkpoint_spy)
    events_df = spark.range(SETS).select("id", array("id").alias("complaints"))
    model_df = spark.createDataFrame(
        [
            (n, f"B{block}", (n + block) % BLOCKS)
            for n in range(SETS)
            for block in range(BLOCKS)
        ],
        "complaint_id long, block_code string, weight long",
    )
    result_df = suggestions.predict_suggestions(events_df, model_df).select(
        "id", posexplode("suggested")
    )
    assert values_of(result_df, "id", "pos", "col") == [
        (n, rank, f"B{(-1 - rank - n) % BLOCKS}")
        for n in range(SETS)
        for rank in range(5)
    ]
    return checkpoint_inputs


def test_scores_are_aggregated_and_ranked_without_shuffling_blocks(spark, monkeypatch):
    assert not find_shuffles_with_column("block_code", *score_sets(spark, monkeypatch))


@pytest.mark.usefixtures("any_broadcast_limit")
def test_scoring_partitions_scale_with_weight_count(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "WEIGHTS_PER_TASK", SETS * BLOCKS // 25)
    window_node = find_operators(score_sets(spark, monkeypatch)[-1], "Window")[0]
    assert window_node.outputPartitioning().numPartitions() == 25


def rows_and_peak_bytes(batches) -> tuple[int, int]:
    """Consume the batches and return the row count and summed Python and Arrow peak memory."""
    row_count = 0
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in batches:
            row_count += batch.num_rows
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        return row_count, tracemalloc.get_traced_memory()[1] + peak_arrow_bytes
    finally:
        tracemalloc.stop()


def listed(root, folders: list) -> list:
    return [
        entry
        for batch in walk(f"file:{root}", folders, 600)
        for entry in batch.to_pylist()
    ]


def test_listing_memory_does_not_grow_with_file_count(tmp_path):
    peaks = []
    for file_count in (10_000, 30_000):
        for i in range(file_count):
            (tmp_path / f"{i:05}.json").touch()
        assert len({entry["path"] for entry in listed(tmp_path, [""])}) == file_count
        row_count, peak_bytes = rows_and_peak_bytes(walk(f"file:{tmp_path}", [""], 600))
        assert row_count == file_count
        peaks.append(peak_bytes)
    assert peaks[1] < 1.2 * peaks[0]


def test_subfolders_over_per_task_limit_are_deferred(tmp_path):
    files = {f"{i}/event.json": "{}" for i in range(10_050)}
    first_pass = listed(write_folder(tmp_path, files), [""])
    deferred_folders = [entry["path"] for entry in first_pass if entry["is_folder"]]
    assert len(deferred_folders) == 50
    entries = first_pass + listed(tmp_path, deferred_folders)
    assert sorted(
        entry["path"] for entry in entries if not entry["is_folder"]
    ) == sorted(files)


def read_batches(root, files: dict) -> list:
    listing = [{"path": path, "modified_at": None} for path in files]
    return list(
        read(f"file:{write_folder(root, files)}", listing, line_delimited=False)
    )


def contents(batches: list) -> list:
    return [text for batch in batches for text in batch["content"].to_pylist()]


def test_many_files_are_read_in_small_batches(tmp_path):
    files = {f"{i}.json": f'{{"eventId": "{i:020000}"}}' for i in range(200)}
    batches = read_batches(tmp_path, files)
    assert max(batch.nbytes for batch in batches) < MEGABYTE
    assert contents(batches) == list(files.values())


def test_large_file_is_read_whole_into_its_own_batch(tmp_path):
    files = {
        "before": "{}",
        "large": f"[{' ' * 2 * MEGABYTE}]",
        "after": "{}",
        "empty": "",
    }
    batches = read_batches(tmp_path, files)
    assert [batch.num_rows for batch in batches] == [1, 1, 2]
    assert contents(batches) == list(files.values())


def test_batches_are_bounded_by_decoded_size_for_any_encoding_or_compression(tmp_path):
    text = '{"eventId": "' + "\N{FACE WITH THERMOMETER}" * 20_000 + '"}'
    payloads = [
        gzip.compress(text.encode()),
        text.encode("utf-16"),
        text.encode("utf-8-sig"),
    ]
    batches = read_batches(tmp_path, {str(i): payloads[i % 3] for i in range(60)})
    assert max(batch.nbytes for batch in batches) < MEGABYTE
    assert contents(batches) == [text] * 60


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-16-be", "utf-32"]
)
@pytest.mark.parametrize("stored", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_large_file_is_buffered_once_for_any_encoding_or_compression(
    tmp_path, encoding, stored
):
    text = "[" + '{"eventId": "é \N{FACE WITH THERMOMETER}"},\r\n' * 400_000 + "{}]"
    assert contents(
        read_batches(tmp_path, {"large": stored(text.encode(encoding))})
    ) == [text]
    batches = read(f"file:{tmp_path}", [{"path": "large", "modified_at": None}], False)
    row_count, peak_bytes = rows_and_peak_bytes(batches)
    assert row_count == 1
    assert peak_bytes < 1.5 * len(text.encode())


def test_file_truncated_near_end_yields_null_content(tmp_path):
    # The corruption is synthetic.
    text = "{}" + " " * 2 * MEGABYTE + "é"
    files = {
        "cut gzip": gzip.compress(text.encode())[:-4],
        "empty": "",
        "cut utf-8": text.encode()[:-1],
        "sound": "{}",
        "cut utf-16": text.encode("utf-16")[:-1],
    }
    assert contents(read_batches(tmp_path, files)) == [None, "", None, "{}", None]


@pytest.fixture
def feed(spark):
    """Return 300 deliveries across two tenants, plus retries of ten of them."""
    delivery_ids = [*range(300), *range(10)]
    rows = [
        delivery(n, f"e{n}", n % 2, "2020-01-01", diagnosis=[condition(n)])
        for n in delivery_ids
    ]
    return create_df(spark, rows)


def test_validation_shuffles_only_retried_documents(spark, feed):
    written_dfs = []
    table = SimpleNamespace(replace=written_dfs.append)
    split_feed(feed, spark.createDataFrame([(0,)], "tenantId long"), table, table)
    for df, first_id in zip(written_dfs, (0, 1), strict=True):
        assert sum(map(rows_shuffled, find_shuffles_with_column("event", df))) <= 20
        assert values_of(df, "delivery_id") == list(range(first_id, 300, 2))


@pytest.mark.usefixtures("any_broadcast_limit")
def test_wide_row_deduplication_removes_only_exact_duplicates(spark):
    edge_cases = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (0, "a"),
        (1, "a"),
        (1, None),
        (2, "a"),
    ]
    rows = [*edge_cases, *[(3, "storm")] * 1500, (3, "other"), *[(4, "retry")] * 3]
    df = spark.createDataFrame(rows, "delivery_id long, text string")
    result_rows = versions.deduplicate_deliveries(df, bulky=True).collect()
    assert sorted(map(tuple, result_rows), key=repr) == sorted(set(rows), key=repr)


def test_deduplication_partitions_scale_with_duplicate_count(spark, monkeypatch):
    monkeypatch.setattr(versions, "COPIES_PER_TASK", 10)
    df = spark.range(200).select((col("id") % 100).alias("delivery_id"))
    deduplicated_df = versions.deduplicate_deliveries(df, bulky=True)
    (shuffle,) = find_shuffles_with_column("delivery_id", deduplicated_df)
    assert shuffle.outputPartitioning().numPartitions() == 20
    assert values_of(deduplicated_df, "delivery_id") == list(range(100))


def test_explode_conditions_shuffles_only_retried_documents(feed):
    exploded_df = explode_conditions(feed)
    assert (
        sum(map(rows_shuffled, find_shuffles_with_column("event", exploded_df))) <= 20
    )
    assert values_of(exploded_df, "delivery_id") == sorted([*range(300)] * 2)
