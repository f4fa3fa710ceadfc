"""Streaming results must match batch results regardless of batching, ordering or interruptions."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartline.schemas import DELIVERY
from chartline.sources import lake
from chartline.streaming import clinical, ingest, monitors
from tests.support.builders import arrow_table, condition, delivery
from tests.support.compare import values_of
from tests.support.plans import count_files_read, find_operators

JOBS = {
    ingest.FlatDeliveries: ingest.stream_raw_ingest,
    ingest.CurrentRecords: ingest.stream_current_records,
    clinical.ChapterCounts: clinical.stream_monthly_diagnosis_counts,
    clinical.UnresolvedEvents: clinical.stream_unresolved_events,
    monitors.LandingVolume: monitors.stream_landing_volume,
    monitors.FeedGaps: monitors.stream_feed_gaps,
    monitors.UnknownCodes: monitors.stream_unknown_codes,
}
START = datetime(2024, 3, 1, 23, 30)


def write_feed_batch(feed_dir: Path, rows: list[dict]) -> str:
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, DELIVERY),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )
    return str(feed_dir)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def test_ingest_deduplicates_against_unregistered_partitions(workspace, tmp_path):
    job = ingest.FlatDeliveries(workspace)
    job.catch_up(write_feed_batch(tmp_path / "feed", [delivery(1)]))
    workspace.table(job.name).alter("DROP PARTITION (landed_month = '2024-03-01')")
    stored_df = job.catch_up(
        write_feed_batch(tmp_path / "feed", [delivery(1), delivery(2)])
    )
    assert values_of(stored_df, "delivery_id") == [1, 2]


def test_small_batch_writes_single_file(workspace, tmp_path):
    rows = [delivery(i, landed=hours_after_start(i)) for i in range(50)]
    assert (
        monitors.LandingVolume(workspace)
        .catch_up(write_feed_batch(tmp_path / "feed", rows))
        .count()
        == 50
    )
    assert len(workspace.table("landing_volume_changes").read().inputFiles()) == 1


def test_tenant_month_filter_prunes_partitions_without_shuffle(
    spark, awkward_lake, workspace
):
    job = ingest.CurrentRecords(workspace)
    job.catch_up(lake.feed_path(awkward_lake))
    stored_df = spark.table(workspace.table(job.name).identifier)
    month_df = stored_df.filter("tenantId = 33 AND ano = 2024 AND mes = 3")
    assert not find_operators(month_df, "Exchange")
    assert [
        count_files_read(scan) for scan in find_operators(month_df, "Scan parquet")
    ] == [1]


def test_revision_retracts_previous_count(workspace, tmp_path):
    job = clinical.ChapterCounts(workspace)
    steps = [
        (
            delivery(1, "e", 1, "2024-03-05", diagnosis=[condition(1)] * 2),
            [(1, 3, "C1", 1)],
        ),
        (
            delivery(2, "e", 2, "2024-04-05", diagnosis=[condition(2)]),
            [(2, 4, "C2", 1)],
        ),
        (
            delivery(3, "e", 3, "2024-01-05", diagnosis=[condition(3)]),
            [(2, 4, "C2", 1)],
        ),
        (delivery(4, "e", 2, "2024-04-06"), []),
    ]
    for row, expected in steps:
        counts_df = job.catch_up(write_feed_batch(tmp_path / "feed", [row]))
        assert (
            values_of(counts_df, "tenantId", "mes", "chapter_code", "events")
            == expected
        )


def test_unresolved_events_use_stream_time(workspace, tmp_path):
    job = clinical.UnresolvedEvents(workspace)
    triaged = {"severity": {"id": 3}}
    resolved = {"resolution": {"id": 1}}
    steps = [
        (delivery(1, "e", landed=hours_after_start(0), **triaged), []),
        (delivery(2, "other", landed=hours_after_start(48)), []),
        (delivery(3, None, landed=hours_after_start(49)), ["e"]),
        (delivery(4, "e", landed=hours_after_start(0), **triaged, **resolved), []),
    ]
    for row, expected in steps:
        assert (
            values_of(
                job.catch_up(write_feed_batch(tmp_path / "feed", [row])), "eventId"
            )
            == expected
        )


def test_late_rows_open_shorten_split_and_close_gaps(workspace, tmp_path):
    job = monitors.FeedGaps(workspace)
    steps = [
        ([120, 120.75, 121], []),
        ([0], [(0, 120, 2)]),
        ([119.5], [(0, 119.5, 2)]),
        ([60], [(0, 60, 1), (60, 119.5, 2)]),
        ([12, 108], []),
    ]
    for hour_offsets, expected in steps:
        rows = [
            delivery(int(hours * 4), landed=hours_after_start(hours))
            for hours in hour_offsets * 2
        ]
        gaps_df = job.catch_up(write_feed_batch(tmp_path / "feed", rows))
        assert values_of(gaps_df, "silent_from", "resumed_at", "burst_deliveries") == [
            (hours_after_start(start), hours_after_start(end), burst)
            for start, end, burst in expected
        ]
