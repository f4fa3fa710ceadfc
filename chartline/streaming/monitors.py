"""Streaming monitors for feed volume, outages and unknown codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    make_dt_interval,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from chartline.functions.conditions import distinct_codes
from chartline.functions.dates import hour_start, leading_date
from chartline.operators.joins import broadcast_if_small
from chartline.operators.reuse import reused
from chartline.schemas import SIDES
from chartline.sources import lake
from chartline.streaming.job import RunningAggregate, StreamJob
from chartline.streaming.keyed_table import KeyedTable
from chartline.workspace import Workspace, create_scratch_workspace

# FeedGaps assumes that a gap is longer than a day and a burst window is shorter than a day.
GAP_HOURS = 48
BURST_HOURS = 1

_DAYS_SCHEMA = (
    "tenantId bigint, day date, first_landed timestamp_ntz, last_landed timestamp_ntz"
)
_GAPS_SCHEMA = "tenantId bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, burst_deliveries bigint"


class LandingVolume(RunningAggregate):
    """Counts total, late and undated rows per tenant and landing hour."""

    name = "landing_volume"

    def __init__(self, workspace: Workspace):
        super().__init__(
            workspace, KeyedTable(workspace, self.name, ["tenantId", "hour_start"])
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        days_late = datediff(col("landed_at").cast("date"), leading_date("updatedAt"))
        return (
            feed.withColumn("days_late", days_late)
            .groupBy("tenantId", hour_start(col("landed_at")).alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("days_late") > 1).alias("late_rows"),
                count_if(col("days_late").isNull()).alias("undated_rows"),
            )
        )


class FeedGaps(StreamJob):
    """Detects feed gaps of over 48 hours per tenant and counts deliveries in the hour after each.

    A gap is always longer than a day, so the daily min and max landed_at are enough to detect it.
    Late data can only move a gap's end earlier or remove the gap. A delivery outside every burst
    window therefore never enters one, so only deliveries inside a window are stored.
    """

    name = "feed_gaps"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._gaps = workspace.table(self.name)
        self._days = workspace.table("landing_days")
        self._bursts = workspace.table("burst_deliveries")

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.filter(col("tenantId").isNotNull()).select(
            "tenantId",
            col("landed_at").cast("date").alias("day"),
            "landed_at",
            "delivery_id",
        )

    def create_tables(self, schema: StructType) -> None:
        self._bursts.create_if_absent(schema)
        self._days.create_if_absent(StructType.fromDDL(_DAYS_SCHEMA))
        self._gaps.create_if_absent(StructType.fromDDL(_GAPS_SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            landing_times_df = batch_df.select(
                "tenantId", "day", "landed_at", "landed_at"
            )
            by_tenant_day = (
                self._days.read().union(landing_times_df).groupBy("tenantId", "day")
            )
            self._days.replace(
                by_tenant_day.agg(
                    F.min("first_landed").alias("first_landed"),
                    F.max("last_landed").alias("last_landed"),
                )
            )
            self._bursts.append(
                self._in_bursts(batch_df).select(*batch_df.columns).distinct()
            )
        post_gap_df = self._in_bursts(self._bursts.read()).filter(
            col("silent_from").isNotNull()
        )
        self._gaps.replace(
            post_gap_df.groupBy("tenantId", "silent_from", "resumed_at").agg(
                count_distinct("delivery_id").alias("burst_deliveries")
            )
        )

    def read(self) -> DataFrame:
        return self._gaps.read()

    def _in_bursts(self, deliveries_df: DataFrame) -> DataFrame:
        """Filter to deliveries within a burst window, adding the gap's silent_from and resumed_at.

        A tenant's first delivery also opens a window, with a null silent_from, because an earlier
        row may still arrive.
        """
        prev_landed_at = lag("last_landed").over(
            Window.partitionBy("tenantId").orderBy("day")
        )
        silent_from, resumed_at, landed_at = map(
            col, ("silent_from", "resumed_at", "landed_at")
        )
        burst_starts_df = (
            self._days.read()
            .withColumns(
                {"silent_from": prev_landed_at, "resumed_at": col("first_landed")}
            )
            .filter(
                silent_from.isNull() | (resumed_at > _add_hours(silent_from, GAP_HOURS))
            )
        )
        # A burst window can cross midnight, so join on the next day as well.
        join_days = explode(array("day", date_add("day", 1))).alias("day")
        windows_df = burst_starts_df.select(
            "tenantId", join_days, "silent_from", "resumed_at"
        )
        return deliveries_df.join(
            broadcast_if_small(windows_df), ["tenantId", "day"]
        ).filter(
            (landed_at >= resumed_at)
            & (landed_at < _add_hours(resumed_at, BURST_HOURS))
        )


class UnknownCodes(RunningAggregate):
    """Tracks how often and when each tenant sends leaf codes missing from the code book."""

    name = "unknown_codes"

    def __init__(self, workspace: Workspace, code_book: DataFrame):
        super().__init__(
            workspace, KeyedTable(workspace, self.name, ["tenantId", "leaf_code"])
        )
        self._known = broadcast_if_small(code_book.select("leaf_code"))

    def transform(self, feed: DataFrame) -> DataFrame:
        codes = array_union(*(distinct_codes(side, "leaf") for side in SIDES))
        unknown_codes_df = (
            feed.select("delivery_id", "landed_at", "tenantId", codes.alias("codes"))
            .withColumn("leaf_code", explode("codes"))
            .drop("codes")
            .join(self._known, "leaf_code", "left_anti")
        )
        # Streaming deduplication has no map-side step, so salt first to avoid retry storm skew.
        deduped_df = (
            unknown_codes_df.withColumn("salt", spark_partition_id())
            .dropDuplicates(["delivery_id", "leaf_code", "salt"])
            .dropDuplicates(["delivery_id", "leaf_code"])
        )
        return deduped_df.groupBy("tenantId", "leaf_code").agg(
            count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )


def stream_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly counts of total, late and undated rows per tenant.

    Retries are included because this measures load. A row is late if its landing date is more than
    one day after its updatedAt date.
    """
    return LandingVolume(create_scratch_workspace(spark, "stream")).catch_up(
        lake.feed_path(data_dir)
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each tenant's outages and the bursts that follow them.

    A large burst indicates an upstream backlog. A small one may indicate data loss.
    """
    return FeedGaps(create_scratch_workspace(spark, "stream")).catch_up(
        lake.feed_path(data_dir)
    )


def stream_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each tenant's codes that are missing from the code book.

    This gives early warning that a tenant has moved to a newer code book version than ours.
    """
    job = UnknownCodes(
        create_scratch_workspace(spark, "stream"), lake.code_book(spark, data_dir)
    )
    return job.catch_up(lake.feed_path(data_dir))


def _add_hours(timestamp: Column, hours: int) -> Column:
    return timestamp + make_dt_interval(hours=lit(hours))
