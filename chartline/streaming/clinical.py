"""Streaming clinical metrics based on each event's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from chartline.functions.conditions import distinct_codes
from chartline.operators.versions import VERSION_ORDER, dated, filter_with_event_id
from chartline.schemas import MONTH
from chartline.sinks.catalog import in_partitions
from chartline.sinks.merge import plan_merge
from chartline.sources.lake import feed_path
from chartline.streaming.job import RunningAggregate, StreamJob
from chartline.streaming.keyed_table import KeyedTable
from chartline.workspace import Workspace, create_scratch_workspace

INACTIVITY_HOURS = 48

_GROUP_KEYS = ("tenantId", *MONTH, "chapter_code")
_COUNTS_SCHEMA = "tenantId bigint, ano int, mes int, chapter_code string, events bigint"


class ChapterCounts(StreamJob):
    """Counts events per tenant, month and diagnosis chapter.

    A second table, partitioned by month, holds each event's latest chapters. Each micro-batch is
    upserted into it and the affected months are recomputed, so superseded versions are not counted.
    """

    name = "chapter_counts"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._counts = workspace.table(self.name)
        self._events = workspace.table("counted_events", MONTH)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        chapters = distinct_codes("diagnosis", "chapter").alias("chapters")
        versions_df = dated(filter_with_event_id(feed_df))
        return versions_df.select(
            "eventId", "updatedAt", "delivery_id", "tenantId", chapters, *MONTH
        )

    def create_tables(self, schema: StructType) -> None:
        self._events.create_if_absent(schema)
        self._events.recover_partitions()
        self._counts.create_if_absent(StructType.fromDDL(_COUNTS_SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_plan = plan_merge(self._events, batch_df)
        if affected_months := merge_plan.gaining | merge_plan.losing:
            recomputed_df = (
                merge_plan.rows_after(affected_months)
                .filter(col("mes").isNotNull())
                .withColumn("chapter_code", explode("chapters"))
                .groupBy(*_GROUP_KEYS)
                .agg(count("*").alias("events"))
            )
            unchanged_df = self._counts.read().filter(
                ~in_partitions(MONTH, affected_months)
            )
            # Write the counts first: once the events are merged, a replayed batch is a no-op.
            self._counts.replace(
                unchanged_df.unionByName(recomputed_df).hint("rebalance")
            )
            merge_plan.apply()

    def read(self) -> DataFrame:
        return self._counts.read()


class UnresolvedEvents(RunningAggregate):
    """Lists triaged, unresolved events that have had no delivery in 48 hours.

    The current time is the maximum landed_at seen so far, never the wall clock. The worklist is a
    view over the open events, so an entry appears as soon as stream time has advanced far enough.
    """

    name = "unresolved_events"

    def __init__(self, workspace: Workspace):
        predicate = "is_open OR eventId IS NULL"
        super().__init__(
            workspace, KeyedTable(workspace, "open_events", ["eventId"], live=predicate)
        )
        self._worklist = workspace.table(self.name).identifier

    def transform(self, feed_df: DataFrame) -> DataFrame:
        severity = col("event.severity.id")
        is_open = severity.isNotNull() & col("event.resolution.id").isNull()
        # Also aggregate every row under a null key, whose last_landed then tracks stream time.
        group_keys = array_distinct(array("eventId", lit(None)))
        deliveries_df = dated(feed_df).select(
            group_keys.alias("groups"),
            *VERSION_ORDER,
            "landed_at",
            "tenantId",
            severity.alias("severity_id"),
            is_open.alias("is_open"),
        )
        state = struct("tenantId", "severity_id", "is_open")
        events_df = (
            deliveries_df.withColumn("eventId", explode("groups"))
            .groupBy("eventId")
            .agg(
                max_by(state, struct(*VERSION_ORDER)).alias("latest"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                bool_or("is_open").alias("ever_open"),
            )
        )
        return events_df.filter(col("ever_open") | col("eventId").isNull()).select(
            "eventId", "latest.*", "first_landed", "last_landed"
        )

    def create_tables(self, schema: StructType) -> None:
        super().create_tables(schema)
        self.workspace.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._worklist} AS
            SELECT eventId, tenantId, severity_id, first_landed, last_landed
            FROM {self.table.identifier}
            WHERE last_landed + INTERVAL {INACTIVITY_HOURS} HOURS < (
                SELECT max(last_landed) FROM {self.table.identifier} WHERE eventId IS NULL
            )
            """)

    def read(self) -> DataFrame:
        return self.table.read().sparkSession.table(self._worklist)


def stream_monthly_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into monthly diagnosis chapter counts, using each event's latest version.

    Simply counting deliveries would count an event again each time it is corrected.
    """
    return ChapterCounts(create_scratch_workspace(spark, "stream")).catch_up(
        feed_path(data_dir)
    )


def stream_unresolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a worklist of visits that need follow-up.

    These visits have a severity but no resolution, and have had no delivery for two days.
    """
    return UnresolvedEvents(create_scratch_workspace(spark, "stream")).catch_up(
        feed_path(data_dir)
    )
