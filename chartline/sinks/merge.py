"""Incremental upserts that keep one row per event and write only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from chartline.functions.dates import leading_date
from chartline.operators.joins import broadcast_if_small
from chartline.sinks.catalog import as_partition, in_partitions
from chartline.sinks.table import Table
from chartline.workspace import checkpoint


@dataclass(frozen=True)
class MergePlan:
    """The rows to upsert into a table, and the partitions that gain or lose rows as a result.

    An unpartitioned table is treated as the single partition ().
    """

    table: Table
    winners: DataFrame
    gaining: frozenset[tuple]
    losing: frozenset[tuple]

    def rows_after(self, partitions: frozenset[tuple]) -> DataFrame:
        """Return the rows that the given partitions will contain after the merge."""
        partition_filter = in_partitions(self.table.partition_columns(), partitions)
        upsert_ids = broadcast_if_small(self.winners.select("eventId"))
        unchanged = (
            self.table.read()
            .filter(partition_filter)
            .join(upsert_ids, "eventId", "left_anti")
        )
        return unchanged.unionByName(self.winners.filter(partition_filter))

    def apply(self) -> None:
        """Rewrite partitions that lose rows, and append to those that only gain rows.

        A newer version never has an earlier date, and later partitions are swapped in first. An
        interrupted run can therefore leave duplicates until it is retried, but never loses events.
        """
        partition_cols = self.table.partition_columns()
        to_rewrite = self.losing
        if to_rewrite and partition_cols:
            # Write new partitions in the same job.
            existing_partitions = self.table.partitions()
            to_rewrite |= {
                values
                for values in self.gaining
                if as_partition(values) not in existing_partitions
            }
        if to_append := self.gaining - to_rewrite:
            new_rows = self.winners.filter(in_partitions(partition_cols, to_append))
            self.table.append(new_rows.hint("rebalance", *partition_cols))
        if self.losing and partition_cols:
            merged = self.rows_after(to_rewrite).hint("rebalance", *partition_cols)
            self.table.replace_partitions(
                merged, sorted(self.losing, key=_nulls_first, reverse=True)
            )
        elif self.losing:
            self.table.replace(self.rows_after(self.losing))


def plan_merge(table: Table, updates: DataFrame) -> MergePlan:
    """Plan an upsert into a table of latest event versions, without writing to it.

    `updates` must have an eventId and the table's other columns. The version with the latest date
    and updatedAt is kept. Ties are broken by the highest delivery_id (a missing one ranks lowest),
    then by row content.

    Only the table's ids are scanned in full. Complete rows are read only from partitions that
    contain an incoming event, and only those events' rows are shuffled.
    """
    stored = table.read()
    partition_cols = table.partition_columns()
    candidates = _with_version_sort_key(updates, stored.columns, is_stored=False)
    if not partition_cols or table.partitions():
        incoming_ids = broadcast_if_small(
            checkpoint(updates.select("eventId").distinct())
        )
        matched = stored.join(incoming_ids, "eventId", "left_semi")
        matched = matched.filter(
            in_partitions(
                partition_cols, matched.select(*partition_cols).distinct().collect()
            )
        )
        candidates = candidates.union(
            _with_version_sort_key(matched, stored.columns, is_stored=True)
        )

    events = candidates.groupBy("eventId").agg(
        F.max("ranked")["row"].alias("winner"),
        collect_list(when(col("is_stored"), col("ranked.row"))).alias("stored"),
    )

    def get_partition_values(row):
        return array(*(row[name] for name in partition_cols))

    observation = Observation()
    changes = events.filter(col("stored") != array("winner")).observe(
        observation,
        collect_set(get_partition_values(col("winner"))).alias("gaining"),
        flatten(collect_set(transform("stored", get_partition_values))).alias("losing"),
    )
    upserts = checkpoint(changes.select("winner.*"))
    insert_partitions, delete_partitions = (
        frozenset(map(tuple, observation.get[name])) for name in ("gaining", "losing")
    )
    return MergePlan(table, upserts, insert_partitions, delete_partitions)


def _with_version_sort_key(
    df: DataFrame, columns: Sequence[str], is_stored: bool
) -> DataFrame:
    """Return eventId, is_stored and `ranked`, a struct that wraps the row and sorts by version."""
    delivery_id = (
        col("delivery_id") if "delivery_id" in df.columns else lit(None).cast("bigint")
    )
    sort_key = struct(
        leading_date("updatedAt").alias("event_date"),
        "updatedAt",
        delivery_id.alias("delivery_id"),
        struct(*columns).alias("row"),
    )
    return df.select(
        "eventId", lit(is_stored).alias("is_stored"), sort_key.alias("ranked")
    )


def _nulls_first(values: tuple) -> list:
    return [(value is not None, value) for value in values]
