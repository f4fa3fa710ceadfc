"""Catalog tables that a job can create, append to and overwrite without leaving partial writes.

Data is never overwritten in place. A table, or each of its partitions, alternates between its
primary folder and a standby under `<location>__standby`. The inactive folder is written in full,
the catalog is pointed at it, and only then is the old one truncated. An interruption at any point
loses no data.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, lit
from pyspark.sql.types import NullType, StringType, StructField, StructType

from chartline.sinks import ddl
from chartline.sinks.catalog import (
    CatalogEntry,
    Partition,
    as_partition,
    parse_partition_path,
)
from chartline.storage import Folder, sibling_path, escape_glob

_log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "compression": "gzip",
    # Some clusters default to version 2, which exposes task output before the job commits.
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
}
_FILE_FORMATS = ("parquet", "orc", "json", "csv")
# Table formats configure compression through a table property instead of a write option.
_TABLE_FORMAT_PROPERTIES = {"write.parquet.compression-codec": "gzip"}

_STANDBY_SUFFIX = "standby"
_GENERATION_PREFIX = "_generation_"


class SchemaMismatchError(ValueError):
    """The incoming data does not match the table's columns, types or partitioning."""


@dataclass(frozen=True)
class StagedRows:
    """Rows that this run has written to a dedicated folder as Parquet, using WRITE_OPTIONS."""

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        self.folder.create()
        return self.folder.spark.read.schema(self.schema).parquet(
            escape_glob(self.folder.uri)
        )


@dataclass(frozen=True)
class Table(CatalogEntry):
    """An external table in the session's catalog, stored as gzip Parquet by default.

    The fields from `location` onward configure table creation. Once the table is registered, the
    catalog's definition takes precedence. Concurrent writers are not supported.

    Creating and appending use only statements that every catalog supports, so the format may be
    one that the cluster provides. Overwriting operates on folders and requires a plain file format.
    """

    location: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)

    def attach(self, expected_fields: Iterable[StructField] = ()) -> bool:
        """Return whether the table exists, first re-registering it if only its files remain.

        That happens between runs when the session has no metastore. Folder names do not encode
        partition column types, so these are taken from `expected_fields` where available.
        """
        if self.exists():
            return True
        roots = _get_primary_and_standby(Folder(self.spark, self.location))
        partition_cols = max(map(_list_partition_names, roots), key=len)
        active = _resolve_active_roots(roots, partition_cols)
        if not active:
            return False

        columns = {}
        for root in roots:
            if paths := [
                escape_glob(root.path(name)) for name in active if active[name] is root
            ]:
                reader = self.spark.read.options(basePath=root.uri, mergeSchema=True)
                schema = reader.load(paths, self.format).schema
                columns |= {
                    col.name: col for col in schema if col.dataType != NullType()
                }
        columns |= {
            col.name: col for col in expected_fields if col.name in partition_cols
        }
        untyped = [
            StructField(name, StringType())
            for name in partition_cols
            if name not in columns
        ]

        self._register(
            roots[0] if partition_cols else active[""],
            [*columns.values(), *untyped],
            partition_cols,
        )
        if partition_cols:
            self.add_partitions(
                {
                    parse_partition_path(name): active[name].child(name)
                    for name in active
                }
            )
        return True

    def check_columns(self, df: DataFrame) -> None:
        """Validate column names and types against the table's schema, ignoring order and case."""
        expected, actual = (
            {f"{name.lower()} {dtype}" for name, dtype in frame.dtypes}
            for frame in (self.spark.table(self.identifier), df)
        )
        if expected != actual:
            raise SchemaMismatchError(
                f"rows for {self.identifier} lack {sorted(expected - actual)} "
                f"and add {sorted(actual - expected)}"
            )

    def create_if_absent(self, schema: StructType) -> None:
        if not self.attach(schema):
            self._create_empty(schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`; fail if it already exists, even as unregistered files."""
        if self.attach(df.schema):
            self._create_empty(df.schema)
        self.create_or_append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows by column name. They become visible only after every task has succeeded."""
        df = self._fitted(df)
        self._adopt_options()
        # A micro-batch has its own session, and each session caches the table's file listing.
        df.sparkSession.catalog.refreshTable(self.identifier)
        df.write.insertInto(self.identifier)
        self.spark.catalog.refreshTable(self.identifier)
        _log.info("appended to %s", self.identifier)

    def create_or_append(self, df: DataFrame) -> None:
        with self._existing_for(df.schema):
            self.append(df)

    def take_over(self, staged: StagedRows, **partition: int) -> None:
        """Load staged rows like create_or_append, into a single partition if one is specified.

        For a plain Parquet table, the staged files are moved into place to avoid a second write.
        """
        df = staged.read().withColumns(
            {name: lit(value) for name, value in partition.items()}
        )
        with self._existing_for(df.schema):
            self.check_columns(df)
            metadata = self.describe()
            values = as_partition(partition.values())
            target = Folder(self.spark, metadata["location"])
            if not (
                metadata["provider"].lower() == "parquet"
                and metadata.get("partition_columns", []) == list(partition)
                and "num_buckets" not in metadata
                and target.shares_store_with(staged.folder)
            ):
                self.append(df)
                return
            if partition:
                self.alter(
                    f"ADD IF NOT EXISTS {ddl.partition(list(partition), values)}"
                )
            staged.folder.move_into(self.folders_of([values])[values], "part-*")
            self.spark.catalog.refreshTable(self.identifier)
            _log.info("appended to %s", self.identifier)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        if not self.attach(df.schema):
            self.create_or_append(df)
        elif self.partition_columns():
            self.replace_partitions(df, self.partitions())
        elif not (active := self.folder()).holds_data():
            self.append(df)
        else:
            (inactive,) = (
                root
                for root in _get_primary_and_standby(active)
                if root.uri != active.uri
            )
            with self._stand_in(inactive) as temp_table:
                self._fitted(df).write.insertInto(temp_table.identifier, overwrite=True)
            self._switch("", active, inactive)
            self._empty({(): active})
            _log.info(
                "replaced the content of %s, now in %s", self.identifier, inactive.uri
            )

    def replace_partitions(self, df: DataFrame, outdated: Iterable[Sequence]) -> None:
        """Overwrite the partitions present in `df`, and drop the remaining `outdated` ones.

        Other partitions are untouched. `df` may be derived from the outdated partitions, which are
        switched one at a time in the given order, after every task has succeeded.
        """
        partition_cols = self.partition_columns()
        if not partition_cols or self.partition_by not in ((), tuple(partition_cols)):
            raise SchemaMismatchError(
                f"{self.identifier} is split by {partition_cols}, not {self.partition_by}"
            )
        existing, (primary, standby) = self.partitions(), _get_primary_and_standby(
            self.folder()
        )
        outdated = [
            values for values in map(as_partition, outdated) if values in existing
        ]
        active = self.folders_of(outdated)
        inactive = {
            values: (standby if primary.contains(folder) else primary).child(
                existing[values]
            )
            for values, folder in active.items()
        }

        observation = Observation()
        partitions = collect_set(
            array(*(F.col(name).cast("string") for name in partition_cols))
        )
        with self._stand_in(primary, inactive, overwrite_mode="dynamic") as temp_table:
            observed_df = self._fitted(df).observe(
                observation, partitions.alias("partitions")
            )
            observed_df.write.insertInto(temp_table.identifier, overwrite=True)
            written = set(map(tuple, observation.get["partitions"]))
            paths = temp_table.partitions()

        self.add_partitions(
            {values: primary.child(paths[values]) for values in written - set(existing)}
        )
        active |= self.folders_of((written & set(existing)) - set(active))
        targets = {
            values: inactive.get(values) or primary.child(existing[values])
            for values in active
        }
        stale = {
            values: old
            for values, old in active.items()
            if old.uri != targets[values].uri
        }
        for values, old in stale.items():
            if values in written:
                self._switch(
                    ddl.partition(partition_cols, values), old, targets[values]
                )

        # Truncate both folders of a partition before dropping it, so no data is orphaned.
        dropped = {values: inactive[values] for values in inactive.keys() - written}
        self._empty(dropped)
        self._empty(stale)
        for values in dropped:
            self.alter(f"DROP {ddl.partition(partition_cols, values)}")
        self.spark.catalog.refreshTable(self.identifier)
        _log.info(
            "replaced %d partitions of %s", len(written | set(active)), self.identifier
        )

    def forget_previous_content(self) -> None:
        """Truncate inactive folders, in case an interrupted run left rows that must be erased."""
        partition_paths = self.partitions() if self.partition_columns() else {(): ""}
        active_uris = {
            folder.uri for folder in self.folders_of(partition_paths).values()
        }
        for root in _get_primary_and_standby(self.folder()):
            folders = {
                values: root.child(name) for values, name in partition_paths.items()
            }
            self._empty(
                {
                    values: folder
                    for values, folder in folders.items()
                    if folder.uri not in active_uris
                }
            )

    @contextmanager
    def _existing_for(self, schema: StructType) -> Iterator[None]:
        """Ensure the table exists, and drop it if it was newly created and the block fails."""
        is_new = not self.attach(schema)
        if is_new:
            self._create_empty(schema)
        try:
            yield
        except BaseException:
            if is_new:
                self.drop()
            raise

    def _create_empty(self, schema: StructType) -> None:
        self._register(Folder(self.spark, self.location), schema, self.partition_by)

    def _register(
        self,
        folder: Folder,
        columns: Iterable[StructField],
        partition_by: Sequence[str],
    ) -> None:
        self.create_database()
        folder.create()
        defaults = (
            {} if self.format.lower() in _FILE_FORMATS else _TABLE_FORMAT_PROPERTIES
        )
        properties = {**defaults, **self.properties}
        clauses = [
            f"CREATE TABLE {self.identifier} ({ddl.format_column_definitions(columns)}) USING {self.format}",
            f"OPTIONS ({ddl.format_properties(WRITE_OPTIONS)}) {ddl.location(folder.uri)}",
            (
                f"PARTITIONED BY ({ddl.format_identifiers(partition_by)})"
                if partition_by
                else ""
            ),
            (
                f"TBLPROPERTIES ({ddl.format_properties(properties)})"
                if properties
                else ""
            ),
        ]
        self.spark.sql(" ".join(clauses))
        _log.info("registered %s at %s", self.identifier, folder.uri)

    def _adopt_options(self) -> None:
        """Set WRITE_OPTIONS on a Parquet table created elsewhere. Inserts ignore writer options."""
        if self.format != "parquet":
            return
        if "compression" not in self.describe().get("storage_properties", {}):
            self.alter(f"SET SERDEPROPERTIES ({ddl.format_properties(WRITE_OPTIONS)})")

    @contextmanager
    def _stand_in(
        self,
        root: Folder,
        partitions: Mapping[Partition, Folder] | None = None,
        overwrite_mode: str = "static",
    ) -> Iterator[CatalogEntry]:
        """Yield a temporary external table with the same definition, to write to other folders."""
        self._adopt_options()
        temp_table = CatalogEntry(
            self.spark, self.database, f"{_STANDBY_SUFFIX}_{uuid.uuid4().hex}"
        )
        like_clause = f"LIKE {self.identifier} {ddl.location(root.uri)}"
        self.spark.sql(f"CREATE TABLE {temp_table.identifier} {like_clause}")
        try:
            temp_table.alter(
                f"SET SERDEPROPERTIES (partitionOverwriteMode = '{overwrite_mode}')"
            )
            temp_table.add_partitions(partitions or {})
            yield temp_table
        finally:
            temp_table.drop()

    def _switch(self, partition_spec: str, active: Folder, inactive: Folder) -> None:
        inactive.touch(f"{_GENERATION_PREFIX}{_read_generation(active) + 1}")
        self.alter(f"{partition_spec} SET {ddl.location(inactive.uri)}")

    def _empty(self, stale: Mapping[Partition, Folder]) -> None:
        """Truncate stale table or partition folders by overwriting them with an empty DataFrame."""
        stale = {
            values: folder for values, folder in stale.items() if folder.holds_data()
        }
        empty_writer = self.spark.table(self.identifier).limit(0).write
        if () in stale:
            with self._stand_in(stale[()]) as temp_table:
                empty_writer.insertInto(temp_table.identifier, overwrite=True)
        elif stale:
            with self.folder().staging() as root, self._stand_in(
                root, stale
            ) as temp_table:
                empty_writer.insertInto(temp_table.identifier, overwrite=True)

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the table's schema, and reorder its columns to match."""
        self.check_columns(df)
        return df.select(
            *map(ddl.quote_name, self.spark.table(self.identifier).columns)
        )


def _get_primary_and_standby(root: Folder) -> tuple[Folder, Folder]:
    """Return a table's primary and standby folders, given either one."""
    primary = root.uri.removesuffix(sibling_path("", _STANDBY_SUFFIX))
    return Folder(root.spark, primary), Folder(
        root.spark, sibling_path(primary, _STANDBY_SUFFIX)
    )


def _read_generation(folder: Folder) -> int:
    """Return a folder's overwrite generation. The folder with the higher generation is active."""
    markers = folder.names(f"{_GENERATION_PREFIX}*")
    return max(
        (int(name.removeprefix(_GENERATION_PREFIX)) for name in markers), default=0
    )


def _resolve_active_roots(
    roots: Sequence[Folder], partition_cols: Sequence[str]
) -> dict[str, Folder]:
    """Map each partition path ('' if unpartitioned) to the root that holds its current data."""
    pattern = "/".join(f"{escape_glob(name)}=*" for name in partition_cols)
    paths = (
        {path for root in roots for path in root.names(pattern)}
        if partition_cols
        else {""}
    )
    active = {
        path: max(roots, key=lambda root: _read_generation(root.child(path)))
        for path in paths
    }
    return {
        path: root for path, root in active.items() if root.child(path).holds_data()
    }


def _list_partition_names(folder: Folder) -> list[str]:
    names: list[str] = []
    while matches := folder.names("/".join(["[!_.]*=*"] * (len(names) + 1))):
        names = [part.partition("=")[0] for part in matches[0].split("/")]
    return names
