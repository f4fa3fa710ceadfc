"""Ingest with schema inference: undeclared top-level fields become numbers, structs and arrays.

Types are inferred from all documents in a run, at every nesting level. A mix of integers and other
numbers widens to double. Any other type conflict falls back to string, with non-string values
serialized as JSON. Later runs must infer the same columns; if the source schema drifts, use the
schema evolution ingest in the `evolving` module.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    printf,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from chartline.functions.json_text import replace_fractions, remove_declared_fields
from chartline.operators.flatten import RECORD_COLUMNS, flatten
from chartline.operators.json_fields import fields_by_shape
from chartline.plans.ingest.evolving import column_names
from chartline.schemas import DOCUMENT
from chartline.sinks.quarantine import screened
from chartline.sinks.table import Table
from chartline.sources import lake
from chartline.sources.documents import parse_files, with_document_texts
from chartline.sources.folder import read_folder
from chartline.workspace import create_scratch_workspace

LINEAGE_COLUMNS = ("path", "doc_number")

# Numbers the parser would reformat are preserved as strings wrapped in this Unicode noncharacter.
_SENTINEL = "\ufdd0"
_SCALAR_TYPES = {
    "boolean": "boolean",
    "string": "string",
    "long": "bigint",
    "double": "double",
}


@dataclass
class Inferred:
    """A node of the inferred schema: the types observed at one field path, and its child nodes.

    In `inside`, the key None represents array elements.
    """

    kinds: set[str] = field(default_factory=set)
    inside: dict[str | None, "Inferred"] = field(default_factory=dict)

    @property
    def kind(self) -> str | None:
        """The merged type, or None for always-empty objects, which Parquet cannot store."""
        if self.kinds == {"long", "double"}:
            return "double"
        if len(self.kinds) != 1:
            return "string"
        return None if self.kinds == {"struct"} and not self.inside else min(self.kinds)

    @property
    def elements(self) -> "Inferred":
        return self.inside.get(None, Inferred())

    def stored_names(self, taken: Iterable[str] = ()) -> dict[str, str]:
        return column_names(sorted(self.inside), taken)

    def as_texts(self) -> DataType:
        """Return the schema used for parsing, in which every scalar is a string."""
        if self.kind == "struct":
            return StructType(
                [StructField(*pair) for pair in self._inner_texts().items()]
            )
        return (
            ArrayType(self.elements.as_texts())
            if self.kind == "array"
            else StringType()
        )

    def convert(self, value: Column) -> Column:
        """Cast a value parsed with the `as_texts` schema to its inferred type."""
        if self.kind == "struct":
            return when(value.isNotNull(), struct(*self.converted_fields(value)))
        if self.kind == "array":
            return transform(value, lambda element: self.elements.convert(element))
        if self.kind is None:
            return lit(None).cast("string")
        unescaped = regexp_replace(
            value, f'"?{_SENTINEL}([^{_SENTINEL}]*){_SENTINEL}"?', "$1"
        )
        return unescaped.cast(_SCALAR_TYPES[self.kind])

    def converted_fields(
        self, value: Column, taken: Iterable[str] = ()
    ) -> list[Column]:
        # The cast renames by position, which disambiguates fields that differ only in case.
        names = self.stored_names(taken)
        types = self._inner_texts()
        renamed = value.cast(
            StructType([StructField(names[key], types[key]) for key in names])
        )
        return [
            self.inside[key].convert(renamed[name]).alias(name)
            for key, name in names.items()
        ]

    def scalars(self, value: Column, path: Column) -> Column:
        """Flatten a stored value into an array of scalars, each with a path and a typed field."""
        if self.kind == "struct":
            fields = {key: value[name] for key, name in self.stored_names().items()}
            return self.scalars_of_fields(fields, concat(path, lit(".")))
        if self.kind == "array":

            def flatten_element(element: Column, index: Column) -> Column:
                return self.elements.scalars(
                    element, printf(lit("%s[%d]"), path, index)
                )

            return coalesce(F.flatten(transform(value, flatten_element)), array())
        typed_values = (
            (value if kind == self.kind else lit(None))
            .cast(sql_type)
            .alias(f"{sql_type}_value")
            for kind, sql_type in _SCALAR_TYPES.items()
        )
        entry = array(struct(path.alias("field_path"), *typed_values))
        return when(value.isNotNull(), entry).otherwise(array())

    def scalars_of_fields(self, fields: Mapping[str, Column], prefix: Column) -> Column:
        scalar_arrays = (
            self.inside[key].scalars(fields[key], concat(prefix, lit(key)))
            for key in fields
        )
        return concat(Inferred().scalars(lit(None), prefix), *scalar_arrays)

    def _inner_texts(self) -> dict[str, DataType]:
        return {key: self.inside[key].as_texts() for key in sorted(self.inside)}


def ingest_typed(
    files_df: DataFrame, table: Table, quarantine: str | None = None
) -> Inferred:
    """Flatten the files' documents into a table, with their origin and undeclared fields, typed.

    The source is read once. Until the types are known, those fields wait as JSON beside the rows.
    """

    def with_undeclared_json(document: Column, index: Column) -> Column:
        undeclared = remove_declared_fields(col("texts")[index])
        escaped = replace_fractions(
            undeclared, f'"{_SENTINEL}$2{_SENTINEL}"', minus_zero=True
        )
        return document.withField("doc_number", index).withField("rest", escaped)

    parsed_df = with_document_texts(parse_files(files_df))
    parsed_df = parsed_df.withColumn(
        "documents", transform("documents", with_undeclared_json)
    )
    with screened(
        parsed_df, table.location, quarantine, shape=flatten, keep=["path"]
    ) as staged:
        records_df = staged.rows.read()
        inferred_schema = infer_types(records_df.select(col("rest").alias("document")))
        columns = [*LINEAGE_COLUMNS, *RECORD_COLUMNS]
        if inferred_schema.inside:
            parsed_fields = from_json("rest", inferred_schema.as_texts())
            records_df = records_df.withColumn("rest", explode(array(parsed_fields)))
            columns += inferred_schema.converted_fields(col("rest"), taken=columns)
        table.create_or_append(records_df.select(*columns))
    return inferred_schema


def run_typed_ingest(
    spark: SparkSession,
    database: str,
    table: str,
    input_root: str,
    output_location: str,
    quarantine: str | None = None,
    line_delimited: bool = False,
) -> Table:
    """Ingest every file under `input_root` into a gzip Parquet table, using schema inference."""
    target = Table(spark, database, table, output_location)
    ingest_typed(read_folder(spark, input_root, line_delimited), target, quarantine)
    return target


def infer_types(json_df: DataFrame) -> Inferred:
    """Infer a merged schema for the JSON objects in column `document`, collecting each field once."""
    zeros_restored = replace("document", lit(f'"{_SENTINEL}-0{_SENTINEL}"'), lit("0"))
    normalized = regexp_replace(
        zeros_restored, f'"{_SENTINEL}[^{_SENTINEL}]*{_SENTINEL}"', "0.5"
    )
    fields_df = fields_by_shape(json_df, normalized)
    root = Inferred({"struct"})
    for field_path, kind in fields_df.select("steps", "kind").distinct().collect():
        node = root
        for key in field_path:
            node = node.inside.setdefault(key, Inferred())
        node.kinds |= {kind} - {None}
    # Declared fields whose names contain escape sequences were not stripped from the JSON text.
    root.inside = {
        name: child for name, child in root.inside.items() if name not in DOCUMENT.names
    }
    return root


def ingest_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the file archive with schema inference and list every scalar in the added columns.

    Each row has the source document, the field path and the value in the column for its stored type.
    """
    table = create_scratch_workspace(spark, "typed").table("records")
    inferred_schema = ingest_typed(lake.read_archived_files(spark, data_dir), table)
    names = inferred_schema.stored_names(taken=[*LINEAGE_COLUMNS, *RECORD_COLUMNS])
    scalars = inferred_schema.scalars_of_fields(
        {key: col(name) for key, name in names.items()}, lit("")
    )
    return table.read().select(*LINEAGE_COLUMNS, inline(scalars))
