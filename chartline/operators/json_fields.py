"""Parse and traverse JSON with an unknown schema, using variants inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    map_entries,
    md5,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    unhex,
    when,
)

from chartline.functions.json_scan import deduplicate_json_keys
from chartline.functions.json_text import json_shape
from chartline.workspace import checkpoint_and_count

MEMBERS = "map<string, variant>"
ELEMENTS = "array<variant>"

# Covers the declared schema's nesting depth in one pass. Deeper values need additional passes.
_LEVELS_PER_PASS = 6


def with_variant(df: DataFrame, json_column: str) -> DataFrame:
    """Add a variant column `value` with the first JSON value in `json_column`, or null if none.

    Only strings that fail to parse as a variant, e.g. due to duplicate keys, fall back to Python.
    """
    value = col("value")
    fallback = try_parse_json(
        deduplicate_json_keys(when(value.isNull(), col(json_column)))
    )
    # Emit the variant from a generator so that Spark does not re-parse it for each reference.
    parsed = df.withColumn("value", explode(array(try_parse_json(json_column))))
    return parsed.withColumn("value", coalesce(value, fallback))


def fields_by_shape(df: DataFrame, json_text: Column) -> DataFrame:
    """Return shape, documents, steps and kind for the values at every depth of JSON objects.

    Objects that differ only in scalar values share a `shape`, which is traversed once; `documents`
    is their count. `steps` is the path to the value, made of field names and nulls for array
    elements. `kind` is struct, array, string, boolean, long or double, or null for a JSON null.
    """
    shape_counts = df.groupBy(json_shape(json_text).alias("text")).agg(
        count("*").alias("documents")
    )
    repartitioned = shape_counts.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pending = with_variant(repartitioned, "text").select(
        unhex(md5("text")).alias("shape"),
        "documents",
        array().cast("array<string>").alias("steps"),
        lit("struct").alias("kind"),
        "value",
    )
    fields, expand_expr = None, _expand_children()
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending = pending.select("shape", "documents", inline(expand_expr))
        expanded, pending_count = checkpoint_and_count(
            pending, col("value").isNotNull()
        )
        completed = expanded.filter("value IS NULL AND size(steps) > 0").drop("value")
        fields = completed if fields is None else fields.union(completed)
        if not pending_count:
            return fields
        pending = expanded.filter("value IS NOT NULL")


def _expand_children() -> Column:
    """Return an array of the current entry with a null value, followed by its direct children."""
    value, kind = col("value"), col("kind")

    def build_child_entry(field_name: Column, child: Column) -> Column:
        # Detect containers by casting, as schema_of_variant would return their full nested schema.
        container_kind = when(child.try_cast(MEMBERS).isNotNull(), "struct").when(
            child.try_cast(ELEMENTS).isNotNull(), "array"
        )
        scalar_type = schema_of_variant(child)
        scalar_kind = (
            when(scalar_type.isin("STRING", "BOOLEAN"), lower(scalar_type))
            .when(scalar_type == "BIGINT", "long")
            .when(scalar_type != "VOID", "double")
        )
        path = array_append("steps", field_name.cast("string"))
        return build_entry(
            path,
            coalesce(container_kind, scalar_kind),
            when(container_kind.isNotNull(), child),
        )

    def build_entry(path: Column, entry_kind: Column, pending_value: Column) -> Column:
        return struct(
            path.alias("steps"), entry_kind.alias("kind"), pending_value.alias("value")
        )

    members = map_entries(value.try_cast(MEMBERS))
    children = coalesce(
        transform(
            members, lambda member: build_child_entry(member["key"], member["value"])
        ),
        transform(
            value.try_cast(ELEMENTS),
            lambda element: build_child_entry(lit(None), element),
        ),
        array(),
    )
    return concat(
        array(build_entry(col("steps"), kind, lit(None).cast("variant"))), children
    )
