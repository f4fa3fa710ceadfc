"""Schema inference and schema drift detection for source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    forall,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from chartline.functions.conditions import matching_names
from chartline.functions.dates import month_start
from chartline.functions.json_text import replace_fractions
from chartline.operators.json_fields import (
    ELEMENTS,
    MEMBERS,
    fields_by_shape,
    with_variant,
)
from chartline.schemas import DOCUMENT
from chartline.sources import lake

_KINDS = ("array", "boolean", "double", "long", "string", "struct")


def infer_fields(files: DataFrame) -> DataFrame:
    """Return each field path with its observed types, merged type and non-null document count."""
    documents = (
        _with_variant_documents(files)
        .select(explode_outer("documents").alias("document"))
        .dropna()
    )
    path_segments = transform("steps", lambda name: concat(lit("."), name))
    field_path = substr(array_join(path_segments, "", "[]"), lit(2)).alias("field_path")
    non_null_count = when(col("kind").isNotNull(), col("documents")).otherwise(0)
    fields = (
        fields_by_shape(documents, to_json("document"))
        .groupBy("shape", field_path)
        .agg(
            F.max(non_null_count).alias("documents"),
            *(bool_or(col("kind").eqNullSafe(kind)).alias(kind) for kind in _KINDS),
        )
        .groupBy("field_path")
        .agg(
            matching_names({kind: bool_or(kind) for kind in _KINDS}).alias("seen"),
            F.sum("documents").alias("documents"),
        )
    )
    observed_types = array_join("seen", ",")
    merged_type = (
        when(size("seen") == 1, observed_types)
        .when(observed_types == "double,long", "double")
        .otherwise("string")
    )
    return fields.select(
        "field_path",
        observed_types.alias("kinds"),
        merged_type.alias("inferred_type"),
        "documents",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count per month of arrival the documents with undeclared fields or misfitting values."""
    violations_per_doc = transform(
        "documents", lambda doc: array_distinct(_schema_violations(doc, DOCUMENT))
    )
    month = month_start(col("modified_at")).alias("month_start")
    document_count = size(
        F.filter("departures", lambda violation: violation == col("departure"))
    )
    return (
        _with_variant_documents(files)
        .select(
            "path",
            month,
            explode(array(flatten(violations_per_doc))).alias("departures"),
        )
        .withColumn("departure", explode(array_distinct("departures")))
        .select("path", "month_start", "departure.*", document_count.alias("documents"))
        .groupBy("month_start", "field_path", "problem")
        .agg(
            F.sum("documents").alias("documents"),
            count("*").alias("files"),
            F.min("path").alias("example_path"),
        )
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the source data, with its observed types and non-null count.

    Unlike Spark's schema inference, this exposes type conflicts between senders and rare fields.
    """
    return infer_fields(lake.read_archived_files(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents with an undeclared field or a type mismatch per month.

    The ingest ignores undeclared fields and rejects type mismatches, so each row includes an
    example file to inspect.
    """
    return detect_schema_drift(lake.read_archived_files(spark, data_dir))


def _with_variant_documents(files: DataFrame) -> DataFrame:
    """Add `documents`: the objects in each file's first JSON value, as unvalidated variants.

    The column is null if that value contains anything other than objects. Fractions are normalized
    to 0.5 because a variant would serialize 1.0 as an integer.
    """
    value = col("value")
    all_are_objects = forall("documents", lambda doc: doc.try_cast(MEMBERS).isNotNull())
    return (
        with_variant(
            files.withColumn("text", replace_fractions(col("content"), r"\0.5")), "text"
        )
        .withColumn("documents", coalesce(value.try_cast(ELEMENTS), array(value)))
        .select(
            *files.columns, when(all_are_objects, col("documents")).alias("documents")
        )
    )


def _schema_violations(
    value: Column, expected_type: DataType, path: str = ""
) -> Column:
    """Return (field_path, problem) for each undeclared field or type mismatch in a variant."""

    def make_violation(field_path: Column, problem: str) -> Column:
        return struct(field_path.alias("field_path"), lit(problem).alias("problem"))

    def validate_members(members: Column) -> Column:
        prefix = f"{path}." if path else ""
        undeclared = F.filter(
            map_keys(members), lambda name: ~name.isin(expected_type.names)
        )
        return concat(
            transform(
                undeclared,
                lambda name: make_violation(concat(lit(prefix), name), "undeclared"),
            ),
            *(
                _schema_violations(
                    members[field.name], field.dataType, prefix + field.name
                )
                for field in expected_type
                if field.dataType != StringType()
            ),
        )

    def validate_element(element: Column) -> Column:
        return _schema_violations(element, expected_type.elementType, f"{path}[]")

    # `nested_violations` is null if the value does not have the expected type.
    if isinstance(expected_type, StructType):
        nested_violations = transform(array(value.try_cast(MEMBERS)), validate_members)[
            0
        ]
    elif isinstance(expected_type, ArrayType):
        nested_violations = flatten(
            transform(value.try_cast(ELEMENTS), validate_element)
        )
    else:
        nested_violations = when(schema_of_variant(value) == "BIGINT", array())
    type_mismatch = array(make_violation(lit(path), "wrong_kind"))
    is_null = value.isNull() | is_variant_null(value)
    return when(is_null, array()).otherwise(coalesce(nested_violations, type_mismatch))
