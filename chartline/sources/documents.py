"""Parse the text of each source file into typed documents and a parse status.

Only a file's first JSON value is loaded. It must be an object, or an array of objects, that all
match the document schema. Otherwise the file produces no documents, so a corrupt file is never
partially loaded. Spark's built-in multiline reader would keep parts of a document that does not
match the schema, and silently drop a second value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    size,
    struct,
    when,
)

from chartline.functions import json_text
from chartline.functions.json_scan import extract_json_objects

# File parse statuses. Only the first two produce documents.
OK = "ok"
TRAILING = "trailing"  # Extra content follows the first value and is not loaded.
SCHEMA_MISMATCH = "misfit"  # An object does not match the schema.
NOT_DOCUMENTS = (
    "not_documents"  # The first value is neither an object nor an array of objects.
)
MALFORMED = "malformed"  # There is no complete first value.
BLANK = "blank"
UNREADABLE = "unreadable"  # The bytes cannot be decompressed or decoded as text.


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's `content`, adding `status` and typed `documents` columns.

    Valid files are parsed once. Only invalid files are inspected further.
    """
    text, full_docs, first_text, first_docs = map(
        col, ("_text", "_whole", "_first_text", "_first")
    )
    parsed_df = (
        files_df.withColumn("_text", json_text.preserve_number_literals(col("content")))
        .withColumn("_whole", json_text.parse_in_envelope(text))
        .withColumn("_whole", json_text.unwrap_envelope(full_docs))
        .withColumn(
            "_first_text", when(full_docs.isNull(), json_text.leading_objects(text))
        )
        .withColumn("_first", json_text.parse_in_envelope(first_text))
        .withColumn("_first", json_text.unwrap_envelope(first_docs))
    )
    status = (
        when(full_docs.isNotNull(), OK)
        .when(first_docs.isNotNull(), TRAILING)
        .when(first_text.isNotNull(), SCHEMA_MISMATCH)
        .when(text.isNull(), UNREADABLE)
        .when(json_text.is_blank(text), BLANK)
        .when(json_text.starts_with_array_or_scalar(text), NOT_DOCUMENTS)
        .otherwise(MALFORMED)
    )
    documents = coalesce(full_docs, first_docs, array())
    result = struct(status.alias("status"), documents.alias("documents"))
    # Emit the result through a generator so downstream filters do not each repeat the parsing.
    return parsed_df.select(*files_df.columns, inline(array(result)))


def filter_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that were not fully loaded."""
    return parsed_df.filter(col("status") != OK)


def explode_documents(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per document: the file's `keep_cols`, followed by the document's fields."""
    return parsed_df.select(*keep_cols, inline("documents"))


def with_document_texts(parsed_df: DataFrame) -> DataFrame:
    """Add a `texts` column with the raw JSON of each parsed document.

    Extraction runs in the JVM, falling back to Python only for files that are nested too deeply.
    """
    content = col("content")
    doc_count = size("documents")
    fallback_content = when(size("texts") < doc_count, content)
    texts = F.slice(
        coalesce(extract_json_objects(fallback_content), "texts", array()), 1, doc_count
    )
    # Emit each array through a generator so it is not recomputed for every reference.
    extracted_df = parsed_df.withColumn(
        "texts", explode(array(json_text.leading_object_texts(content)))
    )
    return extracted_df.withColumn("texts", explode(array(texts)))
