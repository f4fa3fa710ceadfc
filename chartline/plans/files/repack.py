"""Document recovery and file compaction, preserving all original fields and values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)

from chartline.functions.dates import month_start
from chartline.functions.json_scan import extract_json_objects
from chartline.schemas import HEADER
from chartline.sources import lake
from chartline.sources.documents import (
    OK,
    filter_invalid_files,
    parse_files,
    with_document_texts,
)
from chartline.storage import Folder, escape_glob
from chartline.workspace import checkpoint, create_scratch_workspace


def find_lost_documents(files: DataFrame) -> DataFrame:
    """Return the complete, schema-conforming documents that the ingest misses in corrupt files.

    Each row has the source `path`, the position among the file's objects (`doc_number`), the header
    fields and the raw JSON (`content`). No values are inferred or repaired.
    """
    json_objects = filter_invalid_files(parse_files(files)).select(
        "path",
        size("documents").alias("loaded"),
        posexplode_outer(extract_json_objects(col("content"))).alias(
            "doc_number", "content"
        ),
    )
    candidates = parse_files(json_objects.filter(col("doc_number") >= col("loaded")))
    header_cols = (col("documents")[0][name].alias(name) for name in HEADER)
    return candidates.filter(col("status") == OK).select(
        "path", "doc_number", *header_cols, "content"
    )


def recover_documents(files: DataFrame, output_dir: str) -> DataFrame:
    """Write recovered documents to a new directory, one file per corrupt file, and list them."""
    recovered = checkpoint(find_lost_documents(files))
    sorted_docs = sort_array(collect_list(struct("doc_number", "content")))["content"]
    json_arrays = recovered.groupBy("path").agg(
        concat(lit("["), array_join(sorted_docs, ","), lit("]"))
    )
    # The ingest reads only the first JSON value in a file, so write one array per file.
    json_arrays.drop("path").write.option("maxRecordsPerFile", 1).text(output_dir)
    return recovered.drop("content")


def pack_by_month(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the files' documents to a new directory as JSON Lines, partitioned by month.

    Returns each month's source file counts alongside counts read back from the output.
    """
    spark = files.sparkSession
    target = Folder(files.sparkSession, output_dir)
    if target.holds_data():
        raise FileExistsError(target.uri)
    # The same pass writes a control record (`receipt=true`) with each file's document count.
    json_lines = array_join(transform("texts", _to_single_line), "\n")
    data_and_control = create_map(
        lit(False), json_lines, lit(True), size("texts").cast("string")
    )
    month = month_start(col("modified_at")).alias("month_start")
    entries = with_document_texts(parse_files(files)).select(
        month, explode(data_and_control).alias("receipt", "lines")
    )
    with target.staging() as staging:
        nonempty = entries.filter(col("lines") != "").hint(
            "rebalance", "receipt", "month_start"
        )
        nonempty.write.partitionBy("receipt", "month_start").mode("append").text(
            staging.uri
        )
        staging.child("receipt=false").move_into(target, "month_start=*")
        reader = spark.read.schema("documents int, month_start date")
        source_counts = checkpoint(
            reader.csv(escape_glob(staging.uri))
            .groupBy("month_start")
            .agg(
                count("*").alias("source_files"),
                count_if(col("documents") == 0).alias("empty_files"),
            )
        )

    compacted = spark.read.schema("eventId string, month_start date").json(
        escape_glob(output_dir)
    )
    output_counts = compacted.groupBy("month_start").agg(
        count("*").alias("documents"),
        count_distinct("eventId").alias("events"),
        count_distinct("_metadata.file_name").alias("output_files"),
    )
    return source_counts.join(output_counts, "month_start", "left").fillna(0)


def recover_lost_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid documents from corrupt files, and list each with its source path and position.

    Truncation or a single schema mismatch makes the ingest reject a whole file. Recovered documents
    are written to new files that the ingest can load.
    """
    output_dir = create_scratch_workspace(spark, "recovery").folder("recovered")
    return recover_documents(lake.read_archived_files(spark, data_dir), output_dir)


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact archived files into JSON Lines by arrival month, and return monthly control totals.

    Millions of small files take longer to list and open than to parse. Compaction produces a few
    splittable files and preserves every field. Other jobs read them as line-delimited JSON.
    """
    output_dir = create_scratch_workspace(spark, "repack").folder("lines")
    return pack_by_month(lake.read_archived_files(spark, data_dir), output_dir)


def _to_single_line(document: Column) -> Column:
    """Remove line breaks and indentation; valid JSON has neither inside a string."""
    return regexp_replace(document, r"[\r\n][ \t\r\n]*+", "")
