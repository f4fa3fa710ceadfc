"""Quarantine for source files that could not be fully loaded, to prevent silent data loss."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    current_timestamp,
    explode_outer,
    from_json,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from chartline.sinks.table import WRITE_OPTIONS, StagedRows
from chartline.sources.documents import OK, filter_invalid_files
from chartline.storage import Folder, sibling_path

_log = logging.getLogger(__name__)

_FILE_STATUS_SCHEMA = "path string, modified_at timestamp_ntz, status string, documents int, content string"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ValidationResult:
    """Staged document rows, plus each file's path, modification time, status and document count."""

    rows: StagedRows
    files: DataFrame


@contextmanager
def screened(
    parsed: DataFrame,
    output: str,
    quarantine: str | None = None,
    mode: str = "append",
    shape: Callable[[DataFrame], DataFrame] = lambda documents: documents,
    keep: Sequence[str] = (),
) -> Iterator[ValidationResult]:
    """Stage parsed files in one pass, quarantine the invalid ones, and yield the result.

    Each document, preceded by its file's `keep` columns, is transformed by `shape` and staged next
    to `output`, so the files can be moved into a table without a rewrite. Nothing is cached, and
    the result is valid only inside the context.

    A write supports only one schema, so each file's status record (its receipt) is written as an
    extra row with its JSON in eventId. `shape` must pass eventId and any unknown columns through.
    """
    file_status = struct(
        "path", "modified_at", "status", size("documents").alias("documents"), "content"
    )
    document = explode_outer(array_append("documents", lit(None))).alias("document")
    exploded = drop_valid_file_content(parsed).select(
        *keep, file_status.alias("receipt"), document
    )
    is_status_row = col("document").isNull()
    id_or_status = when(
        is_status_row, to_json("receipt", _TIMESTAMP_OPTIONS)
    ).otherwise(col("eventId"))
    flattened = exploded.select("*", "document.*")
    df = shape(
        flattened.withColumns({"eventId": id_or_status, "receipt": is_status_row}).drop(
            "document"
        )
    )

    with Folder(parsed.sparkSession, output).parent().staging() as staging:
        df.write.partitionBy("receipt").options(**WRITE_OPTIONS).parquet(
            staging.uri, "append"
        )
        document_rows, status_rows = (
            StagedRows(staging.child(f"receipt={value}"), df.drop("receipt").schema)
            for value in ("false", "true")
        )
        parsed_status = from_json("eventId", _FILE_STATUS_SCHEMA, _TIMESTAMP_OPTIONS)
        files = status_rows.read().select(inline(array(parsed_status)))
        quarantine_files(files, quarantine or sibling_path(output, "quarantine"), mode)
        yield ValidationResult(document_rows, files)


def quarantine_files(parsed: DataFrame, folder: str, mode: str = "append") -> None:
    """Write the path, status and raw content of invalid files to a Parquet folder."""
    invalid_files = filter_invalid_files(parsed).select(
        "path",
        "modified_at",
        "status",
        "content",
        current_timestamp().alias("quarantined_at"),
    )
    observation = Observation()
    invalid_files.hint("rebalance").observe(
        observation, count("*").alias("files")
    ).write.parquet(folder, mode)
    if observation.get["files"]:
        _log.warning(
            "quarantined %d damaged files in %s", observation.get["files"], folder
        )


def drop_valid_file_content(parsed: DataFrame) -> DataFrame:
    """Set `content` to null for valid files, since only quarantined files need their raw text."""
    return parsed.withColumn("content", when(col("status") != OK, col("content")))
