"""Builders for small synthetic documents, source directories and test tables."""

import json
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from chartline import schemas
from chartline.operators.flatten import RECORD_COLUMNS

DEFAULT_LANDED_AT = datetime(2024, 3, 20, 12)


def _record_type(name: str) -> DataType:
    if name.endswith("_version"):
        return IntegerType()
    is_numeric = name == "tenantId" or name in (
        f"{lookup}_id" for lookup in schemas.LOOKUPS
    )
    return LongType() if is_numeric else StringType()


RECORD = StructType([StructField(name, _record_type(name)) for name in RECORD_COLUMNS])

TABLE_SCHEMAS = {
    "timeline_events": schemas.DELIVERY,
    "timeline_files": schemas.SOURCE_FILE,
    "stored_records": RECORD,
    "tenants": schemas.TENANT,
    "code_book": schemas.CODE_BOOK,
    "report_requests": schemas.REPORT_REQUEST,
}


def condition(number: int, **overrides) -> dict:
    levels = {
        level: {"code": f"{level[0].upper()}{number}", "title": f"{level} {number}"}
        for level in schemas.LEVELS
    }
    return {"book": "Atlas", "version": "10", **levels, **overrides}


def book_entry(number: int, **overrides) -> dict:
    nested_condition = condition(number)
    levels = {
        f"{level}_{field}": text
        for level in schemas.LEVELS
        for field, text in nested_condition[level].items()
    }
    return {**levels, "book": "Atlas", "version": 10, "replaced_by": None, **overrides}


def document(
    event_id="e1", tenant=33, updated_at="2024-03-05T10:00:00Z", **event
) -> dict:
    return {
        "eventId": event_id,
        "tenantId": tenant,
        "updatedAt": updated_at,
        "eventTypeName": "visit",
        "event": event,
    }


def delivery(number: int, *header, landed=DEFAULT_LANDED_AT, **fields) -> dict:
    return {"delivery_id": number, "landed_at": landed, **document(*header, **fields)}


def source_file(path: str, content, modified_at=DEFAULT_LANDED_AT) -> dict:
    text = content if isinstance(content, str) else json.dumps(content, indent=1)
    return {"path": path, "modified_at": modified_at, "content": text}


def arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema=schemas.DELIVERY
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_lake(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each lake table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_folder(
    root: Path, files: Mapping[str, object], modified_at: datetime | None = None
) -> str:
    """Write source files, keeping strings and bytes as is and serializing other values as JSON."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        is_bytes = isinstance(content, bytes)
        target.write_bytes(
            content if is_bytes else source_file(path, content)["content"].encode()
        )
        if modified_at:
            epoch_seconds = modified_at.replace(tzinfo=timezone.utc).timestamp()
            os.utime(target, (epoch_seconds, epoch_seconds))
    return str(root)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
