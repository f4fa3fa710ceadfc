"""The lake's Parquet tables, each a file or folder named <table>.parquet in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartline import schemas
from chartline.operators.balance import ensure_parallelism
from chartline.operators.flatten import RECORD_COLUMNS
from chartline.storage import escape_glob


def feed_path(data_dir: str) -> str:
    return _path(data_dir, "timeline_events")


def deliveries(
    spark: SparkSession, data_dir: str, without: tuple[str, ...] = ()
) -> DataFrame:
    """Read the feed: one row per document delivery, including retries.

    Spark cannot prune nested fields once a query references a whole array element. Such a query
    can list nested fields in `without` to exclude them from the read schema.
    """
    return _read(
        spark, feed_path(data_dir), schemas.without_fields(schemas.DELIVERY, *without)
    )


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source folder's archive: one row per file, as read_folder would return it.

    JSON compresses so well that even a small split is costly to parse, hence ensure_parallelism.
    """
    return ensure_parallelism(
        _read(spark, _path(data_dir, "timeline_files"), schemas.SOURCE_FILE)
    )


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened records written by earlier ingest runs."""
    path = escape_glob(_path(data_dir, "stored_records"))
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, _path(data_dir, "tenants"), schemas.TENANT)


def code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, _path(data_dir, "code_book"), schemas.CODE_BOOK)


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, _path(data_dir, "report_requests"), schemas.REPORT_REQUEST)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(path))
