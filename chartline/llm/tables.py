"""Readers for the corpus tables, each a file or directory at <data_dir>/<table>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from chartline.storage import escape_glob


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return _read_table(spark, data_dir, "documents")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id and embedding."""
    return _read_table(spark, data_dir, "embeddings")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{table}.parquet"))
