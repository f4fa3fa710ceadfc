"""Spark session builder with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only performance and memory use, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and repeated runs in one session reuse more plans than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders slow down compilation, and a single job needs no isolation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording each expression's Python call site costs about ten extra JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and catalog come from the cluster configuration."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
