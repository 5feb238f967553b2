"""SparkSession configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only performance and memory usage, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet is much smaller on disk than in memory. Scale size estimates before applying the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Sketches are aggregated per genre, and the number of distinct genre spellings exceeds the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A warehouse build compiles several hundred generated classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming deduplication keeps one state entry per track, so state size must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("trackwarden").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
