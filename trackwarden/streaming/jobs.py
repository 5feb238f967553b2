"""Registry of streaming jobs by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trackwarden.checks.spec import Check
from trackwarden.sources.tables import read_table_stream
from trackwarden.storage.warehouse import Warehouse
from trackwarden.streaming import quality, tracks

# Maps each stream name to its job function and input table.
STREAMS = {
    "validated_ingest": (tracks.validated_ingest, "track_reloads"),
    "best_tracks": (tracks.best_tracks, "track_reloads"),
    "quality_windows": (quality.quality_windows, "track_reloads"),
    "freshness_gaps": (quality.freshness_gaps, "track_reloads"),
    "metric_alerts": (quality.metric_alerts, "metric_history"),
}

# These streams keep one state row per window, or per feed and day, regardless of input volume.
_SMALL_STATE_PARTITIONS = {"quality_windows": 4, "freshness_gaps": 16}


def configure_session(spark: SparkSession, name: str) -> None:
    """Tune a session dedicated to the named stream. Spark opens one state store per shuffle partition."""
    if name in _SMALL_STATE_PARTITIONS:
        spark.conf.set("spark.sql.shuffle.partitions", _SMALL_STATE_PARTITIONS[name])


def open_stream(
    name: str,
    path: str,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    checks: Sequence[Check] | None = None,
) -> DataStreamWriter:
    """Build the writer for the named stream, which reads files arriving at `path` and writes to the warehouse.

    `validated_ingest` validates rows against `checks`, which defaults to the standard checks.
    """
    job, table = STREAMS[name]
    stream_df = read_table_stream(warehouse.spark, path, table, files_per_batch)
    return (
        job(stream_df, warehouse, checks)
        if job is tracks.validated_ingest
        else job(stream_df, warehouse)
    )
