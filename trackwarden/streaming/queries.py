"""Queries that run each stream over a full input table into a temporary warehouse and return the result."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.sources.tables import table_path
from trackwarden.storage.warehouse import Warehouse
from trackwarden.streaming import quality, tracks
from trackwarden.streaming.jobs import STREAMS, open_stream
from trackwarden.streaming.sink import catch_up


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reloaded row counts by batch and outcome (accepted or the quarantine reason)."""
    return tracks.summarize_ingest_outcomes(
        _run_stream(spark, data_dir, "validated_ingest")
    )


def stream_dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded tracks and return the best record for each."""
    columns = """
        track_key source_id track_name artists album_name genre country record_label
        popularity_score streaming_counts loaded_at duplicate_count
    """.split()
    return (
        _run_stream(spark, data_dir, "best_tracks")
        .read(tracks.BEST_TRACKS_TABLE)
        .select(columns)
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness and accuracy metrics for reloaded rows in four-hour windows."""
    return _run_stream(spark, data_dir, "quality_windows").read(quality.WINDOWS_TABLE)


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in supplier feeds that exceed the freshness threshold."""
    return _run_stream(spark, data_dir, "freshness_gaps").read(quality.GAPS_TABLE)


def stream_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert state transitions (raised or cleared) for logged ratio metrics."""
    return _run_stream(spark, data_dir, "metric_alerts").read(quality.TRANSITIONS_TABLE)


def _run_stream(spark: SparkSession, data_dir: str, stream_name: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    _, source_table = STREAMS[stream_name]
    catch_up(open_stream(stream_name, table_path(data_dir, source_table), warehouse))
    return warehouse
