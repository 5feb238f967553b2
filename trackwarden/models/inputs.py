"""Staged and deduplicated tracks computed directly from an input directory, for queries that need no warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackwarden.models.dedup import select_best_records
from trackwarden.models.staging import STAGED_COLUMNS, stage
from trackwarden.sources.tables import read_table


def read_staged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tracks and apply the staging transformations."""
    return stage(read_table(spark, data_dir, "tracks_raw"))


def read_deduplicated_tracks(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Read and deduplicate the staged tracks, returning the given columns."""
    return select_best_records(read_staged_tracks(spark, data_dir), columns)
