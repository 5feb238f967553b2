"""Queries over delivered CSV lines and archived result files, read from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import DEFAULT_RUN, Run
from trackwarden.sources import deliveries, run_results
from trackwarden.sources.tables import read_table
from trackwarden.storage.warehouse import Warehouse


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Quarantine delivered lines that cannot be loaded and return them with their rejection reasons."""
    lines_df = read_table(spark, data_dir, "track_csv_lines")
    return deliveries.store_rejected(lines_df, Warehouse.temporary(spark), run)


def infer_delivery_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file and report drift from the declared schema."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "track_csv_lines"))


def failed_checks_from_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every check in the archived result files that did not pass."""
    return run_results.failed_checks(read_table(spark, data_dir, "run_results"))
