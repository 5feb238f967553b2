"""One-off warehouse jobs. Each builds a temporary warehouse from a directory of input tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackwarden.checks.spec import catalog_checks
from trackwarden.checks.suite import CHECK_RESULT_COLUMNS
from trackwarden.config import DEFAULT_RUN, Run
from trackwarden.functions.sql import literal
from trackwarden.operators.frames import run_concurrently, union_all
from trackwarden.plans.adhoc import run_sql
from trackwarden.plans.build import RESULTS_TABLE, Build
from trackwarden.plans.dashboard import refresh_dashboard
from trackwarden.plans.monitor import run_monitor
from trackwarden.plans.refresh import refresh_warehouse
from trackwarden.plans.reporting import run_report
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.sources.tables import LOOKUPS, read_tables
from trackwarden.storage.warehouse import Warehouse

# Monitor run timestamps: one before the marts exist and two after.
MONITOR_TIMES = (
    datetime(2025, 11, 30, 20, tzinfo=UTC),
    datetime(2025, 12, 1, tzinfo=UTC),
    datetime(2025, 12, 3, tzinfo=UTC),
)

# Cutoffs that split a month of daily loads and a month of reloads into two runs each.
MID_MONTH = datetime(2025, 11, 16, tzinfo=UTC)
MID_MONTH_BATCH = 15

# Example ad hoc query: compare each failing check's failed record count with the row count of its mart.
EXAMPLE_STATEMENT = """
    WITH marts AS (
        SELECT 'fct_tracks' AS mart, count(*) AS mart_rows FROM fct_tracks
        UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
        UNION ALL SELECT 'dim_genres', count(*) FROM dim_genres
    )
    SELECT mart, check_name, severity, failed_records, mart_rows
    FROM failure_summary JOIN marts ON mart = split_part(check_name, '.', 1)
"""


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reload the lookups, rebuild and validate all marts from the raw table, and return the size of each mart."""
    warehouse = Warehouse.temporary(spark, read_tables(spark, data_dir, "tracks_raw"))
    return refresh_warehouse(warehouse, run, read_tables(spark, data_dir, *LOOKUPS))


def intermediate_check_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the check results for the deduplicated tracks, enriched tracks and parsed artists."""
    build = Build(
        Warehouse.temporary(spark, read_tables(spark, data_dir, "tracks_raw")), run
    )
    build.intermediate()
    return (
        build.suite(catalog_checks("intermediate"))
        .results()
        .select(*CHECK_RESULT_COLUMNS)
    )


def mart_check_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the check results for the star schema: keys, relationships, row counts, ranges and labels."""
    build = Build(_create_raw_warehouse(spark, data_dir), run)
    build.intermediate()
    build.star()
    return build.suite(catalog_checks("marts")).results().select(*CHECK_RESULT_COLUMNS)


def full_check_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run all checks on all layers, store the failing records, and log and return the results."""
    return (
        _build_and_check_warehouse(spark, data_dir, run)
        .read(RESULTS_TABLE)
        .select(*CHECK_RESULT_COLUMNS)
    )


def quality_monitor_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the data quality monitor on the marts and return its alerts."""
    return run_monitor(_build_warehouse(spark, data_dir, run), run)


def monitor_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor once before any mart exists and twice after the build, and return the run history."""
    warehouse = Warehouse.temporary(
        spark, read_tables(spark, data_dir, RAW_TABLE, *LOOKUPS)
    )
    outage_run, *recovery_runs = (
        Run(f"monitor-{run_at.isoformat()}", run_at) for run_at in MONITOR_TIMES
    )
    run_monitor(warehouse, outage_run)
    Build(warehouse, Run("recovery", recovery_runs[0].run_at)).layers(
        ["intermediate", "marts"]
    )
    for run in recovery_runs:
        run_monitor(warehouse, run)
    return run_report(warehouse, "monitor_runs")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the data for all panels of the data quality dashboard."""
    return refresh_dashboard(_build_and_check_warehouse(spark, data_dir, run))


def adhoc_warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = EXAMPLE_STATEMENT,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a SQL statement against the marts and the stored check failures."""
    return run_sql(_build_and_check_warehouse(spark, data_dir, run), statement)


def _create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(
        spark, read_tables(spark, data_dir, "tracks_raw", "valid_countries")
    )


def _build_warehouse(spark: SparkSession, data_dir: str, run: Run) -> Warehouse:
    warehouse = _create_raw_warehouse(spark, data_dir)
    Build(warehouse, run).layers(["intermediate", "marts"])
    return warehouse


def _build_and_check_warehouse(
    spark: SparkSession, data_dir: str, run: Run
) -> Warehouse:
    warehouse = _create_raw_warehouse(spark, data_dir)
    Build(warehouse, run).checked_layers(["intermediate", "marts"])
    return warehouse
