"""The daily job: ingest CSV files, build the star schema, run checks, evaluate the gate and publish the report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackwarden.checks.spec import Check
from trackwarden.config import Run
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.monitoring.recording import log_metrics
from trackwarden.monitoring.summary import dimension_scores
from trackwarden.operators.frames import row_counts
from trackwarden.plans.build import Build, gate_passed
from trackwarden.plans.layers import LAYERS, SUMMARY_TABLE
from trackwarden.sources.deliveries import QUARANTINE_TABLE, RAW_TABLE, load_delivery
from trackwarden.sources.exports import FAILED_EXPORTS_TABLE, SHORT_NAMES, load_exports
from trackwarden.sources.tables import LOOKUPS, read_lookups
from trackwarden.storage.warehouse import Warehouse

REPORT_TABLE = "quality_report"


def run_daily(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run: Run,
    checks: Sequence[Check] | None = None,
    manifest: DataFrame | None = None,
    by_header: bool = False,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Load the files in `<input_folder>/tracks` and `<input_folder>/lookups`, then build and validate the marts.

    The marts are written regardless of the check results, but the quality report is refreshed only if the gate
    passes. A retry with the same run id resumes from the first incomplete step.
    `manifest`, `by_header` and `stop_on_failure` are passed to `load_tracks`.

    Returns one row per loaded table and mart with its row count, failed and warned check counts, and the gate status.
    """
    warehouse = Warehouse(spark, output_folder)
    build = Build(warehouse, run, resume=True)
    load = partial(
        load_tracks,
        warehouse,
        f"{input_folder}/tracks",
        run,
        manifest,
        by_header,
        stop_on_failure,
    )
    build.step(
        [RAW_TABLE, FAILED_EXPORTS_TABLE if by_header else QUARANTINE_TABLE], load
    )
    build.lookups(read_lookups(spark, f"{input_folder}/lookups"))
    build.layers()
    summary_df = warehouse.read(SUMMARY_TABLE)
    log_metrics(warehouse, summary_df, run, "summary")
    results_df = build.check(checks)
    passed = gate_passed(warehouse)
    if passed:
        build.publish({REPORT_TABLE: lambda: dimension_scores(summary_df)})
    return _summarize_run(warehouse, results_df).select(
        "*", *named_exprs(gate=literal("passed" if passed else "failed"))
    )


def load_tracks(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    manifest: DataFrame | None = None,
    by_header: bool = False,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Overwrite the raw table from a folder of CSV files, with an optional `manifest`, and return the table.

    By default the folder is a supplier delivery, and malformed lines are quarantined. With `by_header` it holds
    exports: an invalid export is skipped entirely or, with `stop_on_failure`, aborts the load.
    """
    if by_header:
        return load_exports(
            warehouse, folder, run, manifest, stop_on_failure, SHORT_NAMES
        )
    return load_delivery(warehouse, folder, run, manifest)


def _summarize_run(warehouse: Warehouse, results_df: DataFrame) -> DataFrame:
    row_counts_df = row_counts(
        {name: warehouse.read(name) for name in (RAW_TABLE, *LOOKUPS, *LAYERS["marts"])}
    )
    check_counts_df = results_df.groupBy(*named_exprs(table_name="model")).agg(
        *named_exprs(
            failed_checks="count_if(status = 'fail')",
            warned_checks="count_if(status = 'warn')",
        )
    )
    return row_counts_df.join(check_counts_df, "table_name", "left").fillna(0)
