"""The monitoring job, intended to run every four hours against a built warehouse."""

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.spec import Check
from trackwarden.config import Run
from trackwarden.errors import TableNotBuiltError
from trackwarden.functions.ladders import case_when
from trackwarden.functions.sql import named_exprs
from trackwarden.models.publishing import TRACK_FACT
from trackwarden.monitoring.alerts import current_alerts, monitor_report, outage_alert
from trackwarden.monitoring.ratios import monitor_metrics
from trackwarden.monitoring.recording import log_metrics, log_sla_status
from trackwarden.monitoring.sla import sla_status
from trackwarden.operators.frames import run_concurrently, union_all
from trackwarden.plans.build import Build
from trackwarden.storage.scratch import materialize
from trackwarden.storage.warehouse import Warehouse

ALERTS_TABLE = "alerts"
REPORTS_TABLE = "monitor_reports"


def run_monitor(
    warehouse: Warehouse, run: Run, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Compute metrics and freshness for the stored marts, run the checks and return the resulting alerts.

    Metrics and results are appended to their logs, and one report to `monitor_reports`; no notifications are
    sent. The metric summary is refreshed last. Logging is idempotent per run id. If the track fact table is
    missing or unreadable, the run reports only an outage alert.
    """
    try:
        fact_df = warehouse.read(TRACK_FACT)
        metric_jobs = [
            partial(materialize, sla_status(fact_df, run.run_at)),
            partial(materialize, monitor_metrics(fact_df)),
        ]
        freshness_df, metrics_df = run_concurrently(warehouse.spark, metric_jobs)
    except (TableNotBuiltError, PySparkException, Py4JJavaError) as error:
        return _write_report(
            warehouse, outage_alert(warehouse.spark, _summarize_error(error)), run
        )

    build = Build(warehouse, run)
    log_jobs = [
        partial(log_sla_status, warehouse, freshness_df, run),
        partial(log_metrics, warehouse, metrics_df, run),
    ]
    results_df, *_ = run_concurrently(
        warehouse.spark, [partial(build.check, checks), *log_jobs]
    )
    alerts_df = _write_report(
        warehouse, current_alerts(results_df, freshness_df, metrics_df), run
    )
    build.summary()
    return alerts_df


def monitor_history(
    reports: DataFrame, sla_log: DataFrame, metric_log: DataFrame, check_log: DataFrame
) -> DataFrame:
    """Return one row per monitor run with its issue count, freshness SLA status, and logged metric and check counts."""
    sla_state = case_when({"sla_met": "met", "NOT sla_met": "violated"}, "unmeasured")
    log_entries_df = union_all(
        [
            sla_log.select("run_id", "sla_met"),
            metric_log.filter("threshold_value IS NULL").select(
                "run_id", "metric_name"
            ),
            check_log.select("run_id", "execution_time_seconds"),
        ]
    )
    count_exprs = named_exprs(
        logged_metrics="count(metric_name)",
        timed_checks="count(execution_time_seconds)",
    )
    log_summary_df = log_entries_df.groupBy("run_id").agg(
        *named_exprs(sla_met="bool_and(sla_met)"), *count_exprs
    )
    runs_df = reports.join(log_summary_df, "run_id", "left").fillna(
        0, ["logged_metrics", "timed_checks"]
    )
    return runs_df.select(
        "run_at",
        "issue_count",
        *named_exprs(sla_state=sla_state),
        "sla_message",
        "logged_metrics",
        "timed_checks",
    )


def _write_report(warehouse: Warehouse, alerts_df: DataFrame, run: Run) -> DataFrame:
    alerts_df = warehouse.replace(ALERTS_TABLE, alerts_df, run.run_id)
    report_df = monitor_report(alerts_df, FailureStore(warehouse).summary(), run)
    warehouse.append(REPORTS_TABLE, report_df, run.run_id, run.day)
    return alerts_df


def _summarize_error(error: Exception) -> str:
    if isinstance(error, TableNotBuiltError):
        return f"{TRACK_FACT} has not been built"
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
