"""Alerts and alert reports. Reports are tables; downstream consumers are responsible for sending notifications."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import Run
from trackwarden.functions.numbers import finite_or_null, format_percent
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.monitoring.metric_log import latest_attempts
from trackwarden.monitoring.ratios import (
    breaches_threshold,
    is_duplicate_ratio,
    is_ratio,
)
from trackwarden.operators.frames import create_local_df, union_all

# Alert message templates.
ALL_CLEAR = "All metrics within acceptable thresholds."
BULLET = "• "
_CHECK_MESSAGE = (
    "format_string('[%s] %s: %s records', upper(severity), check_name, failures)"
)
_SLA_MESSAGE = """format_string(
    'SLA VIOLATION: Data is %s hours stale (SLA: %sh)', string(round(hours_since_load, 1)), sla_hours)"""
_METRIC_MESSAGE = f"""format_string('%s %s: %s = %s%%',
    IF({is_duplicate_ratio("metric_name")}, 'HIGH', 'LOW'), upper(dimension),
    metric_name, {format_percent("metric_value")})"""


def current_alerts(
    check_results: DataFrame, sla_status: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one alert per failed check, SLA violation and ratio threshold breach."""
    breaches_df = metrics.filter(
        f"{is_ratio('metric_name')} AND {breaches_threshold('metric_name', 'metric_value')}"
    )
    return union_all(
        [
            _format_alerts(
                check_results.filter("failures > 0"),
                "check",
                "check_name",
                "failures",
                _CHECK_MESSAGE,
            ),
            _format_alerts(
                sla_status.filter("NOT sla_met"),
                "sla",
                "'freshness'",
                "hours_since_load",
                _SLA_MESSAGE,
            ),
            _format_alerts(
                breaches_df, "metric", "metric_name", "metric_value", _METRIC_MESSAGE
            ),
        ]
    )


def outage_alert(spark: SparkSession, cause: str) -> DataFrame:
    """Return a single alert for a monitor run that could not measure the track fact table."""
    cause_df = create_local_df(spark, [(cause,)], "cause string")
    return _format_alerts(
        cause_df, "sla", "'freshness'", "NULL", "'SLA CHECK FAILED: ' || cause"
    )


def monitor_report(
    alerts: DataFrame, failure_summary: DataFrame, run: Run
) -> DataFrame:
    """Build a single-row run report listing the alerts or an all-clear, with any SLA alert also in `sla_message`.

    Check alerts include sample values and a SQL query that returns all failing records.
    """
    details_df = failure_summary.select(
        *named_exprs(
            subject="check_name",
            samples="'Samples: ' || nullif(samples, '')",
            statement="format_string('See: SELECT * FROM `%s`', check_name)",
        )
    )
    line_expr = r"concat_ws('\n    ', message, samples, statement)"
    agg_exprs = named_exprs(
        **_report_aggregates("kind, subject", line_expr),
        sla_message="max(IF(kind = 'sla', message, NULL))",
    )
    return run.stamp(alerts.join(details_df, "subject", "left").agg(*agg_exprs))


def reports_by_run(metric_history: DataFrame) -> DataFrame:
    """Build a report per logged run and table, re-evaluating ratios instead of trusting the logged `passed` flag."""
    ratios_df = latest_attempts(
        metric_history.filter(is_ratio("metric_name")), "dimension", "metric_value"
    )
    breach_condition = breaches_threshold("metric_name", finite_or_null("metric_value"))
    lines_df = ratios_df.select(
        "*", *named_exprs(line=f"IF({breach_condition}, {_METRIC_MESSAGE}, NULL)")
    )
    return lines_df.groupBy("run_id", "table_name").agg(
        *named_exprs(**_report_aggregates("metric_name", "line"))
    )


def _format_alerts(
    df: DataFrame, kind: str, subject_expr: str, value_expr: str, message_expr: str
) -> DataFrame:
    return df.select(
        *named_exprs(
            kind=literal(kind),
            subject=subject_expr,
            severity="upper(severity)" if "severity" in df.columns else "string(NULL)",
            value=f"CAST({value_expr} AS DECIMAL(25, 6))",
            message=message_expr,
        )
    )


def _report_aggregates(order_by: str, line_expr: str) -> dict[str, str]:
    """Return SQL aggregates that build a report from a group's non-null lines, one line per check or metric."""
    sorted_lines = f"sort_array(collect_list(nvl2({line_expr}, struct({order_by}, '{BULLET}' || {line_expr} AS text), NULL))).text"
    return {
        "status": f"IF(count({line_expr}) > 0, 'alert', 'passed')",
        "issue_count": f"count({line_expr})",
        "body": rf"IF(count({line_expr}) > 0, array_join({sorted_lines}, '\n'), {literal(ALL_CLEAR)})",
    }
