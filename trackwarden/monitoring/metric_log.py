"""Quality metric log analysis: current status, trends, drift, missed runs and alert transitions."""

from pyspark.sql import DataFrame

from trackwarden.functions.numbers import deviation_percent, finite_or_null
from trackwarden.functions.sql import named_exprs
from trackwarden.functions.times import DAY, HOUR, period_number, period_start
from trackwarden.monitoring.ratios import breaches_threshold, is_ratio
from trackwarden.monitoring.summary import TIMELINESS, status_listing
from trackwarden.operators.selection import keep_first
from trackwarden.operators.series import Series, last_values, lag_value

SERIES_KEYS = ["table_name", "metric_name"]
MONITOR_PERIOD = 4 * HOUR

_TIME_ORDER = ["run_timestamp", "id"]
_HAS_FINITE_VALUE = f"{finite_or_null('metric_value')} IS NOT NULL"


def latest_attempts(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate retries, returning `columns` from the last row written for each run, table and metric."""
    keys = ["run_id", *SERIES_KEYS]
    return keep_first(log_df.select(*keys, "id", *columns), keys, ["id DESC"])


def status_report(log_df: DataFrame) -> DataFrame:
    """Return the latest value of each metric that has a threshold, numbered and labelled for a per-table report."""
    keys = ["table_name", "dimension", "metric_name"]
    evaluated_df = log_df.filter("threshold_value IS NOT NULL").select(
        *keys, "run_timestamp", "id", "metric_value", "threshold_value", "passed"
    )
    return status_listing(
        keep_first(evaluated_df, keys, ["run_timestamp DESC", "id DESC"])
    )


def daily_trend(log_df: DataFrame) -> DataFrame:
    """Aggregate each metric by UTC day, with the previous day's mean and a seven-day rolling mean."""
    metrics_df = latest_attempts(log_df, "run_timestamp", "metric_value").filter(
        _HAS_FINITE_VALUE
    )
    daily_df = metrics_df.groupBy(
        *SERIES_KEYS, *named_exprs(day=period_number("run_timestamp", DAY))
    ).agg(
        *named_exprs(
            runs="count(*)",
            total="sum(metric_value)",
            low="min(metric_value)",
            high="max(metric_value)",
        )
    )

    def build_window_mean(start: str, end: str) -> str:
        window = f"PARTITION BY table_name, metric_name ORDER BY day RANGE BETWEEN {start} AND {end}"
        return f"sum(total) OVER ({window}) / sum(runs) OVER ({window})"

    return daily_df.select(
        *SERIES_KEYS,
        *named_exprs(
            run_day="date_from_unix_date(int(day))",
            run_count="runs",
            mean_value="total / runs",
            min_value="low",
            max_value="high",
            previous_mean=build_window_mean("1 PRECEDING", "1 PRECEDING"),
            week_mean=build_window_mean("6 PRECEDING", "CURRENT ROW"),
        ),
    )


def score_history(log_df: DataFrame) -> DataFrame:
    """Compute the score of each quality dimension for every logged summary run."""
    columns = [
        "dimension",
        "run_timestamp",
        "metric_value",
        "threshold_value",
        "passed",
    ]
    metrics_df = latest_attempts(log_df.filter("threshold_value IS NOT NULL"), *columns)
    mean_expr = f"avg({finite_or_null('metric_value')})"
    timeliness_score = f"1 - least(1, try_divide({mean_expr}, avg(threshold_value)))"
    return metrics_df.groupBy("run_id", "table_name", "dimension").agg(
        *named_exprs(
            run_at="min(run_timestamp)",
            avg_score=f"IF(dimension = '{TIMELINESS}', {timeliness_score}, {mean_expr})",
            tests_passed="count_if(passed)",
            total_tests="count(*)",
        )
    )


def drifting_values(
    log_df: DataFrame, baseline_runs: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Return values whose relative deviation from the median of the preceding runs exceeds `tolerance`.

    Timeliness metrics are excluded because they are expected to fluctuate.
    """
    metrics_df = latest_attempts(log_df, "dimension", "run_timestamp", "metric_value")
    metrics_df = metrics_df.filter(
        f"{_HAS_FINITE_VALUE} AND dimension != '{TIMELINESS}'"
    ).drop("dimension", "run_id")
    baseline_df = Series(log_df, SERIES_KEYS, _TIME_ORDER).scan(
        metrics_df, recent=last_values("metric_value", baseline_runs)
    )

    lower, upper = (
        f"get(sort_array(recent), {index})"
        for index in ((baseline_runs - 1) // 2, baseline_runs // 2)
    )
    deviations_df = baseline_df.filter(f"size(recent) = {baseline_runs}").select(
        "id",
        *SERIES_KEYS,
        "run_timestamp",
        *named_exprs(
            expected_value=f"{lower} + ({upper} - {lower}) / 2",
            actual_value="metric_value",
            deviation_percent=deviation_percent("actual_value", "expected_value"),
        ),
    )
    within_tolerance = f"actual_value BETWEEN (1 - {tolerance}) * expected_value AND (1 + {tolerance}) * expected_value"
    return deviations_df.filter(f"expected_value > 0 AND NOT {within_tolerance}")


def missing_runs(log_df: DataFrame) -> DataFrame:
    """Find gaps of consecutive four-hour intervals with no logged monitor run, per table."""
    slot_exprs = named_exprs(slot=period_number("run_timestamp", MONITOR_PERIOD))
    logged_slots_df = (
        log_df.filter("metric_name = 'total_rows'")
        .select("table_name", *slot_exprs)
        .distinct()
    )
    lagged_df = logged_slots_df.selectExpr(
        "*", "lag(slot) OVER (PARTITION BY table_name ORDER BY slot) + 1 AS expected"
    )
    return lagged_df.filter("slot > expected").select(
        "table_name",
        *named_exprs(
            gap_start=period_start("expected", MONITOR_PERIOD),
            gap_end=period_start("slot", MONITOR_PERIOD),
            missed_runs="slot - expected",
        ),
    )


def ratio_values(log_df: DataFrame) -> DataFrame:
    """Return logged ratio metrics with finite values, including retries."""
    ratios_df = log_df.filter(f"{is_ratio('metric_name')} AND {_HAS_FINITE_VALUE}")
    return ratios_df.select("id", *SERIES_KEYS, "run_timestamp", "metric_value")


def alert_transitions(ratios_df: DataFrame) -> DataFrame:
    """Return the `ratio_values` rows where a series breaches its threshold (`raised`) or recovers (`cleared`)."""
    evaluated_df = ratios_df.select(
        "*", *named_exprs(alarming=breaches_threshold("metric_name", "metric_value"))
    )
    lagged_df = Series(ratios_df, SERIES_KEYS, _TIME_ORDER).scan(
        evaluated_df, before=lag_value("alarming")
    )
    transitions_df = lagged_df.filter("alarming != coalesce(before, false)")
    return transitions_df.select(
        *ratios_df.columns, *named_exprs(transition="IF(alarming, 'raised', 'cleared')")
    )
