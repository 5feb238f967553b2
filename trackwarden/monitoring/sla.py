"""Freshness SLA for the daily catalogue load: current status and historical compliance."""

from datetime import datetime

from pyspark.sql import DataFrame

from trackwarden.config import FRESH_HOURS
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.functions.times import (
    MINUTE,
    parse_time_of_day_micros,
    hours_between,
    micros_of_day,
    exceeds_hours,
    rounded_hours_between,
    whole_periods,
)
from trackwarden.operators.series import Series, count_before

# Sentinel age reported for a fact table that has never been loaded.
NEVER_LOADED_HOURS = 999


def sla_status(
    fact_df: DataFrame, run_at: datetime, sla_hours: int = FRESH_HOURS
) -> DataFrame:
    """Return exactly one row with the track fact table's latest load time, its age and whether the SLA is met."""
    now = literal(run_at)
    return fact_df.agg(*named_exprs(latest_load="max(source_loaded_at)")).select(
        "latest_load",
        *named_exprs(
            hours_since_load=f"coalesce({rounded_hours_between('latest_load', now)}, {NEVER_LOADED_HOURS})",
            sla_hours=literal(sla_hours),
            sla_met=f"({exceeds_hours('latest_load', now, sla_hours)}) IS FALSE",
        ),
    )


def compliance(log_df: DataFrame) -> DataFrame:
    """Summarise the SLA log per job: compliance rate, longest breach, maximum staleness and load delays."""
    delay_micros = f"({micros_of_day('actual_completion_time')} - {parse_time_of_day_micros('expected_completion_time')})"
    delays_df = log_df.select(
        "*", *named_exprs(minutes_late=whole_periods(delay_micros, MINUTE))
    )
    job_stats_df = delays_df.groupBy("job_name").agg(
        *named_exprs(
            met_count="count_if(sla_met)",
            missed_count="count_if(NOT sla_met)",
            unknown_count="count_if(sla_met IS NULL)",
            compliance="try_divide(count_if(sla_met), count(sla_met))",
            max_hours_stale=f"max({hours_between('actual_completion_time', 'created_at')})",
            max_deviation_minutes="max(minutes_late)",
            late_loads="count(DISTINCT IF(minutes_late > 0, actual_completion_time, NULL))",
        )
    )
    columns = """
        job_name met_count missed_count unknown_count compliance longest_breach
        max_hours_stale max_deviation_minutes late_loads
    """.split()
    return (
        job_stats_df.join(_longest_breaches(log_df), "job_name", "left")
        .fillna(0, ["longest_breach"])
        .select(columns)
    )


def _longest_breaches(log_df: DataFrame) -> DataFrame:
    """Return the length of each job's longest streak of consecutive SLA misses.

    Uses gaps-and-islands grouping: misses preceded by the same number of passing checks belong to one breach.
    """
    evaluated_df = log_df.filter("sla_met IS NOT NULL").select(
        "job_name", "created_at", "id", "sla_met"
    )
    islands_df = Series(log_df, ["job_name"], ["created_at", "id"]).scan(
        evaluated_df, breach=count_before("sla_met")
    )
    breaches_df = islands_df.filter("NOT sla_met").groupBy("job_name", "breach").count()
    return breaches_df.groupBy("job_name").agg(
        *named_exprs(longest_breach="max(count)")
    )
