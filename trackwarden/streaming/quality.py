"""Data quality monitoring streams: windowed ratios, feed freshness gaps and alerts on logged ratios.

None of them uses a watermark. Late data must update the results no matter how late it arrives, and their state is
small: one row per window, or per feed and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from trackwarden.config import FRESH_HOURS, STALE_HOURS
from trackwarden.functions.sql import named_exprs
from trackwarden.functions.text import extract_feed
from trackwarden.functions.times import (
    DAY,
    HOUR,
    exceeds_hours,
    period_number,
    rounded_hours_between,
)
from trackwarden.monitoring.metric_log import (
    SERIES_KEYS,
    alert_transitions,
    ratio_values,
)
from trackwarden.monitoring.ratios import count_threshold_breaches, row_ratios
from trackwarden.operators.selection import keep_first
from trackwarden.storage.scratch import materialized
from trackwarden.storage.warehouse import Warehouse
from trackwarden.streaming.sink import create_upsert_writer, create_warehouse_writer

WINDOWS_TABLE = "quality_windows"
LOAD_SPANS_TABLE = "feed_load_spans"
GAPS_TABLE = "freshness_gaps"
RATIOS_TABLE = "logged_ratios"
TRANSITIONS_TABLE = "alert_transitions"


def quality_windows(
    reloads: DataFrame, warehouse: Warehouse, length: str = "4 hours"
) -> DataStreamWriter:
    """Maintain completeness and accuracy metrics for the rows loaded in each tumbling window."""
    ratios = row_ratios()
    windows_df = (
        reloads.groupBy(window("loaded_at", length))
        .agg(*named_exprs(row_count="count(*)", **ratios))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
            f"{count_threshold_breaches(list(ratios))} > 0 AS has_alert",
        )
    )
    return create_upsert_writer(windows_df, warehouse, WINDOWS_TABLE, ["window_start"])


def freshness_gaps(reloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of gaps between a feed's loads that exceed the freshness threshold.

    Such a gap cannot fit within a single period of that length, so only the first and last load of each period
    are needed. A feed's gaps are recomputed whenever one of its periods changes.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with materialized(batch_df) as changed_df:
            warehouse.upsert(
                LOAD_SPANS_TABLE, changed_df, ["feed", "period"], label=label
            )
            feeds_df = changed_df.select("feed")
            gaps_df = _find_freshness_gaps(
                warehouse.read(LOAD_SPANS_TABLE).join(feeds_df, "feed", "left_semi")
            )
            existing_df = (
                warehouse.read(GAPS_TABLE)
                if warehouse.exists(GAPS_TABLE)
                else gaps_df.limit(0)
            )
            invalidated_df = existing_df.join(feeds_df, "feed", "left_semi")
            warehouse.upsert(
                GAPS_TABLE,
                gaps_df,
                ["feed", "gap_start"],
                removed=invalidated_df,
                label=label,
            )

    group_keys = named_exprs(
        feed=extract_feed("source_file"),
        period=period_number("loaded_at", FRESH_HOURS * HOUR),
    )
    spans_df = reloads.groupBy(*group_keys).agg(
        *named_exprs(first_load="min(loaded_at)", last_load="max(loaded_at)")
    )
    return create_warehouse_writer(spans_df, warehouse, GAPS_TABLE, write_batch)


def metric_alerts(metric_log_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of alert transitions, where a logged ratio breached its threshold or recovered.

    Each series in a batch is recomputed from its earliest row in that batch. The last transition before that point
    provides the initial state, so an on-time batch neither reads old values nor rewrites old transitions.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        time_bounds = named_exprs(
            since="min(run_timestamp)", until="max(run_timestamp)"
        )
        with materialized(
            batch_df.groupBy(*SERIES_KEYS).agg(*time_bounds)
        ) as bounds_df:
            epoch_days = bounds_df.selectExpr(
                period_number("min(since)", DAY), period_number("max(until)", DAY)
            ).first()
            first_day, last_day = (
                date(1970, 1, 1) + timedelta(day or 0) for day in epoch_days
            )
            warehouse.append(RATIOS_TABLE, batch_df, label, last_day)
            _recompute_transitions(
                warehouse,
                warehouse.read(RATIOS_TABLE, first_day),
                bounds_df.drop("until"),
                label,
            )

    return create_warehouse_writer(
        ratio_values(metric_log_df), warehouse, TRANSITIONS_TABLE, write_batch
    )


def _recompute_transitions(
    warehouse: Warehouse, recent_df: DataFrame, bounds_df: DataFrame, label: str
) -> None:
    """Recompute transitions from recent values for each series in `bounds_df`, starting at its `since` timestamp."""
    values_df = recent_df.join(bounds_df, SERIES_KEYS).filter("run_timestamp >= since")

    existing_df = (
        warehouse.read(TRANSITIONS_TABLE)
        if warehouse.exists(TRANSITIONS_TABLE)
        else recent_df.limit(0)
    )
    history_df = existing_df.drop("transition").join(bounds_df, SERIES_KEYS)
    prior_state_df = keep_first(
        history_df.filter("run_timestamp < since"),
        SERIES_KEYS,
        ["run_timestamp DESC", "id DESC"],
    )
    recomputed_df = alert_transitions(values_df.unionByName(prior_state_df)).filter(
        "run_timestamp >= since"
    )
    invalidated_df = history_df.filter("run_timestamp >= since")
    warehouse.upsert(
        TRANSITIONS_TABLE,
        recomputed_df.select(*recent_df.columns, "transition"),
        ["id"],
        invalidated_df,
        label,
    )


def _find_freshness_gaps(spans_df: DataFrame) -> DataFrame:
    gaps_df = spans_df.selectExpr(
        "feed",
        "lag(last_load) OVER (PARTITION BY feed ORDER BY period) AS gap_start",
        "first_load AS gap_end",
    )
    gap_cols = named_exprs(
        gap_hours=rounded_hours_between("gap_start", "gap_end"),
        status=f"IF({exceeds_hours('gap_start', 'gap_end', STALE_HOURS)}, 'error', 'warn')",
    )
    return gaps_df.filter(exceeds_hours("gap_start", "gap_end", FRESH_HOURS)).select(
        "*", *gap_cols
    )
