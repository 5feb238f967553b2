"""Registry of standard reports for a built warehouse. Each reads only stored marts and logs."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwarden.monitoring import (
    alerts,
    anomalies,
    check_log,
    metric_log,
    ratios,
    sla,
    summary,
)
from trackwarden.plans.layers import SEGMENTS_VIEW, read_model
from trackwarden.plans.monitor import REPORTS_TABLE, monitor_history
from trackwarden.reports import correlations, rankings, rollups
from trackwarden.storage.logs import RUN_LOGS, read_recent
from trackwarden.storage.warehouse import Warehouse


class Report(NamedTuple):
    """A report definition: a DataFrame transformation, its input models and its output sort columns."""

    compute: Callable[..., DataFrame]
    models: Sequence[str]
    order: Sequence[str] = ("position",)


_TRACKS = ["fct_tracks"]
_SEGMENTS = [SEGMENTS_VIEW]
_METRICS = ["dq_metrics_summary"]
_METRIC_LOG = ["metric_history"]
_CHECK_LOG = ["check_history"]

REPORTS = {
    # Catalogue analytics
    "top_tracks": Report(rankings.top_tracks, _TRACKS),
    "sample_tracks": Report(rankings.sample_tracks, _TRACKS),
    "popularity_tier_distribution": Report(rankings.popularity_tiers, _TRACKS),
    "genre_audio_averages": Report(rankings.most_danceable_genres, _TRACKS),
    "label_market_share": Report(
        rankings.leading_labels, _TRACKS, ["country", "release_year", "position"]
    ),
    "feature_correlations": Report(
        correlations.feature_correlations, _TRACKS, ["x", "y"]
    ),
    "top_streaming_segments": Report(rankings.top_segments, _SEGMENTS),
    "top_genres_by_streams": Report(rankings.top_genres, _SEGMENTS),
    "streams_by_year": Report(rollups.streams_by_year, _SEGMENTS, ["release_year"]),
    "dimension_listings": Report(
        rankings.dimension_listings,
        ["dim_genres", "dim_artists", "dim_countries"],
        ["listing", "position"],
    ),
    "regional_release_trends": Report(
        rollups.regional_trends,
        [*_TRACKS, "dim_date", "dim_countries", "valid_genres"],
        rollups.TREND_KEYS,
    ),
    # Current data quality
    "quality_overview": Report(summary.status_listing, _METRICS),
    "dimension_scores": Report(summary.dimension_scores, _METRICS, ["dimension"]),
    "metric_status_counts": Report(summary.status_counts, _METRICS, ["total"]),
    "delivery_quality_scorecard": Report(
        ratios.delivery_scorecard, ["tracks_raw"], ["source_file"]
    ),
    "reconcile_layer_counts": Report(
        rollups.reconcile_layers,
        ["tracks_raw", "stage_tracks", *_TRACKS, "fct_streaming_metrics"],
        ["genre"],
    ),
    # Data quality history
    "metric_status_report": Report(
        metric_log.status_report, _METRIC_LOG, ["table_name", "position"]
    ),
    "metric_daily_trend": Report(
        metric_log.daily_trend, _METRIC_LOG, ["table_name", "metric_name", "run_day"]
    ),
    "dimension_score_history": Report(
        metric_log.score_history, _METRIC_LOG, ["run_at", "dimension"]
    ),
    "detect_metric_drift": Report(
        metric_log.drifting_values, _METRIC_LOG, ["run_timestamp", "id"]
    ),
    "detect_missing_runs": Report(
        metric_log.missing_runs, _METRIC_LOG, ["table_name", "gap_start"]
    ),
    "alert_reports_by_run": Report(alerts.reports_by_run, _METRIC_LOG, ["run_id"]),
    "quality_gate_by_run": Report(check_log.gates_by_run, _CHECK_LOG, ["run_id"]),
    "check_failure_streaks": Report(
        check_log.failure_streaks, _CHECK_LOG, ["started_at", "test_name"]
    ),
    "check_reliability": Report(
        check_log.reliability, _CHECK_LOG, ["pass_rate", "test_name"]
    ),
    "monitor_runs": Report(
        monitor_history,
        [REPORTS_TABLE, "sla_history", *_METRIC_LOG, *_CHECK_LOG],
        ["run_at"],
    ),
    "sla_compliance": Report(sla.compliance, ["sla_history"], ["job_name"]),
    "anomaly_backlog": Report(
        anomalies.backlog, ["anomaly_log"], ["anomaly_type", "severity"]
    ),
}


def run_report(
    warehouse: Warehouse, name: str, from_day: date | None = None
) -> DataFrame:
    """Run a report from `REPORTS` and sort its output. If `from_day` is set, read logs only from that day onward."""

    def read_input(model: str) -> DataFrame:
        if from_day and model in RUN_LOGS:
            return read_recent(warehouse, model, from_day)
        return read_model(warehouse, model)

    report = REPORTS[name]
    return report.compute(*map(read_input, report.models)).orderBy(*report.order)
