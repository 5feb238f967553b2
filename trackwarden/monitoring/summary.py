"""Thirteen metrics for the track fact table across six data quality dimensions, with a score per dimension."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS, STALE_HOURS
from trackwarden.functions.numbers import exact_mean, exact_ratio
from trackwarden.functions.sql import explode_records, named_exprs, literal, is_in
from trackwarden.functions.times import HOUR, micros_between
from trackwarden.operators.frames import combine_aggregates
from trackwarden.operators.profiles import count_duplicates

# The only quality dimension where a lower metric value is better.
TIMELINESS = "Timeliness"


class Metric(NamedTuple):
    """A ratio metric and its threshold. The numerator is the aggregate column named after the metric."""

    dimension: str
    name: str
    threshold: float
    denominator: str = "tracks"


# Metric definitions and thresholds.
METRICS = (
    Metric("Completeness", "track_name_completeness", 0.95),
    Metric("Completeness", "genre_completeness", 0.90),
    Metric("Completeness", "country_completeness", 0.85),
    Metric("Accuracy", "popularity_in_range", 0.999),
    Metric("Accuracy", "audio_features_valid", 0.999),
    Metric("Accuracy", "tempo_reasonable", 0.95),
    Metric("Consistency", "genre_fk_valid", 0.99),
    Metric("Consistency", "country_fk_valid", 0.99),
    Metric(TIMELINESS, "data_freshness_hours", STALE_HOURS, denominator=f"{HOUR}L"),
    Metric("Validity", "popularity_tier_valid", 1),
    Metric("Validity", "streaming_counts_positive", 1),
    Metric("Validity", "release_year_valid", 0.95, denominator="dated_tracks"),
    Metric("Uniqueness", "track_id_unique", 1),
)

# The predicate a track must satisfy to be included in each count.
_COUNT_CONDITIONS = {
    "tracks": "true",
    "keyed_tracks": "track_key IS NOT NULL",
    "dated_tracks": "release_year IS NOT NULL",
    "track_name_completeness": "track_name IS NOT NULL",
    "genre_completeness": "genre IS NOT NULL",
    "country_completeness": "country IS NOT NULL",
    "popularity_in_range": BOUNDS["popularity"].includes("popularity_score"),
    "audio_features_valid": " AND ".join(
        BOUNDS["audio_feature"].includes(feature)
        for feature in ("danceability", "energy", "valence")
    ),
    "tempo_reasonable": BOUNDS["tempo"].includes("tempo_bpm"),
    "popularity_tier_valid": is_in(
        "popularity_tier", ["Very Popular", "Popular", "Moderate", "Low", "Very Low"]
    ),
    "streaming_counts_positive": BOUNDS["streams"].includes("streaming_counts"),
    "release_year_valid": BOUNDS["release_year"].includes("release_year"),
}


def metric_summary(
    fact_df: DataFrame,
    genres_df: DataFrame,
    countries_df: DataFrame,
    run_at: datetime,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return one row per metric, evaluated before rounding. With no data, `metric_value` and `passed` are null.

    The fact table is pre-aggregated by genre and country before it is joined to the two dimension tables.
    """
    count_exprs = {
        name: f"count_if({condition})" for name, condition in _COUNT_CONDITIONS.items()
    }
    counts_df = (
        fact_df.groupBy("genre_sk", "country_sk")
        .agg(*named_exprs(**count_exprs, latest="max(source_loaded_at)"))
        .join(
            genres_df.selectExpr("genre_sk", "true AS known_genre"), "genre_sk", "left"
        )
        .join(
            countries_df.selectExpr("country_sk", "true AS known_country"),
            "country_sk",
            "left",
        )
    )
    total_exprs = named_exprs(
        **{name: f"sum({name})" for name in count_exprs},
        genre_fk_valid="sum(IF(genre_sk IS NULL OR known_genre, tracks, 0))",
        country_fk_valid="sum(IF(country_sk IS NULL OR known_country, tracks, 0))",
        data_freshness_hours=micros_between("max(latest)", literal(run_at)),
    )
    totals_df = combine_aggregates(
        counts_df.agg(*total_exprs), count_duplicates(fact_df, [], "track_key")
    )
    totals_df = totals_df.selectExpr("*", "keyed_tracks - repeats AS track_id_unique")

    metric_records = [
        {
            "dimension": literal(metric.dimension),
            "metric_name": literal(metric.name),
            "numerator": f"CAST({metric.name} AS DECIMAL(20, 0))",
            "denominator": f"nullif({metric.denominator}, 0)",
            "threshold": f"CAST({metric.threshold} AS DECIMAL(6, 3))",
        }
        for metric in metrics
    ]
    margin = "numerator - threshold * denominator"
    return totals_df.select(explode_records(metric_records)).select(
        *named_exprs(
            dimension="dimension",
            table_name="'fct_tracks'",
            metric_name="metric_name",
            metric_value=exact_ratio("numerator", "denominator", 14, 4),
            threshold_value="threshold",
            passed=f"IF(dimension = '{TIMELINESS}', {margin} <= 0, {margin} >= 0)",
        )
    )


def dimension_scores(summary: DataFrame) -> DataFrame:
    """Return one score per quality dimension (higher is better), with counts of passing and failing metrics.

    The timeliness score is the remaining fraction of the maximum allowed data age.
    """
    max_age = "sum(threshold_value) * CAST(count(metric_value) AS DECIMAL(4, 0))"
    actual_age = "sum(metric_value) * CAST(count(*) AS DECIMAL(4, 0))"
    timeliness_score = f"coalesce({exact_ratio(f'greatest({max_age} - {actual_age}, 0)', max_age, 14, 4)}, 0)"
    return summary.groupBy("dimension").agg(
        *named_exprs(
            avg_score=f"IF(dimension = '{TIMELINESS}', {timeliness_score}, {mean_value()})",
            tests_passed="count_if(passed)",
            tests_failed="count_if(NOT passed)",
            total_tests="count(*)",
        )
    )


def mean_value() -> str:
    """Return a SQL aggregate for the mean `metric_value` of summary rows, to four decimal places."""
    return exact_mean("metric_value", 14, 4, "DECIMAL(14, 4)")


def status_listing(metrics_df: DataFrame) -> DataFrame:
    """Return each metric's pass/fail status, with per-table row numbers in dimension and failures-first order.

    `dimension_label` is populated only on the first row of each dimension, for display in reports.
    """
    report_window = "PARTITION BY table_name ORDER BY dimension, metric_name"
    failed_first_window = (
        "PARTITION BY table_name ORDER BY passed IS TRUE, dimension, metric_name"
    )
    return metrics_df.select(
        "table_name",
        "dimension",
        "metric_name",
        *named_exprs(
            dimension_label=f"IF(dimension = lag(dimension) OVER ({report_window}), '', dimension)",
            score="metric_value",
            threshold="threshold_value",
            status="IF(passed, 'PASS', 'FAIL')",
            position=f"row_number() OVER ({report_window})",
            failed_first_position=f"row_number() OVER ({failed_first_window})",
        ),
    )


def status_counts(summary: DataFrame) -> DataFrame:
    """Return a single row with the passing, failing and total metric counts."""
    return summary.agg(
        *named_exprs(
            passing="count_if(passed)", failing="count_if(NOT passed)", total="count(*)"
        )
    )
