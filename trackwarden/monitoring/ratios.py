"""Completeness, uniqueness and accuracy ratios used by the monitor, and their alert thresholds."""

from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS
from trackwarden.functions.numbers import exact_ratio, share
from trackwarden.functions.sql import explode_records, named_exprs, literal
from trackwarden.operators.frames import combine_aggregates
from trackwarden.operators.profiles import count_duplicates

# A ratio is logged as passed at or above PASSING_RATIO and triggers an alert below ALERTING_RATIO.
PASSING_RATIO = 0.95
ALERTING_RATIO = 0.90
# Lower is better for the duplicate ratio: it fails and triggers an alert above this threshold.
MAX_DUPLICATE_RATIO = 0.10

_COMPLETENESS_COLUMNS = ("track_name", "genre", "country")


def row_ratios(popularity_column: str = "popularity") -> dict[str, str]:
    """Return six SQL aggregates that measure the completeness and validity of raw or staged rows."""
    return {
        **{
            f"{column}_ratio": share(f"{column} IS NOT NULL")
            for column in _COMPLETENESS_COLUMNS
        },
        "popularity_valid_ratio": share(
            BOUNDS["popularity"].includes(popularity_column)
        ),
        "danceability_valid_ratio": share(
            BOUNDS["audio_feature"].includes("danceability")
        ),
        "energy_valid_ratio": share(BOUNDS["audio_feature"].includes("energy")),
    }


def is_ratio(name_expr: str) -> str:
    return f"contains({name_expr}, 'ratio')"


def is_duplicate_ratio(name_expr: str) -> str:
    return f"contains({name_expr}, 'duplicate')"


def breaches_threshold(name_expr: str, value_expr: str) -> str:
    """Return a SQL predicate that is true when the named ratio breaches its alert threshold."""
    return f"IF({is_duplicate_ratio(name_expr)}, {value_expr} > {MAX_DUPLICATE_RATIO}, {value_expr} < {ALERTING_RATIO})"


def count_threshold_breaches(ratio_columns: list[str]) -> str:
    """Return a SQL expression counting the ratio columns that breach their alert thresholds."""
    return " + ".join(
        f"int({breaches_threshold(literal(column), column)})"
        for column in ratio_columns
    )


def monitor_metrics(fact_df: DataFrame) -> DataFrame:
    """Compute the ten monitoring metrics for the track fact table. An empty table yields no rows."""
    ratios = row_ratios("popularity_score")
    totals_df = combine_aggregates(
        fact_df.agg(
            *named_exprs(tracks="count(*)", keyed="count(track_key)", **ratios)
        ),
        count_duplicates(fact_df, [], "track_key"),
    ).selectExpr("*", "keyed - repeats AS keys")
    metrics = [
        ("Completeness", "total_rows", "tracks"),
        ("Uniqueness", "total_records", "tracks"),
        ("Uniqueness", "unique_records", "keys"),
        ("Uniqueness", "duplicate_ratio", _duplicate_ratio("keys", "tracks")),
        *(
            ("Accuracy" if "valid" in name else "Completeness", name, name)
            for name in ratios
        ),
    ]
    metric_records = [
        {
            "dimension": literal(dimension),
            "table_name": "'fct_tracks'",
            "metric_name": literal(name),
            "metric_value": f"CAST({value_expr} AS DECIMAL(25, 6))",
        }
        for dimension, name, value_expr in metrics
    ]
    passed_expr = f"""CASE WHEN {is_duplicate_ratio("metric_name")} THEN metric_value <= {MAX_DUPLICATE_RATIO}
        WHEN {is_ratio("metric_name")} THEN metric_value >= {PASSING_RATIO} ELSE true END"""
    return (
        totals_df.filter("tracks > 0")
        .select(explode_records(metric_records))
        .select("*", *named_exprs(passed=passed_expr))
    )


def delivery_scorecard(raw: DataFrame) -> DataFrame:
    """Compute quality ratios on raw values for each source file, and count the alert threshold breaches."""
    duplicate_ratio_expr = _duplicate_ratio(
        "count(DISTINCT struct(track_name, artist_name, album_name))", "count(*)"
    )
    ratios = row_ratios() | {"duplicate_ratio": duplicate_ratio_expr}
    file_metrics_df = raw.groupBy("source_file").agg(
        *named_exprs(row_count="count(*)", **ratios)
    )
    return file_metrics_df.select(
        "*", *named_exprs(alert_count=count_threshold_breaches(list(ratios)))
    )


def _duplicate_ratio(distinct_count: str, row_count: str) -> str:
    return exact_ratio(f"{row_count} - {distinct_count}", row_count, 7, 6)
