"""Data quality checks on raw and staged tracks, read from a directory of input tables.

Suites that require built marts are in `plans.queries`. Failing rows are written to a temporary warehouse.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trackwarden.checks import audits, distributions
from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.impact import compare_check_settings
from trackwarden.checks.rules import RULES_STORE, run_rules
from trackwarden.checks.spec import Check, catalog_checks
from trackwarden.checks.suite import CHECK_RESULT_COLUMNS, CheckSuite
from trackwarden.config import BOUNDS, DEFAULT_RUN, Run
from trackwarden.functions.sql import named_exprs
from trackwarden.models.inputs import read_staged_tracks, read_deduplicated_tracks
from trackwarden.operators.frames import union_with_label
from trackwarden.operators.selection import top_k
from trackwarden.sources.schemas import SOURCE_COLUMNS
from trackwarden.sources.tables import read_table, read_tables
from trackwarden.storage.warehouse import Warehouse

SOURCE_TABLES = ("tracks_raw", "track_reloads")

# Default reference time for freshness checks: noon on the day before the default run.
DEFAULT_FRESHNESS_TIME = datetime(2025, 12, 1, 12, tzinfo=UTC)

# Settings for a much larger and older catalog that is loaded daily.
PROPOSED_SETTINGS = """
    [settings]
    min_row_count = 5_000
    max_row_count = 10_000_000_000
    max_freshness_hours = 24
    release_year_min = 1990
    release_year_max = 2026
    tempo_min = 30
    tempo_max = 260
    loudness_min = -40
    loudness_max = 0
    popularity_min = 1
    popularity_max = 100
    normalized_feature_min = -0.001
    normalized_feature_max = 1.001
"""


def source_check_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the null, length, range, cardinality and distribution checks on the raw tracks."""
    tables = read_tables(spark, data_dir, "tracks_raw")
    return (
        CheckSuite(catalog_checks("source"), tables, run.run_at)
        .results()
        .select(*CHECK_RESULT_COLUMNS)
    )


def staging_check_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the key, row count, recency, range and label checks on the staged tracks."""
    tables = {"stage_tracks": run.stamp(read_staged_tracks(spark, data_dir))}
    return (
        CheckSuite(catalog_checks("staging"), tables, run.run_at)
        .results()
        .select(*CHECK_RESULT_COLUMNS)
    )


def check_settings_impact(
    spark: SparkSession,
    data_dir: str,
    proposal: str = PROPOSED_SETTINGS,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare results under the default and proposed thresholds for each check that uses a named setting."""
    # The settings only constrain the row counts of these two models, and the fact has one row per deduplicated track.
    row_count_tables = dict.fromkeys(
        ["dedup_tracks", "fct_tracks"],
        read_deduplicated_tracks(spark, data_dir, ["popularity_score"]),
    )
    return compare_check_settings(
        {"stage_tracks": read_staged_tracks(spark, data_dir), **row_count_tables},
        proposal,
        run.run_at,
    )


def run_declared_checks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the user-defined rules in `check_rules` and return one result per rule."""
    rules_df = read_table(spark, data_dir, "check_rules")
    store = FailureStore(Warehouse.temporary(spark), RULES_STORE)
    return run_rules(
        rules_df, read_tables(spark, data_dir, *SOURCE_TABLES), store, run.run_at
    ).drop("problem")


def store_source_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every raw row that fails a source check, labeled with that check."""
    failures_df = _store_source_failures(
        spark, data_dir, FailureStore(Warehouse.temporary(spark))
    )
    check_cols = named_exprs(
        kind="check_kind", column_name="check_column", severity="check_severity"
    )
    return failures_df.select(
        *check_cols,
        "track_id",
        "track_name",
        "artist_name",
        "source_file",
        "tested_value"
    )


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failure tables written by the source checks, with row counts and sample track IDs."""
    store = FailureStore(Warehouse.temporary(spark))
    _store_source_failures(spark, data_dir, store)
    return store.summary().drop("check_name")


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged tracks with invalid audio features, release years, stream counts or tempo."""
    failures_df = FailureStore(Warehouse.temporary(spark)).store_failing_rows(
        "stage_tracks",
        read_staged_tracks(spark, data_dir),
        catalog_checks("business_rules"),
    )
    # A stream count can exceed the precision of the double in `tested_value`.
    value_expr = """IF(tested_column = 'streaming_counts',
        CAST(streaming_counts AS DECIMAL(23, 4)), CAST(tested_value AS DECIMAL(23, 4)))"""
    violation_cols = named_exprs(
        column_name="tested_column",
        tested_value=value_expr,
        violation_type="failure_reason",
    )
    return failures_df.select(
        *named_exprs(rule="check_column"), "track_key", "track_name", *violation_cols
    )


def top_failing_rows(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most popular staged tracks with a null album name, so they can be fixed first."""
    failures_df = FailureStore(Warehouse.temporary(spark)).store_failing_rows(
        "stage_tracks",
        read_staged_tracks(spark, data_dir),
        [Check("stage_tracks", "not_null", ("album_name",))],
    )
    track_cols = ["track_name", "artists", "genre", "country"]
    return top_k(
        failures_df.select(*track_cols, "popularity_score"),
        ["popularity_score DESC", *track_cols],
        count,
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate track IDs and duplicate (title, artist, album) combinations in the raw tracks."""
    raw_df = read_table(spark, data_dir, "tracks_raw")
    key_cols = ["track_name", "artist_name", "album_name"]
    duplicates = {
        "unique": audits.find_duplicate_keys(
            raw_df.filter("track_id IS NOT NULL"), ["track_id"]
        ),
        "unique_combination": audits.find_duplicate_keys(raw_df, key_cols),
    }
    return union_with_label("check_name", duplicates).select(
        "check_name", "track_id", *key_cols, "row_count"
    )


def check_accepted_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged genres that are missing from the genre lookup, with their track counts."""
    lookup_df = read_table(spark, data_dir, "valid_genres")
    return audits.find_unmatched_values(
        read_staged_tracks(spark, data_dir), "genre", lookup_df, "genre_name"
    )


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that are null or not in the lookup, and reloaded tracks and labels not in the raw table."""
    raw_df, reloads_df, countries_df = read_tables(
        spark, data_dir, *SOURCE_TABLES, "valid_countries"
    ).values()
    orphans = {
        "country": audits.find_orphaned_values(
            raw_df, "country", countries_df, "country_code", allow_null=False
        ),
        "track": audits.find_orphaned_values(
            reloads_df, "track_id", raw_df, "track_id"
        ),
        "label": audits.find_orphaned_values(reloads_df, "label", raw_df, "label"),
    }
    reason = named_exprs(failure_reason="'Foreign key not found in parent table'")
    return union_with_label("relation", orphans).select("*", *reason)


def check_value_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range raw values, with a failure reason. Popularity and energy must also be non-null."""
    checks = [
        Check(
            "tracks_raw",
            "between",
            ("popularity",),
            bounds=BOUNDS["popularity"],
            allow_null=False,
        ),
        Check(
            "tracks_raw",
            "between",
            ("energy",),
            bounds=BOUNDS["audio_feature"],
            allow_null=False,
        ),
        Check("tracks_raw", "between", ("tempo",), bounds=BOUNDS["tempo"]),
        Check("tracks_raw", "between", ("loudness",), bounds=BOUNDS["loudness"]),
    ]
    return audits.find_out_of_range_values(
        read_table(spark, data_dir, "tracks_raw"), checks
    ).selectExpr(
        "tested_column AS column_name",
        "track_id",
        "tested_value",
        "min_bound",
        "max_bound",
        "failure_reason",
    )


def check_completeness_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source column of the catalog and the reloads against a 95% completeness threshold."""
    tables = read_tables(spark, data_dir, *SOURCE_TABLES)
    results = {
        name: audits.completeness(df, list(SOURCE_COLUMNS))
        for name, df in tables.items()
    }
    return union_with_label("table_name", results)


def check_source_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = DEFAULT_FRESHNESS_TIME
) -> DataFrame:
    """Check the age of each supplier feed's latest load: warn after 24 hours, error after 48."""
    tables = read_tables(spark, data_dir, *SOURCE_TABLES)
    results = {
        name: audits.check_feed_freshness(df, checked_at) for name, df in tables.items()
    }
    return union_with_label("table_name", results)


def check_distribution_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact means and quantiles for the source distribution checks, overall and per genre."""
    checks = [
        check
        for check in catalog_checks("source")
        if check.kind in distributions.DISTRIBUTION_KINDS
    ]
    return distributions.compute_statistics_by_genre(
        read_table(spark, data_dir, "tracks_raw"), checks
    )


def approx_distinct_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the raw string columns, overall and per genre."""
    columns = [
        "track_id",
        "track_name",
        "artist_name",
        "album_name",
        "country",
        "label",
    ]
    return distributions.estimate_distinct_counts(
        read_table(spark, data_dir, "tracks_raw"), columns
    )


def approx_quantile_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of the raw numeric columns."""
    columns = [
        "energy",
        "danceability",
        "instrumentalness",
        "tempo",
        "loudness",
        "popularity",
        "stream_count",
    ]
    raw_df = read_table(spark, data_dir, "tracks_raw")
    return distributions.estimate_quantiles(raw_df, columns, [1, 25, 50, 75, 99])


def _store_source_failures(
    spark: SparkSession, data_dir: str, store: FailureStore
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "tracks_raw")
    return store.store_failing_rows("tracks_raw", raw_df, catalog_checks("source"))
