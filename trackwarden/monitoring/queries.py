"""Quality metric and monitoring log queries over a directory of input tables.

Queries that write output use a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import DEFAULT_RUN, RUN_METADATA_COLUMNS, Run
from trackwarden.functions.sql import named_exprs
from trackwarden.models.inputs import read_deduplicated_tracks
from trackwarden.models.publishing import publish
from trackwarden.monitoring import alerts, metric_log, ratios, sla, summary
from trackwarden.sources.tables import read_table
from trackwarden.storage.scratch import materialize
from trackwarden.storage.warehouse import Warehouse


def dq_metrics_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score the track fact table on thirteen metrics across six quality dimensions."""
    metrics_df = _metric_summary(spark, data_dir, run)
    return publish(
        Warehouse.temporary(spark), "dq_metrics_summary", metrics_df, run
    ).drop(*RUN_METADATA_COLUMNS)


def dimension_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return one score per quality dimension, with counts of passing and failing metrics."""
    return summary.dimension_scores(_metric_summary(spark, data_dir, run))


def metric_status_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return a single row counting the catalogue's passing and failing quality metrics."""
    return summary.status_counts(_metric_summary(spark, data_dir, run))


def quality_overview(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return a pass/fail report of the thirteen quality metrics, with default and failures-first sort positions."""
    return summary.status_listing(_metric_summary(spark, data_dir, run))


def delivery_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality ratios per source file to identify bad deliveries."""
    return ratios.delivery_scorecard(read_table(spark, data_dir, "tracks_raw"))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's compliance with its freshness SLA and daily deadline."""
    return sla.compliance(read_table(spark, data_dir, "sla_history"))


def metric_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail status of the latest quality metrics for every monitored table."""
    return metric_log.status_report(read_table(spark, data_dir, "metric_history"))


def metric_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged metric's daily trend, with the previous day's mean and a seven-day rolling mean."""
    return metric_log.daily_trend(read_table(spark, data_dir, "metric_history"))


def dimension_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality dimension scores for every logged summary run."""
    return metric_log.score_history(read_table(spark, data_dir, "metric_history"))


def detect_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged metric values that deviate from their recent baseline."""
    return metric_log.drifting_values(read_table(spark, data_dir, "metric_history"))


def detect_missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each table's four-hourly monitor runs."""
    return metric_log.missing_runs(read_table(spark, data_dir, "metric_history"))


def alert_reports_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert report for every logged monitor run and return the saved table."""
    reports_df = alerts.reports_by_run(read_table(spark, data_dir, "metric_history"))
    return Warehouse.temporary(spark).replace("alert_reports_by_run", reports_df)


def _metric_summary(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Compute the metric summary, building only the fact columns and the two dimension keys it requires."""
    columns = """
        track_key track_name genre country release_year danceability energy valence tempo_bpm
        popularity_score popularity_tier streaming_counts loaded_at
    """.split()
    # The natural key identifies a dimension member just as well as its hashed surrogate key.
    aliases = named_exprs(
        genre_sk="genre", country_sk="country", source_loaded_at="loaded_at"
    )
    fact_df = materialize(read_deduplicated_tracks(spark, data_dir, columns)).select(
        "*", *aliases
    )
    genres_df, countries_df = (
        fact_df.select(key).distinct() for key in ("genre_sk", "country_sk")
    )
    return summary.metric_summary(fact_df, genres_df, countries_df, run.run_at)
