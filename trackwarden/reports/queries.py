"""Catalogue reports computed from a directory of input tables.

Each report builds only the mart columns it needs. `plans.reporting` runs the same reports on the
stored marts of a warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import DEFAULT_RUN, Run
from trackwarden.models.artists import artist_measures, split_credits
from trackwarden.models.dimensions import build_date_dimension
from trackwarden.models.enrichment import with_genre_rankings
from trackwarden.models.facts import SEGMENT_KEYS, segment_totals, with_surrogate_keys
from trackwarden.models.inputs import read_staged_tracks, read_deduplicated_tracks
from trackwarden.models.measures import aggregate_measures
from trackwarden.reports import correlations, rankings, rollups
from trackwarden.sources.tables import read_table
from trackwarden.storage.scratch import materialize

_SCORES = ["popularity_score", "streaming_counts"]


def top_streaming_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 segments (genre, country, release year) by total streams."""
    return rankings.top_segments(_segments(spark, data_dir))


def top_genres_by_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by total streams."""
    return rankings.top_genres(_segments(spark, data_dir))


def streams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total streams and track counts for each release year from 2015 to 2025."""
    return rollups.streams_by_year(_segments(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tracks by stream count."""
    return rankings.top_tracks(
        read_deduplicated_tracks(spark, data_dir, rankings.TOP_TRACK_COLUMNS)
    )


def sample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 20 tracks."""
    return rankings.sample_tracks(
        read_deduplicated_tracks(spark, data_dir, rankings.SAMPLE_COLUMNS)
    )


def popularity_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tracks across the five popularity tiers."""
    return rankings.popularity_tiers(
        read_deduplicated_tracks(spark, data_dir, ["popularity_tier"])
    )


def genre_audio_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by mean danceability, with their mean audio features."""
    tracks = read_deduplicated_tracks(
        spark, data_dir, ["genre", "danceability", "energy", "valence", "tempo_bpm"]
    )
    return rankings.most_danceable_genres(tracks)


def dimension_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 genres by track count, the top 15 artists by streams and all countries by track count."""
    tracks = materialize(
        read_deduplicated_tracks(
            spark, data_dir, ["track_key", "artists", "genre", "country", *_SCORES]
        )
    )
    return rankings.dimension_listings(
        aggregate_measures(
            tracks, ["genre"], rankings.LISTING_MEASURES
        ).withColumnRenamed("genre", "genre_name"),
        artist_measures(split_credits(tracks), rankings.LISTING_MEASURES),
        aggregate_measures(
            tracks, ["country"], rankings.LISTING_MEASURES
        ).withColumnRenamed("country", "country_code"),
    )


def label_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 record labels by streams for each country and release year."""
    tracks = read_deduplicated_tracks(
        spark, data_dir, ["country", "release_year", "record_label", "streaming_counts"]
    )
    return rankings.leading_labels(tracks)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between audio features, popularity and streams for tracks with non-null danceability."""
    return correlations.feature_correlations(
        read_deduplicated_tracks(spark, data_dir, correlations.CORRELATED_COLUMNS)
    )


def regional_release_trends(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate releases, streams and hits by region, genre category, year and season."""
    columns = ["track_key", *SEGMENT_KEYS, "release_month", "record_label", *_SCORES]
    fact = with_surrogate_keys(
        with_genre_rankings(
            materialize(read_deduplicated_tracks(spark, data_dir, columns))
        )
    )
    regions = read_table(spark, data_dir, "valid_countries").selectExpr(
        "md5(country_code) AS country_sk", "region"
    )
    genres = read_table(spark, data_dir, "valid_genres")
    return rollups.regional_trends(
        fact, build_date_dimension(spark, run.run_at), regions, genres
    )


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across layers for each genre, including the rows dropped at each step."""
    tracks = read_deduplicated_tracks(spark, data_dir, [*SEGMENT_KEYS, *_SCORES])
    raw = read_table(spark, data_dir, "tracks_raw")
    return rollups.reconcile_layers(
        raw, read_staged_tracks(spark, data_dir), tracks, segment_totals(tracks)
    )


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_totals(
        read_deduplicated_tracks(spark, data_dir, [*SEGMENT_KEYS, *_SCORES])
    )
