"""Standalone queries that compute each model from a directory of input tables.

Marts are published to a temporary warehouse and read back. `plans.build` builds all of them together in a
persistent warehouse.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import DEFAULT_RUN, RUN_METADATA_COLUMNS, Bounds, Run
from trackwarden.models import artists, dedup, dimensions, enrichment, facts
from trackwarden.models.dedup import TRACK_COLUMNS
from trackwarden.models.inputs import read_staged_tracks, read_deduplicated_tracks
from trackwarden.models.measures import MEASURE_INPUT_COLUMNS, aggregate_measures
from trackwarden.models.publishing import TRACK_FACT, publish
from trackwarden.models.staging import register_staged_view, stage
from trackwarden.operators.comparison import compare_builds, repartition_for_comparison
from trackwarden.operators.frames import union_with_label, run_concurrently, union_all
from trackwarden.sources.tables import read_table
from trackwarden.storage.scratch import materialize
from trackwarden.storage.warehouse import Warehouse

# Example analyst filters on the track fact, as keyword arguments for `facts.filter_tracks`.
FILTER_REQUESTS = {
    "genre": {"genres": ["fogjazz"]},
    "country": {"countries": ["XD"]},
    "tier": {"tiers": ["Very Popular"]},
    "year": {"years": Bounds(2018, 2018)},
    "combined": {
        "genres": ["glasspop", "brickrock"],
        "countries": ["XA", "XB"],
        "tiers": ["Moderate", "Popular"],
        "years": Bounds(2020, 2025),
    },
}


def stage_tracks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Trim, cast and add keys to the raw tracks that have a title, and register the `stage_tracks` view."""
    return register_staged_view(read_table(spark, data_dir, "tracks_raw"), run).drop(
        *RUN_METADATA_COLUMNS
    )


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular record for each track, with its duplicate count."""
    return dedup.deduplicate(read_staged_tracks(spark, data_dir))


def link_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the source ids of the same track, linking transitively across reissues and corrected titles."""
    return dedup.link_source_ids(read_staged_tracks(spark, data_dir))


def classify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's labels for streams, release period, audio profile, loudness, danceability and mood."""
    measures = "streaming_counts release_year energy danceability instrumentalness valence loudness_db".split()
    tracks = read_deduplicated_tracks(spark, data_dir, [*TRACK_COLUMNS, *measures])
    return enrichment.classify(tracks).drop(*measures)


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each track by popularity within its genre and by streams across the catalogue."""
    score_columns = ["popularity_score", "streaming_counts"]
    tracks = materialize(
        read_deduplicated_tracks(
            spark, data_dir, [*TRACK_COLUMNS, "genre", *score_columns]
        )
    )
    return (
        enrichment.with_rankings(tracks)
        .drop(*score_columns)
        .selectExpr("* EXCEPT (is_genre_hit)", "is_genre_hit")
    )


def approx_streaming_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's catalogue-wide streaming percentile to within half a point, without sorting the tracks."""
    tracks = materialize(
        read_deduplicated_tracks(spark, data_dir, [*TRACK_COLUMNS, "streaming_counts"])
    )
    return enrichment.with_estimated_streaming_percentile(tracks)


def split_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track and credited artist."""
    return artists.split_credits(
        read_deduplicated_tracks(spark, data_dir, TRACK_COLUMNS)
    )


def parse_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career measures and tiers for every spelling of every credited artist."""
    return artists.artist_careers(
        read_deduplicated_tracks(spark, data_dir, ["artists", *artists.CAREER_INPUTS])
    )


def canonical_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent spelling of each artist's name."""
    return artists.canonical_names(
        read_deduplicated_tracks(spark, data_dir, ["artists"])
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists that are connected, directly or transitively, by shared credits."""
    return artists.collaboration_groups(
        read_deduplicated_tracks(spark, data_dir, ["artists"])
    )


def dim_artists(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the artist dimension."""
    return _publish_to_temp_warehouse(
        "dim_artists",
        dimensions.build_artist_dimension(parse_artists(spark, data_dir)),
        run,
    )


def dim_genres(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build the genre dimension."""
    tracks = enrichment.classify(_read_genre_ranked_tracks(spark, data_dir))
    return _publish_to_temp_warehouse(
        "dim_genres", dimensions.build_genre_dimension(tracks), run
    )


def dim_labels(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build the record label dimension."""
    return _publish_to_temp_warehouse(
        "dim_labels",
        dimensions.build_label_dimension(_read_genre_ranked_tracks(spark, data_dir)),
        run,
    )


def dim_countries(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the country dimension, with names and regions from the lookup table."""
    tracks = read_deduplicated_tracks(spark, data_dir, MEASURE_INPUT_COLUMNS)
    lookup = read_table(spark, data_dir, "valid_countries")
    return _publish_to_temp_warehouse(
        "dim_countries", dimensions.build_country_dimension(tracks, lookup), run
    )


def dim_date(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build the date dimension at month grain. The current year is taken from the latest load timestamp."""
    (epoch_seconds,) = (
        read_table(spark, data_dir, "tracks_raw")
        .selectExpr("unix_seconds(max(loaded_at))")
        .first()
    )
    latest_load = (
        None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)
    )
    return _publish_to_temp_warehouse(
        "dim_date", dimensions.build_date_dimension(spark, latest_load), run
    )


def release_calendar(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Join track and stream totals per release month onto the date dimension, keeping months with no releases."""
    tracks = read_deduplicated_tracks(
        spark, data_dir, ["release_year", "release_month", "streaming_counts"]
    )
    tracks_with_date_key = tracks.selectExpr(
        "*", f"{dimensions.month_key('release_year', 'release_month')} AS date_sk"
    )
    releases = aggregate_measures(
        tracks_with_date_key, ["date_sk"], ["track_count", "total_streams"]
    )
    calendar = dimensions.build_date_dimension(spark, run.run_at)
    return calendar.join(releases, "date_sk", "left").fillna(0, ["track_count"])


def fct_tracks(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build the track fact table, with all measures, labels and dimension keys."""
    return _publish_to_temp_warehouse(
        TRACK_FACT, _build_fact_from_staged(read_staged_tracks(spark, data_dir)), run
    ).drop(facts.YEAR_PARTITION)


def filter_track_fact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Publish the track fact once and return the tracks that match each of the `FILTER_REQUESTS`."""
    fact = _publish_to_temp_warehouse(
        TRACK_FACT, _build_fact_from_staged(read_staged_tracks(spark, data_dir)), run
    )
    columns = """
        track_sk track_name artists album_name genre country popularity_tier release_year
        popularity_score streaming_counts streaming_percentile
    """.split()
    results = {
        name: facts.filter_tracks(fact, **filters).select(columns)
        for name, filters in FILTER_REQUESTS.items()
    }
    return union_with_label("request", results)


def audit_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the track fact built without and with the reloaded records."""
    raw, reloads = (
        read_table(spark, data_dir, name) for name in ("tracks_raw", "track_reloads")
    )
    keys = ["track_name", "artists", "album_name"]
    builds = run_concurrently(
        spark,
        [
            partial(_build_fact_from_staged, stage(df), keys)
            for df in (raw, union_all([raw, reloads]))
        ],
    )
    changes = compare_builds(*builds, keys)
    return changes.withColumnsRenamed(
        {"added_rows": "added_tracks", "removed_rows": "removed_tracks"}
    )


def fct_streaming_metrics(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate streams, popularity and audio features by genre, country and release year."""
    return _publish_to_temp_warehouse(
        "fct_streaming_metrics",
        facts.build_segment_fact(_read_genre_ranked_tracks(spark, data_dir)),
        run,
    )


def _build_fact_from_staged(
    staged: DataFrame, comparison_keys: Sequence[str] = ()
) -> DataFrame:
    tracks = materialize(dedup.deduplicate(staged), dense=True)
    partitioned_tracks = (
        repartition_for_comparison(tracks, comparison_keys)
        if comparison_keys
        else tracks
    )
    return facts.build_track_fact(
        enrichment.classify(enrichment.with_rankings(tracks, partitioned_tracks))
    )


def _read_genre_ranked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.with_genre_rankings(
        materialize(read_deduplicated_tracks(spark, data_dir, MEASURE_INPUT_COLUMNS))
    )


def _publish_to_temp_warehouse(name: str, mart: DataFrame, run: Run) -> DataFrame:
    return publish(Warehouse.temporary(mart.sparkSession), name, mart, run).drop(
        *RUN_METADATA_COLUMNS
    )
