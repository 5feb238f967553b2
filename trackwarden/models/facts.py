"""The two facts of the star schema: single tracks, and tracks summed by market segment."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS, Bounds
from trackwarden.functions.sql import named_exprs, is_in
from trackwarden.functions.text import surrogate_key
from trackwarden.models.dimensions import MEMBER_EXPRESSIONS, month_key
from trackwarden.models.enrichment import LABELS, classify
from trackwarden.models.measures import aggregate_measures

SEGMENT_KEYS = ["genre", "country", "release_year"]

# The stored track fact has one partition per valid release year, and this one for all other tracks.
YEAR_PARTITION = "year_partition"
_DEFAULT_YEAR_PARTITION = 0
_SORT_COLUMNS = ("genre", "country", "popularity_tier")

_TRACK_FACT_COLUMNS = """
    track_sk track_key genre_sk country_sk label_sk release_date_sk
    track_name album_name artists genre country record_label
    release_date_raw release_year release_month release_decade popularity_score streaming_counts
    danceability energy instrumentalness valence mood_score tempo_bpm loudness_db
    popularity_tier tempo_category energy_category streaming_tier audio_profile
    loudness_category danceability_category valence_category
    genre_track_count genre_avg_popularity genre_avg_streams relative_popularity
    popularity_percentile_in_genre streaming_percentile is_genre_hit had_duplicates source_loaded_at
""".split()

_SEGMENT_MEASURES = """
    track_count artist_count total_streams avg_streams_per_track max_streams min_streams
    avg_popularity stddev_popularity max_popularity
    avg_danceability avg_energy avg_valence avg_tempo avg_mood_score
    very_popular_count popular_count billion_club_count hit_count
    high_energy_count danceable_count positive_mood_count
    hit_rate very_popular_rate high_energy_rate danceable_rate positive_mood_rate
""".split()


def with_surrogate_keys(tracks: DataFrame) -> DataFrame:
    """Give deduplicated tracks their own key, those of four dimensions and the fact's name for the load time."""
    keys = named_exprs(
        track_sk="md5(track_key)",
        **{
            f"{dimension}_sk": f"md5({member})"
            for dimension, member in MEMBER_EXPRESSIONS.items()
        },
        release_date_sk=month_key("release_year", "release_month"),
    )
    return tracks.select(*keys, "*").withColumnRenamed("loaded_at", "source_loaded_at")


def build_track_fact(enriched: DataFrame) -> DataFrame:
    """One row per track, with its keys, measures, labels and standing."""
    return with_surrogate_keys(enriched).selectExpr(*_TRACK_FACT_COLUMNS)


def build_clustered_track_fact(enriched: DataFrame) -> DataFrame:
    """The `track_fact`, laid out for filters. The tracks are sorted before their keys and labels widen them."""
    placed = cluster_for_data_skipping(enriched.drop(*LABELS))
    return with_surrogate_keys(classify(placed)).selectExpr(
        *_TRACK_FACT_COLUMNS, YEAR_PARTITION
    )


def cluster_for_data_skipping(fact: DataFrame) -> DataFrame:
    """Add the partition of each track, and sort each task's tracks so that a filter can skip most pages of a file."""
    partition = f"IF({BOUNDS['release_year'].includes('release_year')}, release_year, {_DEFAULT_YEAR_PARTITION})"
    # Comparing rows is faster if the compared values lie next to each other.
    placed = fact.selectExpr(
        f"{partition} AS {YEAR_PARTITION}",
        *_SORT_COLUMNS,
        f"* EXCEPT ({', '.join(_SORT_COLUMNS)})",
    )
    return placed.sortWithinPartitions(YEAR_PARTITION, *_SORT_COLUMNS).select(
        *fact.columns, YEAR_PARTITION
    )


def filter_tracks(
    stored_fact: DataFrame,
    genres: Collection[str] | None = None,
    countries: Collection[str] | None = None,
    tiers: Collection[str] | None = None,
    years: Bounds | None = None,
) -> DataFrame:
    """The tracks of the stored fact that meet all given filters. Text is compared exactly, and null never matches.

    Years choose the partitions to read, and the other filters reach the Parquet scan.
    """
    lists = {"genre": genres, "country": countries, "popularity_tier": tiers}
    conditions = [
        is_in(column, allowed)
        for column, allowed in lists.items()
        if allowed is not None
    ]
    if years is not None:
        valid = BOUNDS["release_year"]
        all_valid = (
            None not in years and valid.low <= years.low and years.high <= valid.high
        )
        others = (
            "false" if all_valid else f"{YEAR_PARTITION} = {_DEFAULT_YEAR_PARTITION}"
        )
        conditions += [
            years.includes("release_year"),
            f"({years.includes(YEAR_PARTITION)} OR {others})",
        ]
    return stored_fact.filter(" AND ".join(conditions) or "true")


def build_segment_fact(tracks: DataFrame) -> DataFrame:
    """One row per genre, country and release year. Tracks that lack one of the three are left out."""
    return aggregate_measures(tracks, SEGMENT_KEYS, _SEGMENT_MEASURES).selectExpr(
        f"{surrogate_key(*SEGMENT_KEYS)} AS metric_sk",
        *SEGMENT_KEYS,
        "md5(genre) AS genre_sk",
        "md5(country) AS country_sk",
        f"* EXCEPT ({', '.join(SEGMENT_KEYS)})",
    )


def segment_totals(tracks: DataFrame) -> DataFrame:
    """The three measures of `segment_fact` that reports use. They need no genre standing."""
    return aggregate_measures(
        tracks, SEGMENT_KEYS, ["track_count", "total_streams", "avg_popularity"]
    )
