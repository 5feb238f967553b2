"""Rankings by streams and track count. Ties are broken by ascending name, so results are deterministic."""

from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS
from trackwarden.functions.numbers import exact_mean, exact_ratio, exact_sum
from trackwarden.functions.sql import named_exprs
from trackwarden.models.dedup import TRACK_COLUMNS
from trackwarden.models.facts import SEGMENT_KEYS
from trackwarden.models.measures import FEATURE_SUM_TYPE, LEVEL_SUM_TYPE
from trackwarden.operators.frames import union_with_label
from trackwarden.operators.selection import (
    with_group_position,
    with_global_position,
    top_k,
    top_k_per_group,
)
from trackwarden.reports.rollups import roll_up

LISTING_MEASURES = ["track_count", "avg_popularity", "total_streams"]
TOP_TRACK_COLUMNS = [
    "track_name",
    "artists",
    "album_name",
    "genre",
    "streaming_counts",
    "popularity_score",
]
SAMPLE_COLUMNS = """
    track_key track_name artists album_name genre country popularity_score popularity_tier streaming_counts
    danceability energy valence tempo_bpm
""".split()


def top_segments(segments: DataFrame, count: int = 20) -> DataFrame:
    """Return the top segments (genre, country, release year) by total streams."""
    segments_with_streams = segments.filter("total_streams IS NOT NULL")
    candidates = segments_with_streams.select(
        *SEGMENT_KEYS, "track_count", "total_streams", "avg_popularity"
    )
    return top_k(candidates, ["total_streams DESC", *SEGMENT_KEYS], count)


def top_genres(segments: DataFrame, count: int = 10) -> DataFrame:
    """Return the top genres by total streams from the aggregate fact table."""
    genres = roll_up(segments, "genre").filter("total_streams IS NOT NULL")
    return top_k(genres, ["total_streams DESC", "genre"], count)


def top_tracks(tracks: DataFrame, count: int = 10) -> DataFrame:
    """Return the top tracks by stream count. Expects deduplicated tracks."""
    tracks_with_streams = tracks.filter("streaming_counts IS NOT NULL").select(
        *TOP_TRACK_COLUMNS
    )
    return top_k(
        tracks_with_streams,
        ["streaming_counts DESC", "track_name", "artists", "album_name"],
        count,
    )


def sample_tracks(tracks: DataFrame, count: int = 20) -> DataFrame:
    """Sample tracks for inspection. Ordering by hash key makes the sample unbiased and deterministic."""
    return top_k(tracks.select(*SAMPLE_COLUMNS), TRACK_COLUMNS, count)


def popularity_tiers(tracks: DataFrame) -> DataFrame:
    """Rank the popularity tiers present in the data by descending track count."""
    tier_counts = tracks.groupBy("popularity_tier").agg(
        *named_exprs(track_count="count(*)")
    )
    return with_group_position(tier_counts, [], ["track_count DESC", "popularity_tier"])


def most_danceable_genres(tracks: DataFrame, count: int = 10) -> DataFrame:
    """Return the top genres by mean danceability, with their other feature means. A null genre is its own group."""
    mean_exprs = named_exprs(
        **{
            f"avg_{name}": exact_mean(name, 5, 3, FEATURE_SUM_TYPE)
            for name in ("danceability", "energy", "valence")
        },
        avg_tempo=exact_mean("tempo_bpm", 6, 1, LEVEL_SUM_TYPE),
    )
    genres = (
        tracks.groupBy("genre").agg(*mean_exprs).filter("avg_danceability IS NOT NULL")
    )
    return top_k(genres, ["avg_danceability DESC", "genre"], count)


def dimension_listings(
    genres: DataFrame, artists: DataFrame, countries: DataFrame, count: int = 15
) -> DataFrame:
    """Rank dimension members: top genres by track count, top artists by streams and all countries by track count."""

    def select_members(dimension: DataFrame, name_column: str) -> DataFrame:
        return dimension.select(
            *named_exprs(member_name=name_column), *LISTING_MEASURES
        )

    artist_totals = (
        select_members(artists, "artist_name_normalized")
        .filter("total_streams IS NOT NULL")
        .distinct()
    )
    track_count_order = ["track_count DESC", "member_name"]
    listings = {
        "genres": top_k(select_members(genres, "genre_name"), track_count_order, count),
        "artists": top_k(artist_totals, ["total_streams DESC", "member_name"], count),
        "countries": with_global_position(
            select_members(countries, "country_code"), track_count_order
        ),
    }
    return union_with_label("listing", listings).selectExpr(
        "listing", "int(position) AS position", "member_name", *LISTING_MEASURES
    )


def leading_labels(tracks: DataFrame, count: int = 3) -> DataFrame:
    """Return the top record labels by streams for each country and release year, with their market share."""
    market_keys = ["country", "release_year"]
    is_valid_year = BOUNDS["release_year"].includes("release_year")
    eligible_tracks = tracks.filter(
        f"country IS NOT NULL AND {is_valid_year} AND streaming_counts > 0"
    )
    markets = eligible_tracks.groupBy(*market_keys).agg(
        *named_exprs(market_streams=exact_sum("streaming_counts"))
    )
    labels = (
        eligible_tracks.filter("record_label != ''")
        .groupBy(*market_keys, "record_label")
        .agg(
            *named_exprs(
                track_count="count(*)", label_streams=exact_sum("streaming_counts")
            )
        )
    )
    top_labels = top_k_per_group(
        labels, market_keys, ["label_streams DESC", "record_label"], count
    )
    share_exprs = named_exprs(
        market_share=exact_ratio("label_streams", "market_streams", 5, 4)
    )
    return top_labels.join(markets, market_keys).select("*", *share_exprs)
