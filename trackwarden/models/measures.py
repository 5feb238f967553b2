"""Aggregate track measures, defined once and shared by all dimensions, facts and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackwarden.functions.numbers import exact_mean, exact_sum, rounded_stddev, share
from trackwarden.operators.profiles import Distinct, Measure, MostFrequent, profile

# Staged columns that the measures depend on, directly or through a derived label.
MEASURE_INPUT_COLUMNS = """
    artists genre country record_label release_year energy danceability instrumentalness valence mood_score
    tempo_bpm loudness_db popularity_score streaming_counts popularity_tier energy_category
""".split()

# Types used to sum staged decimals: wide enough for trillions of rows while still using 64-bit accumulators.
FEATURE_SUM_TYPE = "DECIMAL(8, 4)"
LEVEL_SUM_TYPE = "DECIMAL(8, 2)"

_VERY_POPULAR = "popularity_tier = 'Very Popular'"
_HIGH_ENERGY = "energy_category = 'High Energy'"
_DANCEABLE = "danceability >= 0.6"
_POSITIVE_MOOD = "valence >= 0.6"

MEASURES: dict[str, Measure] = {
    "track_count": "count(*)",
    "artist_count": Distinct("artists"),
    "genre_count": Distinct("genre"),
    "country_count": Distinct("country"),
    "label_count": Distinct("record_label"),
    "years_active": Distinct("release_year"),
    "primary_genre": MostFrequent("genre"),
    "primary_country": MostFrequent("country"),
    "dominant_genre": MostFrequent("genre"),
    "dominant_decade": MostFrequent("release_decade"),
    "first_release_year": "min(release_year)",
    "last_release_year": "max(release_year)",
    "career_span_years": "max(release_year) - min(release_year)",
    # Popularity
    "avg_popularity": exact_mean("popularity_score", 12, 2),
    "stddev_popularity": rounded_stddev("popularity_score", 12, 2),
    "max_popularity": "max(popularity_score)",
    "min_popularity": "min(popularity_score)",
    "very_popular_count": f"count_if({_VERY_POPULAR})",
    "very_popular_rate": share(_VERY_POPULAR),
    "top_tier_rate": share(_VERY_POPULAR),
    "popular_count": "count_if(popularity_tier = 'Popular')",
    "hit_count": "count_if(is_genre_hit)",
    "hit_rate": share("is_genre_hit"),
    # Streams
    "total_streams": exact_sum("streaming_counts"),
    "avg_streams_per_track": exact_mean("streaming_counts", 19, 0, "DECIMAL(22, 0)"),
    "max_streams": "max(streaming_counts)",
    "max_streams_single_track": "max(streaming_counts)",
    "min_streams": "min(streaming_counts)",
    "billion_club_count": "count_if(streaming_counts >= 1000000000)",
    # Audio features
    "avg_danceability": exact_mean("danceability", 5, 4, FEATURE_SUM_TYPE),
    "avg_energy": exact_mean("energy", 5, 4, FEATURE_SUM_TYPE),
    "avg_valence": exact_mean("valence", 5, 4, FEATURE_SUM_TYPE),
    "avg_instrumentalness": exact_mean("instrumentalness", 5, 4, FEATURE_SUM_TYPE),
    "avg_mood_score": exact_mean("mood_score", 5, 4, FEATURE_SUM_TYPE),
    "avg_tempo": exact_mean("tempo_bpm", 6, 2, LEVEL_SUM_TYPE),
    "avg_loudness": exact_mean("loudness_db", 6, 2, LEVEL_SUM_TYPE),
    "high_energy_count": f"count_if({_HIGH_ENERGY})",
    "high_energy_rate": share(_HIGH_ENERGY),
    "pct_high_energy": share(_HIGH_ENERGY),
    "danceable_count": f"count_if({_DANCEABLE})",
    "danceable_rate": share(_DANCEABLE),
    "pct_danceable": share(_DANCEABLE),
    "positive_mood_count": f"count_if({_POSITIVE_MOOD})",
    "positive_mood_rate": share(_POSITIVE_MOOD),
    "pct_positive_mood": share(_POSITIVE_MOOD),
}


def aggregate_measures(
    tracks: DataFrame,
    keys: Sequence[str],
    measure_names: Sequence[str],
    **overrides: Measure,
) -> DataFrame:
    """Group tracks by `keys` and compute the given measures, excluding rows where any key is null."""
    definitions = MEASURES | overrides
    return profile(tracks, keys, {name: definitions[name] for name in measure_names})
