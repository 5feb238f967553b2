"""The five dimensions of the star schema, with their descriptive attributes and thresholds.

Each surrogate key is a hash of the natural key, so facts derive their foreign keys without joining any dimension.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import BOUNDS
from trackwarden.functions.ladders import label_by_threshold, below, case_when
from trackwarden.functions.sql import named_exprs
from trackwarden.models.enrichment import release_period
from trackwarden.models.measures import aggregate_measures

# Natural key expression for each string-keyed dimension; null if the track has no value for it.
MEMBER_EXPRESSIONS = {
    "genre": "genre",
    "country": "country",
    "label": "nullif(record_label, '')",
}

# Descriptive attributes of each dimension and their thresholds.
ARTIST_ATTRIBUTES = {
    "activity_status": label_by_threshold(
        "last_release_year",
        {2023: "Active", 2020: "Recent", 2015: "Inactive"},
        "Legacy",
    ),
    "consistency_level": below(
        "bigint(max_popularity) - min_popularity",
        {20: "Very Consistent", 40: "Consistent", 60: "Variable"},
        "Highly Variable",
    ),
    "versatility_level": label_by_threshold(
        "genre_count", {5: "Very Versatile", 3: "Versatile", 2: "Moderate"}, "Focused"
    ),
    "geographic_reach": label_by_threshold(
        "country_count", {10: "Global", 5: "International", 2: "Regional"}, "Local"
    ),
}
GENRE_ATTRIBUTES = {
    "genre_profile": case_when(
        {
            "avg_energy > 0.7 AND avg_danceability > 0.6": "High Energy Dance",
            "avg_instrumentalness > 0.5": "Instrumental",
            "avg_valence < 0.3 AND avg_energy < 0.4": "Melancholic",
            "avg_danceability > 0.7": "Dance-Focused",
            "avg_energy < 0.4": "Chill/Ambient",
        },
        "Balanced",
    ),
    "genre_size_tier": label_by_threshold(
        "track_count",
        {5000: "Major Genre", 1000: "Established Genre", 100: "Niche Genre"},
        "Micro Genre",
    ),
}
LABEL_ATTRIBUTES = {
    "label_tier": case_when(
        {
            "track_count >= 1000 AND avg_popularity >= 50": "Major Label",
            "track_count >= 100 AND avg_popularity >= 40": "Mid-Size Label",
            "track_count >= 10": "Indie Label",
        },
        "Micro Label",
    ),
    "success_classification": label_by_threshold(
        "hit_rate",
        {0.2: "High Success", 0.1: "Moderate Success", 0.05: "Average Success"},
        "Developing",
    ),
    "portfolio_diversity": label_by_threshold(
        "genre_count", {10: "Highly Diverse", 5: "Diverse", 2: "Moderate"}, "Focused"
    ),
}
COUNTRY_ATTRIBUTES = {
    "market_tier": label_by_threshold(
        "track_count",
        {5000: "Major Market", 1000: "Established Market", 100: "Growing Market"},
        "Emerging Market",
    ),
    "music_mood_profile": case_when(
        {
            "avg_energy > 0.65 AND avg_danceability > 0.6": "High Energy",
            "avg_valence > 0.6": "Upbeat",
            "avg_valence < 0.4": "Melancholic",
        },
        "Balanced",
    ),
}


def month_key(year: str, month: str) -> str:
    """Return SQL for the MD5 of a month's first day (`YYYY-MM-DD`); null for months outside the date dimension."""
    is_valid_month = (
        f"{BOUNDS['release_year'].includes(year)} AND {month} BETWEEN 1 AND 12"
    )
    return f"IF({is_valid_month}, md5(concat({year}, '-', lpad({month}, 2, '0'), '-01')), NULL)"


def build_artist_dimension(careers: DataFrame) -> DataFrame:
    """Build one row per artist spelling, with activity, consistency, versatility and reach attributes."""
    return careers.withColumnRenamed("artist_id", "artist_sk").select(
        "*", *named_exprs(**ARTIST_ATTRIBUTES)
    )


def build_genre_dimension(tracks: DataFrame) -> DataFrame:
    """Build one row per genre. `tracks` must be classified and include genre rankings."""
    measures = """
        track_count artist_count avg_popularity stddev_popularity max_popularity min_popularity
        total_streams avg_streams_per_track avg_danceability avg_energy avg_valence avg_instrumentalness
        avg_tempo avg_loudness avg_mood_score pct_high_energy pct_danceable pct_positive_mood hit_rate
        dominant_decade years_active
    """.split()
    genres = aggregate_measures(tracks, ["genre"], measures).withColumnRenamed(
        "genre", "genre_name"
    )
    return genres.select(
        *named_exprs(genre_sk="md5(genre_name)"), "*", *named_exprs(**GENRE_ATTRIBUTES)
    )


def build_label_dimension(tracks: DataFrame) -> DataFrame:
    """Build one row per non-empty record label. `tracks` must include genre rankings."""
    measures = """
        track_count artist_count genre_count country_count avg_popularity stddev_popularity max_popularity
        total_streams avg_streams_per_track max_streams_single_track hit_rate top_tier_rate
        avg_danceability avg_energy avg_valence primary_genre first_release_year last_release_year
    """.split()
    labels = aggregate_measures(
        tracks.select("*", *named_exprs(label_name=MEMBER_EXPRESSIONS["label"])),
        ["label_name"],
        measures,
    )
    return labels.select(
        *named_exprs(label_sk="md5(label_name)"), "*", *named_exprs(**LABEL_ATTRIBUTES)
    )


def build_country_dimension(tracks: DataFrame, valid_countries: DataFrame) -> DataFrame:
    """Build one row per country code in `tracks`. The name falls back to the code if the lookup has no match."""
    measures = """
        track_count artist_count genre_count label_count avg_popularity max_popularity
        total_streams avg_streams_per_track avg_danceability avg_energy avg_valence avg_tempo avg_mood_score
        dominant_genre first_release_year last_release_year
    """.split()
    country_columns = named_exprs(
        country_sk="md5(country_code)",
        country_code="country_code",
        country_name="coalesce(country_name, country_code)",
        region="region",
    )
    countries = aggregate_measures(tracks, ["country"], measures).withColumnRenamed(
        "country", "country_code"
    )
    enriched = countries.join(valid_countries, "country_code", "left")
    return enriched.select(
        *country_columns, *measures, *named_exprs(**COUNTRY_ATTRIBUTES)
    )


def build_date_dimension(spark: SparkSession, run_at: datetime | None) -> DataFrame:
    """Build one row per month of the valid release years. The current year is taken from `run_at` in UTC.

    Month names are right-padded to the length of the longest, and seasons follow the northern hemisphere.
    """
    first_year, last_year = BOUNDS["release_year"]
    months = spark.range(12 * first_year, 12 * (last_year + 1), numPartitions=1).select(
        *named_exprs(
            year="int(id div 12)",
            month="int(id % 12 + 1)",
            start="make_date(year, month, 1)",
        )
    )
    return months.select(
        *named_exprs(
            date_sk=month_key("year", "month"),
            date_month_start="start",
            year="year",
            month="month",
            quarter="quarter(start)",
            month_name="rpad(date_format(start, 'MMMM'), 9)",
            month_name_short="date_format(start, 'MMM')",
            quarter_name="concat('Q', quarter(start))",
            year_month="date_format(start, 'yyyy-MM')",
            decade=release_period("year"),
            half_year=case_when({"month <= 6": "H1"}, "H2"),
            season=case_when(
                {
                    "month IN (12, 1, 2)": "Winter",
                    "month IN (3, 4, 5)": "Spring",
                    "month IN (6, 7, 8)": "Summer",
                },
                "Fall",
            ),
            is_current_year=(
                f"year = {run_at.utctimetuple().tm_year}" if run_at else "false"
            ),
            days_in_month="day(last_day(start))",
        )
    )
