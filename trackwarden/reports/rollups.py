"""Aggregate reports over the star schema."""

from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS
from trackwarden.functions.sql import named_exprs
from trackwarden.models.facts import SEGMENT_KEYS
from trackwarden.models.measures import aggregate_measures
from trackwarden.operators.frames import union_all

TREND_KEYS = ["region", "genre_category", "year", "season"]


def roll_up(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum streams and track counts from the aggregate fact table, grouped by `keys`."""
    return segments.groupBy(*keys).agg(
        *named_exprs(total_streams="sum(total_streams)", tracks="sum(track_count)")
    )


def streams_by_year(segments: DataFrame) -> DataFrame:
    """Return total streams and track counts for each valid release year present in the data."""
    return roll_up(
        segments.filter(BOUNDS["release_year"].includes("release_year")), "release_year"
    )


def regional_trends(
    fact: DataFrame, dates: DataFrame, countries: DataFrame, valid_genres: DataFrame
) -> DataFrame:
    """Aggregate releases, hits, streams and popularity by region, genre category, year and season."""
    tracks = (
        fact.join(
            dates.selectExpr("date_sk AS release_date_sk", "year", "season"),
            "release_date_sk",
        )
        .join(countries.select("country_sk", "region"), "country_sk", "left")
        .join(valid_genres.withColumnRenamed("genre_name", "genre"), "genre", "left")
        .fillna("Unknown", ["region", "genre_category"])
    )
    measures = ["track_count", "hit_count", "total_streams", "avg_popularity"]
    return aggregate_measures(tracks, TREND_KEYS, measures)


def reconcile_layers(
    raw: DataFrame, staged: DataFrame, fact: DataFrame, segments: DataFrame
) -> DataFrame:
    """Reconcile row counts per genre from the raw table through to the aggregate fact table.

    Each layer is counted independently, so lost or duplicated rows show up as mismatched totals.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in SEGMENT_KEYS)
    layer_counts = [
        raw.groupBy(*named_exprs(genre="trim(genre)")).agg(
            *named_exprs(
                raw_rows="count(*)", unnamed_rows="count_if(track_name IS NULL)"
            )
        ),
        staged.groupBy("genre").agg(*named_exprs(staged_rows="count(*)")),
        fact.groupBy("genre").agg(
            *named_exprs(
                fact_rows="count(*)", unaggregated_rows=f"count_if({has_null_key})"
            )
        ),
        segments.groupBy("genre").agg(*named_exprs(aggregated_rows="sum(track_count)")),
    ]
    total_exprs = named_exprs(
        raw_rows="sum(raw_rows)",
        unnamed_rows="sum(unnamed_rows)",
        staged_rows="sum(staged_rows)",
        dropped_duplicates="sum(staged_rows) - sum(fact_rows)",
        fact_rows="sum(fact_rows)",
        aggregated_rows="sum(aggregated_rows)",
        unaggregated_rows="sum(unaggregated_rows)",
    )
    return union_all(layer_counts).fillna(0).groupBy("genre").agg(*total_exprs)
