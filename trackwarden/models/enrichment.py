"""Track enrichment: descriptive labels, genre rankings and catalogue-wide percentiles."""

from functools import partial

from pyspark.sql import DataFrame

from trackwarden.functions.ladders import label_by_threshold, case_when
from trackwarden.functions.numbers import exact_sum
from trackwarden.functions.sql import named_exprs
from trackwarden.operators.frames import run_concurrently
from trackwarden.operators.joins import null_safe_join, lookup_join
from trackwarden.operators.ranking import (
    BITS_PER_LEVEL,
    estimated_steps,
    exact_steps,
    percentile,
    percentile_step_expr,
)
from trackwarden.storage.scratch import materialize

# Minimum percent rank within its genre for a track to count as a hit.
MIN_HIT_PERCENT_RANK = 0.9

_GENRE_RANK_KEYS = ["genre", "popularity_score"]
_IS_HIT = f"lower >= {MIN_HIT_PERCENT_RANK} * greatest(size - 1, 1)"


def release_period(year: str) -> str:
    return label_by_threshold(year, {2020: "2020s", 2015: "2015-2019"}, "Pre-2015")


# Descriptive track labels and their thresholds.
LABELS = {
    "streaming_tier": label_by_threshold(
        "streaming_counts",
        {
            1_000_000_000: "Billion Club",
            500_000_000: "500M+",
            100_000_000: "100M+",
            50_000_000: "50M+",
            10_000_000: "10M+",
            1_000_000: "1M+",
            100_000: "100K+",
        },
        "Under 100K",
    ),
    "release_decade": release_period("release_year"),
    "audio_profile": case_when(
        {
            "instrumentalness > 0.5": "Instrumental",
            "energy > 0.7 AND danceability > 0.6": "High Energy Dance",
            "valence > 0.7 AND energy > 0.5": "Upbeat",
            "valence < 0.3 AND energy < 0.4": "Melancholic",
            "danceability > 0.7": "Dance",
            "energy < 0.4": "Chill",
        },
        "Balanced",
    ),
    "loudness_category": label_by_threshold(
        "loudness_db",
        {-5: "Very Loud", -8: "Loud", -12: "Moderate", -20: "Quiet"},
        "Very Quiet",
    ),
    "danceability_category": label_by_threshold(
        "danceability",
        {0.8: "Very Danceable", 0.6: "Danceable", 0.4: "Moderate"},
        "Low Danceability",
    ),
    "valence_category": label_by_threshold(
        "valence",
        {0.8: "Very Positive", 0.6: "Positive", 0.4: "Neutral", 0.2: "Melancholic"},
        "Very Dark",
    ),
}


def classify(tracks: DataFrame) -> DataFrame:
    """Add the labels for streams, release period, audio profile, loudness, danceability and mood."""
    return tracks.select("*", *named_exprs(**LABELS))


def with_rankings(
    tracks: DataFrame, partitioned_tracks: DataFrame | None = None
) -> DataFrame:
    """Add genre rankings and the exact `streaming_percentile` to materialized, deduplicated tracks.

    `partitioned_tracks`, if given, holds the same tracks with the desired output partitioning.
    """
    jobs = [
        partial(materialize, genre_standings(tracks)),
        partial(materialize, stream_steps(tracks)),
    ]
    return with_precomputed_rankings(
        tracks if partitioned_tracks is None else partitioned_tracks,
        *run_concurrently(tracks.sparkSession, jobs),
    )


def with_precomputed_rankings(
    tracks: DataFrame, genre_rankings: DataFrame, percentile_bounds: DataFrame
) -> DataFrame:
    """Add the same columns as `with_rankings`, using materialized `genre_standings` and `stream_steps` results.

    This only performs lookups, without sorting or ranking the tracks, so the result need not be materialized.
    """
    percentile_columns = named_exprs(
        streaming_percentile=f"CAST({percentile_step_expr('streaming_counts', percentile_bounds)} AS DECIMAL(5, 2))"
    )
    return null_safe_join(tracks, genre_rankings, _GENRE_RANK_KEYS).select(
        "*", *percentile_columns
    )


def with_genre_rankings(tracks: DataFrame) -> DataFrame:
    """Add only the `genre_standings` columns. `tracks` is read twice, so it should be materialized."""
    return lookup_join(tracks, genre_standings(tracks), _GENRE_RANK_KEYS)


def with_estimated_streaming_percentile(tracks: DataFrame) -> DataFrame:
    """Add a `percentile_estimate` accurate to half a point, without shuffling the materialized tracks."""
    estimate = percentile_step_expr(
        "streaming_counts", estimated_steps(tracks, "streaming_counts")
    )
    return tracks.select("*", *named_exprs(percentile_estimate=estimate))


def stream_steps(tracks: DataFrame) -> DataFrame:
    """Return the upper bound on stream count for each catalogue-wide percentile."""
    return exact_steps(tracks, "streaming_counts")


def hit_scores(track_counts: DataFrame) -> DataFrame:
    """Return the (genre, score) pairs that qualify as hits. The `tracks` counts must cover each genre completely."""
    score_counts = track_counts.groupBy(*_GENRE_RANK_KEYS).agg(
        *named_exprs(tracks="sum(tracks)")
    )
    return _rank_within_genre(score_counts).filter(_IS_HIT).select(*_GENRE_RANK_KEYS)


def genre_standings(tracks: DataFrame) -> DataFrame:
    """Compute genre averages, the within-genre percentile and the hit flag for each (genre, score) pair.

    Tracks with the same genre and score share a rank, so ranking runs on aggregated counts.
    """
    score_counts = tracks.groupBy(*_GENRE_RANK_KEYS).agg(
        *named_exprs(
            tracks="count(*)",
            counted="count(streaming_counts)",
            streams=exact_sum("streaming_counts"),
        )
    )
    score_expr = "CAST(popularity_score AS DECIMAL(10, 0))"
    totals = _rank_within_genre(
        score_counts,
        scored="IF(popularity_score IS NULL, 0, tracks)",
        score_total=f"{score_expr} * tracks",
        streamed="counted",
        stream_total="streams",
    )
    # Leave precision headroom so that the decimal multiplications below are not rounded.
    totals = totals.withColumn("score_total", totals.score_total.cast("decimal(30, 0)"))
    ranking_columns = named_exprs(
        genre_track_count="IF(genre IS NULL, NULL, size)",
        genre_avg_popularity="IF(genre IS NULL, NULL, try_divide(double(score_total), scored))",
        genre_avg_streams="IF(genre IS NULL, NULL, try_divide(double(stream_total), streamed))",
        relative_popularity=case_when(
            {
                "genre IS NULL OR scored = 0": "Unknown",
                f"{score_expr} * scored >= 1.5 * score_total": "Above Average",
                f"{score_expr} * scored >= 0.75 * score_total": "Average",
            },
            "Below Average",
        ),
        popularity_percentile_in_genre=percentile("lower", "size"),
        is_genre_hit=_IS_HIT,
    )
    return totals.select(*_GENRE_RANK_KEYS, *ranking_columns)


def _rank_within_genre(score_counts: DataFrame, **sum_exprs: str) -> DataFrame:
    """Rank scores within each genre, given a `tracks` count per genre and score.

    Adds the number of lower-scoring tracks (`lower`), the genre's track count (`size`) and a genre total for each
    of `sum_exprs`. An invalid score can be any 32-bit integer, so scores are bucketed into bands by their high
    bits. Ranking scores within bands, and bands within genres, limits each window partition to 65,537 rows.
    """
    sum_exprs = {"size": "tracks", **sum_exprs}
    banded_scores = materialize(score_counts).select(
        "*", *named_exprs(band=f"shiftright(popularity_score, {BITS_PER_LEVEL})")
    )
    band_totals = banded_scores.groupBy("genre", "band").agg(
        *named_exprs(**{f"_{name}": f"sum({sum_exprs[name]})" for name in sum_exprs})
    )
    band_offsets = band_totals.select(
        "genre",
        "band",
        *named_exprs(
            before="sum(_size) OVER (PARTITION BY genre ORDER BY band NULLS LAST) - _size"
        ),
        *named_exprs(
            **{name: f"sum(_{name}) OVER (PARTITION BY genre)" for name in sum_exprs}
        ),
    )
    lower_count_expr = "before + sum(tracks) OVER (PARTITION BY genre, band ORDER BY popularity_score) - tracks"
    return null_safe_join(banded_scores, band_offsets, ["genre", "band"]).select(
        "*", *named_exprs(lower=lower_count_expr)
    )
