"""Test the catalog reports against hand-computed results, covering ties, nulls and boundary values."""

from decimal import Decimal
from hashlib import md5

import pytest

from tests.support import collect_by_key, track, values, write_tables
from trackwarden.reports import queries

COLUMNS = "track_name artist_name genre country release_date label stream_count popularity danceability".split()
ROWS = [
    ("A", "Ann", "pop", "XA", "2020-12-01", "Big", 300, 80.0, 0.5),
    ("a", "ANN", "jazz", "XA", "2020-12-01", "Big", 999, 10.0, 0.9),
    ("B", "Bob;ann", "pop", "XA", "2020-02-01", "Ace", 300, 79.0, 0.501),
    ("C", "Bob", "pop", "XA", "2020", "", 200, None, None),
    ("D", "Cy", "rock", "XB", "2025-06-01", "Ace", 800, 20.0, 0.7),
    ("E", "Cy", "folk", "XB", "2014-01-01", "Ace", 50, 19.0, 0.7),
    ("F", "Di", None, "XA", "2015-03-01", "Ace", 10, 60.0, 0.7),
    ("G", "Ed", "soul", "XC", "2015-03-01", "Ace", None, 60.0, None),
    (None, "Ann", " pop ", "XA", "2020-12-01", "Big", 5, 50.0, 0.5),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write seven tracks, a less popular duplicate of the first in another genre, and a row with a null title."""
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        tracks_raw=[track(**dict(zip(COLUMNS, row, strict=True))) for row in ROWS],
        valid_countries=[
            {"country_code": "XA", "country_name": "Aland", "region": "North"}
        ],
        valid_genres=[{"genre_name": "pop", "genre_category": "Light"}],
    )


def test_segments_rank_by_streams_then_genre_and_exclude_null_totals(spark, folder):
    assert values(queries.top_streaming_segments(spark, folder)) == [
        (1, "pop", "XA", 2020, 3, 800, Decimal("79.50")),
        (2, "rock", "XB", 2025, 1, 800, 20),
        (3, "folk", "XB", 2014, 1, 50, 19),
    ]


def test_genres_rank_by_streams_then_name(spark, folder):
    expected = [(1, "pop", 800, 3), (2, "rock", 800, 1), (3, "folk", 50, 1)]
    assert values(queries.top_genres_by_streams(spark, folder)) == expected


def test_streams_by_year_uses_inclusive_bounds_and_excludes_tracks_without_segment(
    spark, folder
):
    assert values(queries.streams_by_year(spark, folder)) == [
        (2015, None, 1),
        (2020, 800, 3),
        (2025, 800, 1),
    ]


def test_tracks_rank_by_streams_then_title_and_exclude_duplicates(spark, folder):
    assert values(queries.top_tracks(spark, folder), "position", "track_name") == list(
        enumerate("DABCEF", start=1)
    )


def test_sample_is_ordered_by_hash_key(spark, folder):
    deduplicated_tracks = [row[:2] for row in ROWS if row[0] not in ("a", None)]
    sorted_tracks = sorted(
        deduplicated_tracks,
        key=lambda names: md5("-".join([*names, "Album"]).encode()).hexdigest(),
    )
    sample = values(queries.sample_tracks(spark, folder), "position", "track_name")
    assert [title for _, title in sample] == [title for title, _ in sorted_tracks]


def test_tiers_rank_by_count_then_name_and_null_score_is_very_low(spark, folder):
    expected = [
        (1, "Popular", 3),
        (2, "Very Low", 2),
        (3, "Low", 1),
        (4, "Very Popular", 1),
    ]
    assert values(queries.popularity_tier_distribution(spark, folder)) == expected


def test_audio_averages_round_half_up_and_sort_null_genre_last_in_ties(spark, folder):
    ranked = values(
        queries.genre_audio_averages(spark, folder),
        "position",
        "genre",
        "avg_danceability",
    )
    tied = [
        (position, genre, Decimal("0.7"))
        for position, genre in enumerate(["folk", "rock", None], start=1)
    ]
    assert ranked == [*tied, (4, "pop", Decimal("0.501"))]


def test_dimension_listings_merge_artist_name_variants(spark, folder):
    rows = values(
        queries.dimension_listings(spark, folder),
        "listing",
        "position",
        "member_name",
        "total_streams",
    )
    assert [(listing, name, streams) for listing, _, name, streams in rows] == [
        *(
            ("artists", *member)
            for member in [("cy", 850), ("ann", 600), ("bob", 500), ("di", 10)]
        ),
        *(
            ("countries", *member)
            for member in [("XA", 810), ("XB", 850), ("XC", None)]
        ),
        *(
            ("genres", *member)
            for member in [("pop", 800), ("folk", 50), ("rock", 800), ("soul", None)]
        ),
    ]


def test_market_total_includes_tracks_without_label(spark, folder):
    assert values(queries.label_market_share(spark, folder)) == [
        ("XA", 2015, 1, "Ace", 1, 10, 10, 1),
        ("XA", 2020, 1, "Ace", 1, 300, 800, Decimal("0.375")),
        ("XA", 2020, 2, "Big", 1, 300, 800, Decimal("0.375")),
        ("XB", 2025, 1, "Ace", 1, 800, 800, 1),
    ]


def test_correlations_exclude_null_danceability_and_require_nonzero_variance(
    spark, folder
):
    matrix_df = queries.feature_correlations(spark, folder)
    correlations = collect_by_key(
        matrix_df.filter("x = 'popularity_score'"), "y", "pair_count", "correlation"
    )
    # Computed by mean-centering scores 80, 79, 20, 19, 60 and streams 300, 300, 800, 50, 10.
    assert correlations["streaming_counts"] == (
        5,
        pytest.approx(-10_086 / (3_689.2 * 396_280) ** 0.5),
    )
    assert correlations["popularity_score"] == (5, pytest.approx(1))
    assert correlations["energy"] == (5, None)


def test_trends_keep_december_in_calendar_year_and_default_unmatched_lookups_to_unknown(
    spark, folder
):
    assert values(queries.regional_release_trends(spark, folder)) == [
        ("North", "Light", 2020, "Winter", 2, 0, 600, Decimal("79.50")),
        ("North", "Unknown", 2015, "Spring", 1, 0, 10, 60),
        ("Unknown", "Unknown", 2015, "Spring", 1, 0, None, 60),
        ("Unknown", "Unknown", 2025, "Summer", 1, 0, 800, 20),
    ]


def test_row_counts_reconcile_across_layers(spark, folder):
    assert values(queries.reconcile_layer_counts(spark, folder)) == [
        ("folk", 1, 0, 1, 0, 1, 1, 0),
        ("jazz", 1, 0, 1, 1, 0, 0, 0),
        ("pop", 4, 1, 3, 0, 3, 3, 0),
        ("rock", 1, 0, 1, 0, 1, 1, 0),
        ("soul", 1, 0, 1, 0, 1, 1, 0),
        (None, 1, 0, 1, 0, 1, 0, 1),
    ]
