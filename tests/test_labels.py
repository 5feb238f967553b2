"""Test each label at, just below and just above its thresholds, and with null input."""

from decimal import Decimal

import pytest

from tests.support import make_raw_tracks_df, track, values
from trackwarden.functions.sql import named_exprs
from trackwarden.models import artists, dimensions, enrichment
from trackwarden.models.staging import stage
from trackwarden.operators.frames import create_local_df

LABEL_EXPRESSIONS = {
    **enrichment.LABELS,
    **dimensions.ARTIST_ATTRIBUTES,
    **dimensions.GENRE_ATTRIBUTES,
    **dimensions.LABEL_ATTRIBUTES,
    **dimensions.COUNTRY_ATTRIBUTES,
    "artist_tier": artists.CAREER_TIERS["artist_tier"],
    "artist_streaming_tier": artists.CAREER_TIERS["streaming_tier"],
}
STEP = Decimal("0.0001")


def evaluate_labels(
    spark, label_name: str, columns: str, rows: list[tuple]
) -> list[str]:
    indexed_rows = [
        (i, *(None if value is None else Decimal(str(value)) for value in row))
        for i, row in enumerate(rows)
    ]
    df = create_local_df(
        spark,
        indexed_rows,
        ", ".join(["at int", *(f"{name} decimal(20, 4)" for name in columns.split())]),
    )
    return [
        label
        for _, label in values(
            df.select("at", *named_exprs(label=LABEL_EXPRESSIONS[label_name]))
        )
    ]


def expected_boundary_labels(scale: list, step) -> dict:
    """Map values at and around each threshold to their expected labels.

    `scale` alternates labels and thresholds in ascending order.
    """
    expected = {}
    for lower_label, threshold, upper_label in zip(
        scale[:-1:2], scale[1::2], scale[2::2], strict=True
    ):
        threshold = type(step)(str(threshold))
        expected |= {
            threshold - step: lower_label,
            threshold: upper_label,
            threshold + step: upper_label,
        }
    return expected


@pytest.mark.parametrize(
    ("ladder", "column", "scale"),
    [
        (
            "streaming_tier",
            "streaming_counts",
            [
                "Under 100K",
                1e5,
                "100K+",
                1e6,
                "1M+",
                1e7,
                "10M+",
                5e7,
                "50M+",
                1e8,
                "100M+",
                5e8,
                "500M+",
            ]
            + [1e9, "Billion Club"],
        ),
        (
            "release_decade",
            "release_year",
            ["Pre-2015", 2015, "2015-2019", 2020, "2020s"],
        ),
        (
            "loudness_category",
            "loudness_db",
            ["Very Quiet", -20, "Quiet", -12, "Moderate", -8, "Loud", -5, "Very Loud"],
        ),
        (
            "danceability_category",
            "danceability",
            [
                "Low Danceability",
                0.4,
                "Moderate",
                0.6,
                "Danceable",
                0.8,
                "Very Danceable",
            ],
        ),
        (
            "valence_category",
            "valence",
            [
                "Very Dark",
                0.2,
                "Melancholic",
                0.4,
                "Neutral",
                0.6,
                "Positive",
                0.8,
                "Very Positive",
            ],
        ),
        (
            "artist_streaming_tier",
            "total_streams",
            ["Under 1M", 1e6, "1M+", 1e7, "10M+", 1e8, "100M+", 1e9, "Billion+"],
        ),
        (
            "activity_status",
            "last_release_year",
            ["Legacy", 2015, "Inactive", 2020, "Recent", 2023, "Active"],
        ),
        (
            "versatility_level",
            "genre_count",
            ["Focused", 2, "Moderate", 3, "Versatile", 5, "Very Versatile"],
        ),
        (
            "geographic_reach",
            "country_count",
            ["Local", 2, "Regional", 5, "International", 10, "Global"],
        ),
        (
            "genre_size_tier",
            "track_count",
            [
                "Micro Genre",
                100,
                "Niche Genre",
                1000,
                "Established Genre",
                5000,
                "Major Genre",
            ],
        ),
        (
            "success_classification",
            "hit_rate",
            [
                "Developing",
                0.05,
                "Average Success",
                0.1,
                "Moderate Success",
                0.2,
                "High Success",
            ],
        ),
        (
            "portfolio_diversity",
            "genre_count",
            ["Focused", 2, "Moderate", 5, "Diverse", 10, "Highly Diverse"],
        ),
        (
            "market_tier",
            "track_count",
            [
                "Emerging Market",
                100,
                "Growing Market",
                1000,
                "Established Market",
                5000,
                "Major Market",
            ],
        ),
    ],
)
def test_lower_bounds_are_inclusive_and_null_gets_lowest_label(
    spark, ladder, column, scale
):
    expected = expected_boundary_labels(scale, STEP) | {None: scale[0]}
    assert evaluate_labels(
        spark, ladder, column, [(value,) for value in expected]
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("label", "column", "step", "scale", "of_null"),
    [
        (
            "popularity_tier",
            "popularity",
            1.0,
            ["Very Low", 20, "Low", 40, "Moderate", 60, "Popular", 80, "Very Popular"],
            "Very Low",
        ),
        (
            "tempo_category",
            "tempo",
            1e-6,
            ["Slow", 80, "Moderate", 120, "Fast", 160, "Very Fast"],
            "Very Fast",
        ),
        (
            "energy_category",
            "energy",
            1e-6,
            ["Low Energy", 0.33, "Medium Energy", 0.66, "High Energy"],
            "High Energy",
        ),
    ],
)
def test_staging_labels_handle_boundaries_and_nulls(
    spark, label, column, step, scale, of_null
):
    expected = expected_boundary_labels(scale, step) | {None: of_null}
    raw_df = make_raw_tracks_df(
        spark,
        *(track(stream_count=i, **{column: value}) for i, value in enumerate(expected)),
    )
    assert [
        actual for _, actual in values(stage(raw_df), "streaming_counts", label)
    ] == list(expected.values())


def test_consistency_level_decreases_as_popularity_range_grows(spark):
    scale = ["Very Consistent", 20, "Consistent", 40, "Variable", 60, "Highly Variable"]
    expected = expected_boundary_labels(scale, 1) | {None: "Highly Variable"}
    rows = [(spread and spread + 7, 7) for spread in expected]
    assert evaluate_labels(
        spark, "consistency_level", "max_popularity min_popularity", rows
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("ladder", "columns", "cases"),
    [
        (
            "audio_profile",
            "instrumentalness energy danceability valence",
            {
                "Instrumental": [(0.5001, 0.9, 0.9, 0.9)],
                "High Energy Dance": [(0.5, 0.7001, 0.6001, 0.9)],
                "Upbeat": [
                    (0, 0.7, 0.9, 0.7001),
                    (0, 0.9, 0.6, 0.7001),
                    (0, 0.5001, 0.9, 0.7001),
                ],
                "Melancholic": [(0, 0.3999, 0.9, 0.2999)],
                "Dance": [
                    (0, 0.5, 0.7001, 0.9),
                    (0, 0.6, 0.7001, 0.7),
                    (0, 0.4, 0.7001, 0.1),
                ],
                "Chill": [(0, 0.3999, 0.7, 0.3)],
                "Balanced": [(0, 0.4, 0.7, 0.5), (None, None, None, None)],
            },
        ),
        (
            "genre_profile",
            "avg_instrumentalness avg_energy avg_danceability avg_valence",
            {
                "High Energy Dance": [(0.9, 0.7001, 0.6001, 0.5)],
                "Instrumental": [(0.5001, 0.7, 0.9, 0.5), (0.5001, 0.9, 0.6, 0.5)],
                "Melancholic": [(0.5, 0.3999, 0.9, 0.2999)],
                "Dance-Focused": [(0, 0.4, 0.7001, 0.1), (0, 0.1, 0.7001, 0.3)],
                "Chill/Ambient": [(0, 0.3999, 0.7, 0.3)],
                "Balanced": [(0, 0.4, 0.7, 0.5), (None, None, None, None)],
            },
        ),
        (
            "music_mood_profile",
            "avg_energy avg_danceability avg_valence",
            {
                "High Energy": [(0.6501, 0.6001, 0.9)],
                "Upbeat": [(0.65, 0.9, 0.6001), (0.9, 0.6, 0.6001)],
                "Melancholic": [(0, 0, 0.3999)],
                "Balanced": [(0, 0, 0.4), (0, 0, 0.6), (None, None, None)],
            },
        ),
        (
            "artist_tier",
            "track_count avg_popularity",
            {
                "Top Tier": [(50, 60), (51, 60.01)],
                "Established": [(49, 60), (50, 59.99), (20, 40)],
                "Rising": [(19, 40), (20, 39.99), (5, 20)],
                "Emerging": [(4, 20), (5, 19.99), (50, None)],
            },
        ),
        (
            "label_tier",
            "track_count avg_popularity",
            {
                "Major Label": [(1000, 50), (1001, 50.01)],
                "Mid-Size Label": [(999, 50), (1000, 49.99), (100, 40)],
                "Indie Label": [(99, 40), (100, 39.99), (10, 0), (1000, None)],
                "Micro Label": [(9, 100)],
            },
        ),
    ],
)
def test_first_matching_rule_determines_label(spark, ladder, columns, cases):
    expected = {row: label for label, rows in cases.items() for row in rows}
    assert evaluate_labels(spark, ladder, columns, list(expected)) == list(
        expected.values()
    )
