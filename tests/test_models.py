"""Test model logic on small datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from hashlib import md5
from itertools import pairwise
from math import isclose, nan
from pathlib import Path

import pytest

from tests.support import (
    collect_by_key,
    physical_plan,
    make_raw_tracks_df,
    collect_records,
    run_reference_sql,
    track,
    values,
)
from trackwarden import plain_sql
from trackwarden.config import DEFAULT_RUN, Bounds
from trackwarden.models import artists, dimensions, enrichment, facts, queries
from trackwarden.models.dedup import select_best_records, deduplicate
from trackwarden.models.inputs import read_deduplicated_tracks
from trackwarden.models.publishing import publish, publish_marts
from trackwarden.models.staging import register_staged_view, stage
from trackwarden.operators.frames import create_local_df
from trackwarden.storage.scratch import materialize


def catalog(spark, *track_overrides: dict):
    """Return materialized, deduplicated tracks titled 0, 1, 2 and so on."""
    tracks = [
        track(track_name=str(i), **overrides)
        for i, overrides in enumerate(track_overrides)
    ]
    return materialize(deduplicate(stage(make_raw_tracks_df(spark, *tracks))))


def get_reference_rows(data_dir: str, name: str) -> list[dict]:
    return run_reference_sql(data_dir, plain_sql.statement(name)).to_pylist()


class TestStaging:
    @pytest.mark.parametrize(
        ("raw", "expected"),
        [
            (
                {"track_name": " Song\t ", "release_date": " 2020"},
                {"track_name": "Song\t", "release_year": None},
            ),
            (
                {"track_name": " S", "album_name": None},
                {"track_key": md5(b" S-Ann-_null_").hexdigest()},
            ),
            (
                {"energy": 0.12345, "danceability": 0.0},
                {"energy": Decimal("0.1235"), "valence": Decimal("0.0618")},
            ),
            ({"popularity": 2.5}, {"popularity_score": 2}),
            (
                {"popularity": 79.5},
                {"popularity_score": 80, "popularity_tier": "Very Popular"},
            ),
            (
                {"popularity": 3e9},
                {"popularity_score": None, "popularity_tier": "Very Low"},
            ),
            (
                {"energy": 55.0},
                {"energy": None, "mood_score": None, "energy_category": "High Energy"},
            ),
            (
                {"tempo": 79.999},
                {"tempo_bpm": Decimal("80.00"), "tempo_category": "Slow"},
            ),
            ({"tempo": nan}, {"tempo_bpm": None, "tempo_category": "Very Fast"}),
        ],
    )
    def test_values_are_trimmed_rounded_and_labelled(self, spark, raw, expected):
        assert collect_records(
            stage(make_raw_tracks_df(spark, track(**raw))).select(*expected)
        ) == [expected]

    def test_staged_view_adds_run_id_and_drops_only_null_titles(self, spark):
        session = spark.newSession()
        register_staged_view(
            make_raw_tracks_df(
                session, track(), track(), track(track_name=""), track(track_name=None)
            ),
            DEFAULT_RUN,
        )
        assert (
            values(session.table("stage_tracks"), "run_id") == [DEFAULT_RUN.run_id] * 3
        )

    def test_read_prunes_unused_columns(self, spark, odd_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        plan = physical_plan(
            read_deduplicated_tracks(session, odd_dir, ["popularity_tier"])
        )
        assert "PushedFilters: [IsNotNull(track_name)]" in plan
        assert "energy" not in plan
        assert plan.count("Exchange") == 1


class TestDeduplication:
    def test_dedup_key_normalizes_case_outer_spaces_and_null_album(self, spark):
        duplicates = [
            track(album_name=None, popularity=None),
            track(track_name="sONG ", album_name="", track_id="best"),
        ]
        distinct_tracks = [
            track(track_id=repr(artist), artist_name=artist, album_name=None)
            for artist in (None, "", "Ann\t")
        ]
        duplicate_counts = collect_by_key(
            deduplicate(
                stage(make_raw_tracks_df(spark, *duplicates, *distinct_tracks))
            ),
            "source_id",
            "duplicate_count",
        )
        assert duplicate_counts == {"best": 2, "None": 1, "''": 1, "'Ann\\t'": 1}

    @pytest.mark.parametrize(
        "column", ["artists", "source_id", "genre", "release_year", "valence"]
    )
    def test_single_column_dedup_matches_full_row_dedup(self, spark, column):
        variants = [
            {
                "artist_name": "ANN",
                "track_id": "1",
                "genre": "a",
                "release_date": "2016",
                "energy": 0.1,
            },
            {
                "artist_name": "ann",
                "track_id": "2",
                "genre": "c",
                "release_date": "2018",
                "energy": 0.3,
            },
            {
                "artist_name": "ann",
                "track_id": "3",
                "genre": "b",
                "release_date": "2017",
                "energy": 0.2,
            },
        ]
        staged_df = stage(
            make_raw_tracks_df(
                spark,
                *(
                    track(track_name=title, **row)
                    for title in "abcdef"
                    for row in variants
                ),
            )
        )
        expected = values(deduplicate(staged_df), column)
        assert len(set(expected)) == 2
        assert values(select_best_records(staged_df, [column]), column) == expected


class TestEnrichment:
    def test_null_score_ranks_highest_and_only_track_in_genre_ranks_lowest(self, spark):
        tracks_df = catalog(
            spark,
            {"popularity": 10.0},
            {"popularity": 30.0},
            {"popularity": None},
            {"genre": None},
        )
        columns = [
            "popularity_percentile_in_genre",
            "is_genre_hit",
            "relative_popularity",
            "genre_track_count",
        ]
        assert collect_by_key(
            enrichment.with_genre_rankings(tracks_df), "track_name", *columns
        ) == {
            "0": (0, False, "Below Average", 3),
            "1": (50, False, "Above Average", 3),
            "2": (100, True, "Below Average", 3),
            "3": (0, False, "Unknown", None),
        }

    def test_bucketed_ranking_covers_full_integer_range(self, spark):
        scores = [
            -(2**31),
            -65_537,
            -1,
            0,
            0,
            65_535,
            65_536,
            65_536,
            65_537,
            2**31 - 1,
            None,
        ]
        rows = [(genre, score, 10) for genre in ("Pop", None) for score in scores]
        tracks_df = create_local_df(
            spark, rows, "genre string, popularity_score int, streaming_counts bigint"
        )
        rankings_df = enrichment.genre_standings(tracks_df)
        for genre_filter in ("genre = 'Pop'", "genre IS NULL"):
            ranks = collect_by_key(
                rankings_df.filter(genre_filter),
                "popularity_score",
                "popularity_percentile_in_genre",
                "is_genre_hit",
            )
            assert ranks == {
                score: (10 * scores.index(score), scores.index(score) >= 9)
                for score in scores
            }
        genre_stats = values(
            rankings_df,
            "genre",
            "genre_track_count",
            "genre_avg_popularity",
            "genre_avg_streams",
        )
        assert set(genre_stats) == {
            ("Pop", 11, sum(scores[:-1]) / 10, 10),
            (None, None, None, None),
        }

    def test_track_fact_is_built_without_extra_shuffle(self, spark):
        tracks_df = catalog(
            spark,
            {"stream_count": 5},
            {"stream_count": 5},
            {"stream_count": 9},
            {"stream_count": None},
        )
        fact_df = facts.build_track_fact(
            enrichment.classify(enrichment.with_rankings(tracks_df))
        )
        assert "+- Exchange" not in physical_plan(fact_df)
        assert values(fact_df, "streaming_percentile") == [0, 0, Decimal("66.67"), 100]


class TestArtists:
    def test_name_variants_share_metrics_and_duplicate_credit_counts_streams_twice(
        self, spark
    ):
        tracks_df = catalog(
            spark,
            {"artist_name": "Ann;Ann", "stream_count": 10},
            {"artist_name": "ANN ft Bob"},
        )
        careers = collect_by_key(
            artists.artist_careers(tracks_df),
            "artist_name",
            "track_count",
            "total_streams",
        )
        assert careers == {"Ann": (2, 1020), "ANN": (2, 1020), "Bob": (1, 1000)}
        canonical = values(
            artists.canonical_names(tracks_df),
            "artist_name",
            "spelling_count",
            "credit_count",
        )
        assert canonical == [("Ann", 2, 3), ("Bob", 1, 1)]
        assert values(
            artists.artist_careers(tracks_df, canonical=True), "artist_name"
        ) == ["Ann", "Bob"]

    def test_split_credits_accepts_extra_separators(self, spark):
        tracks_df = create_local_df(spark, [("A & B+C, D",)], "artists string")
        assert values(
            artists.split_credits(tracks_df, [" & ", "+"]), "artist_name"
        ) == ["A", "B", "C, D"]

    def test_counts_collaborators_in_large_credit_without_enumerating_pairs(
        self, spark
    ):
        large_credit = ";".join(f"singer {i}" for i in range(20_000))
        tracks_df = create_local_df(
            spark, [(large_credit,), ("Singer 1;singer 2;guest",)], "artists string"
        )
        counts_df = (
            artists.collaboration_groups(tracks_df)
            .groupBy("group_size", "collaborator_count")
            .count()
        )
        assert values(counts_df) == [
            (20_001, 2, 1),
            (20_001, 19_999, 19_998),
            (20_001, 20_000, 2),
        ]

    def test_counts_collaborators_in_overlapping_large_credits_without_enumerating_pairs(
        self, spark
    ):
        large_credits = [
            (";".join(f"singer {i}" for i in range(start, start + 20_000)),)
            for start in (0, 5_000)
        ]
        counts_df = artists.collaboration_groups(
            create_local_df(spark, large_credits, "artists string")
        )
        assert values(counts_df.groupBy("collaborator_count").count()) == [
            (19_999, 10_000),
            (24_999, 15_000),
        ]


class TestStarSchema:
    def test_no_mart_is_replaced_if_any_build_fails(self, spark, warehouse):
        publish(warehouse, "sound", spark.range(1), DEFAULT_RUN)
        marts = {
            "sound": lambda: spark.range(2),
            "broken": lambda: spark.range(1).filter("1 / id > 0"),
        }
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            publish_marts(warehouse, marts, DEFAULT_RUN)
        assert warehouse.read("sound").count() == 1

    def test_date_dimension_covers_every_month_of_valid_years(self, spark):
        months = collect_records(
            dimensions.build_date_dimension(spark, DEFAULT_RUN.run_at)
        )
        starts = [month["date_month_start"] for month in months]
        assert (len(months), starts[0], starts[-1]) == (
            132,
            date(2015, 1, 1),
            date(2025, 12, 1),
        )
        assert [month["days_in_month"] for month in months[:-1]] == [
            (b - a).days for a, b in pairwise(starts)
        ]
        attributes = [
            months[-1][name]
            for name in ("month_name", "season", "half_year", "is_current_year")
        ]
        assert attributes == ["December ", "Winter", "H2", True]

    def test_surrogate_keys_are_null_for_invalid_months_and_empty_labels(self, spark):
        dates = ["2015-01-31", "2020", "2020-13-01", "2026-01-01"]
        tracks_df = catalog(
            spark,
            *(
                {"release_date": release_date, "label": "", "genre": ""}
                for release_date in dates
            ),
        )
        first_month_sk = (
            dimensions.build_date_dimension(spark, DEFAULT_RUN.run_at).first().date_sk
        )
        keys = values(
            facts.with_surrogate_keys(tracks_df),
            "release_date_sk",
            "label_sk",
            "genre_sk",
        )
        assert keys == [
            (date_sk, None, md5(b"").hexdigest())
            for date_sk in (first_month_sk, None, None, None)
        ]

    def test_stream_totals_may_exceed_64_bits(self, spark):
        tracks_df = catalog(
            spark,
            {"stream_count": 2**63 - 1},
            {"stream_count": 2**63 - 2},
            {"country": None},
        )
        segments_df = facts.build_segment_fact(
            enrichment.with_genre_rankings(tracks_df)
        )
        assert values(
            segments_df, "track_count", "total_streams", "avg_streams_per_track"
        ) == [(2, 2**64 - 3, 2**63 - 1)]

    def test_year_filter_prunes_partitions(self, spark, warehouse):
        tracks_df = catalog(
            spark,
            *(
                {"release_date": year}
                for year in ["2018", "2019", "1999", "2030", None]
            ),
        )
        fact_df = facts.build_track_fact(
            enrichment.classify(enrichment.with_rankings(tracks_df))
        )
        published_df = publish(warehouse, "fct_tracks", fact_df, DEFAULT_RUN)
        assert warehouse.partitions("fct_tracks", facts.YEAR_PARTITION) == [
            "0",
            "2018",
            "2019",
        ]
        assert values(
            facts.filter_tracks(published_df, years=Bounds(None, 2018)), "release_year"
        ) == [1999, 2018]
        assert (
            facts.filter_tracks(published_df, genres=["pop"], countries=["XA"]).count()
            == 5
        )
        assert "EqualTo(genre,pop)" in physical_plan(
            facts.filter_tracks(published_df, genres=["pop"])
        )

        # Corrupt the files in all other year partitions so the query fails unless they are pruned.
        for path in published_df.inputFiles():
            if "=2019" not in path:
                Path(path.removeprefix("file:")).write_text("ruined")
        assert values(
            facts.filter_tracks(published_df, years=Bounds(2019, 2025)), "release_year"
        ) == [2019]
