"""Tests for raw data audits and log reports, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tests.support import collect_by_key, track, values, write_tables
from trackwarden.checks import queries as checks
from trackwarden.monitoring import queries as monitoring


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_log_rows(defaults: dict, columns: str, *rows: tuple) -> list[dict]:
    """Build log rows with sequential IDs."""
    return [
        defaults | {"id": i} | dict(zip(columns.split(), row, strict=True))
        for i, row in enumerate(rows)
    ]


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2025, 11, day_of_month, hour)


class TestRawRows:
    def test_duplicate_check_ignores_null_ids_but_treats_null_names_as_equal(self, run):
        rows = [("1", None), ("1", ""), (None, None), (None, "Album"), ("1 ", "album")]
        raw = [track(track_id=track_id, album_name=album) for track_id, album in rows]
        assert values(run(checks.check_duplicate_keys, tracks_raw=raw)) == [
            ("unique", "1", None, None, None, 2),
            ("unique_combination", None, "Song", "Ann", None, 2),
        ]

    def test_genre_check_suggests_first_accepted_spelling_in_sort_order(self, run):
        raw = [track(genre=genre) for genre in (" pop ", "POP", "POP", "", None)]
        valid_genres = [
            {"genre_name": name, "genre_category": "Light"} for name in ("pop", "Pop")
        ]
        invalid_df = run(
            checks.check_accepted_genres, tracks_raw=raw, valid_genres=valid_genres
        )
        assert values(invalid_df) == [("", 1, None), ("POP", 2, "Pop")]

    def test_null_foreign_key_is_orphan_only_for_country(self, run):
        orphans_df = run(
            checks.check_referential_integrity,
            tracks_raw=[
                track(),
                track(country=None, label=None),
                track(country=None),
                track(country="XA "),
            ],
            track_reloads=[
                track(),
                track(track_id=None, label=None),
                *[track(track_id="T2", label="")] * 2,
            ],
            valid_countries=[{"country_code": "XA"}],
        )
        expected = [
            ("country", "XA ", 1),
            ("country", None, 2),
            ("label", "", 2),
            ("track", "T2", 2),
        ]
        assert values(orphans_df, "relation", "orphaned_value", "row_count") == expected

    def test_range_check_is_inclusive_and_rejects_null_in_required_columns(self, run):
        on_bounds = track(popularity=100.0, energy=0.0, tempo=250.0, loudness=-60.0)
        out_of_range = track(popularity=100.4, energy=nan, tempo=39.999, loudness=None)
        violations_df = run(
            checks.check_value_in_range, tracks_raw=[on_bounds, out_of_range]
        )
        assert values(
            violations_df, "column_name", "tested_value", "failure_reason"
        ) == [
            ("energy", None, "NULL_VALUE"),
            ("popularity", 100.4, "ABOVE_MAX"),
            ("tempo", 39.999, "BELOW_MIN"),
        ]

    def test_completeness_passes_at_95_percent_and_for_empty_table(self, run):
        raw = [
            *[track(label="")] * 18,
            track(genre=None, energy=None),
            track(energy=nan),
        ]
        completeness_df = run(checks.check_completeness_threshold, tracks_raw=raw)
        actual = {
            (table, column): rest for table, column, *rest in values(completeness_df)
        }
        assert actual["tracks_raw", "label"] == [20, 20, 1, True]
        assert actual["tracks_raw", "genre"] == [20, 19, 0.95, True]
        assert actual["tracks_raw", "energy"] == [20, 18, 0.9, False]
        assert actual["track_reloads", "genre"] == [0, 0, None, True]

    def test_freshness_status_uses_unrounded_age(self, run):
        noon = datetime(2025, 12, 1, 12)
        second = timedelta(seconds=1)
        ages = {
            "x/a/f": timedelta(1),
            "x/b/f": timedelta(1) + second,
            "x/c": timedelta(2) + second,
            "f": -timedelta(1),
        }
        raw = [
            track(source_file=file, loaded_at=noon - age) for file, age in ages.items()
        ]
        actual = collect_by_key(
            run(checks.check_source_freshness, tracks_raw=raw),
            "feed",
            "hours_stale",
            "status",
        )
        assert actual == {
            "a": (24, "pass"),
            "b": (24, "warn"),
            "c": (48, "error"),
            "": (-24, "pass"),
        }

    def test_quantiles_are_interpolated_over_finite_values(self, run):
        rows = [(0.1, 60.0, 0), (0.3, 99.0, 1000), (nan, inf, None)]
        raw = [
            track(energy=energy, tempo=tempo, stream_count=count, popularity=None)
            for energy, tempo, count in rows
        ]
        stats_df = run(checks.check_distribution_bounds, tracks_raw=raw).filter(
            "genre = 'pop'"
        )
        assert collect_by_key(
            stats_df, "statistic", "value_count", "value", "passed"
        ) == {
            "energy_median": (2, pytest.approx(0.2), True),
            "tempo_mean": (2, 79.5, False),
            "popularity_mean": (0, None, True),
            "stream_count_p99": (2, pytest.approx(990), True),
        }

    def test_delivery_scorecard_alerts_only_on_threshold_breach(self, run):
        raw = [track(track_name=str(number)) for number in (0, 0, 1, 2, 3, 4, 5, 6)]
        raw += [
            track(track_name=None, genre=None, energy=nan),
            track(genre="", energy=1.0001),
        ]
        scorecard_df = run(monitoring.delivery_quality_scorecard, tracks_raw=raw)
        ratios = values(
            scorecard_df,
            "genre_ratio",
            "energy_valid_ratio",
            "duplicate_ratio",
            "alert_count",
        )
        assert ratios == [(Decimal("0.9"), Decimal("0.8"), Decimal("0.1"), 1)]


class TestMetricLog:
    METRIC = {
        "table_name": "t",
        "metric_name": "m",
        "dimension": "Accuracy",
        "run_id": "r",
        "run_timestamp": day(1),
    }

    def test_trend_uses_latest_retry_and_weights_values_equally_in_seven_day_mean(
        self, run
    ):
        rows = [
            ("a", day(1), 99.0),
            ("a", day(1), 1.0),
            ("b", day(1, 23), 3.0),
            ("c", day(2), 8.0),
        ]
        rows += [("d", day(3), 5.0), ("d", day(3), nan), ("e", day(8), 2.0)]
        log = make_log_rows(self.METRIC, "run_id run_timestamp metric_value", *rows)
        trend_df = run(monitoring.metric_daily_trend, metric_history=log)
        assert values(
            trend_df, "run_day", "run_count", "mean_value", "previous_mean", "week_mean"
        ) == [
            (date(2025, 11, 1), 2, 2, None, 2),
            (date(2025, 11, 2), 1, 8, 2, 4),
            (date(2025, 11, 8), 1, 2, None, 5),
        ]

    def test_timeliness_score_is_remaining_fraction_of_threshold(self, run):
        rows = [("Accuracy", "a", 0.5, 0.9, False), ("Accuracy", "b", inf, 0.9, True)]
        rows += [("Accuracy", "without_threshold", 0.0, None, True)]
        rows += [
            ("Timeliness", "age", 99.0, 48.0, False),
            ("Timeliness", "age", 12.0, 48.0, True),
        ]
        log = make_log_rows(
            self.METRIC,
            "dimension metric_name metric_value threshold_value passed",
            *rows
        )
        scores_df = run(monitoring.dimension_score_history, metric_history=log)
        expected = [("Accuracy", 0.5, 1, 2), ("Timeliness", 0.75, 1, 1)]
        assert (
            values(scores_df, "dimension", "avg_score", "tests_passed", "total_tests")
            == expected
        )

    def test_status_report_shows_latest_measurement_and_labels_each_dimension_once(
        self, run
    ):
        rows = [("A", "y", day(2), False), ("A", "y", day(1), True)]
        rows += [("A", "x", day(1), True), ("B", "x", day(1), False)]
        log = make_log_rows(
            self.METRIC | {"threshold_value": 1.0},
            "dimension metric_name run_timestamp passed",
            *rows
        )
        report_df = run(monitoring.metric_status_report, metric_history=log)
        assert values(
            report_df,
            "position",
            "dimension_label",
            "metric_name",
            "status",
            "failed_first_position",
        ) == [
            (1, "A", "x", "PASS", 3),
            (2, "", "y", "FAIL", 1),
            (3, "B", "x", "FAIL", 2),
        ]
