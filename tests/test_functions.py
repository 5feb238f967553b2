"""Tests for SQL expression helpers against hard-coded values and Python reference implementations."""

from bisect import bisect_left
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import physical_plan, collect_records
from trackwarden.functions import ladders, numbers, text, times
from trackwarden.functions.arrays import count_points_below
from trackwarden.functions.sql import named_exprs, literal, is_in, quoted
from trackwarden.operators.frames import create_local_df

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each input value of column `x`."""

    def evaluate_expression(expression: str, data_type: str, inputs: list) -> list:
        df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return [
            row["result"]
            for row in collect_records(df.select(*named_exprs(result=expression)))
        ]

    return evaluate_expression


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.text(), max_size=20))
def test_string_literals_round_trip(evaluate, strings):
    strings = [*strings, "it's", "back\\slash", "${spark.app.name}", "%_\n\0"]
    assert evaluate(f"array({', '.join(map(literal, strings))})", "int", [0]) == [
        strings
    ]


@pytest.mark.parametrize(
    "value",
    [True, -7, 2**62, 0.1, -inf, Decimal("1.50"), datetime(2025, 12, 2, 0, 0, 0, 1)],
)
def test_non_string_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), "int", [0]) == [value]


def test_quoted_escapes_special_characters_in_identifiers(spark):
    name = "a.b`c d"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_is_in_returns_false_for_empty_list(evaluate):
    assert evaluate(is_in("x", []), "string", ["a"]) == [False]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 10**12)), max_size=50
    )
)
def test_exact_ratio_rounds_half_up_without_double_rounding(evaluate, pairs):
    pairs = [*pairs, (1, 20_000), (-1, 20_000), (49_999_999, 10**12)]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.0001"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert (
        evaluate(numbers.exact_ratio("x[0]", "x[1]", 14, 4), "array<bigint>", pairs)
        == expected
    )


def test_exact_ratio_is_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(numbers.exact_ratio("1L", "x", 5, 4), "bigint", [0, None]) == [
        None,
        None,
    ]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(
        numbers.finite_or_null("x"), "double", [1.5, nan, inf, -inf, None]
    ) == [1.5, None, None, None, None]


def test_format_percent_rounds_shortest_decimal_representation(evaluate):
    ratios = [0.10005, 0.5, -0.00004, 12345.6]
    assert evaluate(numbers.format_percent("x"), "double", ratios) == [
        "10.01",
        "50.00",
        "0.00",
        "1234560.00",
    ]


def test_threshold_buckets_include_lower_bound_and_map_null_to_default(evaluate):
    inputs = [80, 79, 20, 19, None]
    ascending = {20: "low", 80: "mid"}
    descending = {80: "high", 20: "mid"}
    assert evaluate(
        ladders.label_by_threshold("x", descending, "low"), "int", inputs
    ) == ["high", "mid", "mid", "low", "low"]
    assert evaluate(ladders.below("x", ascending, "high"), "int", inputs) == [
        "high",
        "mid",
        "mid",
        "low",
        "high",
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    expected = [md5(hash_input).hexdigest() for hash_input in (b"a-_null_", b"a-")]
    assert evaluate(text.surrogate_key("'a'", "x"), "string", [None, ""]) == expected


def test_date_parsing_accepts_only_yyyy_and_yyyy_mm_dd(evaluate):
    dates = ["2020-02-30", "2020", "2020-13-01", "20-1-1", "2020\n", "٢٠٢٠", None]
    assert evaluate(text.extract_year("x"), "string", dates) == [
        2020,
        2020,
        2020,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(text.extract_month("x"), "string", dates) == [
        2,
        None,
        13,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("credit", "names"),
    [
        ("A feat. B Ft C FEATURING D", ["A", "B", "C", "D"]),
        ("A & B, C (feat. D)", ["A & B, C (feat. D)"]),
        (" A ;;\tA\n; ", ["A", "A"]),
        ("A ft feat B", ["A ft", "B"]),
        ("\u00a0", ["\u00a0"]),
    ],
)
def test_artist_credit_splits_on_semicolons_and_featuring_keywords(
    evaluate, credit, names
):
    assert evaluate(text.split_artist_credit("x"), "string", [credit]) == [names]


def test_extract_feed_returns_empty_string_without_second_path_segment(evaluate):
    assert evaluate(
        text.extract_feed("x"), "string", ["landing/a/day/t.csv", "t.csv"]
    ) == ["a", ""]


def test_periods_align_to_utc_midnight_including_before_epoch(evaluate):
    start_expr = times.period_start(
        times.period_number("x", 4 * times.HOUR), 4 * times.HOUR
    )
    timestamps = [
        datetime(2025, 11, 1, 4),
        datetime(2025, 11, 1, 3, 59),
        datetime(1969, 12, 31, 23),
    ]
    expected = [
        datetime(2025, 11, 1, 4),
        datetime(2025, 11, 1),
        datetime(1969, 12, 31, 20),
    ]
    assert evaluate(start_expr, "timestamp", timestamps) == expected


def test_time_parsing_accepts_only_valid_hh_mm_ss(evaluate):
    time_strings = ["00:01:02", "24:00:00", "4:00:00", "04:00:00\n"]
    assert evaluate(times.parse_time_of_day_micros("x"), "string", time_strings) == [
        62 * times.SECOND,
        None,
        None,
        None,
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-20, 20), max_size=40).map(sorted))
def test_binary_search_matches_bisect_left(evaluate, points):
    inputs = list(range(-21, 22))
    expected = [bisect_left(points, value) for value in inputs]
    assert (
        evaluate(count_points_below("x", points, "BIGINT"), "bigint", inputs)
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 100])
@pytest.mark.parametrize(
    "extremes", [[], [-(2**63), -(2**57), 2**57 - 1, 2**57, 2**58, 2**63 - 1]]
)
def test_binary_search_is_exact_across_bigint_range(evaluate, count, extremes):
    points = sorted([*range(-count, 2 * count, 3), *extremes])
    boundary_values = [
        sign * 2**power + offset
        for sign in (-1, 1)
        for power in range(63)
        for offset in (-1, 0, 1)
    ]
    inputs = [-(2**63), 2**63 - 1, *boundary_values, *range(-count - 1, 2 * count + 1)]
    expected = [bisect_left(points, value) for value in inputs]
    assert evaluate(
        count_points_below("x", points, "BIGINT"), "bigint", [*inputs, None]
    ) == [*expected, 0]


def test_binary_search_uses_whole_stage_codegen_for_small_integers(spark):
    points = list(range(0, 30_003, 3))
    result_df = (
        spark.range(0, 31_000, 7)
        .selectExpr("int(id) AS x")
        .selectExpr("x", count_points_below("x", points, "BIGINT"))
    )
    assert physical_plan(result_df).splitlines()[1].startswith("*(1) Project")
    assert all(
        count_below == bisect_left(points, value)
        for value, count_below in result_df.collect()
    )
