"""Exact and sketch-based approximate distribution statistics for raw columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackwarden.checks.spec import Check
from trackwarden.functions.numbers import finite_or_null
from trackwarden.functions.sql import (
    explode_records,
    named_exprs,
    literal,
    quoted,
    record,
)
from trackwarden.operators.frames import with_null_row
from trackwarden.operators.joins import null_safe_join
from trackwarden.operators.quantiles import exact_quantiles

DISTRIBUTION_KINDS = ("mean", "median", "quantile")

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
# Relative rank error is at most 1/4000 from the sketch, plus half the spacing between quantile points from the merge.
QUANTILE_ACCURACY = 4000
QUANTILE_POINTS_PER_GROUP = 2000
SKETCH_GROUPS = 256


def compute_statistics_by_genre(
    raw_df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Compute the exact value and pass/fail result of each mean, median or quantile check, overall and per genre."""
    checks_by_statistic = {_statistic_name(check): check for check in checks}
    group_keys = ["scope", "genre", "statistic"]
    values_df = _select_with_scopes(
        raw_df, [check.columns[0] for check in checks]
    ).select(
        "scope",
        "genre",
        explode_records(
            [
                {
                    "statistic": literal(name),
                    "x": finite_or_null(quoted(check.columns[0])),
                }
                for name, check in checks_by_statistic.items()
            ]
        ),
    )
    statistics_df = values_df.groupBy(*group_keys).agg(
        *named_exprs(value_count="count(x)", mean="avg(x)")
    )

    quantile_levels = {
        name: check.quantile
        for name, check in checks_by_statistic.items()
        if check.kind != "mean"
    }
    if quantile_levels:
        quantiles_df = exact_quantiles(
            values_df.filter(values_df.statistic.isin(*quantile_levels)),
            group_keys,
            "x",
            quantile_levels,
        )
        statistics_df = null_safe_join(
            statistics_df, quantiles_df.drop("value_count"), group_keys
        )
    value_cases = " ".join(
        f"WHEN {literal(name)} THEN {quoted(name) if name in quantile_levels else 'mean'}"
        for name in checks_by_statistic
    )
    failure_cases = " ".join(
        f"WHEN {literal(name)} THEN {check.bounds.excludes('round(value, 6)')}"
        for name, check in checks_by_statistic.items()
    )
    result_exprs = named_exprs(
        value=f"CASE statistic {value_cases} END",
        passed=f"CASE statistic {failure_cases} END IS NOT TRUE",
    )
    return statistics_df.select(*group_keys, "value_count", *result_exprs)


def estimate_distinct_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count, overall and per genre. Only fixed-size sketches are shuffled."""
    quoted_columns = [quoted(column) for column in columns]
    hash_exprs = {
        f"hash_{index}": f"nvl2({name}, xxhash64({name}), NULL)"
        for index, name in enumerate(quoted_columns)
    }
    count_exprs = {f"{name}_rows": f"count({name})" for name in hash_exprs}
    sketch_exprs = {
        f"{name}_sketch": f"hll_sketch_agg({name}, {SKETCH_BITS})"
        for name in hash_exprs
    }
    hashed_df = with_null_row(
        raw_df.select(*named_exprs(genre="trim(genre)", **hash_exprs))
    )
    genre_sketches_df = hashed_df.groupBy("genre").agg(
        *named_exprs(**count_exprs, **sketch_exprs)
    )

    column_records = [
        {
            "column_name": literal(column),
            "filled": count_column,
            "sketch": sketch_column,
        }
        for column, count_column, sketch_column in zip(
            columns, count_exprs, sketch_exprs, strict=True
        )
    ]
    merge_exprs = named_exprs(
        non_null_rows="sum(filled)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    scoped_df = _with_scopes(
        genre_sketches_df.select("genre", explode_records(column_records))
    )
    return scoped_df.groupBy("scope", "genre", "column_name").agg(*merge_exprs)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each column's finite values in one scan. Each estimate is a value from the input.

    Each scan task builds a sketch of its partition, and the sketches are merged into `SKETCH_GROUPS` groups. Each
    group is reduced to evenly spaced, equally weighted quantile points, so only those points need to be sorted.
    """
    probabilities = " ".join(
        str((index + 0.5) / QUANTILE_POINTS_PER_GROUP)
        for index in range(QUANTILE_POINTS_PER_GROUP)
    )
    probabilities_expr = f"CAST(split('{probabilities}', ' ') AS ARRAY<DOUBLE>)"
    summary_structs = ", ".join(
        f"struct({literal(name)}, count({value}), percentile_approx({value}, {probabilities_expr}, {QUANTILE_ACCURACY}))"
        for name in columns
        for value in [finite_or_null(quoted(name))]
    )
    grouped_df = with_null_row(df).select(
        "*", *named_exprs(_group=f"spark_partition_id() % {SKETCH_GROUPS}")
    )
    partition_clause = "PARTITION BY column_name"
    weight_exprs = named_exprs(
        reached=f"sum(weight) OVER ({partition_clause} ORDER BY value)",
        total=f"sum(weight) OVER ({partition_clause})",
    )
    ranked_df = (
        grouped_df.groupBy("_group")
        .agg(*named_exprs(summaries=f"array({summary_structs})"))
        .selectExpr("inline(summaries) AS (column_name, weight, marks)")
        .selectExpr("column_name", "weight", "explode_outer(marks) AS value")
        .select("*", *weight_exprs)
    )
    estimate_structs = [
        record(
            quantile_percent=literal(percentile),
            estimate=f"min(IF(reached >= total * {percentile / 100}D, value, NULL))",
        )
        for percentile in percentiles
    ]
    agg_exprs = named_exprs(
        value_count=f"max(total) DIV {QUANTILE_POINTS_PER_GROUP}",
        estimates=f"array({', '.join(estimate_structs)})",
    )
    estimates_df = (
        ranked_df.groupBy("column_name")
        .agg(*agg_exprs)
        .selectExpr("*", "inline(estimates)")
    )
    return estimates_df.select(
        "column_name", "quantile_percent", "value_count", "estimate"
    )


def _statistic_name(check: Check) -> str:
    return f"{check.columns[0]}_{f'p{100 * check.quantile:g}' if check.kind == 'quantile' else check.kind}"


def _select_with_scopes(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _with_scopes(
        with_null_row(
            raw_df.select(*named_exprs(genre="trim(genre)"), *dict.fromkeys(columns))
        )
    )


def _with_scopes(df: DataFrame) -> DataFrame:
    """Emit each row in scope `all` with a null genre, and again in scope `genre` if its genre is not null."""
    scopes = explode_records(
        [
            {"scope": "'all'", "genre": "string(NULL)"},
            {"scope": "'genre'", "genre": "genre"},
        ]
    )
    other_columns = [name for name in df.columns if name != "genre"]
    return df.select(scopes, *other_columns).filter(
        "scope = 'all' OR genre IS NOT NULL"
    )
