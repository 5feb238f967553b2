"""Standalone checks that return detailed results without requiring a suite."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from trackwarden.checks.rows import find_failing_rows
from trackwarden.checks.spec import Check
from trackwarden.config import FRESH_HOURS, STALE_HOURS
from trackwarden.functions.ladders import case_when
from trackwarden.functions.numbers import nan_to_null
from trackwarden.functions.sql import explode_records, named_exprs, literal, quoted
from trackwarden.functions.text import extract_feed
from trackwarden.functions.times import exceeds_hours, rounded_hours_between
from trackwarden.operators.frames import create_broadcast_df


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their `row_count`, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(*named_exprs(row_count="count(*)"))
        .filter("row_count > 1")
    )


def find_orphaned_values(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    allow_null: bool = True,
) -> DataFrame:
    """Return each `orphaned_value` in `column` that has no matching parent key, with its `row_count`.

    Both sides are deduplicated before the join, so hot keys do not cause skew.
    """
    counts_df = child_df.groupBy(*named_exprs(orphaned_value=quoted(column))).agg(
        *named_exprs(row_count="count(*)")
    )
    parent_keys_df = parent_df.select(
        *named_exprs(orphaned_value=quoted(parent_key))
    ).distinct()
    return (counts_df.dropna() if allow_null else counts_df).join(
        parent_keys_df, "orphaned_value", "left_anti"
    )


def find_unmatched_values(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Return values missing from the lookup table, with any case-insensitive match in `listed_as`."""
    lowercase_keys_df = lookup_df.groupBy(
        *named_exprs(folded=f"lower({quoted(lookup_key)})")
    ).agg(*named_exprs(listed_as=f"min({quoted(lookup_key)})"))
    unmatched_df = find_orphaned_values(df, column, lookup_df, lookup_key).selectExpr(
        "*", "lower(orphaned_value) AS folded"
    )
    return (
        unmatched_df.join(lowercase_keys_df, "folded", "left")
        .drop("folded")
        .withColumnRenamed("orphaned_value", column)
    )


def find_out_of_range_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return rows that fail `between` checks, with the failure reason and the check's `min_bound` and `max_bound`."""
    ranges = [(check.name, *check.bounds) for check in checks]
    bounds_df = create_broadcast_df(
        df.sparkSession, ranges, "check_name string, min_bound double, max_bound double"
    )
    return find_failing_rows(df, checks).join(bounds_df, "check_name")


def completeness(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.95
) -> DataFrame:
    """Compute the fraction of values in each column that are neither null nor NaN. An empty table passes."""
    dtypes = dict(df.dtypes)
    value_exprs = [
        (
            nan_to_null(quoted(name))
            if dtypes[name] in ("double", "float")
            else quoted(name)
        )
        for name in columns
    ]
    counts_df = df.agg(
        *named_exprs(
            total_rows="count(*)",
            filled=f"array({', '.join(map('count({})'.format, value_exprs))})",
        )
    )
    column_records = [
        {
            "column_name": literal(name),
            "total_rows": "total_rows",
            "non_null_rows": f"filled[{index}]",
        }
        for index, name in enumerate(columns)
    ]
    return counts_df.select(explode_records(column_records)).select(
        "*",
        *named_exprs(
            completeness_ratio="try_divide(non_null_rows, total_rows)",
            passed=f"non_null_rows >= {threshold} * total_rows",
        ),
    )


def check_feed_freshness(
    raw_df: DataFrame,
    checked_at: datetime,
    warn_hours: float = FRESH_HOURS,
    error_hours: float = STALE_HOURS,
) -> DataFrame:
    """Assign each supplier feed in a raw table a freshness status based on the age of its latest load."""
    now = literal(checked_at)
    latest_df = raw_df.groupBy(*named_exprs(feed=extract_feed("source_file"))).agg(
        *named_exprs(last_update="max(loaded_at)")
    )
    status_by_condition = {
        exceeds_hours("last_update", now, error_hours): "error",
        exceeds_hours("last_update", now, warn_hours): "warn",
    }
    freshness_exprs = named_exprs(
        hours_stale=rounded_hours_between("last_update", now),
        status=case_when(status_by_condition, "pass"),
    )
    return latest_df.select("*", *freshness_exprs)
