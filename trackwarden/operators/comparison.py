"""Row-level and column-level comparison of two builds of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, FloatType

from trackwarden.functions.ladders import case_when
from trackwarden.functions.sql import (
    explode_records,
    named_exprs,
    literal,
    quoted,
    record,
)
from trackwarden.operators.frames import with_null_row

# Comparison outcomes for values and unmatched rows, mapped to single-character codes.
_OUTCOMES = {
    "equal_count": "e",
    "changed_count": "c",
    "both_null": "0",
    "became_null": "n",
    "became_filled": "f",
    "added_rows": "+",
    "removed_rows": "-",
}


def compare_builds(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Count unchanged values, changed values and null transitions for each non-key column common to both builds.

    Rows are matched with a null-safe join on `keys`, which must be unique in each build. Floating-point values are
    equal within `tolerance`, relative to the larger magnitude. Every output row includes the unmatched row counts
    `added_rows` and `removed_rows`. Rows are pre-aggregated by outcome pattern, so the number of shuffled rows is
    not multiplied by the column count.
    """
    fields = [
        field
        for field in old.schema
        if field.name in new.columns and field.name not in keys
    ]
    value_columns = ", ".join(quoted(field.name) for field in fields)
    builds = {"_old": old, "_new": new}
    join_keys = _join_key_expressions(
        dict(
            old.selectExpr(*map(quoted, keys))
            .union(new.selectExpr(*map(quoted, keys)))
            .dtypes
        )
    )
    left, right = (
        df.select(*named_exprs(**join_keys, **{alias: f"struct({value_columns})"}))
        for alias, df in builds.items()
    )
    pattern = f"concat({', '.join(_comparison_outcome(field.name, field.dataType, tolerance) for field in fields)})"
    diff_df = (
        left.join(right, list(join_keys), "full")
        .groupBy(*named_exprs(pattern=pattern))
        .agg(*named_exprs(pairs="count(*)"))
    )

    outcomes = [
        {
            "column_name": literal(field.name),
            "outcome": f"substring(pattern, {position}, 1)",
        }
        for position, field in enumerate(fields, start=1)
    ]
    counts = {
        name: f"sum(IF(outcome = '{code}', pairs, 0))"
        for name, code in _OUTCOMES.items()
    }
    return (
        with_null_row(diff_df)
        .select("pairs", explode_records(outcomes))
        .groupBy("column_name")
        .agg(*named_exprs(**counts))
    )


def repartition_for_comparison(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the `compare_builds` join keys so that columns added afterwards are not shuffled."""
    join_keys = _join_key_expressions(dict(df.selectExpr(*map(quoted, keys)).dtypes))
    return df.repartition(*map(expr, join_keys.values()))


def _join_key_expressions(key_types: Mapping[str, str]) -> dict[str, str]:
    """Build the join keys: a leading hash for cheap sorting and a struct for null-safe equality."""
    key_struct = record(
        **{
            name: f"CAST({quoted(name)} AS {key_type})"
            for name, key_type in key_types.items()
        }
    )
    return {"_hash": f"xxhash64({key_struct})", "_key": key_struct}


def _comparison_outcome(column: str, data_type: DataType, tolerance: float) -> str:
    old = f"_old.{quoted(column)}"
    new = f"_new.{quoted(column)}"
    is_equal = f"{old} = {new}"
    if isinstance(data_type, DoubleType | FloatType):
        is_equal += f" OR try_divide(abs({old} - {new}), greatest(abs({old}), abs({new}))) <= {literal(tolerance)}"
    rules = {
        "added_rows": "_old IS NULL",
        "removed_rows": "_new IS NULL",
        "equal_count": is_equal,
        "both_null": f"{old} IS NULL AND {new} IS NULL",
        "became_null": f"{new} IS NULL",
        "became_filled": f"{old} IS NULL",
    }
    codes_by_condition = {
        condition: _OUTCOMES[outcome] for outcome, condition in rules.items()
    }
    return case_when(codes_by_condition, _OUTCOMES["changed_count"])
