"""Build the SQL expressions that evaluate each kind of check against its model's columns."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from trackwarden.checks.spec import ROW_KINDS, TABLE_KINDS, VALUE_KINDS, Check
from trackwarden.config import Bounds
from trackwarden.functions.numbers import nan_to_null
from trackwarden.functions.sql import literal, is_in, quoted, record
from trackwarden.functions.times import hours_between

type Schemas = Mapping[str, StructType]

_COLUMN_TYPES = {
    **dict.fromkeys(["between", "mean", "median", "quantile"], NumericType),
    **dict.fromkeys(["recent", "freshness"], TimestampType),
    "length": StringType,
}


class Violation(NamedTuple):
    """The failure condition, tested value and reason for one column of a row-level check."""

    column: str
    condition: str
    tested_value: str
    reason: str


class ValueCountSpec(NamedTuple):
    """A value to count over a model's filtered rows, with an optional parent key that it must match.

    Checks with identical specs share one aggregation.
    """

    model: str
    condition: str
    value: str
    parent: str | None = None
    parent_value: str | None = None


def problem(check: Check, schemas: Schemas) -> str | None:
    """Validate a check against the table schemas. Return an error message, or `None` if it can run."""
    if check.kind not in ROW_KINDS | VALUE_KINDS | TABLE_KINDS:
        return f"unknown kind {check.kind}"
    if not check.columns and check.kind not in ("row_count", "equal_rows"):
        return f"{check.kind} needs a column"
    required_columns = [(check.model, check.columns)]
    if check.kind in ("relationships", "equal_rows"):
        required_columns.append(
            (
                check.parent,
                [check.parent_column] if check.parent_column else check.columns,
            )
        )
    for model, columns in required_columns:
        if model not in schemas:
            return f"unknown table {model}"
        if missing_columns := [
            column for column in columns if column not in schemas[model].names
        ]:
            return f"unknown column {missing_columns[0]} of {model}"

    expected_type = _COLUMN_TYPES.get(check.kind, object)
    if check.kind == "accepted_values":
        expected_type = (
            StringType
            if all(isinstance(value, str) for value in check.values)
            else NumericType
        )
    for column in check.columns:
        actual_type = schemas[check.model][column].dataType
        if not isinstance(actual_type, expected_type):
            return f"{check.kind} does not suit the {actual_type.simpleString()} column {column}"
    return None


def build_violations(check: Check, schema: StructType) -> list[Violation]:
    """Build one `Violation` for each column of a row-level check."""
    too_low_reason, too_high_reason = map(literal, check.reasons)
    violations = []
    for column in check.columns:
        value = _value_expr(column, schema)
        if check.kind == "not_null":
            violations.append(
                Violation(
                    column,
                    _apply_check_filter(check, f"{value} IS NULL"),
                    "double(NULL)",
                    "'NULL_VALUE'",
                )
            )
            continue
        tested_value = f"char_length({value})" if check.kind == "length" else value
        failure_condition = (
            check.bounds.excludes(tested_value)
            if check.allow_null
            else f"NOT {check.bounds.includes(tested_value)}"
        )
        reason = f"IF({tested_value} IS NULL, 'NULL_VALUE', IF({check.bounds.below(tested_value)}, {too_low_reason}, {too_high_reason}))"
        violations.append(
            Violation(
                column,
                _apply_check_filter(check, failure_condition),
                f"double({tested_value})",
                reason,
            )
        )
    return violations


def build_value_count_spec(check: Check, schemas: Schemas) -> ValueCountSpec:
    """Build the `ValueCountSpec` for a value-level or `distinct` check."""
    schema = schemas[check.model]
    string_exprs = {column: _string_expr(column, schema) for column in check.columns}
    key_expr = (
        string_exprs[check.columns[0]]
        if len(string_exprs) == 1
        else f"to_json({record(**string_exprs)})"
    )
    if check.kind == "accepted_values":
        is_accepted = is_in(_value_expr(check.columns[0], schema), check.values)
        return ValueCountSpec(
            check.model, _apply_check_filter(check, f"NOT {is_accepted}"), key_expr
        )
    if check.kind == "relationships":
        parent_key_expr = _string_expr(
            check.parent_column or check.columns[0], schemas[check.parent]
        )
        return ValueCountSpec(
            check.model,
            _apply_check_filter(check, "true"),
            key_expr,
            check.parent,
            parent_key_expr,
        )
    return ValueCountSpec(check.model, _apply_check_filter(check, "true"), key_expr)


def build_aggregates(
    check: Check, schema: StructType, run_at: datetime
) -> list[tuple[str, str]]:
    """Return (model, aggregate) pairs that sum to the check's observed value, or `[]` if a scan is not enough."""
    if check.kind in ROW_KINDS:
        return [
            (check.model, f"count_if({violation.condition})")
            for violation in build_violations(check, schema)
        ]
    row_count = f"count_if({check.where})" if check.where else "count(*)"
    if check.kind == "row_count":
        return [(check.model, row_count)]
    if check.kind == "equal_rows":
        return [(check.model, row_count), (check.parent, "-count(*)")]

    value = _value_expr(check.columns[0], schema)
    value = f"IF({check.where}, {value}, NULL)" if check.where else value
    match check.kind:
        case "mean":
            statistic = f"avg({value})"
        case "median" | "quantile":
            statistic = _compare_quantile_to_bounds(
                f"double({value})", check.quantile, check.bounds
            )
        case "completeness":
            statistic = f"try_divide(count({value}), {row_count})"
        case "recent":
            statistic = f"count_if({check.bounds.includes(hours_between(value, literal(run_at)))})"
        case "freshness":
            statistic = hours_between(f"max({value})", literal(run_at))
        case _:
            return []
    return [(check.model, statistic)]


def get_passing_range(check: Check) -> Bounds:
    """Return the range of observed values for which a table-level check passes."""
    if check.kind in ("equal_rows", "median", "quantile"):
        return Bounds(0, 0)
    return Bounds(1, None) if check.kind == "recent" else check.bounds


def _compare_quantile_to_bounds(value: str, quantile: float, bounds: Bounds) -> str:
    """Build an aggregate that returns -1 if the exact quantile is below the bounds, 1 if above and 0 if within.

    Avoids a sort by comparing the quantile's rank with the number of values on one side of each bound. If the
    rank falls between the two values adjacent to the bound, the quantile is linearly interpolated from them.
    """
    rank = f"({quantile}D * (count({value}) - 1))"

    def build_quantile_predicate(comparison: str) -> str:
        condition = f"{value} {comparison}"
        lower_value = f"max(IF({condition}, {value}, NULL))"
        upper_value = f"min(IF({condition}, NULL, {value}))"
        interpolated = (
            f"{lower_value} + ({rank} - floor{rank}) * ({upper_value} - {lower_value})"
        )
        match_count = f"count_if({condition})"
        return f"({match_count} > ceil{rank} OR ({match_count} > floor{rank} AND {interpolated} {comparison}))"

    too_low = (
        "false"
        if bounds.low is None
        else build_quantile_predicate(f"< {literal(bounds.low)}")
    )
    too_high = (
        "false"
        if bounds.high is None
        else "NOT " + build_quantile_predicate(f"<= {literal(bounds.high)}")
    )
    return f"CASE WHEN count({value}) = 0 THEN 0 WHEN {too_low} THEN -1 WHEN {too_high} THEN 1 ELSE 0 END"


def _value_expr(column: str, schema: StructType) -> str:
    if isinstance(schema[column].dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
        return f"({nan_to_null(quoted(column))} + 0D)"
    return quoted(column)


def _string_expr(column: str, schema: StructType) -> str:
    """Cast a column to an unambiguous string. Timestamps include the UTC offset, as DST can repeat a local time."""
    if isinstance(schema[column].dataType, TimestampType):
        return f"date_format({quoted(column)}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
    return f"string({_value_expr(column, schema)})"


def _apply_check_filter(check: Check, condition: str) -> str:
    return f"(({check.where}) AND {condition})" if check.where else condition
