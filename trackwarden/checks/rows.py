"""Find the rows that fail row-level checks."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from trackwarden.checks.expressions import Violation, build_violations
from trackwarden.checks.spec import ROW_KINDS, Check
from trackwarden.functions.sql import literal, quoted, record
from trackwarden.operators.frames import MAX_FUSED_CONDITIONS, where_any

# Column names reserved for failure metadata.
_RESERVED = re.compile(
    r"check_\w+|tested_(column|value)|failure_reason|failing_value|occurrences",
    re.IGNORECASE,
)


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the row-level checks in a single scan and return each failing row once per violation.

    The output has `check_name`, `tested_column`, `tested_value` and `failure_reason`, followed by the input columns.
    Input columns whose names are reserved for failure metadata are prefixed with `row_`.
    """
    schema = df.schema
    violations = [
        (check, violation)
        for check in checks
        if check.kind in ROW_KINDS
        for violation in build_violations(check, schema)
    ]
    if not violations:
        raise ValueError("none of the checks judges single rows")
    prefilter_checks = [check for check in checks if check.kind in ROW_KINDS]
    if len(violations) > MAX_FUSED_CONDITIONS:
        # A `where` may guard a division or a cast. Leave it to the expressions below, which keep its evaluation order.
        prefilter_checks = [replace(check, where=None) for check in prefilter_checks]
    candidates_df = where_any(
        df,
        [
            violation.condition
            for check in prefilter_checks
            for violation in build_violations(check, schema)
        ],
    )
    violations_sql = ", ".join(
        _violation_expr(check, violation) for check, violation in violations
    )
    return candidates_df.selectExpr(
        f"inline(array_compact(array({violations_sql})))",
        *map(_alias_if_reserved, schema.names),
    )


def _violation_expr(check: Check, violation: Violation) -> str:
    failure_struct = record(
        check_name=literal(check.name),
        tested_column=literal(violation.column),
        tested_value=violation.tested_value,
        failure_reason=violation.reason,
    )
    return f"IF({violation.condition}, {failure_struct}, NULL)"


def _alias_if_reserved(name: str) -> str:
    return (
        f"{quoted(name)} AS {quoted(f'row_{name}')}"
        if _RESERVED.fullmatch(name)
        else quoted(name)
    )
