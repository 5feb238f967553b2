"""Helpers for building Spark SQL expression strings.

This package builds expressions as strings, so a number such as 0.7 is parsed as an exact decimal and a wide
projection takes one JVM call per column instead of one per operator. Every identifier or value that
comes from user input or data must be escaped with `quoted` or `literal`.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark substitutes ${...} even inside string literals, so escape the dollar sign as well as quotes and backslashes.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_exprs(**expressions: str) -> list[Column]:
    """Convert `name="expression"` pairs to aliased columns for `select`, `groupBy` or `agg`."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column or table identifier so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | Decimal | datetime | None) -> str:
    """Render a Python value as a SQL literal of the matching Spark type."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            timestamp = value if value.tzinfo else value.replace(tzinfo=UTC)
            return f"TIMESTAMP '{timestamp.isoformat()}'"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
    raise TypeError(f"cannot write {value!r} as a SQL constant")


def is_in(value: str, allowed: Iterable[str | float]) -> str:
    """Build an IN predicate, or `false` if `allowed` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def record(**fields: str) -> str:
    """Build a struct with the given named fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_records(records: Sequence[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per record. All records must have the same field names."""
    return expr(f"inline(array({', '.join(record(**fields) for fields in records)}))")
