"""SQL expressions for strict CSV record parsing.

Spark's CSV reader tolerates malformed quotes and does not report line numbers. Suppliers need both the error
and its line number to resend a record, so files are read as text and parsed with these patterns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from trackwarden.functions.numbers import finite_or_null
from trackwarden.functions.sql import named_exprs
from trackwarden.operators.frames import with_columns_evaluated_once
from trackwarden.sources.schemas import SOURCE_COLUMNS

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive quantifiers
# match fields of any length without backtracking.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = rf'"?((?<="){_QUOTED_TEXT}|[^,]*+)"?,'
_INTEGER = r"^-?\d++\z"
_DOUBLE = r"^-?\d++(\.\d++)?([eE][-+]?\d++)?\z"


def strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def is_well_quoted(record: str) -> str:
    return f"({record}) RLIKE r'{_WELL_QUOTED}'"


def split_fields(record: str) -> str:
    """The array of a record's fields without their outer quotes; null if it has a stray or unclosed quote."""
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {is_well_quoted(record)} THEN regexp_extract_all({record} || ',', r'{_FIELD_TEXT}', 1) END"""


def parse_number(text: str, data_type: str) -> str:
    """Build SQL that casts a plain numeric string to `data_type`, or null if it is malformed or out of range."""
    if data_type == "double":
        return f"IF({text} RLIKE r'{_DOUBLE}', {finite_or_null(text)}, NULL)"
    return f"IF({text} RLIKE r'{_INTEGER}', try_cast({text} AS {data_type}), NULL)"


def with_source_columns(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add typed source columns from the `fields` expressions. `bad_number` names the first that fails to parse."""
    numeric_exprs = {
        name: parse_number(fields[name], dtype)
        for name, dtype in SOURCE_COLUMNS.items()
        if dtype != "string"
    }
    string_exprs = {
        name: _unescape_field(field)
        for name, field in fields.items()
        if name not in numeric_exprs
    }
    error_cases = " ".join(
        f"WHEN {name} IS NULL AND {fields[name]} != '' THEN '{name}'"
        for name in numeric_exprs
    )
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(records, **numeric_exprs),
        bad_number=f"CASE {error_cases} END",
    )
    return validated.select("*", *named_exprs(**string_exprs))


def _unescape_field(field: str) -> str:
    """Build SQL that unescapes doubled quotes and converts an empty field to null."""
    return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""
