"""SQL expressions for generating surrogate keys and parsing dates and names from strings."""

import re
from collections.abc import Sequence

from trackwarden.functions.sql import literal

# Placeholder for null key parts, so that null and the empty string produce different keys.
NULL_MARKER = "_null_"

# Patterns that introduce a featured artist, in replacement order.
GUEST_SEPARATORS = (r" feat\.? ", r" ft\.? ", r" featuring ")


def surrogate_key(*parts: str) -> str:
    """Compute the MD5 hex digest of the parts joined by hyphens."""
    part_exprs = ", ".join(
        f"coalesce(string({part}), '{NULL_MARKER}')" for part in parts
    )
    return f"md5(concat_ws('-', {part_exprs}))"


def extract_year(date_str: str) -> str:
    """Extract the year from a `YYYY` or `YYYY-MM-DD` string, or null for any other format."""
    return rf"IF({date_str} RLIKE r'^\d\d\d\d(-\d\d-\d\d)?\z', int(substring({date_str}, 1, 4)), NULL)"


def extract_month(date_str: str) -> str:
    """Extract the month from a `YYYY-MM-DD` string, else null. Out-of-range months are kept for checks to flag."""
    return rf"IF({date_str} RLIKE r'^\d\d\d\d-\d\d-\d\d\z', int(substring({date_str}, 6, 2)), NULL)"


def split_artist_credit(credit: str, extra_separators: Sequence[str] = ()) -> str:
    """Split an artist credit into an array of trimmed, non-empty names.

    Splits on semicolons and `GUEST_SEPARATORS`. Commas and ampersands occur in band names, so they are treated as
    separators only if passed in `extra_separators`.
    """
    for separator in (*GUEST_SEPARATORS, *map(re.escape, extra_separators)):
        credit = f"regexp_replace({credit}, {literal(f'(?i){separator}')}, ';')"
    return rf"regexp_extract_all({credit}, r'[^;\s](?:[^;]*[^;\s])?', 0)"


def extract_feed(source_file: str) -> str:
    """Extract the supplier feed from a path like `landing/<feed>/<date>/tracks.csv`, or an empty string if absent."""
    return f"split_part({source_file}, '/', 2)"
