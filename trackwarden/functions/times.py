"""Timestamp arithmetic in UTC, independent of the session time zone."""

from trackwarden.functions.numbers import exact_ratio

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def hours_between(start: str, end: str) -> str:
    """Compute unrounded elapsed hours, negative if `end` is before `start`."""
    return f"({micros_between(start, end)} / {HOUR}D)"


def rounded_hours_between(start: str, end: str) -> str:
    """Compute elapsed hours as a decimal rounded to two places."""
    return exact_ratio(
        f"CAST({micros_between(start, end)} AS DECIMAL(20, 0))", f"{HOUR}L", 12, 2
    )


def exceeds_hours(start: str, end: str, hours: float) -> str:
    """Build a predicate that is true when `end` is more than `hours` after `start`."""
    return f"{micros_between(start, end)} > {round(hours * HOUR)}L"


def whole_periods(micros: str, period_micros: int) -> str:
    """Convert microseconds to a number of periods using floor division."""
    return f"(({micros} - pmod({micros}, {period_micros}L)) div {period_micros}L)"


def period_number(timestamp: str, period_micros: int) -> str:
    """Compute the index of the period containing a timestamp. Period 0 starts at the Unix epoch."""
    return whole_periods(f"unix_micros({timestamp})", period_micros)


def period_start(period_index: str, period_micros: int) -> str:
    return f"timestamp_micros(({period_index}) * {period_micros}L)"


def micros_of_day(timestamp: str) -> str:
    return f"pmod(unix_micros({timestamp}), {DAY}L)"


def parse_time_of_day_micros(time_str: str) -> str:
    """Parse an `HH:mm:ss` string to microseconds since midnight, or null if it is invalid."""
    is_valid = rf"{time_str} RLIKE r'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z'"
    unit_by_pos = {1: HOUR, 4: MINUTE, 7: SECOND}
    total_micros = " + ".join(
        f"int(substring({time_str}, {pos}, 2)) * {unit}L"
        for pos, unit in unit_by_pos.items()
    )
    return f"IF({is_valid}, {total_micros}, NULL)"
