"""Numeric SQL expressions that round once, half away from zero, and return null on division by zero."""


def nan_to_null(value: str) -> str:
    """Replace NaN with null in a double expression."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Cast a number to double, replacing NaN and infinite values with null."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"


def exact_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide two integers or decimals and round to a decimal. The denominator must be non-negative.

    Spark's decimal division already rounds, and double rounding gives the wrong result just below a tie.
    Integer division avoids the intermediate rounding.
    """
    rounding_offset = f"IF(({numerator}) < 0, -({denominator}), {denominator})"
    unscaled_value = f"(({numerator}) * {2 * 10**scale} + {rounding_offset}) div nullif(({denominator}) * 2, 0)"
    return f"CAST(({unscaled_value}) * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"


def exact_mean(value: str, precision: int, scale: int, sum_type: str = "BIGINT") -> str:
    """Aggregate non-null values to a rounded mean, summing as `sum_type` to avoid overflow."""
    return exact_ratio(
        f"sum(CAST({value} AS {sum_type}))", f"count({value})", precision, scale
    )


def exact_sum(value: str) -> str:
    """Sum 64-bit integers as decimals, since the total may overflow 64 bits."""
    return f"CAST(sum(CAST({value} AS DECIMAL(22, 0))) AS DECIMAL(38, 0))"


def share(condition: str) -> str:
    """Compute the fraction of all rows that match a condition, rounded to four decimal places."""
    return exact_ratio(f"count_if({condition})", "count(*)", 5, 4)


def rounded_stddev(value: str, precision: int, scale: int) -> str:
    """Compute the sample standard deviation, removing floating-point noise before rounding."""
    return f"CAST(CAST(stddev_samp({value}) AS DECIMAL(38, 10)) AS DECIMAL({precision}, {scale}))"


def deviation_percent(actual: str, expected: str) -> str:
    """Compute the signed deviation of `actual` from `expected` as a percentage of `expected`."""
    return f"try_divide(100D * ({actual} - {expected}), {expected})"


def format_percent(value: str) -> str:
    """Format a finite ratio as a percentage with two decimal places and no percent sign."""
    percent = f"CAST(try_cast({value} AS DECIMAL(34, 4)) * 100 AS DECIMAL(36, 2))"
    overflow_fallback = f"format_string('%.0f00.00', double({value}))"
    return f"coalesce(string({percent}), {overflow_fallback})"
