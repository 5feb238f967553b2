"""Table-wide percentile ranks computed without sorting or shuffling the table's rows.

A row's percentile is the share of the other rows that have a strictly lower value; nulls tie and rank
highest. Rounded to two decimal places it has only 10,001 possible results, so it is a step function of the
value with at most that many steps, regardless of table size. The steps are computed from the ranked column
alone and then used as a lookup table for each row.

A steps DataFrame holds each `percentile` and the maximum `value` that maps to it. Null has its own step.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from trackwarden.functions.arrays import constant_array, count_points_below
from trackwarden.functions.numbers import exact_ratio
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.operators.frames import (
    create_local_df,
    create_broadcast_df,
    with_columns_evaluated_once,
)

BITS_PER_LEVEL = 16

# Maximum underestimate of an approximate percentile, in percentage points.
ESTIMATE_ERROR = 0.3
# At this resolution, 64-bit integers span at most 32,258 histogram cells.
CELLS_PER_DOUBLING = 256


def percentile(lower_count: str, group_size: str) -> str:
    """Return SQL for the two-decimal percentile of a row with `lower_count` rows below it; 0 for a single-row group."""
    return exact_ratio(f"100 * {lower_count}", f"greatest({group_size} - 1, 1)", 5, 2)


def exact_steps(df: DataFrame, column: str) -> DataFrame:
    """Compute exact percentile steps for an integer column of a stored table, rounded to two decimal places.

    Rows below each value are counted with a multi-level radix histogram. Low bits are dropped until at most 65,536
    prefixes remain, and their counts are collected; 16 bits are enough for typical values. The bits are then restored
    16 at a time within each parent prefix, so no window partition exceeds that size, whatever the distribution.
    """

    def count_by_prefix(dropped_bits: int) -> DataFrame:
        prefix = named_exprs(prefix=f"shiftright(bigint({column}), {dropped_bits})")
        return df.groupBy(*prefix).agg(*named_exprs(size="count(*)"))

    max_prefixes_with_null = 2**BITS_PER_LEVEL + 1
    for coarsest_shift in range(BITS_PER_LEVEL, 64, BITS_PER_LEVEL):
        counts = dict(count_by_prefix(coarsest_shift).take(max_prefixes_with_null + 1))
        if len(counts) <= max_prefixes_with_null:
            break
    total_count = sum(counts.values())
    prefixes = sorted(counts.keys() - {None})
    *lower_counts, non_null_count = accumulate(map(counts.get, prefixes), initial=0)

    ranked_df = create_broadcast_df(
        df.sparkSession,
        zip(prefixes, lower_counts, strict=True),
        "prefix bigint, lower bigint",
    )
    for dropped_bits in reversed(range(0, coarsest_shift, BITS_PER_LEVEL)):
        child_df = count_by_prefix(dropped_bits).selectExpr(
            "*", f"shiftright(prefix, {BITS_PER_LEVEL}) AS parent"
        )
        ranked_df = child_df.join(
            ranked_df.withColumnRenamed("prefix", "parent"), "parent", "left"
        ).selectExpr(
            "prefix",
            "lower + sum(size) OVER (PARTITION BY parent ORDER BY prefix) - size AS lower",
        )
    percentile_expr = percentile(
        f"coalesce(lower, {non_null_count}L)", f"{total_count}L"
    )
    steps = ranked_df.groupBy(
        *named_exprs(percentile=f"double({percentile_expr})", missing="prefix IS NULL")
    )
    return steps.agg(*named_exprs(value="max(prefix)")).select("value", "percentile")


def estimated_steps(df: DataFrame, column: str) -> DataFrame:
    """Compute approximate percentile steps for a stored table, accurate to 0.3 percentage points for every row.

    Values are counted in a fine-grained log-scale histogram, which takes one scan for typical values. A cell that
    holds multiple distinct values and exceeds the row limit of a step is split further. Adjacent cells are then
    merged into steps, and every row gets the percentile of the minimum value in its step.
    """
    values_df = df.select(*named_exprs(value=f"bigint({column})"))
    cells = _collect_cells(
        values_df,
        f"floor(sign(value) * log2(abs(double(value)) + 1) * {CELLS_PER_DOUBLING})",
    )
    denominator = max(sum(cell.size for cell in cells) - 1, 1)
    max_step_rows = denominator * ESTIMATE_ERROR / 100
    final_cells, pending_cells = [], [cell for cell in cells if cell.low is not None]
    while True:
        final_cells += [
            cell
            for cell in pending_cells
            if cell.low == cell.high or cell.size <= max_step_rows
        ]
        pending_cells = sorted(
            cell
            for cell in pending_cells
            if cell.low < cell.high and cell.size > max_step_rows
        )
        if not pending_cells:
            break
        pending_cells = _split_cells(values_df, pending_cells)

    upper_bounds, lower_count, running_count = {}, 0, 0
    for cell in sorted(final_cells):
        if running_count + cell.size - lower_count > max_step_rows:
            lower_count = running_count
        upper_bounds[lower_count] = cell.high
        running_count += cell.size
    steps = [
        (value, min(100.0, 100 * rank / denominator))
        for rank, value in [*upper_bounds.items(), (running_count, None)]
    ]
    return create_local_df(df.sparkSession, steps, "value bigint, percentile double")


def percentile_step_expr(column: str, steps_df: DataFrame) -> str:
    """Return SQL that looks up each row's percentile, for the table that `steps_df` was computed from."""
    rows = steps_df.collect()
    sorted_steps = sorted(row for row in rows if row.value is not None)
    null_percentile = next((row.percentile for row in rows if row.value is None), None)
    percentiles = constant_array([row.percentile for row in sorted_steps], "DOUBLE")
    step_index = count_points_below(
        column, [row.value for row in sorted_steps], "BIGINT"
    )
    return f"IF({column} IS NULL, {literal(null_percentile)}, get({percentiles}, {step_index}))"


def _collect_cells(values_df: DataFrame, cell_expr: str) -> list[Row]:
    histogram_df = values_df.groupBy(*named_exprs(cell=cell_expr)).agg(
        *named_exprs(low="min(value)", high="max(value)", size="count(*)")
    )
    return histogram_df.drop("cell").collect()


def _split_cells(values_df: DataFrame, cells: Sequence[Row]) -> list[Row]:
    """Split each cell into at most 257 parts by the highest bits in which its values differ. `cells` must be ascending."""
    cell_index = count_points_below("value", [cell.high for cell in cells], "BIGINT")
    lower_bounds = constant_array([cell.low for cell in cells], "BIGINT")
    shifts = constant_array(
        [max((cell.high - cell.low).bit_length() - 8, 0) for cell in cells], "INT"
    )
    in_range_df = with_columns_evaluated_once(values_df, index=cell_index).filter(
        f"value >= get({lower_bounds}, index)"
    )
    return _collect_cells(
        in_range_df, f"struct(index, shiftright(value, get({shifts}, index)))"
    )
