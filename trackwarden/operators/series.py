"""Skew-resistant window functions over ordered series of any length.

A regular window processes a whole series in one task, which becomes a bottleneck when one series holds a large
share of the table. Skewed series are split into segments at sampled boundaries, and the window runs within each
segment. State is carried between segments by a second window over one summary row per segment.
Sampling affects only the partitioning, never the results.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwarden.functions.arrays import count_points_below
from trackwarden.functions.sql import named_exprs, is_in

SEGMENTS_PER_PARTITION = 4
MIN_SEGMENT_ROWS = 50_000
MAX_SEGMENTS = 20_000
SAMPLED_ROWS_PER_SEGMENT = 10


class SegmentedWindowFunction(NamedTuple):
    """A window function decomposed for evaluation across segments. Each callable takes a window spec and returns SQL.

    Attributes:
        state: A row's segment-local state. The state at the segment boundary is the segment's summary.
        carry: Given the summary column, the value carried into a segment from the other segments.
        result: Given the carried value, the final result for a row.
        edge: The aggregate that selects the boundary row: `max_by` for the last row, `min_by` for the first.
    """

    state: Callable[[str], str]
    carry: Callable[[str, str], str]
    result: Callable[[str, str], str]
    edge: str = "max_by"


def lag_value(value: str) -> SegmentedWindowFunction:
    """Build a window function that returns the previous row's value, or null for the first row."""
    return SegmentedWindowFunction(
        state=lambda window: value,
        carry=lambda window, summary: f"lag({summary}) OVER ({window})",
        result=lambda window, carry: f"lag({value}, 1, {carry}) OVER ({window})",
    )


def lead_value(value: str) -> SegmentedWindowFunction:
    """Build a window function that returns the next row's value, or null for the last row."""
    return SegmentedWindowFunction(
        state=lambda window: value,
        carry=lambda window, summary: f"lead({summary}) OVER ({window})",
        result=lambda window, carry: f"lead({value}, 1, {carry}) OVER ({window})",
        edge="min_by",
    )


def count_before(condition: str = "true") -> SegmentedWindowFunction:
    """Build a window function that counts the preceding rows matching `condition`."""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return SegmentedWindowFunction(
        state=lambda window: f"count_if({condition}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        carry=lambda window, summary: f"sum({summary}) OVER ({window} {preceding_frame})",
        result=lambda window, carry: f"coalesce({carry}, 0) + count_if({condition}) OVER ({window} {preceding_frame})",
    )


def last_values(value: str, count: int) -> SegmentedWindowFunction:
    """Build a window function for an array of up to `count` preceding values, latest first. `value` must be non-null."""

    def build_lag_array(expression: str, window: str, start_offset: int = 1) -> str:
        lag_exprs = ", ".join(
            f"lag({expression}, {offset}) OVER ({window})"
            for offset in range(start_offset, start_offset + count)
        )
        return f"array_compact(array({lag_exprs}))"

    def truncate(array: str) -> str:
        return f"slice({array}, 1, {count})"

    return SegmentedWindowFunction(
        state=lambda window: build_lag_array(value, window, start_offset=0),
        carry=lambda window, summary: truncate(
            f"flatten({build_lag_array(summary, window)})"
        ),
        result=lambda window, carry: truncate(
            f"concat({build_lag_array(value, window)}, coalesce({carry}, array()))"
        ),
    )


class Series:
    """Rows partitioned by `keys` and sorted ascending by the integer or timestamp columns in `order_by`.

    In DataFrames passed to `scan`, the key and sort columns must be non-null and the ordering must have no ties.

    Args:
        source: The DataFrame used to detect skewed series. It is read twice, so pass the stored table that the
            scanned DataFrames are derived from.
        segment_rows: The row threshold for splitting a series; defaults to a quarter of the average rows per task.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        segment_rows: int | None = None,
    ):
        self._keys = list(keys)
        self._order = ", ".join(order_by)
        dtypes = dict(source.dtypes)
        sort_exprs = [
            f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
            for name in order_by
        ]
        self._series = f"xxhash64({', '.join(keys)})"
        self._position = f"array({self._series}, {', '.join(sort_exprs)})"
        self._cuts = self._find_cuts(source.select(*keys, *order_by), segment_rows)

    @property
    def is_cut(self) -> bool:
        """Whether any series is long enough to be split into segments."""
        return bool(self._cuts)

    def scan(
        self, df: DataFrame, **window_functions: SegmentedWindowFunction
    ) -> DataFrame:
        """Add one column per named window function."""
        keys = ", ".join(self._keys)
        if not self.is_cut:
            series_window = f"PARTITION BY {keys} ORDER BY {self._order}"
            return df.select(
                "*",
                *named_exprs(
                    **{
                        name: func.result(series_window, "NULL")
                        for name, func in window_functions.items()
                    }
                ),
            )

        segment_window = f"PARTITION BY {keys}, _segment ORDER BY {self._order}"
        summary_window = f"PARTITION BY {keys} ORDER BY _segment"
        states = {
            f"_{name}": func.state(segment_window)
            for name, func in window_functions.items()
        }
        summaries = {
            f"_{name}": f"{func.edge}(_{name}, _position)"
            for name, func in window_functions.items()
        }
        carries = {
            f"_{name}": func.carry(summary_window, f"_{name}")
            for name, func in window_functions.items()
        }
        results = {
            name: func.result(segment_window, f"_{name}")
            for name, func in window_functions.items()
        }

        segment_keys = [*self._keys, "_segment"]
        segmented_df = df.select(
            "*",
            *named_exprs(
                _segment=count_points_below(self._position, self._cuts, "ARRAY<BIGINT>")
            ),
        )
        carry_df = (
            segmented_df.filter(
                is_in(
                    self._series,
                    sorted({series_hash for series_hash, *_ in self._cuts}),
                )
            )
            .select(*segment_keys, *named_exprs(_position=self._position, **states))
            .groupBy(*segment_keys)
            .agg(*named_exprs(**summaries))
            .select(*segment_keys, *named_exprs(**carries))
        )
        # Safe to broadcast: one row per segment of a skewed series, so the number of split points bounds the size.
        return segmented_df.join(
            carry_df.hint("broadcast"), segment_keys, "left"
        ).select(*df.columns, *named_exprs(**results))

    def _find_cuts(
        self, source: DataFrame, segment_rows: int | None
    ) -> list[list[int]]:
        """Return the split points for skewed series. The sample size is bounded regardless of table size."""
        row_count = source.count()
        target_segments = SEGMENTS_PER_PARTITION * int(
            source.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        segment_rows = max(
            segment_rows or max(MIN_SEGMENT_ROWS, row_count // target_segments),
            row_count // MAX_SEGMENTS,
        )
        if row_count <= segment_rows:
            return []

        stride = min(SAMPLED_ROWS_PER_SEGMENT, segment_rows)
        sample = (
            source.sample(stride / segment_rows, seed=0)
            .dropna()
            .selectExpr(self._position)
            .collect()
        )
        by_series = groupby(
            sorted(position for (position,) in sample), key=lambda position: position[0]
        )
        return [
            split_point
            for _, positions in by_series
            for split_point in list(positions)[stride::stride]
        ]
