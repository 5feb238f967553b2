"""Run metadata and the valid value ranges shared across the warehouse."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwarden.functions.sql import named_exprs, literal


@dataclass(frozen=True)
class Run:
    """One execution of a job.

    Jobs never read the system clock, so reruns are deterministic. Naive datetimes are treated as UTC.
    """

    run_id: str
    run_at: datetime

    @property
    def day(self) -> date:
        """The run date in UTC."""
        return date(*self.run_at.utctimetuple()[:3])

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the `run_id` and `run_at` columns."""
        return df.select(
            "*", *named_exprs(run_id=literal(self.run_id), run_at=literal(self.run_at))
        )


RUN_METADATA_COLUMNS = ("run_id", "run_at")

# Default run for the predefined queries.
DEFAULT_RUN = Run("catalog-2025-12-02", datetime(2025, 12, 2, tzinfo=UTC))


class Bounds(NamedTuple):
    """An inclusive range; `None` leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def below(self, value: str) -> str:
        return "false" if self.low is None else f"{value} < {literal(self.low)}"

    def above(self, value: str) -> str:
        return "false" if self.high is None else f"{value} > {literal(self.high)}"

    def excludes(self, value: str) -> str:
        """Return a SQL predicate that matches values outside the range. Nulls do not match."""
        return f"({self.below(value)} OR {self.above(value)})"

    def includes(self, value: str) -> str:
        """Return a SQL predicate that matches values inside the range. Nulls do not match."""
        return f"({value} IS NOT NULL AND NOT {self.excludes(value)})"


# Valid ranges for the track measures.
BOUNDS = {
    "audio_feature": Bounds(0, 1),
    "popularity": Bounds(0, 100),
    "tempo": Bounds(40, 250),
    "loudness": Bounds(-60, 5),
    "release_year": Bounds(2015, 2025),
    "streams": Bounds(0, None),
}

# Freshness thresholds in hours since the latest load: data is late after the first and stale after the second.
FRESH_HOURS = 24
STALE_HOURS = 48

# Default check thresholds, which a settings file can override by name.
SETTINGS = {
    "min_row_count": 100,
    "max_row_count": 200_000,
    "max_freshness_hours": STALE_HOURS,
}
# Maps each name to the range in `BOUNDS` that supplies the defaults for its `<name>_min` and `<name>_max` settings.
RANGE_SETTINGS = {
    "release_year": "release_year",
    "tempo": "tempo",
    "loudness": "loudness",
    "popularity": "popularity",
    "normalized_feature": "audio_feature",
}
