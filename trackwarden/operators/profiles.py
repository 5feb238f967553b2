"""Per-group data profiling in wide format, with exact distinct counts and most frequent values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackwarden.functions.sql import named_exprs
from trackwarden.operators.screening import bloom_split_duplicates


@dataclass(frozen=True)
class Distinct:
    """The number of distinct non-null values of a column."""

    column: str

    def over_value_counts(self) -> str:
        return f"count({self.column})"


@dataclass(frozen=True)
class MostFrequent:
    """The most frequent non-null value (mode) of a column. Ties resolve to the smallest value."""

    column: str

    def over_value_counts(self) -> str:
        return f"min(IF({self.column} IS NULL, NULL, struct(-_rows, {self.column} AS value))).value"


type Measure = str | Distinct | MostFrequent


def profile(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute one row of measures per group, excluding groups with any null key. String measures are SQL aggregates.

    Spark's `mode` collects all of a group's values in one task, and `count(DISTINCT)` shuffles every other
    aggregate once per distinct value. To avoid both, value counts are computed separately, in narrow rows
    partitioned by value, and then aggregated per group.
    """
    df = df.dropna(subset=list(keys))
    sql_measures = {
        name: measure for name, measure in measures.items() if isinstance(measure, str)
    }
    value_count_measures = {
        name: measure for name, measure in measures.items() if name not in sql_measures
    }
    summary_df = df.groupBy(*keys).agg(*named_exprs(_rows="count(*)", **sql_measures))
    if value_count_measures:
        columns = list(
            dict.fromkeys(measure.column for measure in value_count_measures.values())
        )
        value_counts_df = df.groupingSets(
            [[*keys, column] for column in columns], *keys, *columns
        ).agg(*named_exprs(_rows="count(*)"))
        agg_exprs = named_exprs(
            **{
                name: measure.over_value_counts()
                for name, measure in value_count_measures.items()
            }
        )
        summary_df = summary_df.join(
            value_counts_df.groupBy(*keys).agg(*agg_exprs), list(keys)
        )
    return summary_df.selectExpr(*keys, *measures)


def count_duplicates(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's non-null count minus its distinct count as `repeats`. Duplicate-free groups may be omitted.

    For a nearly unique column, this gives an exact distinct count while shuffling only candidate duplicates.
    """
    candidates_df = bloom_split_duplicates(
        df.select(*keys, column), [*keys, column]
    ).candidates
    return candidates_df.groupBy(*keys).agg(
        *named_exprs(repeats=f"count({column}) - count(DISTINCT {column})")
    )
