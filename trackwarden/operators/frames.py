"""Helpers for creating and combining DataFrames and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackwarden.functions.sql import explode_records, named_exprs, literal, quoted

MAX_PARALLEL_JOBS = 8
MAX_FUSED_CONDITIONS = 6


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, which avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Call `create_local_df` and add a broadcast join hint. The row count must not grow with data volume."""
    return create_local_df(spark, rows, schema).hint("broadcast")


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it. Generator
    output is not inlined.
    """
    return df.select("*", explode_records([expressions]))


def where_any(df: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Return the rows that satisfy at least one condition.

    A few conditions use a plain filter, which allows predicate pushdown. With many, whole-stage codegen would
    recompute a view's columns for each condition, in a method too large for the JVM to JIT-compile. Adding a no-op
    lambda makes Spark compile the filter separately, in small methods. Common subexpressions are then evaluated
    once, before any condition, so they must never raise an error. Other columns are computed only for matching rows.
    """
    if len(conditions) > MAX_FUSED_CONDITIONS:
        conditions = [*conditions, "exists(array(false), _never -> _never)"]
    return df.where(" OR ".join(conditions))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_all(
        df.select(*named_exprs(**{label_column: literal(label)}), "*")
        for label, df in dfs.items()
    )


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a cross join."""
    union_df = union_all(aggregate_dfs)
    return union_df.agg(
        *named_exprs(**{name: f"max({quoted(name)})" for name in union_df.columns})
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it ensures groups exist even when the input is empty."""
    return union_all([df, df.sparkSession.range(0, 1, 1, 1).drop("id")])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = {
        name: df.agg(*named_exprs(row_count="count(*)")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
