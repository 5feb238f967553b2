"""Deduplication, top-k selection and row numbering, per group or across a whole table.

A sort order is a list of column names, each optionally followed by ` DESC`. Nulls always sort last.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last
from pyspark.sql.types import DataType, IntegralType, NumericType, TimestampType

from trackwarden.functions.sql import named_exprs, quoted, record
from trackwarden.operators.frames import create_broadcast_df
from trackwarden.storage.scratch import materialize


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the first row of each group, with optional aggregates over the whole group.

    Uses an aggregation rather than a window: each task shuffles at most one candidate per group, regardless
    of the number of duplicates, and it also supports streaming. Columns outside `order_by` break any remaining
    ties, so the result never depends on row order. An aggregate replaces an input column with the same name.
    """
    aggregates = aggregates or {}
    schema = df.schema
    fields = {}
    for term in order_by:
        name = term.removesuffix(" DESC")
        if schema[name].nullable:
            fields[f"_missing_{name}"] = f"{quoted(name)} IS NULL"
        if term == name:
            fields[name] = quoted(name)
        else:
            fields[f"_reversed_{name}"] = _descending_sort_key(
                quoted(name), schema[name].dataType
            )
    value_columns = [
        name for name in schema.names if name not in keys and name not in aggregates
    ]
    fields |= {name: quoted(name) for name in value_columns}

    # The aggregation sorts by its grouping keys; a leading hash resolves nearly every comparison on the first field.
    key_hash = named_exprs(_hash=f"xxhash64({', '.join(map(quoted, keys))})")
    aggregated_df = df.groupBy(*key_hash, *keys).agg(
        *named_exprs(_first=f"min({record(**fields)})", **aggregates)
    )
    output_columns = dict.fromkeys([*schema.names, *aggregates])
    return aggregated_df.selectExpr(
        *(
            f"_first.{quoted(name)}" if name in value_columns else quoted(name)
            for name in output_columns
        )
    )


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows with a leading 1-based `position` column. Each task emits only its local top `k`."""
    return with_group_position(
        df.orderBy(*map(_sort_column, order_by)).limit(k), [], order_by
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a leading 1-based `position` column.

    Spark also applies the `row_number` limit before the shuffle, so a skewed group is pruned in every task.
    """
    return with_group_position(df, keys, order_by).filter(f"position <= {k}")


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Prepend a `position` column with the row number within each group. Intended for small, report-sized groups."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    sort_order = ", ".join(f"{term} NULLS LAST" for term in order_by)
    return df.select(
        *named_exprs(
            position=f"row_number() OVER ({partition_clause} ORDER BY {sort_order})"
        ),
        "*",
    )


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a `position` column with the global row number, using a distributed sort that scales to any table size.

    Rows get consecutive ids within each sorted partition, offset by the row counts of the preceding partitions.
    """
    id_columns = named_exprs(
        _part="spark_partition_id()", _id="monotonically_increasing_id()"
    )
    sorted_df = materialize(
        df.orderBy(*map(_sort_column, order_by)).select("*", *id_columns)
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(*named_exprs(size="count(*)", last_id="max(_id)"))
        .collect()
    )
    end_positions = accumulate(stats.size for stats in partition_stats)
    offsets = [
        (stats["_part"], end - stats.last_id)
        for stats, end in zip(partition_stats, end_positions, strict=True)
    ]
    joined_df = sorted_df.join(
        create_broadcast_df(df.sparkSession, offsets, "_part int, _shift bigint"),
        "_part",
    )
    return joined_df.select(*named_exprs(position="_id + _shift"), *df.columns)


def _sort_column(term: str) -> Column:
    name = term.removesuffix(" DESC")
    return asc_nulls_last(name) if term == name else desc_nulls_last(name)


def _descending_sort_key(value: str, data_type: DataType) -> str:
    """Return a numeric SQL expression that reverses the sort order of `value`."""
    match data_type:
        case TimestampType():
            return f"~unix_micros({value})"
        case IntegralType():
            return f"~{value}"
        case NumericType():
            return f"-{value}"
    raise TypeError(
        f"only numbers and timestamps can be sorted descending, not {value}: {data_type}"
    )
