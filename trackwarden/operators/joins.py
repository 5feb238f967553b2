"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackwarden.functions.sql import is_in, quoted
from trackwarden.operators.screening import bloom_split_matches
from trackwarden.storage.scratch import materialize

MAX_PUSHED_KEYS = 1000

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join handling, even before an aggregation on the join key, unless explicitly configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup table with one row per key.

    The lookup table is materialized first so Spark knows its actual size. Below the session's broadcast threshold,
    `df` is not shuffled. Above it, both sides are plain shuffles, the only plan shape in which adaptive query
    execution (AQE) splits a skewed key across tasks; it cannot do so when an aggregation is adjacent to the join.
    """
    enable_skew_join_optimization(df.sparkSession)
    return null_safe_join(df, materialize(lookup_df), keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left`, a large stored table, whose keys appear in `right`.

    If `right` has few distinct values of the first key (a string column), they are pushed down as a scan filter,
    which enables data skipping in files sorted by that key. Otherwise, a Bloom filter is applied to `left` first
    so that only candidate matches are shuffled.
    """
    keys_df = materialize(right.select(*keys).distinct())
    first_key_values = [
        value
        for (value,) in keys_df.select(keys[0]).distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    if len(first_key_values) <= MAX_PUSHED_KEYS:
        null_condition = (
            f"{quoted(keys[0])} IS NULL" if None in first_key_values else "false"
        )
        left = left.filter(
            f"{is_in(quoted(keys[0]), set(first_key_values) - {None})} OR {null_condition}"
        )
    else:
        left = bloom_split_matches(left, keys_df, keys).candidates
    return null_safe_join(left, keys_df, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left`, a large stored table, whose keys do not appear in the stored table `right`.

    A Bloom filter limits the shuffle to candidate matches.
    """
    candidates_df, unmatched_df = bloom_split_matches(left, right, keys)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, right.select(*keys), keys, "left_anti")
    )
