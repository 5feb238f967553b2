"""Helpers for truncating lineage between operator steps and joining on skewed keys."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from trackwarden.llm.batches import CLEAN_TEXT_EXPR
from trackwarden.operators.joins import enable_skew_join_optimization
from trackwarden.storage.scratch import draft, materialize

NUM_SALTS = 256

# Distinguishes rows with the same `doc_id` but different text, so results for one are never applied to the other.
VERSION_EXPR = f"hash({CLEAN_TEXT_EXPR})"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory, delete its upstream shuffle files, and read it back.

    A join with a checkpointed DataFrame uses either a broadcast of known size or two plain shuffles, where
    adaptive query execution (AQE) splits a skewed key across tasks.
    """
    enable_skew_join_optimization(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stores_result(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to apply `checkpoint_and_cleanup` to its result and delete its intermediate checkpoints."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        with draft(partial(func, *args, **kwargs)) as result:
            return checkpoint_and_cleanup(result)

    return wrapper


def versioned_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `version` and `text` (as UTF-8 bytes) for documents with a non-null id."""
    columns = [
        "bigint(doc_id) AS doc_id",
        f"{VERSION_EXPR} AS version",
        f"binary({CLEAN_TEXT_EXPR}) AS text",
    ]
    return docs.filter("doc_id IS NOT NULL").selectExpr(*columns)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join `df` to the large values in `lookup` on salted keys. Rows of `lookup` that share a key must be identical.

    AQE detects skew from the size of the join inputs, so it would miss many small rows that all match one long
    text. Instead, each value is replicated once per salt in use, and the rows are distributed across the replicas.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salts_by_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated = (
        salts_by_key.join(lookup, list(keys))
        .dropDuplicates(list(keys))
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")
