"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from trackwarden.storage.files import (
    DENSE_PARQUET_OPTIONS,
    PARQUET_OPTIONS,
    TemporaryFolder,
)

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new, empty folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return TemporaryFolder(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last until the application or enclosing `draft` ends.

    Downstream reads benefit from column pruning, and Spark knows the actual size of the result, so it only
    broadcasts it in a join if that size is below `spark.sql.autoBroadcastJoinThreshold`. With `dense`, the
    files use the warehouse compression settings, which is worthwhile for data with one row per track.
    """
    folder = create_scratch_folder(df.sparkSession)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(folder.remove)
    return _materialize_to_parquet(df, folder, dense)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits. Intended for long-running streaming jobs."""
    folder = create_scratch_folder(df.sparkSession)
    try:
        yield _materialize_to_parquet(df, folder)
    finally:
        folder.remove()


@contextmanager
def draft(build_fn: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the DataFrame returned by `build_fn`, which stays readable until the block exits.

    Everything that `build_fn` materializes on its own thread is deleted on exit, even after a failure. Data
    materialized earlier, or in the body of the block, is kept.
    """
    with ExitStack() as cleanup_stack:
        context = copy_context()
        context.run(_cleanup_stack.set, cleanup_stack)
        yield context.run(build_fn)


def _materialize_to_parquet(
    df: DataFrame, folder: TemporaryFolder, dense: bool = False
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.options(**(DENSE_PARQUET_OPTIONS if dense else PARQUET_OPTIONS)).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
