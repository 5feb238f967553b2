"""Publish marts to the warehouse, replacing their previous versions."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from trackwarden.config import Run
from trackwarden.models.facts import YEAR_PARTITION, cluster_for_data_skipping
from trackwarden.operators.frames import run_concurrently
from trackwarden.storage.catalog import refresh_statistics
from trackwarden.storage.warehouse import StagedWrite, Warehouse

# The only mart large enough to need partitioning and table statistics.
TRACK_FACT = "fct_tracks"

type Recipes = Mapping[str, Callable[[], DataFrame]]


def publish(warehouse: Warehouse, name: str, mart: DataFrame, run: Run) -> DataFrame:
    """Add run metadata to a mart, overwrite its table and return the published table."""
    publish_marts(warehouse, {name: lambda: mart}, run)
    return warehouse.read(name)


def publish_marts(
    warehouse: Warehouse,
    mart_builders: Recipes,
    run: Run,
    source_versions: Mapping[str, str] | None = None,
) -> None:
    """Stage several marts concurrently, then commit them in the given order once all writes have succeeded.

    Readers see a consistent set of the previous marts during the build, and these stay in place if it fails.
    `source_versions` records the versions of the tables that the marts were computed from.
    """
    # The track fact has the longest tasks. Prepare it first so it starts early and stragglers delay the build less.
    fact = (
        _ensure_partition_column(run.stamp(mart_builders[TRACK_FACT]()))
        if TRACK_FACT in mart_builders
        else None
    )

    def stage_mart(name: str) -> StagedWrite:
        if name == TRACK_FACT:
            return warehouse.draft(name, fact, run.run_id, YEAR_PARTITION)
        return warehouse.draft(name, run.stamp(mart_builders[name]()), run.run_id)

    for staged_write in run_concurrently(
        warehouse.spark, [partial(stage_mart, name) for name in mart_builders]
    ):
        staged_write.commit(source_versions)
    if TRACK_FACT in mart_builders:
        refresh_statistics(warehouse, TRACK_FACT, YEAR_PARTITION)


def _ensure_partition_column(fact: DataFrame) -> DataFrame:
    """Return the track fact with its partition column last. An already clustered fact is not sorted again."""
    if YEAR_PARTITION in fact.columns:
        return fact.selectExpr(f"* EXCEPT ({YEAR_PARTITION})", YEAR_PARTITION)
    return cluster_for_data_skipping(fact)
