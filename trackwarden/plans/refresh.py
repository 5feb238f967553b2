"""Full refresh: rebuild all or selected warehouse layers from the existing raw table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from trackwarden.checks.spec import Check
from trackwarden.config import Run
from trackwarden.functions.numbers import exact_sum
from trackwarden.functions.sql import named_exprs
from trackwarden.operators.frames import union_with_label, create_local_df
from trackwarden.plans.build import Build
from trackwarden.plans.layers import LAYERS
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.storage.warehouse import Warehouse

# Aggregate expressions for a mart's total streams, keyed by its stream count column.
_STREAM_TOTALS = {
    "total_streams": "sum(total_streams)",
    "streaming_counts": exact_sum("streaming_counts"),
}


def refresh_warehouse(
    warehouse: Warehouse,
    run: Run,
    lookups: Mapping[str, DataFrame],
    layers: Collection[str] = tuple(LAYERS),
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Reload the lookups, rebuild the layers, validate them and the raw table, and return the mart sizes.

    Checks on other layers keep their previous results, so a partial refresh cannot pass a quality gate they failed.
    """
    build = Build(warehouse, run)
    build.lookups(lookups)
    build.layers(layers)
    models_to_check = {
        RAW_TABLE,
        *(model for layer in layers for model in LAYERS[layer]),
    }
    build.check(checks, models_to_check)
    return mart_sizes(warehouse)


def mart_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total streams of each stored mart."""
    sizes = {
        name: _size(warehouse.read(name))
        for name in LAYERS["marts"]
        if warehouse.exists(name)
    }
    if not sizes:
        return create_local_df(
            warehouse.spark,
            [],
            "table_name string, row_count bigint, total_streams decimal(38, 0)",
        )
    return union_with_label("table_name", sizes)


def _size(mart: DataFrame) -> DataFrame:
    streams_expr = next(
        (expr for column, expr in _STREAM_TOTALS.items() if column in mart.columns),
        "NULL",
    )
    return mart.agg(
        *named_exprs(
            row_count="count(*)",
            total_streams=f"CAST({streams_expr} AS DECIMAL(38, 0))",
        )
    )
