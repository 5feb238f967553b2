"""Warehouse layer definitions, their models, and helpers for reading models by name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from trackwarden.models.enrichment import classify, with_precomputed_rankings
from trackwarden.models.staging import STAGED_VIEW, stage
from trackwarden.reloads.baseline import follows_catalog
from trackwarden.reloads.segments import SEGMENTS_TABLE
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.storage.warehouse import Warehouse

ENRICHED_VIEW = "enrich_tracks"
SUMMARY_TABLE = "dq_metrics_summary"
# The aggregate fact table with all reloads applied. Equivalent to `fct_streaming_metrics` if there are no reloads.
SEGMENTS_VIEW = "current_streaming_metrics"

DIMENSIONS = ("dim_artists", "dim_genres", "dim_labels", "dim_countries", "dim_date")
FACTS = ("fct_tracks", "fct_streaming_metrics")

# Layers in build order, mapped to their models.
LAYERS = {
    "staging": (STAGED_VIEW,),
    "intermediate": ("dedup_tracks", ENRICHED_VIEW, "parse_artists"),
    "marts": (*DIMENSIONS, *FACTS, SUMMARY_TABLE),
}

# Models that are cheaper to compute on read than to materialize, mapped to their transform and input tables.
_VIEWS = {
    STAGED_VIEW: (stage, [RAW_TABLE]),
    ENRICHED_VIEW: (
        lambda *tables: classify(with_precomputed_rankings(*tables)),
        ["dedup_tracks", "genre_standings", "stream_steps"],
    ),
}


def model_names(warehouse: Warehouse) -> list[str]:
    """List the warehouse's tables and the views whose input tables exist."""
    tables = warehouse.tables()
    views = [name for name, (_, inputs) in _VIEWS.items() if set(inputs) <= set(tables)]
    return sorted(
        [
            *tables,
            *views,
            *([SEGMENTS_VIEW] if "fct_streaming_metrics" in tables else []),
        ]
    )


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current version of every table and view, keyed by name."""
    return {name: read_model(warehouse, name) for name in model_names(warehouse)}


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current version of a table or view."""
    if name == SEGMENTS_VIEW:
        return warehouse.read(
            SEGMENTS_TABLE if follows_catalog(warehouse) else "fct_streaming_metrics"
        )
    if name not in _VIEWS:
        return warehouse.read(name)
    build_view, inputs = _VIEWS[name]
    return build_view(*map(warehouse.read, inputs))


def model_states(warehouse: Warehouse, names: Iterable[str]) -> dict[str, str]:
    """Return a version token for each model that changes with every write to its underlying tables."""
    return {
        name: " ".join(
            map(warehouse.state, _VIEWS[name][1] if name in _VIEWS else [name])
        )
        for name in names
    }


def find_changed_dependencies(warehouse: Warehouse, table: str) -> list[str]:
    """Return the upstream models that have changed since `table` was computed."""
    recorded_states = warehouse.basis(table)
    return [
        name
        for name, state in model_states(warehouse, recorded_states).items()
        if state != recorded_states[name]
    ]
