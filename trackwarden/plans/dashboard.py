"""Data for the quality dashboard, published as a single table that any charting tool can read."""

from pyspark.sql import DataFrame

from trackwarden.checks.evidence import FailureStore
from trackwarden.config import FRESH_HOURS, STALE_HOURS
from trackwarden.errors import TableNotBuiltError
from trackwarden.functions.ladders import label_by_threshold
from trackwarden.functions.sql import named_exprs
from trackwarden.models.publishing import TRACK_FACT
from trackwarden.monitoring.summary import TIMELINESS, mean_value
from trackwarden.operators.frames import union_with_label, row_counts
from trackwarden.plans.build import RESULTS_TABLE
from trackwarden.plans.layers import (
    SEGMENTS_VIEW,
    SUMMARY_TABLE,
    find_changed_dependencies,
    read_model,
)
from trackwarden.reloads.baseline import follows_catalog, has_reloads
from trackwarden.reports.rankings import top_segments
from trackwarden.storage.warehouse import Warehouse

PANELS_TABLE = "dashboard_panels"

_COUNTED_TABLES = (
    "fct_tracks",
    "dim_artists",
    "dim_genres",
    "dim_countries",
    "dim_labels",
)

# Gauge colour thresholds for each data quality dimension.
_COLOURS = {
    "Completeness": label_by_threshold("score", {0.95: "green", 0.9: "yellow"}, "red"),
    "Accuracy": label_by_threshold("score", {0.99: "green", 0.95: "yellow"}, "red"),
    "Consistency": label_by_threshold("score", {0.95: "green", 0.9: "yellow"}, "red"),
    TIMELINESS: label_by_threshold(
        "score", {STALE_HOURS: "red", FRESH_HOURS: "yellow"}, "green"
    ),
    "Validity": label_by_threshold("score", {0.99: "green", 0.95: "yellow"}, "red"),
    "Uniqueness": label_by_threshold("score", {1: "green", 0.99: "yellow"}, "red"),
}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite all panel data at once, one row per `panel` and `item`, from a consistent snapshot of the marts.

    Raises `TableNotBuiltError` if the summary, check results or reloads are out of date with the stored marts,
    because the panels would otherwise show stale passing results alongside new data.
    """
    marts = warehouse.read_together([*_COUNTED_TABLES, "fct_streaming_metrics"])
    metrics_df = warehouse.read(SUMMARY_TABLE)
    scores_df = metrics_df.groupBy("dimension").agg(*named_exprs(score=mean_value()))
    colour_cases = " ".join(
        f"WHEN dimension = '{dimension}' THEN {colour}"
        for dimension, colour in _COLOURS.items()
    )
    panels = {
        "score": _panel(
            scores_df,
            "dimension",
            "score",
            f"CASE WHEN score IS NULL THEN NULL {colour_cases} END",
        ),
        "metric": _panel(
            metrics_df, "metric_name", "metric_value", "IF(passed, 'PASS', 'FAIL')"
        ),
        "segment": _panel(
            top_segments(read_model(warehouse, SEGMENTS_VIEW)),
            "position",
            "total_streams",
        ),
        "row_count": _panel(
            row_counts({name: marts[name] for name in _COUNTED_TABLES}),
            "table_name",
            "row_count",
        ),
        "failure": _panel(
            FailureStore(warehouse).sizes(), "check_name", "failed_records", "severity"
        ),
    }
    _require_consistent_state(warehouse)
    return warehouse.replace(PANELS_TABLE, union_with_label("panel", panels))


def _require_consistent_state(warehouse: Warehouse) -> None:
    for table in (SUMMARY_TABLE, RESULTS_TABLE):
        changed_models = (
            find_changed_dependencies(warehouse, table)
            if TRACK_FACT in warehouse.basis(table)
            else [TRACK_FACT]
        )
        # Ignore changes to the summary: the monitor recomputes it from the same marts after running the checks.
        if uncovered_models := [
            name for name in changed_models if name != SUMMARY_TABLE
        ]:
            raise TableNotBuiltError(
                f"{table} does not cover the latest {', '.join(uncovered_models)}; finish the build first"
            )
    if has_reloads(warehouse) and not follows_catalog(warehouse):
        raise TableNotBuiltError(
            "the reloads are not yet applied to the latest daily load; finish the build first"
        )


def _panel(df: DataFrame, item: str, value: str, status: str = "NULL") -> DataFrame:
    return df.select(
        *named_exprs(
            item=f"string({item})",
            value=f"CAST({value} AS DECIMAL(38, 4))",
            status=f"string({status})",
        )
    )
