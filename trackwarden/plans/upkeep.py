"""Table maintenance for a long-lived warehouse."""

from pyspark.sql import DataFrame

from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.rules import RULES_STORE
from trackwarden.operators.frames import create_local_df
from trackwarden.storage.warehouse import Warehouse


def compact_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compact fragmented tables and return the superseded folders that a retention job may delete."""
    superseded_folders = []
    for area in (
        warehouse,
        FailureStore(warehouse).area,
        FailureStore(warehouse, RULES_STORE).area,
    ):
        for name in area.tables():
            area.compact(name)
            superseded_folders += [
                (name, folder) for folder in area.superseded_folders(name)
            ]
    return create_local_df(
        warehouse.spark,
        superseded_folders,
        "table_name string, superseded_folder string",
    )
