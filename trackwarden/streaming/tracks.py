"""Streaming ingestion of reloaded tracks: quarantine invalid rows and deduplicate to the best record per track."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trackwarden.checks.expressions import build_violations
from trackwarden.checks.spec import ROW_KINDS, Check, catalog_checks
from trackwarden.functions.numbers import exact_sum
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.models.dedup import DEDUP_KEYS, select_best_records
from trackwarden.models.staging import STAGED_COLUMNS, stage
from trackwarden.operators.frames import run_concurrently, union_all
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.storage.warehouse import Warehouse
from trackwarden.streaming.sink import create_upsert_writer, create_warehouse_writer

ACCEPTED_TABLE = "accepted_reloads"
QUARANTINE_TABLE = "quarantined_reloads"
BEST_TRACKS_TABLE = "best_tracks"


def validated_ingest(
    reloads: DataFrame, warehouse: Warehouse, checks: Sequence[Check] | None = None
) -> DataStreamWriter:
    """Append each row to the accepted table or, if it fails an error-level source check, to the quarantine table.

    The `reason` of a quarantined row is the column of the first check that it fails.
    """
    source_checks = [
        check
        for check in (catalog_checks() if checks is None else checks)
        if check.model == RAW_TABLE
    ]
    error_checks = [
        check
        for check in source_checks
        if check.severity == "error" and check.kind in ROW_KINDS
    ]
    cases = [
        f"WHEN {violation.condition} THEN {literal(violation.column)}"
        for check in error_checks
        for violation in build_violations(check, reloads.schema)
    ]

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        outputs = {
            ACCEPTED_TABLE: batch_df.filter("reason IS NULL").drop("reason"),
            QUARANTINE_TABLE: batch_df.filter("reason IS NOT NULL"),
        }
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.append, *item, batch_label) for item in outputs.items()],
        )

    checked_df = reloads.select(
        "*",
        *named_exprs(reason=f"CASE {' '.join(cases)} END" if cases else "string(NULL)"),
    )
    return create_warehouse_writer(
        checked_df, warehouse, "validated_ingest", write_batch
    )


def summarize_ingest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return row counts and total streams from the accepted and quarantine tables, by batch and outcome."""
    ingested_df = union_all(map(warehouse.read, (ACCEPTED_TABLE, QUARANTINE_TABLE)))
    grouped = ingested_df.groupBy(
        "batch_no", *named_exprs(outcome="coalesce(reason, 'accepted')")
    )
    return grouped.agg(
        *named_exprs(row_count="count(*)", total_streams=exact_sum("stream_count"))
    )


def best_tracks(reloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the best record and duplicate count for each track.

    The state holds one row per track, and each batch writes only the tracks it updated. There is no
    watermark, because a better record must replace the current one no matter how late it arrives.
    """
    deduped_df = select_best_records(
        stage(reloads), [*DEDUP_KEYS, *STAGED_COLUMNS, "duplicate_count"]
    )
    return create_upsert_writer(
        deduped_df, warehouse, BEST_TRACKS_TABLE, list(DEDUP_KEYS)
    )
