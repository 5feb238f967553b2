"""Streaming sinks that write to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trackwarden.storage.warehouse import Warehouse


def create_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its label to `write_batch`. The caller sets the trigger.

    On restart, Spark replays the uncommitted batch with the same batch ID, and the warehouse skips writes
    whose label it has already recorded. The checkpoint is stored in the warehouse so it stays in sync with the data.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{stream_name}:{batch_id}"
            )
        )
    )


def create_upsert_writer(
    agg_df: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Create a writer that syncs a table with a streaming aggregate by upserting each batch's changed rows.

    A replayed batch is written again, which is safe because the upsert is idempotent. It must not be skipped:
    Spark fails a batch whose aggregation has not run.
    """
    return create_warehouse_writer(
        agg_df,
        warehouse,
        table,
        lambda batch_df, _: warehouse.upsert(table, batch_df, keys),
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
