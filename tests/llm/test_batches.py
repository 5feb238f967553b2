"""Tests for limiting the size of text batches passed to Python workers."""

from trackwarden.llm.batches import (
    ARROW_BATCH_BYTES,
    chunk_by_size,
    use_small_arrow_batches,
)

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_chunks_cover_all_items_without_splitting_any():
    assert chunk_by_size([4, 4, 4, 0, 100, 1], limit=10) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert chunk_by_size([], limit=10) == []


def test_sets_small_arrow_batch_size_unless_already_configured(spark):
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, "12345")
    use_small_arrow_batches()
    configured_size = spark.conf.get(ARROW_BATCH_CONFIG_KEY)
    spark.conf.unset(ARROW_BATCH_CONFIG_KEY)
    use_small_arrow_batches()
    assert (configured_size, spark.conf.get(ARROW_BATCH_CONFIG_KEY)) == (
        "12345",
        str(ARROW_BATCH_BYTES),
    )
