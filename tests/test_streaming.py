"""Tests that streaming output matches the batch result despite out-of-order rows and job restarts."""

from datetime import datetime
from random import Random

import pytest
from tests.support import track, values, write_parquet
from trackwarden.streaming import quality
from trackwarden.streaming.jobs import STREAMS, configure_session, open_stream
from trackwarden.streaming.sink import catch_up


class FileStreamHarness:
    """Writes files to a source directory and restarts a stream to process them."""

    def __init__(self, stream: str, base_dir, warehouse):
        self._stream = stream
        self._folder = base_dir / "arrivals"
        self._warehouse = warehouse
        self._files = 0

    def add(self, rows: list[dict]) -> None:
        self._files += 1
        write_parquet(
            self._folder / f"{self._files}.parquet", STREAMS[self._stream][1], rows
        )

    def catch_up(self) -> None:
        catch_up(
            open_stream(
                self._stream, str(self._folder), self._warehouse, files_per_batch=1
            )
        )


@pytest.mark.parametrize(
    ("stream", "partitions"), [("quality_windows", "4"), ("best_tracks", "20000")]
)
def test_only_large_state_streams_keep_high_shuffle_partition_count(
    spark, stream, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    configure_session(session, stream)
    assert session.conf.get("spark.sql.shuffle.partitions") == partitions


def test_late_loads_split_then_close_freshness_gap(warehouse, tmp_path):
    harness = FileStreamHarness("freshness_gaps", tmp_path, warehouse)
    for days, expected_gaps in [
        ((1, 5), [(96, "error")]),
        ((3,), [(48, "warn"), (48, "warn")]),
        ((2, 4), []),
    ]:
        harness.add([track(loaded_at=datetime(2025, 11, day, 6)) for day in days])
        harness.catch_up()
        assert (
            values(warehouse.read(quality.GAPS_TABLE), "gap_hours", "status")
            == expected_gaps
        )


def test_alert_is_deduplicated_and_backdated_by_late_data(warehouse, tmp_path):
    harness = FileStreamHarness("metric_alerts", tmp_path, warehouse)
    series_key = {"table_name": "t", "metric_name": "genre_ratio"}
    for day, value, expected_transitions in [
        (5, 0.5, [(5, "raised")]),
        (6, 0.5, [(5, "raised")]),
        (7, 1.0, [(5, "raised"), (7, "cleared")]),
        (4, 0.5, [(4, "raised"), (7, "cleared")]),
    ]:
        harness.add(
            [
                series_key
                | {
                    "id": day,
                    "run_timestamp": datetime(2025, 11, day),
                    "metric_value": value,
                }
            ]
        )
        harness.catch_up()
        assert (
            values(warehouse.read(quality.TRANSITIONS_TABLE), "id", "transition")
            == expected_transitions
        )
    written_df = warehouse.spark.read.parquet(
        f"{warehouse.root}/{quality.TRANSITIONS_TABLE}/00000000[123]-*"
    )
    assert values(written_df, "id") == [5, 7]
