"""Test that successive runs against one warehouse match a full recomputation from all inputs."""

from datetime import datetime
from tests.support import (
    collect_records,
    run_reference_sql,
    track,
    values,
    write_tables,
)
from trackwarden import plain_sql
from trackwarden.plans import queries


def get_reference_rows(
    data_dir: str, name: str, extra: dict | None = None
) -> list[dict]:
    return run_reference_sql(data_dir, plain_sql.statement(name, extra)).to_pylist()


def test_monitor_reports_during_outage_and_recovers(spark, tmp_path):
    loaded_at = datetime(2025, 11, 30, 6)
    raw_tracks = [
        track(track_name=f"Title {i}", loaded_at=loaded_at) for i in range(120)
    ]
    outage_run, *later_runs = collect_records(
        queries.monitor_outage_recovery(
            spark, write_tables(tmp_path, tracks_raw=raw_tracks)
        )
    )
    assert outage_run.pop("sla_message").startswith("SLA CHECK FAILED: ")
    assert tuple(outage_run.values()) == (
        datetime(2025, 11, 30, 20),
        1,
        "unmeasured",
        0,
        0,
    )
    # By the third run the data is 66 hours old, which also fails the recency check.
    assert [tuple(run.values()) for run in later_runs] == [
        (datetime(2025, 12, 1), 0, "met", None, 10, 140),
        (
            datetime(2025, 12, 3),
            2,
            "violated",
            "SLA VIOLATION: Data is 66.0 hours stale (SLA: 24h)",
            10,
            140,
        ),
    ]


def test_adhoc_sql_reports_failed_checks_with_mart_row_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tracks_raw=[track(), track(track_name="Other", stream_count=-1)]
    )
    assert values(queries.adhoc_warehouse_sql(spark, data_dir)) == [
        ("fct_tracks", "fct_tracks.between.streaming_counts", "ERROR", 1, 2),
        ("fct_tracks", "fct_tracks.row_count.all", "ERROR", 1, 2),
    ]
