"""Tests for the per-track shuffle cost and storage compression of warehouse jobs."""

from collections.abc import Callable
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_by_key, track, values, write_tables
from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.spec import Check
from trackwarden.checks.values import counted_values
from trackwarden.config import DEFAULT_RUN, Bounds
from trackwarden.models.artists import artist_measures, split_credits
from trackwarden.models.dedup import deduplicate
from trackwarden.models.facts import with_surrogate_keys
from trackwarden.models.queries import audit_fact_changes
from trackwarden.models.staging import stage
from trackwarden.monitoring.ratios import monitor_metrics
from trackwarden.monitoring.summary import metric_summary
from trackwarden.sources.tables import read_table
from trackwarden.storage.scratch import materialize
from trackwarden.storage.warehouse import Warehouse

TRACK_COUNT = 30_000
RELOAD_COUNT = 1200


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    # Use hash digests as synthetic IDs and titles so that compression cannot mask their shuffle size.
    digests = [sha256(str(index).encode()).hexdigest() for index in range(TRACK_COUNT)]
    tracks = [track(track_id=digest[:20], track_name=digest[20:]) for digest in digests]
    reloads = [
        row | {"stream_count": 2000, "loaded_at": datetime(2025, 12, 1, 12)}
        for row in tracks[:RELOAD_COUNT]
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        tracks_raw=[*tracks, tracks[0]],
        track_reloads=reloads,
    )


@pytest.fixture
def session(spark):
    """Return a session that treats the test catalog as large: many input partitions and no automatic broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    return session


@pytest.fixture
def raw(session, catalog_dir):
    return read_table(session, catalog_dir, "tracks_raw")


@pytest.fixture
def reloads(session, catalog_dir):
    return read_table(session, catalog_dir, "track_reloads")


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(120_000)
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def measure_shuffle_cost(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, float]:
    """Run a job and return its materialized result and the shuffle bytes written per catalog track."""
    bytes_before = get_shuffle_write_bytes(spark)
    result_df = materialize(job())
    return result_df, (get_shuffle_write_bytes(spark) - bytes_before) / TRACK_COUNT


def test_deduplicate_does_not_shuffle_unique_tracks(session, raw):
    deduped_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: deduplicate(stage(raw))
    )
    assert values(deduped_df.groupBy("duplicate_count").count()) == [
        (1, TRACK_COUNT - 1),
        (2, 1),
    ]
    assert 0 < bytes_per_track < 25


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    session, warehouse, raw, reloads
):
    warehouse.replace("t", raw)
    warehouse.upsert("t", reloads.drop("batch_no"), ["track_id"])
    merged_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: warehouse.read("t")
    )
    assert values(merged_df.groupBy("stream_count").count()) == [
        (1000, TRACK_COUNT - RELOAD_COUNT),
        (2000, RELOAD_COUNT),
    ]
    assert bytes_per_track < 25


def test_tables_use_zstd_compression(warehouse, raw):
    footers = [
        pq.read_metadata(Path.from_uri(path))
        for path in warehouse.replace("t", raw).inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_monitor_counts_distinct_keys_without_shuffling_them(session, raw):
    metrics_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: monitor_metrics(stage(raw))
    )
    metrics = collect_by_key(metrics_df, "metric_name", "metric_value")
    assert (metrics["total_records"], metrics["unique_records"]) == (
        TRACK_COUNT + 1,
        TRACK_COUNT,
    )
    assert bytes_per_track < 20


def test_fact_audit_matches_rows_before_adding_keys_and_labels(session, catalog_dir):
    changes_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: audit_fact_changes(session, catalog_dir)
    )
    counts = collect_by_key(changes_df, "column_name", "equal_count", "changed_count")
    assert counts["streaming_counts"] == (TRACK_COUNT - RELOAD_COUNT, RELOAD_COUNT)
    assert bytes_per_track < 300


def test_summary_detects_duplicate_key_without_shuffling_all_keys(session, raw):
    fact_df = with_surrogate_keys(stage(raw))
    dim_df = materialize(fact_df.limit(1))
    summary_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: metric_summary(fact_df, dim_df, dim_df, DEFAULT_RUN.run_at)
    )
    assert collect_by_key(summary_df, "metric_name", "metric_value", "passed")[
        "track_id_unique"
    ] == (1, False)
    assert bytes_per_track < 20


def test_uniqueness_check_shuffles_only_candidate_duplicates(session, raw):
    checks = [Check("tracks", "unique", ["track_name"])]
    duplicates_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: counted_values(session, checks, {"tracks": raw})
    )
    assert values(duplicates_df, "failing_value", "occurrences") == [
        (raw.first().track_name, 2)
    ]
    assert bytes_per_track < 20


def test_failing_rows_are_stored_without_a_shuffle(session, warehouse, raw):
    checks = [Check("tracks", "between", ["popularity"], bounds=Bounds(0, 10))]
    failures_df, bytes_per_track = measure_shuffle_cost(
        session,
        lambda: FailureStore(warehouse).store_failing_rows("tracks", raw, checks),
    )
    assert failures_df.count() == TRACK_COUNT + 1
    assert bytes_per_track < 1


def test_artist_track_count_does_not_shuffle_track_keys(session, raw):
    artists_df, bytes_per_track = measure_shuffle_cost(
        session, lambda: artist_measures(split_credits(stage(raw)), ["track_count"])
    )
    assert values(artists_df) == [("ann", TRACK_COUNT)]
    assert bytes_per_track < 20
