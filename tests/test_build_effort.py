"""Tests that a build and its checks avoid unnecessary work and blocking."""

from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest

from tests.support import collect_by_key, physical_plan, track, values, write_tables
from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.spec import Check, catalog_checks
from trackwarden.checks.values import counted_values
from trackwarden.config import DEFAULT_RUN
from trackwarden.models import facts
from trackwarden.plans.build import GATE_TABLE, RESULTS_TABLE, Build
from trackwarden.plans.layers import ENRICHED_VIEW, read_model
from trackwarden.plans.queries import dashboard_refresh
from trackwarden.sources.tables import read_tables
from trackwarden.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    # The titles, genres and countries are synthetic test data.
    tracks = [
        track(track_name=f"Title {n}", genre=f"genre {n % 5}", country=f"X{n % 7}")
        for n in range(70)
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalog"), tracks_raw=[*tracks, track(album_name=None)]
    )


@pytest.fixture
def warehouse(spark, catalog_dir, tmp_path):
    """Return a warehouse over the test catalog, using a session that does not truncate plan column lists."""
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", 100)
    sources = read_tables(session, catalog_dir, "tracks_raw", "valid_countries")
    return Warehouse(session, str(tmp_path / "warehouse"), sources)


def test_dashboard_runs_source_checks_concurrently_with_mart_build(
    spark, catalog_dir, monkeypatch
):
    checks_started = Event()
    original_run = FailureStore.run
    original_layers = Build.layers

    def signal_and_run(store, suite):
        checks_started.set()
        return original_run(store, suite)

    def build_layers_and_wait(build, names):
        original_layers(build, names)
        assert checks_started.wait(5)

    monkeypatch.setattr(FailureStore, "run", signal_and_run)
    monkeypatch.setattr(Build, "layers", build_layers_and_wait)
    panels = collect_by_key(dashboard_refresh(spark, catalog_dir), "item", "value")
    assert panels["fct_tracks"] == 71
    assert panels[Check("tracks_raw", "not_null", ["album_name"]).name] == 1
    assert panels[Check("fct_tracks", "row_count", []).name] == 1


def test_early_checks_do_not_write_gate_or_results_when_build_fails(warehouse):
    with pytest.raises(ValueError, match="unknown layers"):
        Build(warehouse, DEFAULT_RUN).checked_layers(["attic"])
    assert not {GATE_TABLE, RESULTS_TABLE, "check_history"} & set(warehouse.tables())


def test_fact_table_is_sorted_before_adding_surrogate_keys_and_labels(warehouse):
    results_df = Build(warehouse, DEFAULT_RUN).checked_layers(["intermediate", "marts"])
    assert values(results_df.filter("status != 'error'"), "check_name") == sorted(
        check.name for check in catalog_checks()
    )
    tracks_df = read_model(warehouse, ENRICHED_VIEW)
    post_sort_plan, pre_sort_plan = physical_plan(
        facts.build_clustered_track_fact(tracks_df)
    ).split("+- Sort [")
    for expr_fragment in ("md5(", "Very Loud"):
        assert expr_fragment in post_sort_plan
        assert expr_fragment not in pre_sort_plan

    stored_df = warehouse.read("fct_tracks")
    unclustered_df = facts.build_track_fact(tracks_df)
    assert sorted(stored_df.select(*unclustered_df.columns).collect()) == sorted(
        unclustered_df.collect()
    )
    for path in stored_df.inputFiles():
        sort_keys = [
            (row["genre"], row["country"])
            for row in pq.ParquetFile(Path.from_uri(path)).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_column_without_duplicates_is_not_rescanned(spark, warehouse):
    df = warehouse.replace(
        "t",
        spark.range(10).selectExpr("id AS serial", "id % 9 AS shelf", "-id AS debit"),
    )
    checks = [Check("t", "unique", [column]) for column in df.columns]
    duplicates_df = counted_values(spark, checks, {"t": df})
    assert values(duplicates_df, "check_name", "failing_value", "occurrences") == [
        (checks[1].name, "0", 2)
    ]
    assert [
        column for column in df.columns if column in physical_plan(duplicates_df)
    ] == ["shelf"]
    assert counted_values(spark, checks[:1], {"t": df}).isEmpty()


def test_md5_hex_key_compresses_to_near_sixteen_bytes(spark, warehouse):
    keys_df = warehouse.replace(
        "t", spark.range(0, 100_000, 1, 1).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(Path.from_uri(path).stat().st_size for path in keys_df.inputFiles())
        / 100_000
        < 17.8
    )
