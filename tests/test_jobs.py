"""End-to-end CLI tests for the warehouse lifecycle: daily loads, monitoring, reports and rebuilds."""

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    to_csv_text,
    collect_records,
    stopping_at,
    track,
    values,
    write_parquet,
)
from trackwarden import cli
from trackwarden.checks.evidence import FailureStore
from trackwarden.config import RUN_METADATA_COLUMNS
from trackwarden.errors import TableNotBuiltError
from trackwarden.plans.daily import REPORT_TABLE
from trackwarden.plans.dashboard import refresh_dashboard
from trackwarden.plans.layers import DIMENSIONS, LAYERS
from trackwarden.plans.reporting import REPORTS, run_report
from trackwarden.storage.warehouse import Warehouse

MONDAY = datetime(2025, 12, 1)
TUESDAY = MONDAY + timedelta(days=1)

CATALOG = [
    track(
        track_id=f"T{index}",
        track_name=f"Title {index}",
        popularity=index % 100,
        stream_count=1000 + index,
    )
    for index in range(120)
]


def write_to_inbox(base_dir: Path, tracks: list[dict]) -> Path:
    for relative_path, content in {
        "tracks/feed/tracks.csv": to_csv_text(tracks)
        + "a line, cut off for the test\n",
        "lookups/valid_countries.csv": "country_code,country_name,region\nXA,Aland,North\n",
        "lookups/valid_genres.csv": "genre_name,genre_category\npop,Light\n",
    }.items():
        path = base_dir / "inbox" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    return base_dir / "inbox"


class CliRunner:
    """Run CLI commands against one warehouse, recording the exit status and returning the output DataFrame."""

    def __init__(self, spark, base_dir: Path):
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        self._folder = base_dir

    def __call__(self, *arguments, at: datetime | None = None):
        output_dir = self._folder / f"result {len(list(self._folder.iterdir()))}"
        run_at_args = ["--run-at", at.isoformat()] if at else []
        path_args = ["--warehouse", self.warehouse.root, "--output", str(output_dir)]
        self.status = cli.main([*map(str, arguments), *run_at_args, *path_args])
        return self.warehouse.spark.read.parquet(str(output_dir))


@pytest.fixture(scope="module")
def monday(spark, tmp_path_factory):
    """Return a CLI runner after an initial daily run whose only check violation is a null album name."""
    base_dir = tmp_path_factory.mktemp("monday")
    shell = CliRunner(spark, base_dir)
    shell.outcome = collect_records(
        shell(
            "daily",
            write_to_inbox(base_dir, [*CATALOG, track(album_name=None)]),
            at=MONDAY,
        )
    )
    return shell


@pytest.fixture
def shell(spark, monday, tmp_path):
    """Return a CLI runner for a copy of the `monday` warehouse that a test can safely modify."""
    shutil.copytree(monday.warehouse.root, tmp_path / "warehouse")
    return CliRunner(spark, tmp_path)


def test_warning_passes_quality_gate_and_report_is_refreshed(monday):
    results_by_table = {row["table_name"]: row for row in monday.outcome}
    assert monday.status == 0
    assert len(results_by_table) == 11
    assert tuple(results_by_table["tracks_raw"].values()) == (
        "tracks_raw",
        121,
        0,
        1,
        "passed",
    )
    assert values(monday.warehouse.read("quality_gate"), "summary") == [
        "PASS=139 WARN=1 ERROR=0 SKIP=0 TOTAL=140"
    ]
    assert values(monday.warehouse.read(REPORT_TABLE), "run_at") == [MONDAY] * 6
    assert values(
        monday.warehouse.read("quarantined_lines"), "source_file", "line_no"
    ) == [("feed/tracks.csv", 123)]


def test_interrupted_daily_run_resumes_and_failed_gate_preserves_previous_report(
    shell, tmp_path
):
    warehouse = shell.warehouse
    inbox = write_to_inbox(
        tmp_path, [*CATALOG, track(energy=2.0), track(track_name="Another")]
    )
    with stopping_at("fct_tracks"):
        shell("daily", inbox, at=TUESDAY)
    assert warehouse.read("fct_tracks").count() == 121
    with pytest.raises(TableNotBuiltError, match="different runs"):
        refresh_dashboard(warehouse)

    result_df = shell("daily", inbox, at=TUESDAY)
    assert shell.status == cli.EXIT_QUALITY_GATE_FAILED
    # Two checks fail: energy is out of range, and so is the mood derived from it.
    assert collect_by_key(
        result_df, "table_name", "row_count", "failed_checks", "gate"
    )["fct_tracks"] == (122, 2, "failed")
    assert values(warehouse.read(REPORT_TABLE), "run_at") == [MONDAY] * 6
    assert "tracks_raw.not_null.album_name" not in FailureStore(warehouse).tables()

    assert_same_rows(shell("daily", inbox, at=TUESDAY), result_df)
    # Completed tables supersede only Monday's version; the fact table also supersedes the interrupted write.
    assert {
        len(warehouse.superseded_folders(table))
        for table in ("tracks_raw", *DIMENSIONS)
    } == {1}
    assert len(warehouse.superseded_folders("fct_tracks")) == 2
    assert warehouse.read("check_history").count() == 2 * 140


def test_layer_by_layer_build_produces_same_marts(spark, monday, tmp_path):
    shell = CliRunner(spark, tmp_path)
    inbox = write_to_inbox(tmp_path, [*CATALOG, track(album_name=None)])
    shell("load", inbox / "tracks", at=MONDAY)
    mart_size_dfs = [
        shell("refresh", "--lookups", inbox / "lookups", "--layers", layer, at=MONDAY)
        for layer in LAYERS
    ]
    assert [len(collect_records(df)) for df in mart_size_dfs] == [0, 0, 8]
    for mart in LAYERS["marts"]:
        assert_same_rows(
            *(
                runner.warehouse.read(mart).drop(*RUN_METADATA_COLUMNS)
                for runner in (shell, monday)
            )
        )
    assert (
        shell.warehouse.read("check_history").select("test_name").distinct().count()
        == 140
    )


def test_override_escalates_warning_to_error(shell, tmp_path):
    overrides_path = tmp_path / "checks.toml"
    overrides_path.write_text(
        'check."tracks_raw.not_null.album_name".severity = "error"'
    )
    assert values(
        shell("check", "--checks", overrides_path, at=MONDAY), "error_count", "gate"
    ) == [(1, "failed")]
    assert shell.status == cli.EXIT_QUALITY_GATE_FAILED
    assert values(shell("failures"), "severity", "samples") == [("ERROR", "T1")]


def test_partial_refresh_preserves_gate_failure_from_another_layer(shell, tmp_path):
    overrides_path = tmp_path / "checks.toml"
    overrides_path.write_text('check."dim_genres.between.track_count".min = 1000')
    shell("check", "--checks", overrides_path, at=MONDAY)
    shell("refresh", "--layers", "staging", "--checks", overrides_path, at=MONDAY)
    assert shell.status == cli.EXIT_QUALITY_GATE_FAILED
    assert values(
        shell.warehouse.read("quality_gate"), "error_count", "total_count"
    ) == [(1, 140)]


def test_dashboard_rejects_stale_metrics_and_check_results(shell, tmp_path):
    inbox = write_to_inbox(tmp_path, [row | {"energy": 2.0} for row in CATALOG])
    for stale_table in ("dq_metrics_summary", "check_results"):
        with stopping_at(stale_table):
            shell("daily", inbox, at=TUESDAY)
        with pytest.raises(
            TableNotBuiltError,
            match=f"{stale_table} does not cover the latest .*fct_tracks",
        ):
            refresh_dashboard(shell.warehouse)
    shell("daily", inbox, at=TUESDAY)
    panels = collect_by_key(
        shell("dashboard").filter("panel IN ('score', 'failure')"), "item", "status"
    )
    assert (panels["Accuracy"], panels["fct_tracks.between.energy"]) == ("red", "ERROR")


def test_monitor_alerts_on_unreadable_fact_table(shell):
    # Deliberately corrupt the fact table's data files.
    for path in shell.warehouse.read("fct_tracks").inputFiles():
        Path(path.removeprefix("file:")).write_text("ruined")
    (message,) = values(shell("monitor", at=TUESDAY), "message")
    assert message.startswith("SLA CHECK FAILED: ")
    assert values(shell.warehouse.read("monitor_reports"), "status", "sla_message") == [
        ("alert", message)
    ]
    assert not shell.warehouse.exists("sla_history")


def test_cli_filters_tracks_reports_setting_impact_and_compares_builds(
    shell, monday, tmp_path
):
    assert (
        shell(
            "tracks",
            "--genre",
            "pop",
            "rock",
            "--tier",
            "Very Popular",
            "--years",
            2019,
            2020,
        ).count()
        == 20
    )
    (tmp_path / "proposal.toml").write_text("settings.popularity_max = 97")
    changed_df = shell("impact", tmp_path / "proposal.toml", at=MONDAY).filter(
        "old_status != new_status"
    )
    assert values(changed_df, "column_name", "new_failures", "new_status") == [
        ("popularity_score", 2, "fail")
    ]
    comparison_df = shell(
        "compare", "dim_genres", monday.warehouse.root, "--key", "genre_sk"
    )
    assert set(values(comparison_df, "equal_count", "changed_count", "added_rows")) == {
        (1, 0, 0)
    }


def test_user_defined_rule_failures_are_queryable(shell, tmp_path):
    rule = {
        "rule_id": 7,
        "table_name": "fct_tracks",
        "column_name": "popularity_score",
        "kind": "between",
    }
    write_parquet(
        tmp_path / "rules.parquet", "check_rules", [rule | {"max_value": 98.0}]
    )
    assert values(shell("rules", tmp_path / "rules.parquet"), "failures", "status") == [
        (1, "warn")
    ]
    assert values(shell("sql", "SELECT track_name FROM rule_7")) == [("Title 99",)]
    assert values(shell("outliers")) == []


def test_archived_results_are_added_to_check_history_and_survive_compaction(
    shell, tmp_path
):
    run_results = {
        "metadata": {"invocation_id": "old"},
        "results": [{"unique_id": "test.feed.t", "status": "fail"}],
    }
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "results.json").write_text(
        json.dumps(run_results, indent=2)
    )
    assert values(shell("archive", tmp_path / "archive"), "check_name", "status") == [
        ("t", "FAIL")
    ]

    superseded = values(shell("compact"))
    assert [table for table, _ in superseded] == [
        "check_history",
        "check_history",
        "unreadable_run_results",
    ]
    history_df = shell.warehouse.read("check_history")
    assert history_df.count() == 141
    assert not any(
        Path(folder).name in path
        for _, folder in superseded
        for path in history_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("overrides", "accepted"),
    [("", 2), ('check."tracks_raw.between.tempo".severity = "error"', 1)],
)
def test_check_overrides_apply_to_ingest_stream(spark, tmp_path, overrides, accepted):
    write_parquet(
        tmp_path / "arrivals" / "batch.parquet",
        "track_reloads",
        [track(), track(tempo=999.0)],
    )
    (tmp_path / "checks.toml").write_text(overrides)
    shell = CliRunner(spark, tmp_path)
    shell(
        "stream",
        "validated_ingest",
        tmp_path / "arrivals",
        "--checks",
        tmp_path / "checks.toml",
    )
    assert shell.warehouse.read("accepted_reloads").count() == accepted


def test_cli_lists_and_joins_tables_views_and_failure_tables(shell):
    kinds = collect_by_key(shell("tables"), "table_name", "kind")
    names = ("fct_tracks", "enrich_tracks", "tracks_raw.not_null.album_name")
    assert [kinds[name] for name in names] == ["table", "view", "failures"]
    statement = """
        SELECT failed.line_no, country_name FROM `tracks_raw.not_null.album_name` AS failed
        JOIN enrich_tracks USING (track_name) JOIN dim_countries ON country_code = failed.country
    """
    assert values(shell("sql", statement)) == [(122, "Aland")]


def test_daily_run_maps_reordered_csv_columns_by_header(spark, tmp_path):
    inbox = write_to_inbox(tmp_path, [])
    (inbox / "tracks" / "feed" / "tracks.csv").write_text(
        to_csv_text(CATALOG, sorted(CATALOG[0]))
    )
    result_df = CliRunner(spark, tmp_path)("daily", "--by-header", inbox)
    assert collect_by_key(
        result_df, "table_name", "row_count", "warned_checks", "gate"
    )["tracks_raw"] == (120, 0, "passed")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["daily", "nowhere"], "no CSV file in nowhere/tracks"),
        (["report", "top_tracks"], "has no table fct_tracks"),
        (["check"], "none of the tables"),
        (["sql", "SELECT FROM WHERE ("], "PARSE_SYNTAX_ERROR"),
    ],
)
def test_user_error_is_reported_on_one_line(
    spark, tmp_path, capsys, arguments, complaint
):
    assert cli.main([*arguments, "--warehouse", str(tmp_path)]) == 1
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_registered_query_prints_results(spark, data_root, capsys):
    assert (
        cli.main(["query", "popularity_tier_distribution", str(data_root / "sf0.001")])
        == 0
    )
    assert "Very Low" in capsys.readouterr().out
