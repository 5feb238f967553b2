"""Tests for data quality check configuration, evaluation and failure storage."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from math import isfinite, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_by_key,
    make_table_df,
    physical_plan,
    make_raw_tracks_df,
    collect_records,
    track,
    values,
)
from trackwarden.checks import queries, rules
from trackwarden.checks.distributions import estimate_quantiles
from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.rows import find_failing_rows
from trackwarden.checks.spec import Check, catalog_checks
from trackwarden.checks.suite import CheckSuite
from trackwarden.config import DEFAULT_RUN, Bounds
from trackwarden.errors import CheckConfigError
from trackwarden.operators.frames import create_local_df
from trackwarden.sources.tables import table_path

NOW = DEFAULT_RUN.run_at


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        ("a", "x", 1.0, datetime(2025, 11, 30)),
        ("b", "x", 2.0, datetime(2025, 11, 1)),
        ("c", "😀", 10.0, None),
        ("d" * 30, None, nan, None),
        ("", None, None, None),
    ]
    return {
        "child": create_local_df(
            spark, rows, "id string, code string, size double, seen timestamp"
        ),
        "parent": create_local_df(spark, [("😀",), ("😀",), (None,)], "key string"),
    }


def make_check(kind: str, *columns: str, **settings) -> Check:
    return Check("child", kind, columns, **settings)


def get_failure_counts(tables, *checks: Check) -> list[int | None]:
    aliased_checks = [
        replace(check, alias=f"{index:03}") for index, check in enumerate(checks)
    ]
    return list(
        collect_by_key(
            CheckSuite(aliased_checks, tables, NOW).results(), "check_name", "failures"
        ).values()
    )


class TestDeclarations:
    def test_catalog_has_140_uniquely_named_checks(self):
        checks = catalog_checks()
        assert len({check.name for check in checks}) == 140
        assert Counter(check.severity for check in checks) == {"error": 94, "warn": 46}

    def test_overrides_modify_add_and_disable_checks(self):
        overrides = """
            bounds.tempo = { min = 60, max = 200 }
            check."tracks_raw.not_null.genre".severity = "error"
            check."tracks_raw.between.loudness".max = 0
            check."tracks_raw.not_null.label".enabled = false
            layer.source.tracks_raw = [{ kind = "unique", column = "track_id" }]
        """
        checks = {check.name: check for check in catalog_checks(overrides=overrides)}
        assert (
            checks["tracks_raw.between.tempo"].bounds
            == checks["stage_tracks.between.tempo_bpm"].bounds
            == (60, 200)
        )
        assert checks["tracks_raw.not_null.genre"].severity == "error"
        assert checks["tracks_raw.between.loudness"].bounds == (-60, 0)
        assert "tracks_raw.not_null.label" not in checks
        assert "tracks_raw.unique.track_id" in checks

    def test_setting_override_updates_only_dependent_checks(self):
        overridden_checks = set(
            catalog_checks(
                overrides="settings = { max_row_count = 1e12, tempo_min = 30 }"
            )
        )
        assert {
            check.name: check.bounds
            for check in overridden_checks - set(catalog_checks())
        } == {
            "stage_tracks.row_count.all": (100, 1e12),
            "dedup_tracks.row_count.all": (1, 1e12),
            "stage_tracks.between.tempo_bpm": (30, 250),
        }
        assert len(catalog_checks(only_governed=True)) == 12

    @pytest.mark.parametrize(
        ("overrides", "complaint"),
        [
            ('check."tracks_raw.not_null.typo".enabled = false', "unknown checks"),
            (
                'check."tracks_raw.not_null.genre".severity = "fatal"',
                "severity must be",
            ),
            (
                'check."tracks_raw.not_null.genre".severty = "error"',
                "unknown settings: severty",
            ),
            (
                'checks."tracks_raw.not_null.genre".enabled = false',
                "unknown sections: checks",
            ),
            ("bounds.tempi = { max = 1 }", "unknown bounds: tempi"),
            ("settings.max_rows = 1", "unknown settings: max_rows"),
            ("settings.max_row_count = 'many'", "settings are numbers"),
        ],
    )
    def test_invalid_override_is_rejected(self, overrides, complaint):
        with pytest.raises(CheckConfigError, match=complaint):
            catalog_checks(overrides=overrides)


class TestVerdicts:
    def test_failure_counts_for_each_check_kind(self, tables):
        expected = {
            make_check("not_null", "size"): 2,
            make_check("not_null", "size", where="id != ''"): 1,
            make_check("between", "size", bounds=Bounds(1, 2)): 1,
            make_check("between", "size", bounds=Bounds(1, 2), allow_null=False): 3,
            make_check("length", "code", bounds=Bounds(1, 1)): 0,
            make_check("length", "id", bounds=Bounds(1, 29)): 2,
            make_check("unique", "code"): 1,
            make_check("unique_combination", "code"): 2,
            make_check("unique_combination", "code", "size"): 1,
            make_check("accepted_values", "code", values=("😀",)): 1,
            make_check("accepted_values", "code"): 2,
            make_check(
                "relationships", "code", parent="parent", parent_column="key"
            ): 2,
            make_check(
                "relationships",
                "code",
                parent="parent",
                parent_column="key",
                allow_null=False,
            ): 4,
            make_check("row_count", bounds=Bounds(5, 5)): 0,
            make_check("row_count", bounds=Bounds(6, None)): 1,
            make_check("equal_rows", parent="parent"): 1,
            make_check("equal_rows", parent="parent", where="code IS NOT NULL"): 0,
            make_check("distinct", "code", bounds=Bounds(None, 2)): 0,
            make_check("distinct", "code", bounds=Bounds(None, 1)): 1,
            make_check("mean", "size", bounds=Bounds(4, 5)): 0,
            make_check("mean", "size", bounds=Bounds(4, 5), where="false"): 0,
            make_check("median", "size", bounds=Bounds(4, 5)): 1,
            make_check("completeness", "size", bounds=Bounds(0.6, None)): 0,
            make_check("completeness", "size", bounds=Bounds(0.95, None)): 1,
            make_check("recent", "seen", bounds=Bounds(0, 48)): 0,
            make_check("recent", "seen", bounds=Bounds(0, 47)): 1,
            make_check("freshness", "seen", bounds=Bounds(None, 24)): 1,
        }
        assert (
            dict(zip(expected, get_failure_counts(tables, *expected), strict=True))
            == expected
        )

    def test_quantile_check_agrees_with_exact_quantiles(self, tables):
        cases = [
            (q, Bounds(low, low + 1))
            for q in (0.0, 0.25, 0.5, 0.75, 1.0)
            for low in (0, 0.5, 2, 5, 6.5, 10)
        ]
        expected = [
            int(not low <= np.quantile([1, 2, 10], q) <= high)
            for q, (low, high) in cases
        ]
        assert (
            get_failure_counts(
                tables,
                *(
                    make_check("quantile", "size", quantile=q, bounds=bounds)
                    for q, bounds in cases
                ),
            )
            == expected
        )

    def test_invalid_check_does_not_block_other_checks(self, tables):
        invalid_checks = [
            make_check("shape", "id"),
            make_check("unique", "missing"),
            make_check("between", "code"),
            make_check("length", "id", where="missing > 1"),
            Check("lost", "row_count"),
        ]
        valid_checks = [
            make_check("not_null", "id"),
            make_check("not_null", "code"),
            make_check("not_null", "size", severity="error"),
        ]
        results_df = CheckSuite([*invalid_checks, *valid_checks], tables, NOW).results()
        assert Counter(values(results_df, "status")) == {
            "error": len(invalid_checks),
            "pass": 1,
            "warn": 1,
            "fail": 1,
        }
        assert all(
            values(
                results_df.filter("status = 'error' AND failures IS NULL"), "problem"
            )
        )

    def test_check_accepts_lists_and_rejects_bare_string_for_columns(self, tables):
        assert get_failure_counts(
            tables, Check("child", "accepted_values", ["code"], values=["x"])
        ) == [1]
        with pytest.raises(CheckConfigError, match="list of names"):
            Check("child", "unique", "code")

    def test_duplicate_check_names_are_rejected(self, tables):
        with pytest.raises(CheckConfigError, match="distinct names"):
            CheckSuite(
                [make_check("unique", "id"), make_check("unique", "id")], tables, NOW
            )

    def test_source_check_suite_uses_two_file_scans(self, spark, odd_dir):
        assert (
            physical_plan(queries.source_check_suite(spark, odd_dir)).count("FileScan")
            == 2
        )

    def test_value_counts_avoid_per_row_structs(self, spark):
        df = spark.range(4).selectExpr("id", "id % 3 AS size")
        checks = [
            Check("t", "accepted_values", [name], values=[1, 2]) for name in df.columns
        ]
        counts_df = CheckSuite(
            [*checks, Check("t", "unique", ["size"])], {"t": df}, NOW
        ).counted_values()
        assert "inline(" not in physical_plan(counts_df)
        assert values(counts_df, "failing_value", "occurrences") == [
            ("0", 1),
            ("0", 2),
            ("0", 2),
            ("3", 1),
        ]

    def test_combined_row_checks_preserve_divide_by_zero_guards(self, spark):
        checks = [
            Check(
                "t",
                "between",
                ["id"],
                bounds=Bounds(5, 9),
                where=f"id != 0 AND 12 / id > {threshold}",
            )
            for threshold in range(4, 12)
        ]
        assert (
            values(find_failing_rows(spark.range(10), checks), "id")
            == [1] * 8 + [2] * 2
        )


class TestEvidence:
    CHECKS = [
        make_check("not_null", "code"),
        make_check("between", "size", bounds=Bounds(0, 5), severity="error"),
        make_check("unique", "code"),
        make_check("unique", "id"),
        make_check("row_count", bounds=Bounds(100, None)),
    ]

    def test_each_failing_check_has_failure_table_and_summary_row(
        self, warehouse, tables
    ):
        store = FailureStore(warehouse)
        store.run(CheckSuite(self.CHECKS, tables, NOW))
        failure_tables = store.tables()
        assert len(failure_tables) == 4
        assert values(
            failure_tables["child.between.size"], "id", "code", "failure_reason"
        ) == [("c", "😀", "ABOVE_MAX")]
        assert values(
            failure_tables["child.unique.code"], "failing_value", "occurrences"
        ) == [("x", 2)]
        assert values(failure_tables["child.row_count.all"], "tested_value") == [5]
        assert values(
            store.summary(),
            "position",
            "check_name",
            "test_type",
            "failed_records",
            "samples",
        ) == [
            (1, "child.between.size", "Expectation", 1, "c"),
            (2, "child.not_null.code", "NULL Check", 2, "d" * 25),
            (3, "child.row_count.all", "Expectation", 1, ""),
            (4, "child.unique.code", "Uniqueness", 1, "x"),
        ]

    def test_failure_table_is_removed_when_check_passes(self, warehouse, tables):
        store = FailureStore(warehouse)
        checks = self.CHECKS[:2]
        for predicate, expected_count in [
            ("true", 2),
            ("code IS NOT NULL", 1),
            ("code = 'x'", 0),
        ]:
            store.run(
                CheckSuite(checks, {"child": tables["child"].filter(predicate)}, NOW)
            )
            assert len(store.tables()) == store.summary().count() == expected_count

    def test_handles_name_collisions_between_source_and_failure_columns(
        self, spark, warehouse
    ):
        df = create_local_df(spark, [("own", 7)], "check_name string, tested_value int")
        store = FailureStore(warehouse)
        store.run(
            CheckSuite(
                [
                    make_check(
                        "between",
                        "tested_value",
                        bounds=Bounds(0, 1),
                        alias="a/b: 100%",
                    )
                ],
                {"child": df},
                NOW,
            )
        )
        assert values(
            store.tables()["a/b: 100%"], "row_check_name", "tested_value"
        ) == [("own", 7)]

    def test_checking_child_table_preserves_parent_failure_tables(
        self, warehouse, tables
    ):
        store = FailureStore(warehouse)
        store.run(CheckSuite([Check("parent", "not_null", ("key",))], tables, NOW))
        store.run(CheckSuite([make_check("equal_rows", parent="parent")], tables, NOW))
        assert list(store.tables()) == ["child.equal_rows.all", "parent.not_null.key"]


class TestRules:
    @staticmethod
    def declared(spark, *overrides: dict):
        base_rule = {
            "table_name": "tracks_raw",
            "column_name": "genre",
            "kind": "not_null",
        }
        return make_table_df(
            spark,
            "check_rules",
            [
                base_rule | {"rule_id": n} | override
                for n, override in enumerate(overrides)
            ],
        )

    def test_run_rules_validates_evaluates_and_stores_failures(self, spark, warehouse):
        sources = {
            "tracks_raw": make_raw_tracks_df(
                spark, track(genre=None, explicit=1), track(genre=None)
            )
        }
        rules_df = self.declared(
            spark, {"only_explicit": 1, "severity": "error"}, {}, {"kind": "row_count"}
        )
        store = FailureStore(warehouse, "rules")
        results = collect_by_key(
            rules.run_rules(rules_df, sources, store, NOW),
            "rule_id",
            "failures",
            "status",
        )
        assert results == {0: (1, "fail"), 1: (2, "warn"), 2: (None, "error")}
        assert {name: df.count() for name, df in store.tables().items()} == {
            "rule_0": 1,
            "rule_1": 2,
        }

    def test_hundreds_of_failing_rules_run_together(self, spark, warehouse):
        sources = {"tracks_raw": make_raw_tracks_df(spark, track(tempo=250.0))}
        range_rules = [
            {"kind": "between", "column_name": "tempo", "max_value": float(limit)}
            for limit in range(300)
        ]
        results_df = rules.run_rules(
            self.declared(spark, *range_rules), sources, FailureStore(warehouse), NOW
        )
        assert Counter(values(results_df, "status")) == {"warn": 250, "pass": 50}

    def test_rules_batched_across_scans_all_produce_results_and_failure_tables(
        self, spark, warehouse, monkeypatch
    ):
        monkeypatch.setattr(rules, "RULES_PER_SCAN", 2)
        sources = {"tracks_raw": make_raw_tracks_df(spark, track(genre=None))}
        store = FailureStore(warehouse, "rules")
        for count in (5, 1, 0):
            results_df = rules.run_rules(
                self.declared(spark, *[{}] * count), sources, store, NOW
            )
            assert collect_by_key(results_df, "rule_id", "failures") == dict.fromkeys(
                range(count), 1
            )
            assert (
                values(store.sizes(), "check_name")
                == sorted(store.tables())
                == [f"rule_{n}" for n in range(count)]
            )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
class TestSketches:
    def test_distinct_counts_are_within_five_percent(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        raw_rows = pq.read_table(table_path(data_dir, "tracks_raw")).to_pylist()
        groups = {None: raw_rows}
        for row in raw_rows:
            if row["genre"] is not None:
                groups.setdefault(row["genre"].strip(" "), []).append(row)

        estimates = collect_records(queries.approx_distinct_checks(spark, data_dir))
        assert len(estimates) == 6 * len(groups)
        for estimate in estimates:
            column_values = [
                row[estimate["column_name"]] for row in groups[estimate["genre"]]
            ]
            assert estimate["non_null_rows"] == len(
                column_values
            ) - column_values.count(None)
            assert estimate["distinct_estimate"] == pytest.approx(
                len(set(column_values) - {None}), rel=0.05, abs=2
            )

    def test_quantile_rank_error_is_within_one_thousandth(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        raw_columns = pq.read_table(table_path(data_dir, "tracks_raw")).to_pydict()
        estimates = values(queries.approx_quantile_checks(spark, data_dir))
        assert len(estimates) == 35
        for name, percent, count, estimate in estimates:
            column_values = sorted(
                float(value)
                for value in raw_columns[name]
                if value is not None and isfinite(value)
            )
            ranks = [
                rank
                for rank, value in enumerate(column_values, start=1)
                if value == estimate
            ]
            assert count == len(column_values)
            assert (estimate is None) == (count == 0)
            assert (
                not column_values
                or min(abs(rank - count * percent / 100) for rank in ranks)
                <= count / 1000 + 1
            )


def test_quantile_sketches_merge_across_partitions_without_coalesce(spark):
    squares_df = spark.range(0, 300_000, 1, 37).selectExpr("id * id AS x")
    estimates_df = estimate_quantiles(squares_df, ["x"], [0, 1, 50, 99, 100])
    assert "Coalesce" not in physical_plan(estimates_df)
    for _, percent, count, estimate in values(estimates_df):
        assert count == 300_000
        assert estimate**0.5 == pytest.approx(3000 * percent, abs=300)
