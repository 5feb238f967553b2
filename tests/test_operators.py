"""Test the distributed operators against simple single-machine reference implementations."""

from bisect import bisect_left
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from math import inf, isfinite, nan
from random import Random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    brute_force_components,
    physical_plan,
    collect_records,
    values,
)
from trackwarden.operators import ranking
from trackwarden.operators.components import connected_components, star_edges
from trackwarden.operators.frames import (
    create_local_df,
    row_counts,
    run_concurrently,
    combine_aggregates,
    where_any,
    with_columns_evaluated_once,
)
from trackwarden.operators.joins import null_safe_join, lookup_join
from trackwarden.operators.profiles import Distinct, MostFrequent, profile
from trackwarden.operators.selection import (
    keep_first,
    with_global_position,
    top_k,
    top_k_per_group,
)
from trackwarden.operators.series import (
    Series,
    count_before,
    lead_value,
    last_values,
    lag_value,
)


class TestSelection:
    def test_nulls_sort_last_in_both_directions(self, spark):
        rows = [
            ("a", None, "x"),
            ("a", -(2**63), None),
            ("a", -(2**63), "y"),
            (None, None, None),
        ]
        df = create_local_df(spark, rows, "key string, score bigint, name string")
        first_df = keep_first(df, ["key"], ["score DESC", "name"], {"size": "count(*)"})
        assert values(first_df) == [("a", -(2**63), "y", 3), (None, None, None, 1)]

    def test_keep_first_is_independent_of_input_order(self, spark):
        rows = [("a", 1, "y"), ("a", 1, "x")]
        for input_rows in (rows, rows[::-1]):
            df = create_local_df(
                spark, input_rows, "key string, score int, name string"
            ).coalesce(1)
            assert values(keep_first(df, ["key"], ["score DESC"]), "name") == ["x"]

    @pytest.mark.parametrize("size", [0, 5000])
    def test_global_positions_are_consecutive_across_partitions(self, spark, size):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        df = session.range(size).selectExpr("nullif(id % 3, 0) AS score", "id")
        sorted_ids = sorted(range(size), key=lambda row_id: (-(row_id % 3), row_id))
        positions = values(
            with_global_position(df, ["score DESC", "id"]), "position", "id"
        )
        assert positions == list(enumerate(sorted_ids, start=1))

    def test_keep_first_rejects_descending_string_sort(self, spark):
        with pytest.raises(TypeError, match="descending"):
            keep_first(
                create_local_df(spark, [], "key int, name string"),
                ["key"],
                ["name DESC"],
            )

    def test_groups_are_reduced_before_the_shuffle(self, spark):
        df = spark.range(100).selectExpr("id % 2 AS key", "id")
        assert "partial_min" in physical_plan(keep_first(df, ["key"], ["id DESC"]))
        assert "3, Partial" in physical_plan(top_k_per_group(df, ["key"], ["id"], 3))

    @pytest.mark.parametrize("k", [3, 5000])
    def test_top_k_applies_limit_per_partition(self, spark, k):
        top_df = top_k(spark.range(20_000), ["id DESC"], k)
        assert f"TakeOrderedAndProject(limit={k}" in physical_plan(top_df)
        assert "Exchange SinglePartition" not in physical_plan(top_df)
        assert values(top_df) == [
            (position, 20_000 - position) for position in range(1, k + 1)
        ]


class TestJoins:
    def test_null_safe_join_matches_null_keys(self, spark):
        left_df = create_local_df(spark, [(None,), ("a",), ("b",)], "key string")
        right_df = create_local_df(
            spark, [(None, 1), ("a", 2)], "key string, found int"
        )
        assert collect_by_key(
            null_safe_join(left_df, right_df, ["key"]), "key", "found"
        ) == {None: 1, "a": 2, "b": None}

    def test_non_broadcast_lookup_uses_skew_join_in_any_session(self, spark):
        session = spark.newSession()
        session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
        session.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        )
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
        session.conf.set("spark.sql.shuffle.partitions", "32")
        skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
        )
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(collect_records(joined_df)) == 60_000
        assert "skew=true" in physical_plan(joined_df)
        aggregated_df = joined_df.groupBy("key").agg({"load": "max", "count": "sum"})
        assert len(collect_records(aggregated_df)) == 40_001
        assert "skew=true" in physical_plan(aggregated_df)


class TestFrames:
    def test_combines_single_row_aggregates_without_join(self, spark):
        combined_df = combine_aggregates(
            spark.range(3).selectExpr("count(*) AS a"),
            spark.range(0).selectExpr("max(id) AS b"),
        )
        assert collect_records(combined_df) == [{"a": 3, "b": None}]
        assert "Join" not in physical_plan(combined_df)

    def test_row_counts_include_empty_tables(self, spark):
        assert values(row_counts({"a": spark.range(2), "b": spark.range(0)})) == [
            ("a", 2),
            ("b", 0),
        ]

    def test_expensive_expression_is_not_inlined_into_filters(self, spark):
        df = with_columns_evaluated_once(
            spark.range(5), digest="md5(string(id))"
        ).filter("digest < 'a' OR digest > 'c'")
        assert physical_plan(df).count("md5(") == 1

    def test_many_predicates_run_in_unfused_filter_before_projection(self, spark):
        df = spark.range(20).selectExpr(
            "nullif(id, 3) AS size", "md5(string(id)) AS digest"
        )
        filtered_df = where_any(df, [f"size = {size}" for size in range(8)])
        assert values(filtered_df, "size") == [0, 1, 2, 4, 5, 6, 7]
        downstream_plan, unfused_filter, upstream_plan = physical_plan(
            filtered_df
        ).partition("+- Filter")
        assert unfused_filter
        assert "md5(" in downstream_plan
        assert "md5(" not in upstream_plan

    def test_concurrent_jobs_preserve_result_order_and_propagate_errors(self, spark):
        assert run_concurrently(
            spark, [spark.range(size).count for size in (3, 1, 2)]
        ) == [3, 1, 2]
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_profile_counts_distinct_values_and_breaks_mode_ties_by_lowest_value(spark):
    rows = [
        *(("a", value) for value in ("y", "x", "y", "x", None, None, None)),
        ("b", None),
        (None, "x"),
    ]
    measures = {
        "size": "count(*)",
        "kinds": Distinct("value"),
        "usual": MostFrequent("value"),
    }
    profile_df = profile(
        create_local_df(spark, rows, "key string, value string"), ["key"], measures
    )
    assert values(profile_df) == [("a", 7, 2, "x"), ("b", 1, 0, None)]


def _generate_skewed_values(count: int) -> list[int | None]:
    rng = Random(1)
    extremes = [-(2**63), 2**63 - 1, 2**63 - 2, -1, 2**16 - 1, 2**16, 2**40]
    return [
        *extremes,
        *[None] * 50,
        *[1000] * (count // 2),
        *(int(2 ** rng.uniform(0, 62)) for _ in range(count)),
    ]


def _generate_sparse_values(count: int) -> list[int | None]:
    """Generate so many sparse values that their counts can only be collected after dropping 75% of their bits."""
    return [
        None,
        *range(1, 2**20, 997),
        *(i * 2**33 for i in range(-count // 2, count // 2)),
    ]


@pytest.mark.parametrize(
    "column",
    [
        [],
        [5],
        [None, None],
        [10, 20, None],
        list(range(100)),
        list(range(700)),
        [sign * (2**62 + i) for i in range(2000) for sign in (-1, 1)],
        _generate_skewed_values(30_000),
        _generate_sparse_values(70_000),
    ],
    ids=lambda column: f"{len(column)} rows",
)
class TestPercentiles:
    @staticmethod
    def expected(column: list[int | None]) -> dict:
        non_null = sorted(value for value in column if value is not None)
        ranks = {
            value: len(non_null) if value is None else bisect_left(non_null, value)
            for value in column
        }
        return {
            value: Decimal(100 * rank) / max(len(column) - 1, 1)
            for value, rank in ranks.items()
        }

    @staticmethod
    def computed(spark, column: list[int | None], make_steps) -> dict:
        df = create_local_df(
            spark, [(value,) for value in column], "x bigint"
        ).repartition(4)
        steps_df = make_steps(df, "x")
        assert steps_df.count() <= 10_002
        return collect_by_key(
            df.selectExpr(
                "x", f"{ranking.percentile_step_expr('x', steps_df)} AS found"
            ).distinct(),
            "x",
            "found",
        )

    def test_exact_steps_match_rounded_percentiles(self, spark, column):
        rounded = {
            x: pct.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for x, pct in self.expected(column).items()
        }
        assert self.computed(spark, column, ranking.exact_steps) == {
            x: float(rounded[x]) for x in rounded
        }

    def test_estimated_steps_are_within_tolerance_and_monotonic(self, spark, column):
        estimates = self.computed(spark, column, ranking.estimated_steps)
        assert estimates == pytest.approx(
            {x: float(pct) for x, pct in self.expected(column).items()}, abs=0.3
        )
        assert all(
            0 <= lower <= higher <= 100
            for lower, higher in pairwise(estimates.values())
        )


class TestSeries:
    @pytest.fixture
    def log(self, spark):
        """Return a skewed log where one key has half of the rows, and about half of those share a timestamp."""
        rng = Random(3)
        rows = [
            (
                "hot" if row_id % 2 else f"cold {row_id % 40}",
                datetime(2025, 11, 1)
                + timedelta(hours=rng.choice([5, rng.randrange(9)])),
                row_id,
                rng.random(),
            )
            for row_id in range(600)
        ]
        return create_local_df(
            spark, rows, "key string, time timestamp, id bigint, x double"
        ).repartition(3)

    @pytest.mark.parametrize(
        ("segment_rows", "is_cut"), [(None, False), (50, True), (2, True)]
    )
    def test_scan_matches_native_window_functions_for_any_segment_size(
        self, log, segment_rows, is_cut
    ):
        series = Series(log, ["key"], ["time", "id"], segment_rows)
        filtered_df = log.filter("id % 7 > 0")
        window_functions = {
            "a": lag_value("x"),
            "b": lead_value("time"),
            "c": count_before("x < 0.5"),
            "d": last_values("x", 5),
        }
        window = "PARTITION BY key ORDER BY time, id"
        expected_df = filtered_df.selectExpr(
            "*",
            f"lag(x) OVER ({window}) AS a",
            f"lead(time) OVER ({window}) AS b",
            f"count_if(x < 0.5) OVER ({window}) - int(x < 0.5) AS c",
            f"reverse(collect_list(x) OVER ({window} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS d",
        )
        assert series.is_cut == is_cut
        assert values(series.scan(filtered_df, **window_functions)) == values(
            expected_df
        )

    def test_short_series_in_large_table_are_not_segmented(self, spark):
        assert not Series(
            spark.range(10**6).selectExpr("id % 5000 AS key", "id"), ["key"], ["id"]
        ).is_cut

    def test_skewed_series_is_split_across_partitions(self, spark):
        log_df = spark.range(1_500_000).selectExpr(
            "IF(id % 3 = 0, -1, id % 5000) AS key", "id"
        )
        scanned_df = Series(log_df, ["key"], ["id"]).scan(
            log_df, earlier=count_before()
        )
        hot_key_df = scanned_df.selectExpr("*", "spark_partition_id() AS task").filter(
            "key = -1 AND earlier = id / 3"
        )
        partition_sizes = values(hot_key_df.groupBy("task").count(), "count")
        assert sum(partition_sizes) == 500_000
        assert max(partition_sizes) < 300_000


class TestComponents:
    @pytest.mark.parametrize(
        "edges",
        [
            [(1, 1)],
            list(pairwise(range(150))),
            [
                *((0, leaf) for leaf in range(1, 300)),
                (400, 401),
                (401, 400),
                (500, 500),
            ],
            [tuple(Random(seed).sample(range(300), 2)) for seed in range(170)],
        ],
        ids=["no edge", "chain", "hub", "random"],
    )
    def test_connected_components_match_brute_force(self, spark, edges):
        components_df = connected_components(
            create_local_df(spark, edges, "a int, b int")
        )
        expected = {
            node: (min(group), len(group))
            for node, group in brute_force_components(edges).items()
            if len(group) > 1
        }
        assert (
            collect_by_key(components_df, "node", "component", "component_size")
            == expected
        )

    def test_star_edges_emits_one_edge_per_member(self, spark):
        members_df = spark.range(1000).selectExpr("id div 1000 AS team", "id")
        assert_same_rows(
            star_edges(members_df, ["team"], "id"),
            members_df.selectExpr("0L AS a", "id AS b"),
        )


def test_connected_components_cleans_up_intermediate_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    components_df = connected_components(
        session.range(30).selectExpr("id AS a", "id + 1 AS b")
    )
    assert set(values(components_df, "component", "component_size")) == {(0, 31)}
    # The result still depends on two tables: the node-to-leader and leader-to-component mappings.
    assert len(list(tmp_path.iterdir())) == 2
