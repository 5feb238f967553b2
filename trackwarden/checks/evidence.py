"""Persist check failures for later investigation."""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from trackwarden.checks.rows import find_failing_rows
from trackwarden.checks.spec import (
    COUNTED_KINDS,
    ROW_KINDS,
    TABLE_KINDS,
    VALUE_KINDS,
    Check,
)
from trackwarden.checks.suite import CheckSuite
from trackwarden.functions.ladders import case_when
from trackwarden.functions.sql import named_exprs, literal, is_in, quoted
from trackwarden.operators.frames import (
    create_local_df,
    run_concurrently,
    create_broadcast_df,
    union_all,
)
from trackwarden.operators.selection import with_group_position, top_k_per_group
from trackwarden.sources.schemas import to_ddl
from trackwarden.storage.scratch import materialize
from trackwarden.storage.warehouse import Warehouse

SAMPLE_COUNT = 3
SAMPLE_LENGTH = 25

# Columns shared by all failure records. `check_failures` is the row's contribution to its check's failure count.
_CHECK_METADATA_COLUMNS = dict.fromkeys(
    ["check_name", "check_model", "check_kind", "check_column", "check_severity"],
    "string",
)
_SHARED_COLUMNS = {
    **_CHECK_METADATA_COLUMNS,
    "check_failures": "bigint",
    "failing_value": "string",
}

# Maps a check's kind to the test type shown in the failure summary.
_TEST_TYPE = case_when(
    {
        "kind = 'not_null'": "NULL Check",
        "kind IN ('unique', 'unique_combination')": "Uniqueness",
        "kind = 'accepted_values'": "Valid Values",
        "kind = 'relationships'": "FK Reference",
        "kind = 'singular'": "Other",
    },
    "Expectation",
)


class FailureStore:
    """Stores one table per failing check, holding its failing rows, failing values or out-of-bounds statistic.

    A model's failures are written together in one scan, partitioned by check name. Each write overwrites
    all of the model's failure records, so a check that now passes has no table.
    Sets of checks that run independently use separate stores, identified by `name`.
    """

    def __init__(self, warehouse: Warehouse, name: str = "catalog"):
        self.area = warehouse.area(f"failures/{name}")

    def run(self, suite: CheckSuite) -> DataFrame:
        """Run a suite, overwrite the failure records of its models and return the results.

        Only models with a failing row-level check are rescanned, and only for those checks. The `seconds` column
        is the duration of the shared scan rather than of the individual check.
        """
        return self._run(suite, part=0)

    def run_in_parts(self, suites: Iterable[CheckSuite]) -> DataFrame:
        """Run suites sequentially and union their results. Together they must cover all checks in this store."""
        result_dfs, current_tables = [], set()
        for part, suite in enumerate(suites):
            result_dfs.append(materialize(self._run(suite, part)))
            current_tables |= {_table_name(model, part) for model in suite.models}
        for stale_table in set(self.area.tables()) - current_tables:
            self.area.replace(
                stale_table,
                self.area.read(stale_table).limit(0),
                partition_by="check_name",
            )
        return union_all(result_dfs)

    def store_failing_rows(
        self, model: str, df: DataFrame, checks: Sequence[Check]
    ) -> DataFrame:
        """Overwrite a model's failure records with the rows failing its row-level checks and return the stored rows."""
        checks = [
            check
            for check in checks
            if check.model == model and check.kind in ROW_KINDS
        ]
        return self._replace(model, checks, _build_row_failure_records(df, checks))

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored failure records, keyed by check name."""
        failures_by_model = {
            model: self.area.read(model) for model in self.area.tables()
        }
        return {
            name: failures_df.filter(f"check_name = {literal(name)}")
            for model, failures_df in failures_by_model.items()
            for name in self.area.partitions(model, "check_name")
        }

    def sizes(self) -> DataFrame:
        """Return the `failed_records` count for each check with stored failures."""
        return _count_failed_records(self._all_rows())

    def summary(self) -> DataFrame:
        """Return `sizes` with a test type and sample values, ranked with errors first, then by most failures."""
        failures_df = self._all_rows()
        counts_with_samples_df = _count_failed_records(failures_df).join(
            _sample_failures(failures_df), "check_name", "left"
        )
        summary_df = counts_with_samples_df.selectExpr(
            "check_name",
            "kind",
            "column_name",
            f"{_TEST_TYPE} AS test_type",
            "severity",
            "failed_records",
            "concat_ws(', ', samples) AS samples",
        )
        return with_group_position(
            summary_df,
            [],
            ["severity", "failed_records DESC", "kind", "column_name", "check_name"],
        )

    def _run(self, suite: CheckSuite, part: int) -> DataFrame:
        (observations_df, scan_seconds), (value_counts_df, value_count_seconds) = (
            run_concurrently(
                suite.spark,
                [
                    partial(_materialize_timed, suite.scan_observations),
                    partial(_materialize_timed, suite.counted_values),
                ],
            )
        )
        uses_value_counts = is_in(
            "check_name",
            [check.name for check in suite.checks if check.kind in COUNTED_KINDS],
        )
        seconds_expr = f"IF(problem IS NULL, IF({uses_value_counts}, {literal(value_count_seconds)}, {literal(scan_seconds)}), NULL)"
        results_df = suite.verdicts(observations_df, value_counts_df).select(
            "*", *named_exprs(seconds=seconds_expr)
        )
        # Safe to collect: there is only one row per declared check.
        results = results_df.collect()
        observed_by_check = {
            result.check_name: result.observed for result in results if result.failures
        }
        failed_checks = [
            check for check in suite.checks if check.name in observed_by_check
        ]

        def overwrite_failures(model: str) -> None:
            checks = [check for check in failed_checks if check.model == model]
            self._replace(
                model,
                checks,
                _build_failure_records(
                    suite.tables[model], checks, value_counts_df, observed_by_check
                ),
                part,
            )

        existing_tables = self.area.tables()
        models_to_refresh = {
            model
            for model in suite.models
            if _table_name(model, part) in existing_tables
        }
        models_to_refresh |= {check.model for check in failed_checks}
        run_concurrently(
            suite.spark,
            [partial(overwrite_failures, model) for model in models_to_refresh],
        )
        return create_local_df(suite.spark, results, results_df.schema)

    def _all_rows(self) -> DataFrame:
        failure_dfs = [
            self.area.read(model).selectExpr(*_SHARED_COLUMNS)
            for model in self.area.tables()
        ]
        return union_all(
            [
                create_local_df(self.area.spark, [], to_ddl(_SHARED_COLUMNS)),
                *failure_dfs,
            ]
        )

    def _replace(
        self, model: str, checks: Sequence[Check], failures_df: DataFrame, part: int = 0
    ) -> DataFrame:
        metadata_rows = [
            (check.name, model, check.reported_kind, check.subject, check.severity)
            for check in checks
        ]
        enriched_df = create_broadcast_df(
            self.area.spark, metadata_rows, to_ddl(_CHECK_METADATA_COLUMNS)
        ).join(failures_df, "check_name")
        # Write without repartitioning: the shuffle would be three times the size of the output files.
        return self.area.replace(
            _table_name(model, part), enriched_df, partition_by="check_name"
        )


def _table_name(model: str, part: int) -> str:
    return f"{model}.{part}" if part else model


def _materialize_timed(build_df: Callable[[], DataFrame]) -> tuple[DataFrame, float]:
    start = time.perf_counter()
    return materialize(build_df()), time.perf_counter() - start


def _build_failure_records(
    df: DataFrame,
    failed_checks: Sequence[Check],
    value_counts_df: DataFrame,
    observed_by_check: Mapping[str, float],
) -> DataFrame:
    """Build one model's failure records from its rows and the suite's value counts and observed statistics."""
    statistic_rows = [
        (check.name, 1, None, observed_by_check[check.name])
        for check in failed_checks
        if check.kind in TABLE_KINDS
    ]
    schema = "check_name string, check_failures bigint, failing_value string, tested_value double"
    failure_dfs = [create_local_df(df.sparkSession, statistic_rows, schema)]
    if value_check_names := [
        check.name for check in failed_checks if check.kind in VALUE_KINDS
    ]:
        failing_values_df = value_counts_df.filter(
            is_in("check_name", value_check_names)
        )
        failure_dfs.append(
            failing_values_df.selectExpr(
                "* EXCEPT (observed)", "bigint(observed) AS check_failures"
            )
        )
    if any(check.kind in ROW_KINDS for check in failed_checks):
        failure_dfs.append(_build_row_failure_records(df, failed_checks))
    return union_all(failure_dfs)


def _build_row_failure_records(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return failing rows, using the table's first column as the identifier in `failing_value`."""
    failure_exprs = named_exprs(
        check_failures="1L", failing_value=f"string({quoted(df.columns[0])})"
    )
    return find_failing_rows(df, checks).select(*failure_exprs, "*")


def _count_failed_records(failures_df: DataFrame) -> DataFrame:
    metadata_exprs = named_exprs(
        kind="check_kind", column_name="check_column", severity="upper(check_severity)"
    )
    return failures_df.groupBy("check_name", *metadata_exprs).agg(
        *named_exprs(failed_records="sum(check_failures)")
    )


def _sample_failures(failures_df: DataFrame) -> DataFrame:
    non_empty_df = failures_df.filter("failing_value != ''").select(
        "check_name", "failing_value"
    )
    samples_df = top_k_per_group(
        non_empty_df, ["check_name"], ["failing_value"], SAMPLE_COUNT
    )
    sample_exprs = named_exprs(
        samples=f"sort_array(collect_list(left(failing_value, {SAMPLE_LENGTH})))"
    )
    return samples_df.groupBy("check_name").agg(*sample_exprs)
