"""Run a suite of checks with shared table scans.

Regardless of the number of checks, computing the results scans each model at most twice: once for a single
aggregation covering all row- and table-level checks, and once for value counts. The exception is uniqueness
checks, which use a separate scan, plus a second if there are duplicates, to keep their values out of the shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from trackwarden.checks import expressions
from trackwarden.checks.spec import TABLE_KINDS, Check
from trackwarden.checks.values import counted_values
from trackwarden.errors import CheckConfigError, TableNotBuiltError
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.operators.frames import create_local_df, union_all

CHECK_RESULT_COLUMNS = [
    "model",
    "kind",
    "column_name",
    "severity",
    "failures",
    "status",
]


class CheckSuite:
    """A set of checks and the tables they run on."""

    def __init__(
        self, checks: Sequence[Check], tables: Mapping[str, DataFrame], run_at: datetime
    ):
        if duplicates := [
            name
            for name, count in Counter(check.name for check in checks).items()
            if count > 1
        ]:
            raise CheckConfigError(
                f"checks need distinct names; give an alias to {', '.join(duplicates)}"
            )
        if not tables:
            raise TableNotBuiltError("none of the tables that the checks name exists")
        self.checks = list(checks)
        self.tables = tables
        self.spark = next(iter(tables.values())).sparkSession
        self._run_at = run_at
        self._schemas = {model: df.schema for model, df in tables.items()}
        self._problems = {check.name: self._problem(check) for check in checks}
        self._runnable = [check for check in checks if not self._problems[check.name]]

    @property
    def models(self) -> set[str]:
        """Names of the tables that the suite covers, excluding those referenced only as a parent."""
        parent_only_models = {check.parent for check in self.checks} - {
            check.model for check in self.checks
        }
        return set(self.tables) - parent_only_models

    def results(self) -> DataFrame:
        """Return one row per check, including passing checks. A check that cannot run gets status `error`."""
        return self.verdicts(self.scan_observations(), self.counted_values())

    def scan_observations(self) -> DataFrame:
        """Compute check metrics with one aggregation per model, returning `check_name` and `observed`."""
        aggs_by_model = defaultdict(list)
        for check in self._runnable:
            for model, aggregate in expressions.build_aggregates(
                check, self._schemas[check.model], self._run_at
            ):
                aggs_by_model[model].append(
                    f"struct({literal(check.name)}, double({aggregate}))"
                )
        if not aggs_by_model:
            return create_local_df(self.spark, [], "check_name string, observed double")
        metric_dfs = [
            self.tables[model].agg(
                *named_exprs(pairs=f"array({', '.join(aggs_by_model[model])})")
            )
            for model in aggs_by_model
        ]
        return union_all(metric_dfs).selectExpr(
            "inline(pairs) AS (check_name, observed)"
        )

    def counted_values(self) -> DataFrame:
        """Return the values found by the value-count checks, each with its `check_name` and `observed` metric."""
        return counted_values(self.spark, self._runnable, self.tables)

    def verdicts(self, *observations: DataFrame) -> DataFrame:
        """Derive each check's failure count and status from the sum of its observed metrics."""
        observed_df = union_all(
            df.select("check_name", "observed") for df in observations
        )
        totals_df = observed_df.groupBy("check_name").agg(
            *named_exprs(observed="sum(observed)")
        )
        result_cols = named_exprs(
            failures="""CASE WHEN problem IS NOT NULL THEN NULL
                WHEN NOT judges_table THEN bigint(coalesce(observed, 0))
                WHEN coalesce(observed, if_unseen) < low OR observed > high THEN 1L ELSE 0L END""",
            status="""CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass'
                WHEN severity = 'error' THEN 'fail' ELSE 'warn' END""",
        )
        # The totals are safe to broadcast: at most one row per declared check.
        joined_df = self._declarations().join(
            totals_df.hint("broadcast"), "check_name", "left"
        )
        return joined_df.select(
            "check_name",
            "model",
            "kind",
            "column_name",
            "severity",
            *result_cols,
            "observed",
            "problem",
        )

    def _problem(self, check: Check) -> str | None:
        problem = expressions.problem(check, self._schemas)
        if check.where and not problem:
            try:
                self.tables[check.model].filter(check.where)
            except AnalysisException as error:
                return f"invalid condition {check.where}: {error.getCondition()}"
        return problem

    def _declarations(self) -> DataFrame:
        rows = []
        for check in self.checks:
            metadata = (
                check.name,
                check.model,
                check.reported_kind,
                check.subject,
                check.severity,
            )
            # With no input values, a distinct count is 0; other statistics are null, which passes the check.
            default_metric = 0.0 if check.kind == "distinct" else None
            low, high = (
                None if bound is None else float(bound)
                for bound in expressions.get_passing_range(check)
            )
            rows.append(
                (
                    *metadata,
                    self._problems[check.name],
                    check.kind in TABLE_KINDS,
                    default_metric,
                    low,
                    high,
                )
            )
        schema = """check_name string, model string, kind string, column_name string, severity string,
            problem string, judges_table boolean, if_unseen double, low double, high double"""
        return create_local_df(self.spark, rows, schema)
