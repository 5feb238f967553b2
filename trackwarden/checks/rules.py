"""User-defined checks that are configured as table rows and require no code changes."""

import math
from collections.abc import Mapping
from datetime import datetime
from itertools import batched, chain

from pyspark.sql import DataFrame, Row

from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.spec import Check
from trackwarden.checks.suite import CheckSuite
from trackwarden.config import Bounds
from trackwarden.functions.sql import named_exprs

RULE_KINDS = ("not_null", "unique", "between", "length", "accepted_values")

# Rules compile to query expressions. Each batch of this size shares one query, and so one scan of its tables.
RULES_PER_SCAN = 1000

# Name of the failure store that keeps rule failures separate from those of the standard checks.
RULES_STORE = "rules"

_NAME_PREFIX = "rule_"


def run_rules(
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    store: FailureStore,
    run_at: datetime,
) -> DataFrame:
    """Run every rule and store its failures under `rule_<id>`.

    A rule that is invalid for its table gets status `error`, with the reason in `problem`; the others still run.
    """
    batches = batched(map(_rule_to_check, rules.toLocalIterator()), RULES_PER_SCAN)
    results_df = store.run_in_parts(
        CheckSuite(checks, tables, run_at)
        for checks in chain([next(batches, ())], batches)
    )
    rule_id = named_exprs(
        rule_id=f"bigint(substring(check_name, {len(_NAME_PREFIX) + 1}))"
    )
    return results_df.select(*rule_id, "severity", "failures", "status", "problem")


def _rule_to_check(rule: Row) -> Check:
    return Check(
        model=rule.table_name,
        # Other kinds need options that the rules table has no columns for, so they are reported as unknown.
        kind=rule.kind if rule.kind in RULE_KINDS else f"of rule: {rule.kind}",
        columns=(rule.column_name,),
        severity="error" if rule.severity == "error" else "warn",
        bounds=Bounds(
            _normalize_bound(rule.min_value), _normalize_bound(rule.max_value)
        ),
        values=tuple(value for value in rule.allowed_values or () if value is not None),
        where=(
            None if rule.only_explicit is None else f"explicit = {rule.only_explicit}"
        ),
        alias=f"{_NAME_PREFIX}{rule.rule_id}",
    )


def _normalize_bound(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value
