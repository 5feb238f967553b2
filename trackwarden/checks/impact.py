"""Preview how a proposed settings change would affect check results."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from trackwarden.checks.spec import catalog_checks
from trackwarden.checks.suite import CheckSuite
from trackwarden.functions.sql import named_exprs


def compare_check_settings(
    tables: Mapping[str, DataFrame],
    proposed_overrides: str,
    run_at: datetime,
    current_overrides: str = "",
) -> DataFrame:
    """Return the result of each settings-dependent check under `current_overrides` and `proposed_overrides`.

    Both are TOML strings as accepted by `catalog_checks`. Both versions of the checks share one scan per model.
    """
    overrides_by_version = {"old": current_overrides, "new": proposed_overrides}
    checks = [
        replace(check, alias=f"{version} {check.name}")
        for version, overrides in overrides_by_version.items()
        for check in catalog_checks(overrides=overrides, only_governed=True)
    ]
    pivot_exprs = {
        f"{version}_{column}": f"max({column}) FILTER (WHERE startswith(check_name, '{version} '))"
        for version in overrides_by_version
        for column in ("failures", "status")
    }
    results_df = CheckSuite(checks, tables, run_at).results()
    return results_df.groupBy("model", "kind", "column_name", "severity").agg(
        *named_exprs(**pivot_exprs)
    )
