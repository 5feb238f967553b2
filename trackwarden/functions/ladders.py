"""CASE WHEN builders that label rows by the first matching rule. Nulls never match and get the default label."""

from collections.abc import Mapping

from trackwarden.functions.sql import literal


def case_when(rules: Mapping[str, str], default: str) -> str:
    """Label a row by the first true condition in `{condition: label}`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def label_by_threshold(
    value: str, thresholds: Mapping[float, str], default: str
) -> str:
    """Label a value by the first threshold it meets or exceeds. List thresholds in descending order."""
    return case_when(
        {f"{value} >= {threshold}": label for threshold, label in thresholds.items()},
        default,
    )


def below(value: str, thresholds: Mapping[float, str], default: str) -> str:
    """Label a value by the first threshold it is strictly below. List thresholds in ascending order."""
    return case_when(
        {f"{value} < {threshold}": label for threshold, label in thresholds.items()},
        default,
    )
