"""Check definitions and their TOML parser."""

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from importlib.resources import files
from typing import Any

from trackwarden.config import BOUNDS, RANGE_SETTINGS, SETTINGS, Bounds
from trackwarden.errors import CheckConfigError

# Row-level checks. Each invalid row counts as a failure.
ROW_KINDS = {"not_null", "between", "length"}
# Value-level checks. Each distinct invalid value counts as a failure; for `relationships`, each orphaned row does.
VALUE_KINDS = {"unique", "unique_combination", "accepted_values", "relationships"}
# Table-level checks on a single statistic. They report at most one failure.
TABLE_KINDS = {
    "row_count",
    "equal_rows",
    "distinct",
    "mean",
    "median",
    "quantile",
    "completeness",
    "recent",
    "freshness",
}
# Checks that require value counts.
COUNTED_KINDS = VALUE_KINDS | {"distinct"}

_BOUND_KEYS = ("min", "max")


@dataclass(frozen=True)
class Check:
    """A data quality expectation for one table (its `model`). NaN is always treated as null.

    Attributes:
        bounds: Allowed range of the value, length or statistic; for `recent` and `freshness`, the age in hours.
        values: Allowed values for `accepted_values`.
        parent: The model that `relationships` and `equal_rows` compare against.
        parent_column: The key column in the parent, if it is named differently.
        allow_null: Whether a null passes `between`, `length` and `relationships`.
        where: A SQL predicate that filters the rows to check.
        rule: The name of a business rule. If set, the check is reported under that name, with kind `singular`.
        reasons: Failure reasons recorded for values below and above the bounds.
        alias: A name to use instead of `<model>.<kind>.<column>`.
    """

    model: str
    kind: str
    columns: Sequence[str] = ()
    severity: str = "warn"
    bounds: Bounds = Bounds()
    values: Sequence[str | float] = ()
    quantile: float = 0.5
    parent: str | None = None
    parent_column: str | None = None
    allow_null: bool = True
    where: str | None = None
    rule: str | None = None
    reasons: tuple[str, str] = ("BELOW_MIN", "ABOVE_MAX")
    alias: str | None = None

    def __post_init__(self):
        if isinstance(self.columns, str):
            raise CheckConfigError(
                f"the columns of a check are a list of names, not the text {self.columns!r}"
            )
        for name in ("columns", "values", "reasons"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.severity not in ("error", "warn"):
            raise CheckConfigError(
                f"{self.name}: severity must be 'error' or 'warn', not {self.severity!r}"
            )

    @property
    def reported_kind(self) -> str:
        return "singular" if self.rule else self.kind

    @property
    def subject(self) -> str:
        return self.rule or ",".join(self.columns) or "all"

    @property
    def name(self) -> str:
        return self.alias or f"{self.model}.{self.reported_kind}.{self.subject}"


def catalog_checks(
    *layers: str, overrides: str = "", only_governed: bool = False
) -> list[Check]:
    """Load the checks in `catalog_checks.toml` for the given layers, or for all layers by default.

    `overrides` is a TOML string. Its `[settings]` table overrides thresholds and `[bounds]` redefines named ranges.
    A `[check."<name>"]` table overrides one check or disables it with `enabled = false`, and `[layer.<name>]` tables
    declare additional checks. With `only_governed`, only checks whose bounds reference a setting are returned.
    """
    base_config = tomllib.loads(
        files(__package__).joinpath("catalog_checks.toml").read_text()
    )
    override_config = tomllib.loads(overrides)
    _reject_unknown_names(
        "sections", override_config, ("settings", "bounds", "check", "layer")
    )
    _reject_unknown_names("bounds", override_config.get("bounds", {}), BOUNDS)
    named_bounds = BOUNDS | {
        name: _parse_bounds(limits)
        for name, limits in override_config.get("bounds", {}).items()
    }
    settings = _settings(named_bounds, override_config.get("settings", {}))
    check_overrides = override_config.get("check", {})

    checks, names = [], []
    for layer, models in [
        *base_config["layer"].items(),
        *override_config.get("layer", {}).items(),
    ]:
        for model, entries in models.items():
            for entry in map(_expand_limits, entries):
                names.append(_parse_check(model, entry, named_bounds, settings).name)
                entry = entry | _expand_limits(check_overrides.get(names[-1], {}))
                if only_governed and not any(
                    isinstance(entry.get(key), str) for key in _BOUND_KEYS
                ):
                    continue
                if entry.get("enabled", True) and (not layers or layer in layers):
                    checks.append(_parse_check(model, entry, named_bounds, settings))
    _reject_unknown_names("checks", check_overrides, names)
    return checks


def _settings(
    named_bounds: Mapping[str, Bounds], overrides: Mapping[str, Any]
) -> dict[str, float | None]:
    settings = dict(SETTINGS)
    for name, bounds_name in RANGE_SETTINGS.items():
        settings[f"{name}_min"], settings[f"{name}_max"] = named_bounds[bounds_name]
    _reject_unknown_names("settings", overrides, settings)
    if non_numeric := [
        name for name, value in overrides.items() if type(value) not in (int, float)
    ]:
        raise CheckConfigError(f"settings are numbers, unlike {', '.join(non_numeric)}")
    return settings | dict(overrides)


def _expand_limits(entry: Mapping[str, Any]) -> dict[str, Any]:
    """Expand an entry's `limits` shorthand into `min` and `max` setting references."""
    limits = {
        key: f"{entry['limits']}_{key}" for key in _BOUND_KEYS if "limits" in entry
    }
    return limits | {key: value for key, value in entry.items() if key != "limits"}


def _parse_check(
    model: str,
    entry: Mapping[str, Any],
    named_bounds: Mapping[str, Bounds],
    settings: Mapping[str, float | None],
) -> Check:
    kwargs = {
        key: value
        for key, value in entry.items()
        if key not in ("column", "bounds", "enabled", *_BOUND_KEYS)
    }
    _reject_unknown_names("settings", kwargs, (field.name for field in fields(Check)))
    if "column" in entry:
        kwargs["columns"] = (entry["column"],)
    limits = {key: entry[key] for key in _BOUND_KEYS if key in entry}
    _reject_unknown_names(
        "settings",
        [value for value in limits.values() if isinstance(value, str)],
        settings,
    )
    defaults = named_bounds[entry["bounds"]] if "bounds" in entry else Bounds()
    bounds = _parse_bounds(
        {key: settings.get(value, value) for key, value in limits.items()}, defaults
    )
    return Check(model, bounds=bounds, **kwargs)


def _reject_unknown_names(
    category: str, names: Iterable[str], known: Iterable[str]
) -> None:
    if unknown := set(names) - set(known):
        raise CheckConfigError(f"unknown {category}: {', '.join(sorted(unknown))}")


def _parse_bounds(limits: Mapping[str, Any], defaults: Bounds = Bounds()) -> Bounds:
    return Bounds(limits.get("min", defaults.low), limits.get("max", defaults.high))
