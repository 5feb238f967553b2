"""Checks based on value counts: uniqueness, accepted values, referential integrity and cardinality.

Values for all of these checks, across all models, are cast to strings and share one pre-aggregated shuffle. Parent
keys go through the same shuffle, so orphans are found without a join and hot keys do not cause skew.
Values that are only checked for uniqueness are prefiltered, so only duplicate candidates are shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackwarden.checks.expressions import ValueCountSpec, build_value_count_spec
from trackwarden.checks.spec import COUNTED_KINDS, Check
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.operators.frames import create_local_df, create_broadcast_df, union_all
from trackwarden.operators.screening import bloom_split_matches
from trackwarden.storage.scratch import materialize

_RESULT_SCHEMA = (
    "check_name string, failing_value string, occurrences bigint, observed double"
)
_COUNT_CRITERIA_SCHEMA = (
    "probe int, check_name string, fewest int, sees_null boolean, counts_rows boolean"
)
_UNIQUE_KINDS = ("unique", "unique_combination")


def counted_values(
    spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each `failing_value` per check, with its `occurrences` and its contribution to the `observed` metric."""
    schemas = {model: df.schema for model, df in tables.items()}
    spec_by_check = {
        check: build_value_count_spec(check, schemas)
        for check in checks
        if check.kind in COUNTED_KINDS
    }
    if not spec_by_check:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    specs = list(dict.fromkeys(spec_by_check.values()))
    criteria = [
        _build_count_criteria(check, specs.index(spec))
        for check, spec in spec_by_check.items()
    ]
    full_count_specs = {
        spec for check, spec in spec_by_check.items() if check.kind not in _UNIQUE_KINDS
    }
    observed_expr = "double(IF(counts_rows, occurrences, 1)) AS observed"
    return (
        _count_values(specs, full_count_specs, tables)
        .join(create_broadcast_df(spark, criteria, _COUNT_CRITERIA_SCHEMA), "probe")
        .filter(
            "NOT has_parent AND occurrences >= fewest AND (sees_null OR failing_value IS NOT NULL)"
        )
        .selectExpr("check_name", "failing_value", "occurrences", observed_expr)
    )


def _build_count_criteria(check: Check, spec_id: int) -> tuple:
    """Build the criteria row that a check applies to its value counts. `spec_id` becomes the `probe` join key."""
    min_occurrences = 2 if check.kind in _UNIQUE_KINDS else 1
    include_nulls = check.kind == "unique_combination" or not check.allow_null
    counts_rows = check.kind == "relationships"
    return spec_id, check.name, min_occurrences, include_nulls, counts_rows


def _count_values(
    specs: Sequence[ValueCountSpec],
    full_count_specs: Collection[ValueCountSpec],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the occurrences of each value per spec and flag whether it exists in the parent table.

    Specs that are not in `full_count_specs` may omit values that occur only once.
    """
    occurrence_dfs = []
    if full_specs := {
        spec_id: spec for spec_id, spec in enumerate(specs) if spec in full_count_specs
    }:
        occurrence_dfs.append(_scan_occurrences(full_specs, tables))
    if uniqueness_specs := {
        spec_id: spec
        for spec_id, spec in enumerate(specs)
        if spec not in full_count_specs
    }:
        occurrence_dfs.append(_find_duplicate_candidates(uniqueness_specs, tables))
    agg_exprs = named_exprs(occurrences="count(*)", has_parent="bool_or(is_parent)")
    return union_all(occurrence_dfs).groupBy("probe", "failing_value").agg(*agg_exprs)


def _find_duplicate_candidates(
    specs: Mapping[int, ValueCountSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the occurrences of values that may be duplicated within a spec.

    Only a hash fingerprint of each value is counted, with the spec ID in its low bits. A spec with no duplicate
    fingerprints has no duplicate values either, so its column is not scanned again.
    """
    id_bits = max(specs).bit_length()
    fingerprint = named_exprs(
        fingerprint=f"shiftleft(xxhash64(failing_value), {id_bits}) | probe"
    )
    occurrences_df = _scan_occurrences(specs, tables)
    duplicates_df = materialize(
        occurrences_df.groupBy(*fingerprint).count().filter("count > 1").drop("count")
    )
    # Safe to collect: at most one row per declared check.
    spec_ids = sorted(
        spec_id
        for (spec_id,) in duplicates_df.selectExpr(f"fingerprint & {2**id_bits - 1}")
        .distinct()
        .collect()
    )
    if not spec_ids:
        return occurrences_df.limit(0)
    hashed_df = _scan_occurrences(
        {spec_id: specs[spec_id] for spec_id in spec_ids}, tables
    ).select("*", *fingerprint)
    return bloom_split_matches(
        hashed_df, duplicates_df, ["fingerprint"]
    ).candidates.drop("fingerprint")


def _scan_occurrences(
    specs: Mapping[int, ValueCountSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per value occurrence in each spec's model or parent. Every model is scanned once."""

    def build_projection(
        spec_id: int, condition: str, value: str, is_parent: bool = False
    ) -> dict[str, str]:
        return {
            "probe": f"IF({condition}, {spec_id}, NULL)",
            "failing_value": value,
            "is_parent": literal(is_parent),
        }

    projections_by_model = defaultdict(list)
    for spec_id, spec in specs.items():
        projections_by_model[spec.model].append(
            build_projection(spec_id, spec.condition, spec.value)
        )
        if key := spec.parent_value:
            projections_by_model[spec.parent].append(
                build_projection(spec_id, f"{key} IS NOT NULL", key, is_parent=True)
            )
    values_df = union_all(
        _explode_occurrences(tables[model], projections)
        for model, projections in projections_by_model.items()
    )
    return values_df.filter("probe IS NOT NULL")


def _explode_occurrences(
    df: DataFrame, projections: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Emit each row once per projection. Exploding an index avoids building an array of structs for every row."""
    if len(projections) == 1:
        return df.select(*named_exprs(**projections[0]))
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(projections) - 1})) AS _turn"
    )
    branches = {
        name: " ".join(
            f"WHEN {index} THEN {projection[name]}"
            for index, projection in enumerate(projections)
        )
        for name in projections[0]
    }
    return exploded_df.select(
        *named_exprs(
            **{name: f"CASE _turn {cases} END" for name, cases in branches.items()}
        )
    )
