"""Connected components using iterative graph contraction."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from trackwarden.functions.sql import explode_records, named_exprs
from trackwarden.operators.joins import lookup_join
from trackwarden.storage.scratch import materialize, materialized


def star_edges(
    memberships_df: DataFrame, group_keys: Sequence[str], member: str
) -> DataFrame:
    """Build edges (`a`, `b`) from each group's minimum member to every member, avoiding all-pairs expansion."""
    bounds_df = memberships_df.groupBy(*group_keys).agg(
        *named_exprs(a=f"min({member})", _highest=f"max({member})")
    )
    hubs_df = bounds_df.filter("a < _highest").drop("_highest")
    return lookup_join(memberships_df, hubs_df, group_keys, "inner").select(
        "a", *named_exprs(b=member)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the minimum node ID) and `component_size`.

    Each iteration relabels every node with the lowest-hash ID among itself and its neighbours, then drops
    self-loops. Hash order is independent of the graph topology, so the graph shrinks by a constant factor per
    iteration and even a long chain converges in O(log n) iterations. Each iteration is materialized to shared
    storage to truncate lineage and make recovery from executor loss cheap, and is deleted once no longer needed.
    """
    with ExitStack() as mappings_stack, ExitStack() as edges_stack:
        label_mappings = []
        edges = edges_stack.enter_context(materialized(_normalize_edges(edges)))
        while not label_mappings or not edges.isEmpty():
            label_mappings.append(
                mappings_stack.enter_context(materialized(_select_leaders(edges)))
            )
            contracted_df = _relabel_nodes(
                _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
            )
            with edges_stack.pop_all():
                edges = edges_stack.enter_context(
                    materialized(_normalize_edges(contracted_df))
                )

        leaders_df = label_mappings.pop()
        for mapping_df in reversed(label_mappings):
            leaders_df = _relabel_nodes(mapping_df, "leader", leaders_df)
        leaders_df = materialize(leaders_df)
    components_df = leaders_df.groupBy("leader").agg(
        *named_exprs(component="min(node)", component_size="count(*)")
    )
    return lookup_join(leaders_df, components_df, ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(*named_exprs(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _select_leaders(edges: DataFrame) -> DataFrame:
    min_hash_endpoint = (
        "least(struct(xxhash64(a), a AS name), struct(xxhash64(b), b AS name))"
    )
    candidates_df = edges.select(
        explode_records([{"node": "a"}, {"node": "b"}]),
        *named_exprs(offer=min_hash_endpoint),
    )
    return candidates_df.groupBy("node").agg(*named_exprs(leader="min(offer).name"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(*named_exprs(**{column: "node"}, _new="leader"))
    return df.join(labels_df, column, "left").selectExpr(
        f"* EXCEPT ({column}, _new)", f"coalesce(_new, {column}) AS {column}"
    )
