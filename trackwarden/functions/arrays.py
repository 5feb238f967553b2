"""SQL expressions for building and searching large constant arrays."""

import json
from collections.abc import Sequence

from trackwarden.functions.sql import literal


def constant_array(values: Sequence, element_type: str) -> str:
    """Build an array from a JSON string that Spark parses once. Thousands of literals would be slow to plan."""
    return f"from_json({literal(json.dumps(values))}, 'ARRAY<{element_type}>')"


def count_points_below(value: str, points: Sequence, element_type: str) -> str:
    """Count the `points` below `value` by binary search. Points must be sorted ascending and match its type."""
    strides = [2**power for power in reversed(range(len(points).bit_length() or 1))]
    is_below = (
        f"get({constant_array(points, element_type)}, _passed + _stride - 1) < {value}"
    )
    merge_lambda = f"(_passed, _stride) -> IF({is_below}, _passed + _stride, _passed)"
    search_expr = f"aggregate(array({', '.join(map(str, strides))}), 0, {merge_lambda})"
    return (
        _count_integers_below(value, points, strides, search_expr)
        if element_type == "BIGINT"
        else search_expr
    )


def _count_integers_below(
    value: str, points: Sequence[int], strides: Sequence[int], fallback_expr: str
) -> str:
    """Build the binary search from arithmetic, which supports codegen, whereas Spark interprets lambdas.

    Each step can reference the previous one only once, or the expression would double in size per step. Each point
    therefore encodes its index in its low bits. After subtracting the value, the remainder preserves that index and
    is negative if the point is lower, which `pmod` converts to the next index. Values too large to leave room for
    the index bits use `fallback_expr`.
    """
    num_slots = 2 * strides[0]
    max_abs = 2**61 // num_slots
    padded = [
        *(min(max(point, -max_abs), max_abs) for point in points),
        *[max_abs] * (num_slots - len(points)),
    ]
    index_expr = "0"
    for stride in strides:
        encoded = [
            point * num_slots + 2 * index + 1
            for index, point in enumerate(padded[stride - 1 :: 2 * stride])
        ]
        diff_expr = f"get({constant_array(encoded, 'BIGINT')}, {index_expr}) - bigint({value}) * {num_slots}L"
        index_expr = f"int(pmod(mod({diff_expr}, {num_slots}L), {num_slots + 1}L) - 1L)"
    return f"IF({value} > -{max_abs}L AND {value} < {max_abs}L, {index_expr}, {fallback_expr})"
