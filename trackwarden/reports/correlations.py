"""Pairwise correlation matrix for columns with missing values."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from trackwarden.functions.sql import named_exprs, literal, quoted
from trackwarden.operators.frames import with_null_row

CORRELATED_COLUMNS = "danceability energy valence tempo_bpm loudness_db popularity_score streaming_counts".split()


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """Compute correlations between audio features, popularity and streams for tracks with non-null danceability."""
    return correlation_matrix(
        tracks.filter("danceability IS NOT NULL"), CORRELATED_COLUMNS
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` for every ordered pair of columns `x` and `y` in a single scan.

    Each pair uses the `pair_count` rows where both values are non-null. The correlation is null if either column
    is constant over those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, {quoted(x)}, {quoted(y)}" for index, (x, y) in enumerate(pairs)
    )
    numeric_df = with_null_row(
        df.select(*named_exprs(**{name: f"double({quoted(name)})" for name in columns}))
    )
    pair_values = numeric_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).selectExpr("pair", "IF(b IS NULL, NULL, a) AS a", "IF(a IS NULL, NULL, b) AS b")
    pearson_expr = "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"
    correlation_expr = f"IF(min(a) < max(a) AND min(b) < max(b), greatest(-1, least(1, {pearson_expr})), NULL)"
    pair_stats = pair_values.groupBy("pair").agg(
        *named_exprs(pair_count="count(a)", correlation=correlation_expr)
    )

    def build_symmetric_pairs(x: str, y: str) -> str:
        ordered_pairs = dict.fromkeys([(x, y), (y, x)])
        return f"array({', '.join(f'struct({literal(a)} AS x, {literal(b)} AS y)' for a, b in ordered_pairs)})"

    pair_names_expr = f"inline(array({', '.join(build_symmetric_pairs(x, y) for x, y in pairs)})[pair])"
    return pair_stats.selectExpr(
        pair_names_expr, "pair_count", "correlation"
    ).selectExpr(
        "x",
        "y",
        "pair_count",
        "IF(x = y, signum(correlation), correlation) AS correlation",
    )
