"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated in full epochs. To fill the remainder, each document
gets a sampling key, an exponential variate divided by its quality weight, and documents are selected in key order
until their cumulative size reaches the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from trackwarden.functions.sql import named_exprs, quoted
from trackwarden.llm.batches import CLEAN_TEXT_EXPR, unique_column_name
from trackwarden.llm.shuffles import checkpoint_and_cleanup
from trackwarden.llm.words import WORD_PATTERN
from trackwarden.operators.joins import null_safe_join
from trackwarden.operators.selection import with_global_position

_MIN_WEIGHT = 1e-3
# The log of the sampling key has a density of at most 1/e regardless of the weights, so each bin holds at most
# about 1/2,800 of its source's documents.
_BINS_PER_UNIT = 1024


def with_size_and_weight(docs: DataFrame) -> DataFrame:
    """Add `size` (the full word count of `text`) and a quality `weight` that decreases with the symbol-to-word ratio.

    Null text has size 0. Existing columns with these names are replaced. The functions below also accept custom
    sizes and weights, such as token counts and the posterior from the quality rules.
    """
    word_count = regexp_count(expr(CLEAN_TEXT_EXPR), lit(WORD_PATTERN)).cast("bigint")
    symbol_count = regexp_count(expr(CLEAN_TEXT_EXPR), lit(r"[#*$%&|<>!]"))
    return docs.withColumn("size", word_count).withColumn(
        "weight", (col("size") + 1) / (col("size") + 1 + 4 * symbol_count)
    )


def compute_source_targets(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's `source_size` and `target`, its allocation of `total_share` times the corpus size.

    `weights` is either a mapping by source (default 0) or a sequence cycled over the sources in code-point order,
    nulls last. Targets are capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    """
    sources = docs.groupBy("source").agg(
        *named_exprs(source_size="sum(greatest(size, 0))")
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(source), weight)
            for source, weight in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = with_global_position(sources, ["source"])
        weight = lit([float(weight) for weight in weights])[
            ((col("position") - 1) % len(weights)).cast("int")
        ]
    limit = col("source_size") * float(max_epochs)
    sources = checkpoint_and_cleanup(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("limit")
        )
    )
    target = least(
        "limit", col("weight") * _solve_target_per_weight(sources, total_share)
    )
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each source's number of full `epochs` and `last_key`, the inclusive cutoff for sampling one extra copy.

    Cumulative sizes are computed over narrow key bins, then over the documents in the one bin where the budget
    is exhausted, so no task sorts an entire source. The document that crosses the budget is included if at least
    half of it fits, so each source is within half a document of its target.
    """
    budgets = targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    doc_keys = docs.select(
        "source",
        expr("greatest(size, 0) AS size"),
        _key(lit(seed).cast("bigint")).alias("key"),
    )
    doc_keys = doc_keys.withColumn("bin", floor(col("key") * _BINS_PER_UNIT))

    bins = doc_keys.groupBy("source", "bin").agg(*named_exprs(size="sum(size)"))
    bins = bins.select(
        "*",
        *named_exprs(before="sum(size) OVER (PARTITION BY source ORDER BY bin) - size"),
    )
    cutoff_bins = checkpoint_and_cleanup(
        null_safe_join(bins, budgets, ["source"], "inner")
        .select(
            "source",
            "bin",
            "size",
            *named_exprs(room="target - epochs * source_size - before"),
        )
        .filter("room > 0 AND room <= size")
        .drop("size")
    )

    by_key = null_safe_join(doc_keys, cutoff_bins, ["source", "bin"], "inner").groupBy(
        "source", "bin", "room", "key"
    )
    midpoint = "sum(size) OVER (PARTITION BY source ORDER BY key) - size / 2"
    candidates = by_key.agg(*named_exprs(size="sum(size)")).select(
        "*", *named_exprs(fits=f"{midpoint} <= room")
    )
    last_key = f"coalesce(max(key) FILTER (WHERE fits), min(bin) / {_BINS_PER_UNIT})"
    cutoffs = candidates.groupBy("source").agg(*named_exprs(last_key=last_key))
    return checkpoint_and_cleanup(
        null_safe_join(budgets, cutoffs, ["source"]).withColumn(
            "seed", lit(seed).cast("bigint")
        )
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `copies`, the number of times each row appears in the mix, and its source's `source_size` and `target`.

    Documents are never truncated. The random draw depends only on the seed, `doc_id` and `size`, so sampling is
    deterministic and duplicate rows are kept or dropped together. A null source is its own group, a null size
    counts as 0, and null or non-positive weights are clamped to `_MIN_WEIGHT`. Empty input gives empty output.
    Existing columns with the three output names are replaced, and all others pass through.
    """
    temp_name = unique_column_name(docs, "_plan")
    plan_col = col(temp_name)
    joined = docs.join(
        plan.select(struct("*").alias(temp_name)),
        col("source").eqNullSafe(plan_col.source),
        "left",
    )
    copies = coalesce(plan_col.epochs, lit(0)) + when(
        _key(plan_col.seed) <= plan_col.last_key, 1
    ).otherwise(0)
    return joined.withColumns(
        {
            "source_size": plan_col.source_size,
            "target": plan_col.target,
            "copies": copies,
        }
    ).drop(temp_name)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row of `docs` unchanged according to its count from `with_copies`."""
    doc_stats = checkpoint_and_cleanup(
        with_size_and_weight(docs.select("doc_id", "source", "text")).drop("text")
    )
    plan = plan_mix(
        doc_stats,
        compute_source_targets(doc_stats, weights, total_share, max_epochs),
        seed,
    )
    rows = docs.select(
        "doc_id", "source", "text", struct(*map(quoted, docs.columns)).alias("row")
    )
    row_copies = with_copies(with_size_and_weight(rows), plan)
    return row_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _solve_target_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for the target size per unit weight. Each pass caps sources at their limit and redistributes the rest."""
    target_per_weight = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * target_per_weight
        totals = sources.agg(
            (
                F.sum("source_size") * float(total_share)
                - F.sum(when(is_capped, col("limit")).otherwise(0))
            ),
            F.sum(when(~is_capped, col("weight"))),
        )
        remaining_budget, uncapped_weight = totals.first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= target_per_weight
        ):
            return target_per_weight
        target_per_weight = remaining_budget / uncapped_weight


def _key(seed: Column) -> Column:
    """Compute the sampling key, log(exponential variate / weight). Higher-weight documents tend to sort first."""
    bits = shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("bigint"), col("size").cast("bigint")), 12
    )
    uniform = (bits + 0.5) / 2**52
    weight = least(greatest(nanvl("weight", lit(0.0)), lit(_MIN_WEIGHT)), lit(1e300))
    return log(-log(uniform)) - log(weight)
