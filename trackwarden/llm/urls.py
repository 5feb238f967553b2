"""Filter URLs with explicit rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's score is the
difference between its per-character log-likelihoods, calibrated to a probability with a logistic curve.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from trackwarden.functions.sql import named_exprs
from trackwarden.llm.batches import (
    map_chunks,
    sizes_to_offsets,
    concat_ranges,
    unique_column_name,
    with_struct_fields,
)
from trackwarden.llm.logistic import fit_logistic
from trackwarden.llm.shuffles import checkpoint_and_cleanup, stores_result

# Maximum context length in UTF-8 bytes. The context, next byte and a length marker fit in one 64-bit integer.
ORDER = 5

_CLASS_CONDITIONS = {"accepted": "NOT rejected", "rejected": "rejected"}
_CALIBRATION_FOLDS = 5
_SCORE_STEPS = 100
_BOUNDARY = b"\xff"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on `host` (lowercase) or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Checkpointed tables for both language models, plus the logistic calibration from score to block probability.

    `grams` holds the `accepted_n` and `rejected_n` counts for byte n-grams of every order. `contexts` holds each
    class's `total` count and number of distinct next bytes (`followers`) for Witten-Bell interpolation. An unseen
    context backs off to its longest observed suffix.
    """

    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def with_score(
        self, df: DataFrame, address_expr: str, output_col: str
    ) -> DataFrame:
        """Add the per-character log-likelihood ratio (rejected vs. accepted) of each host and path as `output_col`."""
        likelihoods = self.log_likelihoods(df.select(*named_exprs(text=address_expr)))
        join_key = unique_column_name(df, "_address")
        score_col = unique_column_name(df, "_score")
        scores = likelihoods.selectExpr(
            f"text AS {join_key}", f"rejected - accepted AS {score_col}"
        )
        return (
            df.join(scores, expr(address_expr) == col(join_key), "left")
            .withColumn(output_col, col(score_col))
            .drop(join_key, score_col)
        )

    @stores_result
    def log_likelihoods(self, addresses: DataFrame) -> DataFrame:
        """Return each distinct `text` with its mean log-probability under the `accepted` and `rejected` models.

        The mean is taken over the text's bytes and its end marker.
        """
        # Use a surrogate key to avoid copying the text once per byte.
        keyed_addresses = checkpoint_and_cleanup(
            addresses.select("text")
            .distinct()
            .withColumn("address", monotonically_increasing_id())
        )
        ngram_counts = map_chunks(
            keyed_addresses,
            _count_highest_order_ngrams,
            "address bigint, longest bigint, n bigint",
        )
        log_probs = checkpoint_and_cleanup(
            self._log_probabilities(ngram_counts.select("longest").distinct())
        )
        # Sum as decimals so the result does not depend on row order.
        mean_exprs = {
            label: f"double(sum(n * CAST({label} AS decimal(17, 14)))) / sum(n)"
            for label in _CLASS_CONDITIONS
        }
        likelihoods = (
            ngram_counts.join(log_probs, "longest", "left")
            .groupBy("address")
            .agg(*named_exprs(**mean_exprs))
        )
        return keyed_addresses.join(
            checkpoint_and_cleanup(likelihoods), "address"
        ).drop("address")

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return per-class log-probabilities of each `longest` n-gram's last byte, interpolated over its suffixes."""
        length_marker = "shiftleft(1L, 8 * (depth + 1))"
        suffix_counts = (
            ngrams.select(
                "longest", explode(lit(list(range(ORDER + 1)))).alias("depth")
            )
            .withColumn("gram", expr(f"longest % {length_marker} + {length_marker}"))
            .join(self.grams, "gram", "left")
            .withColumn("context", shiftright("gram", 8))
            .join(self.contexts, "context", "left")
            .fillna(0)
        )
        count_cols = ", ".join(
            f"{label}_n, {label}_total, {label}_followers"
            for label in _CLASS_CONDITIONS
        )
        counts_by_ngram = suffix_counts.groupBy("longest").agg(
            *named_exprs(
                levels=f"sort_array(collect_list(struct(depth, {count_cols})))"
            )
        )

        def build_interpolation_expr(label: str) -> str:
            backoff_weight = f"greatest(level.{label}_followers, 1)"
            step_expr = f"(level.{label}_n + {backoff_weight} * shorter) / (level.{label}_total + {backoff_weight})"
            return f"ln(aggregate(levels, 1D / 256, (shorter, level) -> {step_expr})) AS {label}"

        return counts_by_ngram.selectExpr(
            "longest", *map(build_interpolation_expr, _CLASS_CONDITIONS)
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict` (null if unmatched).

    The host follows the first `://` and has its ASCII letters lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`. Ties between rules of equal length go to the first one listed.
    """
    parsed_pages = _with_host_and_path(pages)
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return with_struct_fields(
        parsed_pages,
        coalesce(
            *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
        ),
    )


def train_url_model(labelled_urls: DataFrame) -> UrlModel:
    """Train both models from a DataFrame of `url` and `verdict` (`allow` or `block`). Other verdicts are ignored.

    Every labelled row is used: a fifth of the addresses is held out for Platt scaling, and the rest supply the
    n-gram counts. Counts are stored in the shared checkpoint directory without pruning rare n-grams. If there are
    no labelled URLs, the model blocks nothing.
    """
    addresses = checkpoint_and_cleanup(
        _with_host_and_path(
            labelled_urls.select("url", "verdict").filter(
                "verdict IN ('allow', 'block')"
            )
        )
        .select(*named_exprs(text="host || path", rejected="verdict = 'block'"))
        .withColumn("held_out", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0)
    )
    model = _build_ngram_model(addresses.filter("NOT held_out"))
    scored_holdout = model.with_score(addresses.filter("held_out"), "text", "score")
    # Collect one row per score bin of width 0.01. Smoothing bounds the score range and thus the number of bins.
    score_bins = scored_holdout.groupBy(
        F.round(col("score") * _SCORE_STEPS).alias("step")
    )
    bin_counts = sorted(
        score_bins.agg(
            *(count_if(expr(condition)) for condition in _CLASS_CONDITIONS.values())
        ).collect()
    )
    score_bins, accepted_counts, rejected_counts = (
        np.array(bin_counts, float).reshape(-1, 3).T
    )
    slope, intercept = _fit_platt_scaling(
        score_bins / _SCORE_STEPS, accepted_counts, rejected_counts
    )
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns from `apply_url_rules` and the model's `block_probability`, joined on host and path.

    If no rule matches, `verdict` is `block` when the probability exceeds `threshold` and `allow` otherwise. A URL
    with no host or path is scored as an empty string. Rows are scored independently, so duplicates are preserved
    and empty input returns no rows. The five output columns are overwritten if present; all others pass through.
    """
    scored_pages = model.with_score(
        apply_url_rules(pages, rules), "host || path", "block_probability"
    )
    log_odds = col("block_probability") * model.slope + model.intercept
    scored_pages = scored_pages.withColumn(
        "block_probability", 1 / (1 + exp(-log_odds))
    )
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = translate(
        regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_uppercase.lower()
    )
    return pages.withColumns(
        {"host": host, "path": regexp_extract(url, url_pattern, 2)}
    )


def _encode_ngrams(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Pack byte n-grams into integers with a leading marker bit. Return one array per order and the count per text."""
    encoded = [text.encode() for text in texts]
    lengths = np.array([len(text) + 1 for text in encoded])
    data = np.frombuffer(
        b"".join(_BOUNDARY * ORDER + text + _BOUNDARY for text in encoded), np.uint8
    )
    positions = concat_ranges(sizes_to_offsets(lengths + ORDER)[:-1] + ORDER, lengths)
    ngrams_by_order, packed = [], 0
    for order in range(ORDER + 1):
        packed = packed | (data[positions - order].astype(np.int64) << 8 * order)
        ngrams_by_order.append(packed | (1 << 8 * (order + 1)))
    return ngrams_by_order, lengths


def _count_highest_order_ngrams(batch: pa.RecordBatch) -> dict:
    """Count the occurrences of each highest-order n-gram per address."""
    ngrams_by_order, lengths = _encode_ngrams(batch["text"].to_pylist())
    occurrences = pa.table(
        {
            "address": np.repeat(batch["address"].to_numpy(), lengths),
            "longest": ngrams_by_order[-1],
        }
    )
    counts = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    counts = counts.rename_columns({"count_all": "n"})
    return {name: counts[name].to_numpy() for name in counts.column_names}


def _build_ngram_model(addresses: DataFrame) -> UrlModel:
    def count_ngrams(batch: pa.RecordBatch) -> dict:
        ngrams_by_order, lengths = _encode_ngrams(batch["text"].to_pylist())
        ngrams = np.stack(ngrams_by_order)
        is_rejected = np.repeat(batch["rejected"].to_pylist(), lengths)
        distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
        rejected_counts = np.bincount(
            np.searchsorted(distinct_ngrams, ngrams[:, is_rejected].ravel()),
            minlength=len(distinct_ngrams),
        )
        return {
            "gram": distinct_ngrams,
            "accepted_n": counts - rejected_counts,
            "rejected_n": rejected_counts,
        }

    partial_counts = map_chunks(
        addresses.select("text", "rejected"),
        count_ngrams,
        "gram long, accepted_n long, rejected_n long",
    )
    ngram_counts = checkpoint_and_cleanup(
        partial_counts.groupBy("gram").agg(
            *named_exprs(accepted_n="sum(accepted_n)", rejected_n="sum(rejected_n)")
        )
    )
    total_exprs = {f"{label}_total": f"sum({label}_n)" for label in _CLASS_CONDITIONS}
    follower_exprs = {
        f"{label}_followers": f"count_if({label}_n > 0)" for label in _CLASS_CONDITIONS
    }
    context_counts = ngram_counts.groupBy(shiftright("gram", 8).alias("context")).agg(
        *named_exprs(**total_exprs, **follower_exprs)
    )
    return UrlModel(ngram_counts, checkpoint_and_cleanup(context_counts))


def _fit_platt_scaling(
    scores: np.ndarray, accepted_counts: np.ndarray, rejected_counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept. Platt's smoothed targets keep both finite when the classes are separable."""
    targets = rejected_counts * (rejected_counts.sum() + 1) / (
        rejected_counts.sum() + 2
    ) + accepted_counts / (accepted_counts.sum() + 2)
    features = np.column_stack([scores, np.ones_like(scores)])
    return fit_logistic(
        features, targets, accepted_counts + rejected_counts, penalty=1e-3, prior=(0, 0)
    )
