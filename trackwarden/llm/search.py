"""Exact top-k search by inner product, with branch-and-bound over a columnar layout (de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks is one task. Within a task, candidates
are stored by dimension, and scores accumulate one block of dimensions at a time. By Cauchy-Schwarz, the remaining
dimensions can add at most the product of the two remaining norms. Candidates whose upper bound is below a query's
k-th best score are pruned, and the rest are compacted before the next block. Each task processes the dimensions
that contribute most first, so that the bounds tighten early.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
)

from trackwarden.llm.shuffles import checkpoint_and_cleanup
from trackwarden.operators.selection import top_k_per_group

DIMENSIONS_PER_BLOCK = 16

_QUERY_BATCH_SIZE = 64
# Above this fraction of active pairs, one dense matrix product is cheaper than scoring a sparse list of pairs.
_SPARSE_SHARE = 0.05
_LONG_RANGE = (-(2**63), 2**63 - 1)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Vectors that are null or have a null or non-finite component are filtered out. Other columns are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(embedding, lambda x: floor(x * scale))
    return vectors.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    numbers_per_block: int = 2**19,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A candidate with the query's own
    id is skipped, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are excluded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Scores are
    exact, but clamped to the 64-bit range. If either input is empty, so is the result.

    A block holds about `numbers_per_block` components, which bounds memory per task. Nothing is broadcast.
    """
    queries, query_blocks = _prepare_vectors(queries, numbers_per_block)
    candidates, candidate_blocks = _prepare_vectors(candidates, numbers_per_block)
    queries = queries.withColumns(
        {"row": _block_id(query_blocks), "column": _explode_block_ids(candidate_blocks)}
    )
    candidates = candidates.withColumns(
        {"row": _explode_block_ids(query_blocks), "column": _block_id(candidate_blocks)}
    )
    tiles = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    search = partial(_search_tile, k=k)
    hits = tiles.applyInArrow(
        lambda left, right: search(left, right),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_hits = top_k_per_group(hits, ["query_id"], ["score DESC", "vec_id"], k)
    return top_hits.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _prepare_vectors(
    vectors: DataFrame, numbers_per_block: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of blocks needed to hold them."""
    valid = vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = valid.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    deduplicated = checkpoint_and_cleanup(
        typed.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_rows, num_dims = deduplicated.agg(count("*"), F.max(size("vector"))).first()
    return deduplicated, max(
        1, min(num_rows, math.ceil(num_rows * (num_dims or 1) / numbers_per_block))
    )


def _block_id(blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(blocks))


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1)))


class _ColumnarVectors:
    """Vectors stored as one row per dimension, with each vector's suffix norm from every dimension block onward."""

    def __init__(self, padded: np.ndarray):
        self.blocks = np.ascontiguousarray(padded.T).reshape(
            -1, DIMENSIONS_PER_BLOCK, len(padded)
        )
        squared_norms = np.square(self.blocks, dtype=np.float64).sum(axis=1)
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _pad_vectors(vectors: pa.ChunkedArray, blocks: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `blocks` dimension blocks."""
    vectors = vectors.combine_chunks()
    padded = np.zeros((len(vectors), blocks * DIMENSIONS_PER_BLOCK), np.int64)
    padded[np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return padded


def _sort_dimensions_by_weight(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the dimensions of both matrices by descending mean squared contribution to the score."""
    weights = np.square(queries, dtype=np.float64).sum(axis=0) * np.square(
        candidates, dtype=np.float64
    ).sum(axis=0)
    order = np.argsort(-weights, kind="stable")
    return queries[:, order], candidates[:, order]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    max_dims = max(
        table["vector"].combine_chunks().value_lengths().to_numpy().max()
        for table in (queries, candidates)
    )
    blocks = max(1, math.ceil(max_dims / DIMENSIONS_PER_BLOCK))
    query_matrix, candidate_matrix = _sort_dimensions_by_weight(
        _pad_vectors(queries["vector"], blocks),
        _pad_vectors(candidates["vector"], blocks),
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = _ColumnarVectors(candidate_matrix)

    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_ids = query_ids[batch]
        query_idx, candidate_idx, scores = _score_top_k_candidates(
            _ColumnarVectors(query_matrix[batch]),
            candidate_vectors,
            batch_ids[:, None] != candidate_ids,
            k,
        )
        order = np.lexsort((candidate_ids[candidate_idx], ~scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        hits.append(
            pa.record_batch(
                [
                    batch_ids[query_idx[top_k]],
                    candidate_ids[candidate_idx[top_k]],
                    scores[top_k],
                ],
                _HITS_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits)


def _score_top_k_candidates(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, active: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and exact scores for a superset of each query's top `k` and ties."""
    score_bound = queries.remaining[0].max() * candidates.remaining[0].max()
    exact_dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    left = queries.blocks.astype(exact_dtype)
    right = candidates.blocks.astype(exact_dtype)
    scores = np.zeros(active.shape, exact_dtype)
    # Lower bound on each query's k-th best score, with a tolerance for rounding error in the bounds.
    lower_bound = np.full(len(active), -np.inf)

    block = 0
    while block < len(left) and active.mean() > _SPARSE_SHARE:
        scores += left[block].T @ right[block]
        block += 1
        partial_scores = scores.astype(np.float64, copy=False)
        lower_bound = np.maximum(
            lower_bound,
            _score_of_leaders(left, right, partial_scores, active, k)
            - 1e-9 * score_bound,
        )
        max_remaining = (
            np.outer(queries.remaining[block], candidates.remaining[block])
            if block < len(left)
            else 0
        )
        active &= partial_scores + max_remaining >= lower_bound[:, None]

    query_idx, candidate_idx = np.nonzero(active)
    pair_scores = scores[query_idx, candidate_idx]
    for block in range(block, len(left)):
        keep = (
            pair_scores
            + queries.remaining[block, query_idx]
            * candidates.remaining[block, candidate_idx]
            >= lower_bound[query_idx]
        )
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        pair_scores = pair_scores[keep] + (
            left[block][:, query_idx] * right[block][:, candidate_idx]
        ).sum(axis=0)
    return (
        query_idx,
        candidate_idx,
        (
            pair_scores.clip(*_LONG_RANGE) if exact_dtype is object else pair_scores
        ).astype(np.int64),
    )


def _score_of_leaders(
    left: np.ndarray,
    right: np.ndarray,
    partial_scores: np.ndarray,
    active: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's lowest full score among its top `k` candidates by partial score."""
    if active.shape[1] < k:
        return np.full(len(active), -np.inf)
    top_k = np.argpartition(np.where(active, partial_scores, -np.inf), -k, axis=1)[
        :, -k:
    ]
    full_scores = (
        (left[..., None] * right[:, :, top_k]).sum(axis=(0, 1)).astype(np.float64)
    )
    # Scores outside the 64-bit range are clamped, so they tie at its limits.
    is_valid = np.take_along_axis(active, top_k, axis=1) & (
        full_scores > _LONG_RANGE[0]
    )
    return np.where(is_valid, np.minimum(full_scores, _LONG_RANGE[1]), -np.inf).min(
        axis=1
    )
