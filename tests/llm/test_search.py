"""Tests for exact top-k search against a brute-force baseline."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, values
from trackwarden.llm import queries, search
from trackwarden.llm.search import quantize_embeddings, top_inner_products
from trackwarden.llm.statements import NEAREST_EMBEDDINGS_SQL
from trackwarden.operators.frames import create_local_df

RNG = np.random.default_rng(0)
VECTORS = {
    "even": RNG.integers(-100, 100, (700, 40)).tolist(),
    "fading": (RNG.normal(size=(700, 70)) * 1000 * 0.9 ** np.arange(70))
    .astype(int)
    .tolist(),
    "tied": RNG.integers(0, 2, (700, 3)).tolist(),
    "ragged": [RNG.integers(-9, 9, length % 35).tolist() for length in range(200)],
    "beyond_doubles": (2**28 + RNG.integers(0, 3, (200, 20))).tolist(),
    "beyond_longs": RNG.integers(-(2**40), 2**40, (60, 20)).tolist()
    + RNG.integers(-9, 9, (60, 20)).tolist(),
    "fewer_than_k": [[1], [-2], [3]],
}


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")


@pytest.mark.parametrize("name", VECTORS)
def test_search_matches_brute_force(spark, name):
    vectors = VECTORS[name]
    expected = []
    for query_id in range(0, len(vectors), 7):
        scores = [
            sum(a * b for a, b in zip(vectors[query_id], candidate, strict=False))
            for candidate in vectors
        ]
        ranked = sorted(
            (-max(-(2**63), min(2**63 - 1, score)), i)
            for i, score in enumerate(scores)
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:5], 1)
        ]
    df = make_vectors_df(spark, enumerate(vectors))
    assert (
        values(
            top_inner_products(
                df.filter("vec_id % 7 = 0"), df, 5, numbers_per_block=3000
            )
        )
        == expected
    )


def test_bounds_prune_most_candidates_and_retain_top_k():
    vectors = np.array(VECTORS["fading"])
    padded = search._pad_vectors(pa.chunked_array([vectors.tolist()]), blocks=5)
    operands = [search._ColumnarVectors(matrix) for matrix in (padded[:20], padded)]
    query_idx, candidate_idx, scores = search._score_top_k_candidates(
        *operands, np.ones((20, 700), bool), k=5
    )
    assert len(query_idx) < 0.03 * 20 * 700
    assert (
        scores.tolist()
        == (vectors[query_idx] * vectors[candidate_idx]).sum(axis=1).tolist()
    )
    for i, all_scores in enumerate(vectors[:20] @ vectors.T):
        assert set(np.argsort(-all_scores)[:5]) <= set(candidate_idx[query_idx == i])


def test_bounds_prune_equally_early_when_high_magnitude_dimensions_come_last(
    monkeypatch,
):
    def search_with_call_count(vectors):
        score_spy = Mock(wraps=search._score_of_leaders)
        tile = pa.table({"vec_id": range(len(vectors)), "vector": vectors})
        with monkeypatch.context() as patch:
            patch.setattr(search, "_score_of_leaders", score_spy)
            return search._search_tile(tile[:20], tile, k=5), score_spy.call_count

    hits, call_count = search_with_call_count(
        [vector[::-1] for vector in VECTORS["fading"]]
    )
    assert (hits, call_count) == search_with_call_count(VECTORS["fading"])
    assert call_count == 1


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, []),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>"), "vector"
    )
    assert values(quantize_embeddings(embeddings_df)) == [(0, [128, -1]), (5, [])]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (0, [1]),
        (1, [2]),
        (1, [2]),
        (2, [9]),
        (2, [3]),
        (None, [50]),
        (3, None),
        (4, [None]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "row", "column", "score"
    )
    hits_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df)
    assert values(hits_df) == [(0, 1, 2, 3), (0, 2, 1, 2)]
    assert not {"BroadcastExchange", "CartesianProduct"} & set(
        physical_plan(hits_df).split()
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
