"""Tests for the conditional random field (CRF), checked against brute-force enumeration, and its tokenizer."""

from itertools import pairwise, product

import numpy as np
import pytest

from trackwarden.llm.crf import Chains, Crf, fit_crf
from trackwarden.llm.lbfgs import minimize
from trackwarden.llm.tagging import Tokens

LENGTHS = [3, 1, 5, 2, 5]
NUM_LABELS = 3


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    weights = np.vstack([rng.normal(size=(6, NUM_LABELS)), np.zeros(NUM_LABELS)])
    crf = Crf(
        np.arange(6, dtype=np.uint64),
        weights,
        rng.normal(size=(NUM_LABELS, NUM_LABELS)),
    )
    features = list(rng.integers(0, 8, (2, sum(LENGTHS)), np.uint64))
    return (
        crf,
        features,
        Chains(np.concatenate([np.arange(length) == 0 for length in LENGTHS])),
    )


def enumerate_label_sequences(crf, features):
    """Yield all possible label sequences and their probabilities for each chain."""
    for scores in np.split(crf.scores(features), np.cumsum(LENGTHS)[:-1]):
        paths = list(product(range(NUM_LABELS), repeat=len(scores)))
        path_scores = np.array(
            [sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths],
            float,
        )
        path_scores += scores[range(len(scores)), paths].sum(axis=1)
        yield np.array(paths), np.exp(path_scores) / np.exp(path_scores).sum()


def test_viterbi_finds_most_likely_label_sequence(field):
    crf, features, chains = field
    expected = np.concatenate(
        [
            paths[probs.argmax()]
            for paths, probs in enumerate_label_sequences(crf, features)
        ]
    )
    assert crf.best_labels(features, chains).tolist() == expected.tolist()


def test_marginals_match_brute_force(field):
    crf, features, chains = field
    expected = [
        np.tensordot(probs, np.eye(NUM_LABELS)[paths], 1)
        for paths, probs in enumerate_label_sequences(crf, features)
    ]
    assert crf.marginals(features, chains) == pytest.approx(np.concatenate(expected))


def test_long_chain_does_not_underflow(field):
    crf, _, _ = field
    marginals = crf.marginals(
        [np.arange(20_000, dtype=np.uint64) % 6], Chains(np.arange(20_000) == 0)
    )
    assert marginals.sum(axis=1) == pytest.approx(np.ones(20_000))


def test_training_learns_labels_determined_only_by_transitions():
    positions = np.arange(600) % 6
    features = [(positions == 0).astype(np.uint64)]
    chains = Chains(positions == 0)
    labels = positions % 3
    assert (
        fit_crf(features, chains, labels, 3, penalty=0.1)
        .best_labels(features, chains)
        .tolist()
        == labels.tolist()
    )


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        3,
        iterations=100,
    )
    assert solution == pytest.approx(optimum, abs=1e-2)


@pytest.mark.parametrize(
    ("across_marks", "expected"),
    [(False, ["a", "b", "c", "Ünd", "7", "x"]), (True, ["a.b@c", "Ünd", "7", "x"])],
)
def test_tokens_use_code_point_offsets_and_one_chain_per_line(across_marks, expected):
    texts = ["😀 (a.b@c)! Ünd\n\n7", "", "| x"]
    tokens = Tokens(texts, across_marks)
    indices = np.arange(len(expected))
    spans = tokens.spans(["any"] * len(indices), indices, indices)
    assert [
        text[start:end]
        for text, text_spans in zip(texts, spans, strict=True)
        for _, start, end in text_spans
    ] == expected
    assert [expected[i] for i in np.flatnonzero(tokens.opens_line)] == [
        expected[0],
        "7",
        "x",
    ]
