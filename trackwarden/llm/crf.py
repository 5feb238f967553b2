"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Tokens from all sequences are concatenated. Each recursion is vectorised across sequences, advancing one position
per NumPy call, so Python overhead scales with the longest sequence rather than the total token count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from trackwarden.llm.lbfgs import minimize


class Chains:
    """Sequence boundaries in a flat token array. The `opens` mask marks the first token of each sequence."""

    def __init__(self, opens: np.ndarray):
        starts = np.flatnonzero(opens)
        lengths = np.diff(starts, append=len(opens))
        self.followers = np.flatnonzero(~opens)
        self._longest_first = starts[np.argsort(-lengths, kind="stable")]
        self._longer_than = len(starts) - np.cumsum(np.bincount(lengths))

    def steps(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield the token indices across all sequences for each position after the first."""
        positions = range(1, len(self._longer_than) - 1)
        for position in reversed(positions) if backwards else positions:
            yield self._longest_first[: self._longer_than[position]] + position


@dataclass(frozen=True)
class Crf:
    """A CRF model with emission weights per feature and label, and transition weights per label pair.

    Each token has one 64-bit feature per template. The last row of `weights` is all zeros, for unknown features.
    """

    known_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def best_labels(self, features: Sequence[np.ndarray], chains: Chains) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        viterbi = self.scores(features)
        for idx in chains.steps():
            prev_scores = np.ascontiguousarray(viterbi[idx - 1].T)
            viterbi[idx] += (
                (prev_scores[:, None, :] + self.transitions[:, :, None]).max(axis=0).T
            )
        labels = viterbi.argmax(axis=1)
        for idx in chains.steps(backwards=True):
            labels[idx - 1] = (
                viterbi[idx - 1] + self.transitions.T[labels[idx]]
            ).argmax(axis=1)
        return labels

    def best_bounded_labels(
        self,
        features: Sequence[np.ndarray],
        chains: Chains,
        extends: np.ndarray,
        can_start: np.ndarray,
        max_span: int,
    ) -> np.ndarray:
        """Return the most likely labels for each sequence, with spans limited to `max_span` tokens.

        `extends[a, b]` is true if label b after label a continues a span, and `can_start[t, b]` is true if a span can
        start at token t with label b. All tokens in a span after the first must have the same label. Runs Viterbi
        decoding over (label, offset within span) states.
        """
        start_trans = np.where(extends, -np.inf, self.transitions)
        extend_trans = np.where(extends, self.transitions, -np.inf)
        scores = self.scores(features)
        start_scores = np.where(can_start, scores.astype(float), -np.inf)
        viterbi = start_scores.copy()
        best_offsets = np.zeros(scores.shape, np.int32)
        extend_scores = np.empty((0, *scores.shape))
        for idx in chains.steps():
            start_scores[idx] += (viterbi[idx - 1, :, None] + start_trans).max(axis=1)
            first_extension = (start_scores[idx - 1, :, None] + extend_trans).max(
                axis=1
            )
            extend_scores = (
                np.vstack(
                    [
                        first_extension[None],
                        extend_scores[:, : len(idx)] + extend_trans.diagonal(),
                    ]
                )[: max_span - 1]
                + scores[idx]
            )
            scores_by_offset = np.vstack([start_scores[None, idx], extend_scores])
            viterbi[idx], best_offsets[idx] = scores_by_offset.max(
                axis=0
            ), scores_by_offset.argmax(axis=0)
        labels = viterbi.argmax(axis=1)
        offsets = best_offsets[np.arange(len(labels)), labels]
        for idx in chains.steps(backwards=True):
            prev_end_labels = (viterbi[idx - 1] + start_trans.T[labels[idx]]).argmax(
                axis=1
            )
            start_labels = (start_scores[idx - 1] + extend_trans.T[labels[idx]]).argmax(
                axis=1
            )
            labels[idx - 1] = np.choose(
                offsets[idx], [prev_end_labels, start_labels, labels[idx]], mode="clip"
            )
            offsets[idx - 1] = np.where(
                offsets[idx] == 0,
                best_offsets[idx - 1, prev_end_labels],
                offsets[idx] - 1,
            )
        return labels

    def marginals(self, features: Sequence[np.ndarray], chains: Chains) -> np.ndarray:
        """Compute per-token label probabilities using the forward-backward algorithm."""
        return _Lattice(self.scores(features), self.transitions, chains).marginals()

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute emission scores by summing each token's feature weights per label."""
        return sum(
            self.weights.take(self._index.get_indexer(template), axis=0)
            for template in features
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.known_features)


def fit_crf(
    features: Sequence[np.ndarray],
    chains: Chains,
    labels: np.ndarray,
    n_labels: int,
    penalty: float,
    iterations: int = 100,
) -> Crf:
    """Fit a CRF by maximising the conditional log-likelihood minus the L2 term `penalty * ||w||^2 / 2`."""
    vocab, feature_ids = np.unique(np.stack(features), return_inverse=True)
    one_hot = np.eye(n_labels)[labels]
    transition_counts = one_hot[chains.followers - 1].T @ one_hot[chains.followers]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(params.reshape(-1, n_labels), [len(vocab)])
        scores = sum(weights.take(ids, axis=0) for ids in feature_ids)
        lattice = _Lattice(scores, transitions, chains)
        loss = (
            lattice.log_partition
            - (scores * one_hot).sum()
            - (transitions * transition_counts).sum()
        )
        residuals = (lattice.marginals() - one_hot).T
        weight_grads = [
            sum(np.bincount(ids, residual, len(vocab)) for ids in feature_ids)
            for residual in residuals
        ]
        gradient = np.vstack(
            [np.transpose(weight_grads), lattice.expected_moves() - transition_counts]
        )
        return (
            loss + penalty * (params @ params) / 2,
            gradient.ravel() + penalty * params,
        )

    fitted_params = minimize(
        objective, (len(vocab) + n_labels) * n_labels, iterations
    ).astype(np.float32)
    weights, transitions = np.split(fitted_params.reshape(-1, n_labels), [len(vocab)])
    return Crf(vocab, np.pad(weights, [(0, 1), (0, 0)]), transitions)


class _Lattice:
    """Forward-backward lattice, rescaled at each token to avoid underflow and overflow on long sequences."""

    def __init__(self, scores: np.ndarray, transitions: np.ndarray, chains: Chains):
        self._chains = chains
        self._moves = np.exp(transitions, dtype=np.float64)
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores, dtype=np.float64)
        ones = np.ones((scores.shape[1], 1))

        scale = emissions @ ones
        self._forward = emissions / scale
        for idx in chains.steps():
            alpha = (
                self._forward.take(idx - 1, axis=0) @ self._moves
            ) * emissions.take(idx, axis=0)
            scale[idx] = total = alpha @ ones
            self._forward[idx] = alpha / total

        self._onward = emissions / scale
        self._backward = np.ones_like(emissions)
        for idx in chains.steps(backwards=True):
            self._backward[idx - 1] = (
                self._onward.take(idx, axis=0) * self._backward.take(idx, axis=0)
            ) @ self._moves.T
        self.log_partition = np.log(scale).sum() + max_scores.sum()

    def marginals(self) -> np.ndarray:
        return self._forward * self._backward

    def expected_moves(self) -> np.ndarray:
        idx = self._chains.followers
        return self._moves * (
            self._forward[idx - 1].T @ (self._onward * self._backward)[idx]
        )
