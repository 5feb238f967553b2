"""Shared utilities for span taggers: tokenization, feature hashing and bounded sampling of training examples."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from trackwarden.llm.batches import CLEAN_TEXT_EXPR
from trackwarden.llm.crf import Chains
from trackwarden.llm.spans import Span
from trackwarden.llm.words import (
    Characters,
    RollingHasher,
    combined,
    find_true_runs,
    shape_of,
)


class Tokens:
    """The alphanumeric tokens in a batch of texts. Each line of a text forms one CRF chain.

    With `across_marks`, runs separated only by punctuation are merged into one token, as in an e-mail address.
    `starts` and `ends` are offsets into `characters`.
    """

    def __init__(self, texts: Sequence[str], across_marks: bool = False):
        self.characters = Characters(texts)
        self.shapes = self.characters.mapped(shape_of)
        starts, ends = find_true_runs(
            (self.shapes == ord("x"))
            | (self.shapes == ord("X"))
            | (self.shapes == ord("d"))
        )
        if across_marks:
            after_space = _follows_break(self.shapes == ord(" "), starts)
            starts = starts[after_space]
            ends = ends[np.roll(after_space, -1)]
        self.starts, self.ends = starts, ends
        self.opens_line = _follows_break(self.characters.points == ord("\n"), starts)
        self.chains = Chains(self.opens_line)
        self.counts = self.characters.count_per_text(starts)
        self.text_index = np.repeat(np.arange(len(texts)), self.counts)
        self._lower_case = RollingHasher(
            self.characters.mapped(lambda character: character.lower()[0])
        )

    def words(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a hash of each lowercased token, or of its first `prefix_length` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.starts + prefix_length, self.ends)
        )
        return self._lower_case(self.starts, ends)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a line."""
        return np.where(self.opens_line, 0, np.roll(values, 1))

    def after(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value for each token, or 0 at the end of a line."""
        return np.roll(np.where(self.opens_line, 0, values), -1)

    def touched_by(self, text_idx: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a span in the text at `text_idx`."""
        offset = self.characters.offsets[text_idx]
        end = min(offset + end, self.characters.offsets[text_idx + 1])
        return slice(
            np.searchsorted(self.ends, offset + start, "right"),
            np.searchsorted(self.starts, end),
        )

    def spans(
        self, kinds: Sequence[str], first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[list[Span]]:
        """Convert the inclusive ranges from `first_tokens` to `last_tokens` into character spans, grouped by text."""
        spans_by_text = [[] for _ in self.counts]
        text_indices = self.text_index[first_tokens]
        offsets = self.characters.offsets[text_indices]
        starts = (self.starts[first_tokens] - offsets).tolist()
        ends = (self.ends[last_tokens] - offsets).tolist()
        for text_idx, *span in zip(text_indices, kinds, starts, ends, strict=True):
            spans_by_text[text_idx].append(tuple(span))
        return spans_by_text


def hash_features(*templates: np.ndarray) -> list[np.ndarray]:
    """Hash a bias term and the feature templates, so equal values in different templates are distinct features."""
    return [
        combined(template_idx, values)
        for template_idx, values in enumerate([np.zeros_like(templates[0]), *templates])
    ]


def sample_training_examples(
    examples: DataFrame, max_rows: int, max_characters: int
) -> tuple[list[str], list[list[Span]]]:
    """Collect a sample of `text` and `spans` in hash order, capped at `max_rows` and `max_characters` in total."""
    sampled = (
        examples.selectExpr(
            f"{CLEAN_TEXT_EXPR} AS text", "spans", "xxhash64(text, spans) AS draw"
        )
        .filter(f"length(text) BETWEEN 1 AND {max_characters}")
        .orderBy("draw")
        .limit(max_rows)
        .selectExpr(
            "*",
            "sum(length(text)) OVER (ORDER BY draw ROWS UNBOUNDED PRECEDING) AS characters",
        )
    )
    rows = sampled.filter(f"characters <= {max_characters}").collect()
    spans = [
        [tuple(span) for span in row.spans or [] if span and None not in tuple(span)]
        for row in rows
    ]
    return [row.text for row in rows], spans


def _follows_break(is_separator: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each token is the first one or has a separator between it and the previous token."""
    follows_separator = np.ones(len(starts), bool)
    follows_separator[1:] = np.logical_or.reduceat(is_separator, starts)[:-1]
    return follows_separator
