"""Word n-gram shingling and MinHash locality-sensitive hashing (LSH) for finding similar sets (Broder, 1997)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trackwarden.llm.batches import sizes_to_offsets, concat_ranges
from trackwarden.llm.words import Words, combined


@dataclass(frozen=True)
class Banding:
    """LSH banding of `bands * rows` MinHash values. Two sets are a candidate pair if all rows of any band match."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set with one hash per band. Sets must be non-empty. Different bands never share a hash."""
        hashes = (np.concatenate(ngram_sets) >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets([len(ngrams) for ngrams in ngram_sets])[:-1]
        seeds = combined(np.arange(self.bands * self.rows), 0)
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | 1
        increments = seeds.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(hashes * a + b, starts)
            for a, b in zip(multipliers, increments, strict=True)
        ]
        signatures = np.reshape(minhashes, (self.rows, self.bands, len(ngram_sets)))
        return combined(np.arange(self.bands)[:, None], *signatures).view(np.int64).T


def choose_banding(threshold: float, min_recall: float, max_hashes: int) -> Banding:
    """Choose the most selective banding within `max_hashes` that reaches `min_recall` at the similarity threshold."""
    if not (0 < threshold <= 1 and 0 < min_recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    for rows in range(max_hashes, 0, -1):
        bands = max_hashes // rows
        if Banding(bands, rows).recall(threshold) >= min_recall:
            min_bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-min_recall) / math.log1p(-(threshold**rows)))
            )
            return Banding(min_bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {min_recall} at a similarity of {threshold}"
    )


def hash_ngram_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Return the distinct word n-grams of each text as sorted 64-bit hashes.

    A text with fewer than `n` words produces a single n-gram, and a text with no words produces none.
    """
    words = Words([text.encode() for text in texts])
    ngram_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    hashes = words.hash_of(
        starts, np.minimum(starts + n, np.repeat(words.offsets[1:], ngram_counts))
    )
    sorted_hashes = map(np.sort, np.split(hashes, sizes_to_offsets(ngram_counts)[1:-1]))
    return [
        np.concatenate((ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]))
        for ngrams in sorted_hashes
    ]
