"""Represent texts as flat NumPy arrays of words or characters, with rolling hashes over arbitrary ranges."""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from trackwarden.llm.batches import sizes_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace, exactly matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHasher:
    """Computes position-independent 64-bit polynomial hashes of array slices in O(1) per slice."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._shift_back = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._shift_back
        )


def combined(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays or scalars into one order-sensitive 64-bit hash per row."""
    hashes = np.zeros(1, np.uint64)
    for part in parts:
        hashes = (
            hashes + np.asarray(part).astype(np.uint64, copy=False) + np.uint64(1)
        ) * np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_whitespace(char_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (char_codes == 0x20) | ((char_codes >= 0x09) & (char_codes <= 0x0D))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in `text`."""
    return find_true_runs(~is_whitespace(np.frombuffer(text, np.uint8)))


class Words:
    """The words in a batch of texts, indexed across the batch. `hash_of(starts, ends)` hashes ranges of words."""

    def __init__(self, texts: Sequence[bytes]):
        words_by_text = [text.split() for text in texts]
        self.counts = np.array([len(words) for words in words_by_text], np.int64)
        self.offsets = sizes_to_offsets(self.counts)
        self.text_index = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words_by_text)),
            np.uint64,
            self.offsets[-1],
        )
        self.hash_of = RollingHasher(self.hashes)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of `window_size` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


class Characters:
    """The code points of a batch of texts, each followed by a newline. `offsets` holds each text's start offset."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self._used = np.flatnonzero(np.bincount(self.points)).tolist()

    def mapped(self, transform: Callable[[str], str]) -> np.ndarray:
        """Return the code points mapped through `transform`, which is called once per distinct character."""
        lookup_table = np.zeros(max(self._used, default=0) + 1, np.uint32)
        lookup_table[self._used] = [
            ord(transform(chr(code_point))) for code_point in self._used
        ]
        return lookup_table.take(self.points)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. `positions` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


def shape_of(character: str) -> str:
    """Return the word-shape symbol for a character.

    Uppercase letters map to `X`, other letters and combining marks to `x`, digits to `d` and whitespace to a space.
    All other characters are unchanged.
    """
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return "X" if character.isupper() else "x"
    if character.isdigit():
        return "d"
    return " " if character.isspace() else character
