"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them (Cox, 2012).

A query matches every text that its regex matches, with few false positives. Trigrams are three UTF-8 bytes with
ASCII letters lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from trackwarden.llm.batches import sizes_to_offsets

# Maximum number of exact strings to enumerate for a subexpression before falling back to a less selective query.
MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """Trigrams and subqueries, combined with AND if `needs_all` is true and with OR otherwise."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


# Query for a regex with no required trigrams, which must be run against every text.
MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a trigram query that any text containing a match for `pattern` must satisfy."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """Inverted index from each query trigram to a sorted posting list of text indices."""

    def __init__(self, texts: Sequence[str], query_trigrams: Iterable[bytes]):
        normalized_texts = [text.encode().lower() + b"\xff" for text in texts]
        data = np.frombuffer(b"".join(normalized_texts), np.uint8).astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_query_trigram = np.zeros(2**24, bool)
        is_query_trigram[[int.from_bytes(trigram) for trigram in query_trigrams]] = True
        positions = np.flatnonzero(is_query_trigram.take(trigrams))
        text_indices = (
            np.searchsorted(
                sizes_to_offsets([len(text) for text in normalized_texts]),
                positions,
                "right",
            )
            - 1
        )
        self._size = len(texts)
        self._trigrams, self._holders = np.divmod(
            np.unique(trigrams[positions] * np.int64(2**32) + text_indices), 2**32
        )

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of texts that satisfy `query`, using the intersection or union of its posting lists."""
        if isinstance(query, bytes):
            start, end = np.searchsorted(
                self._trigrams, int.from_bytes(query) + np.arange(2)
            )
            return self._holders[start:end]
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.terms))
        candidate_indices = np.arange(self._size)
        for term in query.terms:
            if len(candidate_indices):
                candidate_indices = np.intersect1d(
                    candidate_indices, self.candidates(term), assume_unique=True
                )
        return candidate_indices


def _analyze_sequence(
    nodes: Iterable[tuple], flags: int
) -> frozenset[bytes] | TrigramQuery:
    """Return the exact strings a node sequence matches if there are few, otherwise a query all matches satisfy."""
    required_parts, exact_strings = [], frozenset([b""])
    for node in nodes:
        part = _analyze_node(*node, flags)
        if isinstance(part, TrigramQuery):
            required_parts += [exact_strings, part]
            exact_strings = frozenset([b""])
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            required_parts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _all_of(map(_as_query, [*required_parts, exact_strings]))
        if required_parts
        else exact_strings
    )


def _analyze_node(
    opcode: object, argument: object, flags: int
) -> frozenset[bytes] | TrigramQuery:
    match opcode, argument:
        case syntax.LITERAL, code_point:
            return _analyze_character(chr(code_point), flags)
        case syntax.RANGE, (low, high) if high - low < MAX_EXACT_STRINGS:
            return _merge_alternatives(
                [
                    _analyze_character(chr(code_point), flags)
                    for code_point in range(low, high + 1)
                ]
            )
        case syntax.IN, members:
            return _merge_alternatives(
                [_analyze_node(*member, flags) for member in members]
            )
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch, flags) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, removed_flags, nodes):
            inherited_flags = (
                flags & ~(re.ASCII | re.UNICODE)
                if added_flags & (re.ASCII | re.UNICODE)
                else flags
            )
            return _analyze_sequence(
                nodes, (inherited_flags | added_flags) & ~removed_flags
            )
        case syntax.ATOMIC_GROUP, nodes:
            return _analyze_sequence(nodes, flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return frozenset([b""])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            0,
            1,
            nodes,
        ):
            return _merge_alternatives(
                [frozenset([b""]), _analyze_sequence(nodes, flags)]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            nodes,
        ):
            prefix = _analyze_sequence(list(nodes) * min(min_repeats, 3), flags)
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_character(character: str, flags: int) -> frozenset[bytes] | TrigramQuery:
    """Return a literal's exact string set, or `MATCH_ALL` if it may have non-ASCII case variants.

    With Unicode case-insensitive matching, i, k and s also match non-ASCII letters.
    """
    uses_unicode_case_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if uses_unicode_case_folding and (
        not character.isascii() or character.lower() in "iks"
    ):
        return MATCH_ALL
    return frozenset([character.encode(errors="surrogatepass").lower()])


def _merge_alternatives(
    parts: Sequence[frozenset[bytes] | TrigramQuery],
) -> frozenset[bytes] | TrigramQuery:
    if (
        not any(isinstance(part, TrigramQuery) for part in parts)
        and len(frozenset().union(*parts)) <= MAX_EXACT_STRINGS
    ):
        return frozenset().union(*parts)
    return _any_of(map(_as_query, parts))


def _as_query(part: frozenset[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in part
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(True, terms)


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)
