"""Bloom pre-filtering to avoid shuffling rows that cannot have a match.

Keys are added to a Bloom filter, a broadcast table of at most `BLOOM_FILTER_WORDS` 64-bit words. It has no false
negatives, and candidate rows are still compared on their actual keys. More keys only raise the false positive
rate: about 2% at six million keys. Each side of a split scans the input DataFrame, which must be deterministic.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwarden.functions.sql import named_exprs, quoted

BLOOM_FILTER_WORDS = 2**20

# The low bits of a key's hash select a word, and the high bits select four bit positions in that word.
_WORD_INDEX = f"_key_hash & {BLOOM_FILTER_WORDS - 1}"
_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


class BloomSplit(NamedTuple):
    """A DataFrame split into rows that may have a match (`candidates`) and rows that definitely do not (`alone`)."""

    candidates: DataFrame
    alone: DataFrame


def bloom_split_matches(
    df: DataFrame, others: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split rows by whether their keys may occur in `others`. Null keys match each other."""
    dtypes = dict(df.dtypes)
    hashes_df = others.selectExpr(
        _key_hash(f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys)
    )
    return _bloom_split(df, keys, hashes_df)


def bloom_split_duplicates(df: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split rows by whether their keys may be duplicated. Only the key hashes are shuffled."""
    counts_df = df.selectExpr(_key_hash(map(quoted, keys))).groupBy("_key_hash").count()
    return _bloom_split(df, keys, counts_df.filter("count > 1"))


def _key_hash(values: Iterable[str]) -> str:
    return f"xxhash64({', '.join(values)}) AS _key_hash"


def _bloom_split(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> BloomSplit:
    bloom_df = hashes_df.groupBy(*named_exprs(_word=_WORD_INDEX)).agg(
        *named_exprs(_bits=f"bit_or({_BIT_MASK})")
    )
    hashed_df = df.selectExpr("*", _key_hash(map(quoted, keys))).select(
        "*", *named_exprs(_word=_WORD_INDEX, _places=_BIT_MASK)
    )
    joined_df = hashed_df.join(bloom_df.hint("broadcast"), "_word", "left")
    might_match = "((_bits & _places) <=> _places)"
    columns = [quoted(name) for name in df.columns]
    return BloomSplit(
        joined_df.filter(might_match).selectExpr(*columns),
        joined_df.filter(f"NOT {might_match}").selectExpr(*columns),
    )
