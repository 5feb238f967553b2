"""Pattern matching, redaction and formatting for text spans.

A span consists of a `kind`, a `start` and an exclusive `end`, with offsets in code points.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, length, transform

from trackwarden.llm.batches import apply_text_udf, unique_column_name

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PatternRule:
    """A rule that finds spans of one kind: the leftmost non-overlapping matches of `pattern` that pass `accepts`."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = bool

    def spans(self, text: str) -> list[Span]:
        return [
            (self.kind, *match.span())
            for match in self.pattern.finditer(text)
            if self.accepts(match)
        ]


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving the input order of ties."""
    return sorted(spans, key=itemgetter(1))


def add_non_overlapping_spans(
    spans: Sequence[Span], candidates: Iterable[Span]
) -> list[Span]:
    """Merge `spans`, which must be sorted by start offset, with the candidates that overlap none of them."""
    starts = [start for _, start, _ in spans]
    max_ends = [0, *accumulate((end for _, _, end in spans), max)]
    non_overlapping = [
        (kind, start, end)
        for kind, start, end in candidates
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sort_spans([*spans, *non_overlapping])


def redact(
    docs: DataFrame, find_spans: Callable[[list[str]], list[list[Span]]]
) -> DataFrame:
    """Replace the sorted spans from `find_spans` in each `text` with a placeholder for their kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, named after the first. Text without spans, including null text, is
    left as is. If an `n_chars` column exists, it is updated for redacted rows. All other columns are unchanged.
    """

    def redact_batch(texts: list[str]) -> list[str | None]:
        return [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, find_spans(texts), strict=True)
        ]

    temp_column = unique_column_name(docs, "_redacted")
    updates = {"text": coalesce(temp_column, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(temp_column).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs.withColumn(temp_column, apply_text_udf(redact_batch, "string"))
        .withColumns(updates)
        .drop(temp_column)
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
