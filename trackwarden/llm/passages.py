"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. Every word covered by a window that also occurs in an earlier
document (one with a smaller `doc_id`) is removed. There are three steps:

1. Find candidate duplicates by fingerprint. Identical windows have the same anchor, the minimum hash of their
   half-window n-grams (a minimizer), and adjacent windows usually share it. Only one row per run of windows is
   therefore shuffled, and individual windows are compared only where different runs share an anchor.
2. Extract the candidate passages from the earlier documents.
3. For each shard of documents, compile its candidate passages into an automaton and scan all of its documents with
   it. This verifies each passage word for word and locates every occurrence; nothing is removed based on a
   fingerprint alone.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trackwarden.functions.sql import named_exprs
from trackwarden.llm.batches import (
    CLEAN_TEXT_EXPR,
    make_arrow_udf,
    chunk_by_size,
    map_chunks,
    sizes_to_offsets,
    concat_ranges,
    unique_column_name,
    with_struct_fields,
)
from trackwarden.llm.shuffles import (
    VERSION_EXPR,
    salted_join,
    checkpoint_and_cleanup,
    stores_result,
    versioned_texts,
)
from trackwarden.llm.words import Words, word_bounds

WINDOW = 50

# These three limits bound trie memory, which is about 80 bytes per byte of passage text.
SHARD_BYTES = 2**17
AUTOMATON_BYTES = 2**20
WINDOWS_PER_PASSAGE = 512

# A run of consecutive windows starting at word index `start` and covering the bytes from `begin` to `end`.
_RUN_SCHEMA = "doc_id bigint, version int, start int, windows int, begin int, end int, anchor bigint, fingerprint bigint"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_words array<struct<start: bigint, end: bigint>>, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Deduplicate passages, adding `n_words`, `n_removed`, the `removed_words` ranges and `kept_text` to each row.

    Windows are matched against the original input, and repeats within a document are kept. Null text is treated as
    empty. Rows with a null `doc_id` neither lose words nor cause removals. Rows sharing a `doc_id` are not deduplicated
    against each other, and each gets its own result. Empty input returns no rows. Existing columns with the four
    output names are replaced, and other columns pass through.
    """
    temp_column = unique_column_name(docs, "_proposed")
    candidate = col(temp_column)
    candidates = recurring_passages(docs, window).select(struct("*").alias(temp_column))
    joined = docs.join(
        candidates,
        (col("doc_id") == candidate.doc_id) & (expr(VERSION_EXPR) == candidate.version),
        "left",
    )
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def clean_batch(ids: pa.Array, texts: pa.Array, passages: pa.Array) -> pa.Array:
        shards = chunk_by_size(pc.binary_length(texts).to_numpy(), SHARD_BYTES)
        results = (
            _clean_shard(
                *(column[rows].to_pylist() for column in (ids, texts, passages))
            )
            for rows in shards
        )
        return pa.concat_arrays(
            [
                pa.array([], result_type),
                *(pa.array(result, result_type) for result in results),
            ]
        )

    clean_udf = make_arrow_udf(clean_batch, _RESULT_SCHEMA)
    return with_struct_fields(
        joined,
        clean_udf(
            expr("bigint(doc_id)"),
            expr(f"binary({CLEAN_TEXT_EXPR})"),
            candidate.passages,
        ),
    ).drop(temp_column)


@stores_result
def recurring_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return candidate duplicate `passages` per document, each with its `text` and `owner`, the earlier document's id."""
    texts = versioned_texts(docs)
    runs = checkpoint_and_cleanup(
        map_chunks(texts, partial(_extract_runs, window=window), _RUN_SCHEMA)
    )
    anchors = runs.groupBy("anchor").agg(
        *named_exprs(
            shared="min(doc_id) < max(doc_id)",
            contested="min(fingerprint) < max(fingerprint)",
        )
    )
    shared_runs = checkpoint_and_cleanup(
        runs.join(
            checkpoint_and_cleanup(anchors.where("shared").drop("shared")), "anchor"
        )
    )
    shared_runs = checkpoint_and_cleanup(_with_first_occurrence(shared_runs))

    unresolved_runs = shared_runs.where(
        "contested AND (first IS NULL OR first.doc_id = doc_id)"
    )
    runs_to_split = unresolved_runs.groupBy("doc_id", "version").agg(
        *named_exprs(runs="collect_set(array(start, windows))")
    )
    windows = map_chunks(
        texts.join(runs_to_split, ["doc_id", "version"]),
        partial(_split_runs_into_windows, window=window),
        _RUN_SCHEMA,
    )
    repeats = shared_runs.drop("contested").unionByName(
        _with_first_occurrence(checkpoint_and_cleanup(windows))
    )
    byte_ranges = checkpoint_and_cleanup(
        _merge_adjacent_runs(repeats.where("first.doc_id < doc_id"))
    )

    owner_texts = texts.toDF("owner", "owner_version", "text")
    passages = salted_join(
        byte_ranges, owner_texts, ["owner", "owner_version"], spread_by="doc_id"
    )
    passage_expr = "struct(owner, substring(text, begin + 1, end - begin) AS text)"
    passages = passages.select("doc_id", "version", *named_exprs(passage=passage_expr))
    return passages.groupBy("doc_id", "version").agg(
        *named_exprs(passages="collect_set(passage)")
    )


def _with_first_occurrence(runs: DataFrame) -> DataFrame:
    """Add each run's first occurrence as `first`, or null if the run appears in only one document."""
    first_expr = "min(struct(doc_id, version, start, begin, end))"
    occurrences = runs.groupBy("anchor", "fingerprint").agg(
        *named_exprs(first=first_expr, last="max(doc_id)")
    )
    return runs.join(
        checkpoint_and_cleanup(occurrences.where("first.doc_id < last").drop("last")),
        ["anchor", "fingerprint"],
        "left",
    )


def _merge_adjacent_runs(repeats: DataFrame) -> DataFrame:
    """Merge runs that are adjacent in both a document and their owner, and return byte ranges in the owner's text."""
    aligned = repeats.select(
        *("doc_id", "version", "start", "windows", "first.begin", "first.end"),
        *named_exprs(
            owner="first.doc_id",
            owner_version="first.version",
            shift="start - first.start",
        ),
    ).distinct()
    pair_keys = ["doc_id", "version", "owner", "owner_version"]
    window_spec = f"PARTITION BY {', '.join(pair_keys)}, shift ORDER BY start"
    gap_exprs = named_exprs(gaps=f"start + windows - sum(windows) OVER ({window_spec})")
    part_exprs = named_exprs(part=f"(start - shift) DIV {WINDOWS_PER_PASSAGE}")
    passages = aligned.select("*", *gap_exprs).groupBy(
        *pair_keys, "shift", "gaps", *part_exprs
    )
    return (
        passages.agg(*named_exprs(begin="min(begin)", end="max(end)"))
        .select(*pair_keys, "begin", "end")
        .distinct()
    )


def _extract_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Return runs of consecutive windows with the same anchor. Runs in periodic text are split every `window` windows."""
    windows = _Windows(batch, window)
    starts = windows.words.window_starts(window)
    anchors = windows.anchors[starts]
    text_indices = windows.words.text_index[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    offsets_in_run = starts - np.maximum.accumulate(np.where(is_run_start, starts, 0))
    run_starts = np.flatnonzero(offsets_in_run % window == 0)
    return windows.described(
        starts[run_starts], np.diff(run_starts, append=len(starts))
    )


def _split_runs_into_windows(batch: pa.RecordBatch, window: int) -> dict:
    """Expand the runs in the `runs` column into single-window runs."""
    windows = _Windows(batch, window)
    run_starts, run_lengths = (
        batch["runs"].flatten().flatten().to_numpy().reshape(-1, 2).T
    )
    offsets = np.repeat(
        windows.words.offsets[:-1], batch["runs"].value_lengths().to_numpy()
    )
    starts = concat_ranges(offsets + run_starts, run_lengths)
    return windows.described(starts, np.ones_like(starts))


class _Windows:
    """Sliding windows over a batch of documents, each identified by the index of its first word."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        self._batch, self._length = batch, length
        self._texts = batch["text"].to_pylist()
        self.words = Words(self._texts)
        ngram_size = (length + 1) // 2
        starts = np.arange(len(self.words.hashes) - ngram_size + 1)
        self.anchors = _sliding_minimum(
            self.words.hash_of(starts, starts + ngram_size), length - ngram_size + 1
        )

    def described(self, starts: np.ndarray, windows: np.ndarray) -> dict:
        text_indices = self.words.text_index[starts]
        ends = starts + windows + self._length - 1
        word_begins, word_ends = word_bounds(b" ".join(self._texts))
        text_begins = sizes_to_offsets([len(text) + 1 for text in self._texts])[
            text_indices
        ]
        return {
            "doc_id": self._batch["doc_id"].take(text_indices),
            "version": self._batch["version"].take(text_indices),
            "start": starts - self.words.offsets[text_indices],
            "windows": windows,
            "begin": word_begins[starts] - text_begins,
            "end": word_ends[ends - 1] - text_begins,
            "anchor": self.anchors[starts].view(np.int64),
            "fingerprint": self.words.hash_of(starts, ends).view(np.int64),
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _clean_shard(
    ids: Sequence[int | None], texts: Sequence[bytes], candidates: Sequence[list | None]
) -> list[tuple]:
    owners: dict[str, int] = {}
    for passage in (passage for passages in candidates for passage in passages or []):
        key = _normalize_for_matching(passage["text"])
        owners[key] = min(passage["owner"], owners.get(key, passage["owner"]))

    normalized_texts = [_normalize_for_matching(text) for text in texts]
    matches = [[] for _ in texts]
    keys = list(owners)
    for chunk in chunk_by_size([len(key) for key in keys], AUTOMATON_BYTES):
        automaton = _build_automaton({key: owners[key] for key in keys[chunk]})
        for doc_id, normalized, spans in zip(
            ids, normalized_texts, matches, strict=True
        ):
            if doc_id is not None:
                spans += [
                    (end - size + 1, end)
                    for end, (size, owner) in automaton.iter(normalized)
                    if owner < doc_id
                ]
    return [
        _remove_matches(text, normalized, spans)
        for text, normalized, spans in zip(
            texts, normalized_texts, matches, strict=True
        )
    ]


def _build_automaton(owners: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for passage, owner in owners.items():
        automaton.add_word(passage, (len(passage), owner))
    automaton.make_automaton()
    return automaton


def _normalize_for_matching(text: bytes) -> str:
    """Decode to one character per byte, with a single space on each side of every word so only whole words match."""
    return b" ".join([b"", *text.split(), b""]).decode("latin-1")


def _remove_matches(
    text: bytes, normalized: str, matches: Sequence[tuple[int, int]]
) -> tuple:
    """Remove matched words and return the result row. Each match gives the positions of its enclosing spaces in `normalized`."""
    n_words = normalized.count(" ") - 1
    if not matches:
        return n_words, 0, [], text.decode()
    space_positions = np.flatnonzero(
        np.frombuffer(normalized.encode("latin-1"), np.uint8) == ord(" ")
    )
    starts, ends = np.searchsorted(space_positions, sorted(matches)).T
    ends = np.maximum.accumulate(ends)
    is_range_start = np.append(True, starts[1:] > ends[:-1])
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]

    word_begins = np.append(word_bounds(text)[0], len(text))
    kept_ranges = zip(
        [0, *word_begins[ends]], [*word_begins[starts], len(text)], strict=True
    )
    removed_ranges = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return (
        n_words,
        (ends - starts).sum(),
        removed_ranges,
        b"".join(text[begin:end] for begin, end in kept_ranges).decode(),
    )
