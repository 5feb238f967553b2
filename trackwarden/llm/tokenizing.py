"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from trackwarden.llm.batches import (
    CHUNK_BYTES,
    CLEAN_TEXT_EXPR,
    chunk_by_size,
    sizes_to_offsets,
    concat_ranges,
    use_small_arrow_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Target size of a chunk group. Larger groups contain more duplicate words, which are encoded only once.
_SHARED_BYTES = 2**24
_WORDS_PER_CALL = 256
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_UNSPLITTABLE_PATTERN = re.compile(r"[\w<>|\[\]/]+", re.ASCII)


def tokenize_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the ids into pieces of at most `max_length` tokens.

    Output rows contain `doc_id`, the zero-based `piece` index, the `start` offset within the document, `length`, and
    `ids` as little-endian uint32 values. Only documents longer than `max_length` are split, and only the first piece
    may be shorter. Null or empty text yields just `end_id`. Duplicate rows and rows with a null `doc_id` are
    preserved. Other columns are ignored, and empty input returns no rows. No shuffle is required.

    `tokenizer_file` is a `tokenizers` JSON file and defaults to `byte_bpe_50k.json` under `TOKENIZER_DIR`. It is
    read on the driver and shipped to the executors with the job.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")
    encoder_cls = (
        WordEncoder if WordEncoder.suits(json.loads(tokenizer_json)) else TextEncoder
    )
    schema = to_arrow_schema(DataType.fromDDL(_PIECES_SCHEMA))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder_cls(tokenizer_json).encode
        for group in _group_chunks(batches):
            for chunk, encoded in zip(
                group, encode([chunk["text"] for chunk in group]), strict=True
            ):
                documents = zip(
                    chunk["doc_id"].to_pylist(),
                    (np.append(ids, end_id) for ids in encoded),
                    strict=True,
                )
                pieces = [
                    piece
                    for doc_id, ids in documents
                    for piece in _split_token_ids(doc_id, ids, max_length)
                ]
                yield pa.record_batch(list(zip(*pieces, strict=True)), schema)
            group.clear()

    use_small_arrow_batches()
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_EXPR} AS text"
    ).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _group_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            group.append(batch[row_slice])
            group_bytes += group[-1].nbytes
            if group_bytes >= _SHARED_BYTES:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


def _split_token_ids(
    doc_id: int | None, ids: np.ndarray, max_length: int
) -> Iterator[tuple]:
    start = 0
    for piece_index, end in enumerate(
        range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
    ):
        yield doc_id, piece_index, start, end - start, ids[start:end].astype(
            "<u4"
        ).tobytes()
        start = end


class TextEncoder:
    """Encodes texts one at a time with any tokenizer, without padding or truncation."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, text_chunks: Sequence[pa.Array]) -> Iterator[list[np.ndarray]]:
        """Yield one list per chunk, containing the token ids of each text."""
        for texts in text_chunks:
            yield [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster by deduplicating words across texts.

    Byte-level BPE never merges across the start of whitespace or from a letter into punctuation, so texts can be
    split, and words concatenated, at those boundaries.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        crosses_boundaries = any(
            token["lstrip"]
            or token["rstrip"]
            or not _UNSPLITTABLE_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", [])
        )
        return is_byte_level and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or crosses_boundaries
        )

    def encode(self, text_chunks: Sequence[pa.Array]) -> Iterator[list[np.ndarray]]:
        words, text_starts_by_chunk = zip(*map(_split_words, text_chunks), strict=True)
        word_counts = [len(chunk_words) for chunk_words in words]
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        pa.default_memory_pool().release_unused()
        ids, id_offsets = self._encode_distinct(words.dictionary)
        for word_indices, text_starts in zip(
            np.split(words.indices.to_numpy(), np.cumsum(word_counts)[:-1]),
            text_starts_by_chunk,
            strict=True,
        ):
            lengths = id_offsets[word_indices + 1] - id_offsets[word_indices]
            yield np.split(
                ids[concat_ranges(id_offsets[word_indices], lengths)],
                sizes_to_offsets(lengths)[text_starts[1:]],
            )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them."""
        data, offsets = _get_bytes_and_offsets(words)
        needs_split = ~_cuts(data)[offsets]
        needs_split[::_WORDS_PER_CALL] = True
        segments = (
            segment.as_py() for segment in _split_at_offsets(data, offsets[needs_split])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, segments)), np.uint32)
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries. Return the words and the index of each text's first word."""
    data, offsets = _get_bytes_and_offsets(texts)
    is_boundary = _cuts(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries), np.searchsorted(
        boundaries, offsets[:-1]
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes backing an Arrow string array and its offsets, including the final end offset."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask over all UTF-8 byte offsets, including the end, marking boundaries that no token can cross."""
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_unicode_space = (
        (second_previous == 0xC2)
        | (second_previous == 0x80)
        | (second_previous == 0x81)
        | (second_previous == 0x9A)
    )
    after_non_whitespace = (previous > 0x20) & (
        (previous < 0x80) | ~maybe_unicode_space
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_non_whitespace & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary
