"""Tests for tokenization and sequence packing."""

import json
import math
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_docs_df,
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records, values
from trackwarden.llm import queries, tokenizing
from trackwarden.llm.packing import assemble_sequences, best_fit, pack_pieces
from trackwarden.llm.tokenizing import DEFAULT_VOCABULARY, WordEncoder, tokenize_pieces
from trackwarden.operators.frames import create_local_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
UNICODE_SPACES = "\u00a0\u0085   　"
FRAGMENTS = [
    *" \n\t\r\x1c.,'!7é😀",
    *UNICODE_SPACES,
    "  ",
    "s",
    "the",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_path(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_path().read_text("utf-8"))


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous_packing(rows, capacity):
    """Assert that each sequence's pieces are contiguous and fit in `capacity`, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in map(sorted, sequences.values()):
        *expected_offsets, total_length = accumulate(
            (length for _, length in pieces), initial=0
        )
        assert expected_offsets == [offset for offset, _ in pieces]
        assert total_length <= capacity
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    full_batch, sliced_batch = encoder.encode([pa.array(texts), pa.array(texts)[-1:]])
    assert [ids.tolist() for ids in [*full_batch, *sliced_batch]] == [
        *expected,
        expected[-1],
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda max_length: st.tuples(
            st.just(max_length), st.lists(st.integers(1, max_length))
        )
    )
)
def test_best_fit_picks_sequence_with_least_remaining_capacity(case):
    capacity, lengths = case
    free_space = []
    for length, sequence, offset in zip(
        lengths, *best_fit(lengths, capacity), strict=True
    ):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[sequence]
            == capacity - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[sequence] -= length


def test_documents_round_trip_through_packing(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "CHUNK_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_SHARED_BYTES", 2000)
    texts = [None, "", " a" * 63, " a" * 64, " a" * 127, generate_text(1, 30_000)]
    texts += [generate_text(seed, seed) for seed in range(2, 60)]
    pieces_df = tokenize_pieces(
        with_conflicting_columns(make_docs_df(spark, texts), "piece", "ids"), 64
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_shard=500)
    rows = sorted(
        collect_records(packed_df), key=lambda row: (row["doc_id"], row["piece"])
    )
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    restored = defaultdict(list)
    for row in rows:
        assert row["start"] == len(restored[row["doc_id"]])
        assert row["length"] == 64 or row["piece"] == 0
        sequence = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        restored[row["doc_id"]] += sequence[row["offset"] :][: row["length"]].tolist()
    assert list(restored.values()) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert [row["length"] for row in rows if row["doc_id"] < 5] == [
        1,
        1,
        64,
        1,
        64,
        64,
        64,
    ]
    assert_contiguous_packing(rows, 64)


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(spark):
    other_path = tokenizer_path("word_bpe_49k.json")
    assert not WordEncoder.suits(json.loads(other_path.read_text("utf-8")))
    expected = (
        Tokenizer.from_file(str(other_path))
        .encode(generate_text(1), add_special_tokens=False)
        .ids
    )
    pieces_df = tokenize_pieces(
        make_docs_df_with_ids(spark, [(None, generate_text(1))] * 2),
        tokenizer_file=str(other_path),
        end_id=7,
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in values(pieces_df, "ids")] == [
        [*expected, 7]
    ] * 2


def test_packs_longest_pieces_first(spark):
    pieces_df = create_local_df(
        spark,
        [(i, 0, length) for i, length in enumerate([2, 2, 3, 3, 7, 7, 8, 8])],
        PIECES_SCHEMA,
    )
    assert (
        assert_contiguous_packing(collect_records(pack_pieces(pieces_df, 10)), 10) == 4
    )


def test_distributes_duplicate_rows_across_shards_and_preserves_extra_columns(spark):
    pieces_df = create_local_df(
        spark, [*[(None, 0, 5)] * 400, (1, 0, None), (2, 0, 0)], PIECES_SCHEMA
    )
    rows = collect_records(
        pack_pieces(
            with_conflicting_columns(pieces_df, "offset", "_shard", "_metadata"),
            10,
            pieces_per_shard=100,
        )
    )
    assert [(row["_shard"], row["_metadata"]) for row in rows] == [
        ("_shard", "_metadata")
    ] * 400
    assert {row["sequence_id"] % 4 for row in rows} == {0, 1, 2, 3}
    assert assert_contiguous_packing(rows, 10) <= 202


def test_oversized_piece_raises_and_empty_input_returns_no_rows(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(create_local_df(spark, [(1, 0, 11)], PIECES_SCHEMA), 10)
    assert queries.packing_layout(make_docs_df(spark, [])).isEmpty()


def test_query_checksums_every_piece_and_packs_near_optimally(
    spark, sample_dir, tokenizer
):
    texts = collect_by_key(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(reference_token_ids(tokenizer, text), "<u4")
        for doc_id, text in texts.items()
    }
    rows = collect_records(queries.packed_pieces(spark, sample_dir))
    assert all(
        row["ids_crc32"]
        == zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in rows
    )
    assert sum(row["length"] for row in rows) == (
        num_tokens := sum(map(len, token_ids.values()))
    )
    assert assert_contiguous_packing(rows, 2048) <= 1.005 * math.ceil(num_tokens / 2048)
