"""Integration tests for the five-stage corpus pipeline. The toxic word and the password are synthetic."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
    words,
)
from tests.support import collect_records, values
from trackwarden.llm.shuffles import checkpoint_and_cleanup
from trackwarden.llm.tokenizing import DEFAULT_VOCABULARY, tokenize_pieces

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "spans": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(output_dir, documents, labels):
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        i: " grubnik ".join(
            " ".join(words(i + seed_offset, 15)) for seed_offset in (1000, 2000, 3000)
        )
        for i in range(20)
    }
    texts |= {i: generate_text(i) for i in range(20, 200)}
    texts |= {
        200: texts[20],
        201: f"{texts[21]} More.",
        202: f"{generate_text(202)} password=made-up-1",
    }
    texts |= {
        203: None,
        204: "",
        205: generate_text(205, 20_000),
        None: generate_text(206),
    }
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][(doc_id or 0) % 3],
            "n_chars": len(text or ""),
        }
        for doc_id, text in [*texts.items(), (22, texts[22])]
    ]
    corpus_dir = write_corpus(
        tmp_path, documents, [{"doc_id": i, "toxic": int(i < 20)} for i in range(200)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = outputs[name] = checkpoint_and_cleanup(stage(spark, docs, corpus_dir))

    assert values(outputs["toxicity"], "doc_id") == [
        *sorted([*range(20, 206), 22]),
        None,
    ]
    assert values(outputs["near_duplicates"], "doc_id") == [
        *range(20, 200),
        *range(202, 206),
        None,
    ]
    redacted_rows = [
        row
        for row in collect_records(outputs["secrets"])
        if row["text"] != texts[row["doc_id"]]
    ]
    assert [(row["text"], row["n_chars"]) for row in redacted_rows] == [
        (f"{generate_text(202)} [ASSIGN]", len(generate_text(202)) + 9)
    ]
    assert set(values(outputs["mixing"])) <= set(values(outputs["secrets"]))
    copies = Counter(values(outputs["mixing"], "doc_id"))
    assert set(copies.values()) == {1, 2}
    assert Counter(values(outputs["packing"].filter("piece = 0"), "doc_id")) == copies


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_rows_and_conflicting_columns(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(
        tmp_path,
        [{}, {"doc_id": 1}, {"doc_id": 2, "text": generate_text(2)}],
        [{}, {"doc_id": 2}],
    )
    conflicting_columns = "toxicity class_id version SIZE weight copies target row col length offset _plan _redacted a.b".split()
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *conflicting_columns
    )
    result_df = checkpoint_and_cleanup(stage(spark, docs, corpus_dir))
    assert set(values(result_df, "doc_id")) == {None, 1, 2}
    if name != "packing":
        assert result_df.columns == docs.columns
        assert set(values(result_df)) == set(values(docs))


def test_training_sequences_decode_to_cleaned_texts_and_leave_no_intermediate_tables(
    spark, tmp_path
):
    texts = [
        generate_text(0),
        generate_text(0),
        f"{generate_text(2)} password=made-up-1",
        generate_text(3),
    ]
    corpus_dir = write_corpus(
        tmp_path, [{"doc_id": i, "text": text} for i, text in enumerate(texts)], []
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("trackwarden-*"))
    sequences_df = corpus_pipeline.training_sequences(spark, corpus_dir)
    assert len(set(checkpoint_dir.glob("trackwarden-*")) - existing_checkpoints) == 1

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    decoded = set()
    for sequence in sequences_df.collect():
        ids_per_piece = np.split(
            np.frombuffer(sequence.ids, "<u4"),
            [piece.offset for piece in sequence.pieces[1:]],
        )
        for piece, ids in zip(sequence.pieces, ids_per_piece, strict=True):
            decoded.add((piece.doc_id, tokenizer.decode(ids[:-1].tolist())))
    assert decoded == {
        (0, generate_text(0)),
        (2, f"{generate_text(2)} [ASSIGN]"),
        (3, generate_text(3)),
    }


def test_packing_stage_preserves_tokens_for_duplicate_rows_and_null_ids(
    spark, tmp_path
):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, ""),
        (2, generate_text(4, 3000)),
    ]
    packed_df = checkpoint_and_cleanup(
        corpus_pipeline.pack(spark, make_docs_df_with_ids(spark, rows), str(tmp_path))
    )
    pieces_df = tokenize_pieces(make_docs_df_with_ids(spark, rows))
    columns = ["doc_id", "piece", "start", "length", "hex(ids) AS ids"]
    assert values(packed_df.selectExpr(*columns)) == values(
        pieces_df.selectExpr(*columns)
    )
    assert packed_df.filter("crc32(ids) != ids_crc32").isEmpty()


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.isEmpty()
