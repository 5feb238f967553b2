"""Tests for passage deduplication, checked against a brute-force sliding-window comparison."""

import random

import pytest

from tests.llm.support import (
    make_docs_df,
    make_docs_df_with_ids,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key, collect_records
from trackwarden.llm import passages, queries
from trackwarden.llm.passages import remove_repeated_passages
from trackwarden.llm.statements import REPEATED_PASSAGES_SQL


def assert_matches_brute_force(docs, window):
    rows = collect_records(remove_repeated_passages(docs, window))
    assert len(rows) == docs.count()

    def get_tokens_and_ngrams(row):
        tokens = (row["text"] or "").encode().split()
        return tokens, [
            tuple(tokens[i : i + window])
            for i in range(len(tokens) - window + 1)
            if row["doc_id"] is not None
        ]

    min_doc_ids = {}
    for row in rows:
        for ngram in get_tokens_and_ngrams(row)[1]:
            min_doc_ids[ngram] = min(
                row["doc_id"], min_doc_ids.get(ngram, row["doc_id"])
            )
    for row in rows:
        tokens, ngrams = get_tokens_and_ngrams(row)
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if min_doc_ids[ngram] < row["doc_id"]
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        assert {
            i
            for span in row["removed_words"]
            for i in range(span["start"], span["end"])
        } == removed_indices
        assert (row["n_words"], row["n_removed"]) == (len(tokens), len(removed_indices))
        assert row["kept_text"].encode().split() == [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
    return rows


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(1, "abcdefghijklmnopqrst"), (4, ["a", "aa", "é", "b"]), (11, "ab")],
)
def test_overlapping_small_vocabulary_texts_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(rng.choices(alphabet, k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        make_docs_df_with_ids(spark, [(rng.randint(-60, 60), text) for text in texts]),
        window,
    )


def test_handles_duplicates_edits_window_boundaries_and_edge_case_rows(spark):
    base, boilerplate = words(0, 300), words(1, 70)
    texts = [
        base,
        base,
        base[:49],
        base[100:150],
        [*base[:120], "edit", *base[121:]],
        ["la"] * 500,
        ["la"] * 60,
    ]
    texts += [
        words(2, 60) * 2,
        [*base[:60], *words(3, 5), *base[:55]],
        [*base[:120], "edit", *base[121:]],
    ]
    texts += [
        [*words(seed, seed % 7), *boilerplate, *words(-seed, 3)]
        for seed in range(10, 300)
    ]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    rows += [
        (400, None),
        (401, ""),
        (None, rows[0][1]),
        rows[0],
        rows[1],
        (0, " ".join(words(4, 80))),
    ]
    rows += [(402, " ".join(words(4, 80)))]
    docs = with_conflicting_columns(
        make_docs_df_with_ids(spark, rows),
        "n_words",
        "version",
        "passages",
        "_proposed",
        "_record",
    )
    passthrough_values = {
        (row["version"], row["passages"], row["_proposed"])
        for row in assert_matches_brute_force(docs, 50)
    }
    assert passthrough_values == {("version", "passages", "_proposed")}


def test_removes_long_duplicate_across_automata_and_preserves_remaining_whitespace(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 50_000)
    long_text = " ".join(words(5, 60_000))
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, [long_text, f"Own\n\nopening: {long_text}\tand  end"])
    )
    expected = {0: (0, long_text), 1: (60_000, "Own\n\nopening: and  end")}
    assert collect_by_key(cleaned_df, "doc_id", "n_removed", "kept_text") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    assert_same_rows(
        queries.repeated_passages(spark, sf_dir),
        run_sql(sf_dir, "documents", REPEATED_PASSAGES_SQL),
    )
