"""Tests for quality labelling rules and the label model that weights their votes."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_docs_df,
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records, values
from trackwarden.llm import queries
from trackwarden.llm.quality import (
    LabelModel,
    LabellingRule,
    fit_label_model,
    score_quality,
    with_signals,
)
from trackwarden.operators.frames import create_local_df

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signal_counts_match_reference_implementation(spark):
    phrase = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n\t",
        phrase,
        phrase,
        f"{phrase} x {phrase}",
        "w " * 9,
        "a\n\n\na\na \n \n \na\r\n",
    ]
    texts += [
        "é\u00a0b\x1c😀\x0bc\x0c<#>",
        generate_text(1, 200_000) + "\n" + generate_text(1, 30),
    ]
    assert collect_by_key(
        with_signals(make_docs_df(spark, texts)), "doc_id", *COUNT_COLUMNS
    ) == dict(enumerate(map(plain_counts, texts)))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    y_true = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.8
    )
    rules = [LabellingRule(name, f"{name} = 1", f"{name} = -1") for name in "abcde"]
    model = fit_label_model(
        create_local_df(spark, votes.tolist(), "a int, b int, c int, d int, e int"),
        rules,
    )
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.03)


def test_posterior_favours_more_accurate_rule_and_base_rule_takes_precedence(spark):
    rules = [
        LabellingRule("sure", "sure", "NOT sure"),
        LabellingRule("weak", "weak", "NOT weak"),
    ]
    probs_given_bad = [[0.45, 0.05, 0.5], [0.3, 0.2, 0.5]]
    probs_given_good = [[0.05, 0.45, 0.5], [0.2, 0.3, 0.5]]
    model = LabelModel(
        rules, np.array([0.5, 0.5]), np.array([probs_given_bad, probs_given_good])
    )
    rows = [
        (0, True, False, 20, 6),
        (1, False, True, 20, 0),
        (2, None, None, 20, 0),
        (3, True, True, 19, 0),
    ]
    schema = "doc_id int, sure boolean, weak boolean, n_words int, n_repeat_words int"
    scored_df = score_quality(
        create_local_df(spark, [*rows, (4, True, True, 20, 7)], schema), model
    )
    assert list(collect_by_key(scored_df, "doc_id", "quality").values())[
        :3
    ] == pytest.approx([6 / 7, 1 / 7, 0.5])
    assert collect_by_key(scored_df, "doc_id", "kept") == {
        0: True,
        1: False,
        2: True,
        3: False,
        4: False,
    }


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
        (3, ""),
    ]
    signals_df = with_signals(
        with_conflicting_columns(
            make_docs_df_with_ids(spark, rows), "n_words", "kept", "votes", "count"
        )
    )
    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    assert values(scored_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (2, False),
        (3, False),
        (None, True),
    ]
    assert set(values(scored_df, "votes")) == {"votes"}
    assert score_quality(
        signals_df.limit(0), fit_label_model(signals_df.limit(0))
    ).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels = collect_by_key(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
    )
    rows = [
        row
        for row in collect_records(queries.quality_verdicts(spark, sample_dir))
        if row["doc_id"] in labels
    ]
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["kept"]) for row in rows if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
