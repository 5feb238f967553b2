"""Tests for toxicity tagging. The insults are made-up words."""

import pytest

from tests.llm.support import (
    make_docs_df,
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key, physical_plan, collect_records, values
from trackwarden.llm import queries
from trackwarden.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from trackwarden.operators.frames import create_local_df

INSULTS = ["grubnik", "grubniks", "snarlop"]


def toxic_text(seed):
    tokens = words(seed, 60)
    tokens[7], tokens[31] = INSULTS[seed % 3], INSULTS[(seed + 1) % 3]
    return " ".join(tokens)


def train_model(spark, texts, labels):
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    return train_toxicity_model(
        with_conflicting_columns(make_docs_df(spark, texts), "toxic"), labels
    )


@pytest.fixture(scope="module")
def tagger(spark):
    duplicates = [f"{toxic_text(0)} bystander" for _ in range(20)]
    texts = [
        *map(toxic_text, range(30)),
        *duplicates,
        *(generate_text(seed, 60) for seed in range(100, 400)),
        None,
    ]
    labels = [*((i, int(i < 50)) for i in range(len(texts))), (None, 1), (60, None)]
    return ToxicityModel(train_model(spark, texts, labels).tagger)


def test_toxic_words_are_tagged_and_increase_score(spark, tagger):
    text = f"😀 {generate_text(500, 20)} You GRUBNIK, snarlop! {generate_text(501, 20)} Snarlop."
    (row,) = collect_records(score_toxicity(make_docs_df(spark, [text]), tagger))
    assert [text[span["start"] : span["end"]] for span in row["toxic_spans"]] == [
        "GRUBNIK, snarlop",
        "Snarlop",
    ]
    assert row["toxicity"] > 0.95


def test_detects_unseen_word_forms_by_stem(spark, tagger):
    (score,) = values(
        score_toxicity(
            make_docs_df(spark, ["such grubnikery and more grubnikness"]), tagger
        ),
        "toxicity",
    )
    assert score > 0.7


def test_duplicate_toxic_texts_do_not_make_neutral_words_toxic(spark, tagger):
    (score,) = values(
        score_toxicity(make_docs_df(spark, ["a bystander met a bystander"]), tagger),
        "toxicity",
    )
    assert score < 0.1


def test_scores_null_empty_and_very_long_texts(spark, tagger):
    long_text = generate_text(502, 150_000)
    docs_df = make_docs_df(spark, [None, "", "?!", long_text, f"{long_text} grubnik"])
    scores = collect_by_key(score_toxicity(docs_df, tagger), "doc_id", "toxicity")
    assert [scores[0], scores[1], scores[2]] == [0, 0, 0]
    assert scores[3] < 0.1 < 0.7 < scores[4]


def test_drop_toxic_preserves_clean_rows_and_input_columns(spark, tagger):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, None),
        (2, toxic_text(700)),
        (None, toxic_text(701)),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df_with_ids(spark, rows), "toxicity", "_record"
    )
    clean_df = drop_toxic(docs_df, tagger)
    assert values(clean_df, "doc_id", "toxicity") == [
        (1, "toxicity"),
        (1, "toxicity"),
        (None, "toxicity"),
    ]
    assert "Exchange" not in physical_plan(clean_df)
    assert (
        values(score_toxicity(docs_df, tagger).filter("toxicity > 0.7"), "_record")
        == ["_record"] * 2
    )
    assert drop_toxic(docs_df.limit(0), tagger).isEmpty()


def test_calibration_learns_low_score_for_single_insult_in_long_text(spark):
    long_texts = [f"{generate_text(seed, 1500)} snarlop" for seed in range(2000, 2012)]
    texts = [
        *map(toxic_text, range(200)),
        *long_texts[1:],
        *(generate_text(seed, 60) for seed in range(1000, 1600)),
    ]
    model = train_model(spark, texts, [(i, int(i < 200)) for i in range(len(texts))])
    scores = collect_by_key(
        score_toxicity(make_docs_df(spark, [long_texts[0], toxic_text(900)]), model),
        "doc_id",
        "toxicity",
    )
    assert scores[0] < 0.3 and scores[1] > 0.9


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_yield_zero_toxicity(spark, labels):
    texts = [toxic_text(0), generate_text(1)]
    assert values(
        score_toxicity(make_docs_df(spark, texts), train_model(spark, texts, labels)),
        "toxicity",
    ) == [0, 0]


def test_high_recall_and_few_false_positives_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    # Exclude low-quality texts: some are still labelled toxic but no longer contain any toxic words.
    outcomes = values(
        scored_df.filter("held_out AND quality = 1"), "toxic", "predicted"
    )
    true_pos = outcomes.count((1, 1))
    false_neg = outcomes.count((1, 0))
    false_pos = outcomes.count((0, 1))
    assert true_pos >= 0.95 * (true_pos + false_neg) > 0
    assert false_pos <= 0.005 * len(outcomes)
