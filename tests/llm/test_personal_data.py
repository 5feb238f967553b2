"""Tests for personal data (PII) detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_docs_df,
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_by_key, physical_plan, collect_records
from trackwarden.llm import personal_data, queries
from trackwarden.llm.crf import Chains, Crf
from trackwarden.llm.personal_data import (
    find_personal_data,
    parse_annotated_examples,
    train_personal_data_tagger,
)
from trackwarden.llm.spans import SPANS_SCHEMA, sort_spans
from trackwarden.operators.frames import create_local_df


def reference_spans(text):
    """Find spans with naive versions of the four regex patterns, which take quadratic time on some inputs."""

    def passes_luhn(digits):
        return (
            sum(
                int(c)
                for i, d in enumerate(digits[::-1])
                for c in str(int(d) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return sort_spans(
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return train_personal_data_tagger(personal_data.load_starter_examples(spark))


def detect_spans(spark, tagger, *texts):
    rows = sorted(
        collect_records(find_personal_data(make_docs_df(spark, texts), tagger)),
        key=lambda row: row["doc_id"],
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        for row in rows
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*"aé@.+- (01", "25", "256", "1.2.3", "b.c", "4111" * 2]))
)
def test_linear_time_patterns_match_naive_reference(parts):
    text = "".join(parts)
    assert sort_spans(
        span for rule in personal_data.PATTERNS for span in rule.spans(text)
    ) == reference_spans(text)


def test_validated_matches_use_code_point_offsets(spark, tagger):
    text = (
        "😀 bo.1@mail.example.com, 192.0.2.1; 4012 8888 8888 1881 or +1 (202) 555-0100!"
    )
    assert detect_spans(spark, tagger, text)[0] == [
        ("email", "bo.1@mail.example.com"),
        ("ip", "192.0.2.1"),
        ("card", "4012 8888 8888 1881"),
        ("phone", "+1 (202) 555-0100"),
    ]


def test_tagger_detects_unseen_values_missed_by_patterns(spark, tagger):
    expected = {
        "please ring (773) 555-0142 tomorrow": ("likely_phone", "(773) 555-0142"),
        "oder unter 808-555-0111 melden": ("likely_phone", "808-555-0111"),
        "she saw Dr. Imke Tarvo there": ("likely_name", "Imke Tarvo"),
        "the id 901-23-4567 was given": ("likely_national_id", "901-23-4567"),
        "typed 4111111111111112 by mistake": ("likely_card", "4111111111111112"),
        "lives on 58 Birch Street now": ("likely_address", "58 Birch Street"),
    }
    assert detect_spans(spark, tagger, *expected) == [
        [span] for span in expected.values()
    ]


def test_redacts_pattern_and_tagger_matches(spark, tagger):
    docs = make_docs_df(spark, ["mail a@b.example or call 808-555-0111 now", None])
    redacted = collect_by_key(
        personal_data.redact_personal_data(docs, tagger), "doc_id", "text"
    )
    assert redacted == {0: "mail [EMAIL] or call [LIKELY_PHONE] now", 1: None}


def test_no_false_positives_on_clean_texts(spark, tagger):
    texts = [
        generate_text(1, 2000),
        generate_text(2).upper(),
        "Part 7 came out in 2021 as version 4.2.1 and cost 12.50 euros.",
    ]
    assert detect_spans(spark, tagger, *texts, "Is " * 1000) == [[], [], [], []]


def test_detects_and_redacts_value_spanning_long_line(spark, tagger):
    address = (
        "lives on 58 Birch Street "
        + "Is " * 100
        + "\nplease ring (773) 555-0142 tomorrow"
    )
    card = "card 4111 1111 1111 1112 " + "1111 " * 30
    phone = "please ring 808 555 0111 " + "1234 " * 40
    detected = detect_spans(spark, tagger, address)[0]
    # The tagger has high confidence at both ends of the long address, so it emits a span for each end.
    assert [kind for kind, _ in detected] == [
        "likely_address",
        "likely_address",
        "likely_phone",
    ]
    assert detected[0][1].startswith("58 Birch Street")
    redacted = collect_records(
        personal_data.redact_personal_data(
            make_docs_df(spark, [address, card, phone]), tagger
        )
    )
    assert [re.findall("Birch|[0-9]+", row["text"]) for row in redacted] == [[], [], []]


@pytest.mark.parametrize(("seed", "max_span"), list(product(range(4), (1, 2, 3, 4))))
def test_bounded_span_decoding_matches_brute_force(seed, max_span):
    rng = np.random.default_rng(seed)
    continues_span = np.zeros((5, 5), bool)
    continues_span[[1, 2, 3, 4], [2, 2, 4, 4]] = True
    crf = Crf(
        np.arange(11),
        rng.normal(size=(12, 5)),
        rng.normal(size=(5, 5)) + 2 * continues_span,
    )
    can_start_span = ~np.outer(rng.random(11) < 0.5, continues_span.diagonal())

    def brute_force_decode(tokens):
        def score(labels):
            label_pairs = list(pairwise(labels))
            is_start = np.array(
                [True, *(not continues_span[pair] for pair in label_pairs)]
            )
            if (
                np.bincount(is_start.cumsum()).max() > max_span
                or not can_start_span[tokens, labels][is_start].all()
            ):
                return -np.inf
            return crf.weights[tokens, labels].sum() + sum(
                crf.transitions[pair] for pair in label_pairs
            )

        return max(product(range(5), repeat=len(tokens)), key=score)

    chains = Chains(np.isin(np.arange(11), [0, 4, 5]))
    actual = crf.best_bounded_labels(
        [np.arange(11)], chains, continues_span, can_start_span, max_span
    )
    assert actual.tolist() == [
        *brute_force_decode(range(4)),
        *brute_force_decode(range(4, 5)),
        *brute_force_decode(range(5, 11)),
    ]


def test_learns_new_entity_type_from_few_examples(spark):
    lines = [
        "ticket [badge AB-12] lost",
        "his [badge QX-98] is new",
        "no badge-like thing in 2020",
    ]
    custom_tagger = train_personal_data_tagger(parse_annotated_examples(spark, lines))
    assert detect_spans(spark, custom_tagger, "found ZZ-31 today") == [
        [("likely_badge", "ZZ-31")]
    ]


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("plain", [None, ("name", None, 3)])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, examples):
    custom_tagger = train_personal_data_tagger(
        create_local_df(spark, examples, f"text string, spans {SPANS_SCHEMA}")
    )
    assert detect_spans(spark, custom_tagger, "Dr. Ann Lee, a@b.example") == [
        [("email", "a@b.example")]
    ]


def test_handles_null_empty_and_long_texts(spark, tagger):
    long_texts = [
        f"{filler} a@b.example"
        for filler in (generate_text(3, 150_000), "x" * 500_000, "1" * 500_000)
    ]
    detected = detect_spans(spark, tagger, None, "", *long_texts)
    assert detected[:2] == [[], []]
    assert [spans[-1] for spans in detected[2:]] == [("email", "a@b.example")] * 3


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, tagger):
    docs = with_conflicting_columns(
        make_docs_df_with_ids(
            spark, [(doc_id, "a@b.example") for doc_id in (1, 1, None)]
        ),
        "spans",
        "kind",
    )
    result_df = find_personal_data(docs, tagger)
    assert [(len(row["spans"]), row["kind"]) for row in collect_records(result_df)] == [
        (1, "kind")
    ] * 3
    assert "Exchange" not in physical_plan(result_df)
    assert find_personal_data(docs.limit(0), tagger).isEmpty()


def test_query_hashes_pattern_matched_spans_per_document(spark, sample_dir):
    texts = collect_by_key(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    rows = collect_records(queries.personal_data_spans(spark, sample_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9]", texts[row["doc_id"]])
