"""Tests for the trigram index and secret scanning. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_docs_df,
    generate_text,
    make_docs_df_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_by_key, physical_plan, collect_records, values
from trackwarden.llm import queries
from trackwarden.llm.secrets import RULES, redact_secrets, scan_secrets
from trackwarden.llm.spans import sort_spans
from trackwarden.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from trackwarden.operators.frames import create_local_df

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2

# The long s (U+017F) and Kelvin sign (U+212A) match "s" and "k" in case-insensitive patterns.
FRAGMENTS = st.sampled_from([*"abAéÉ \u017f\u212a", "abs", "baK"])
ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "K",
        "s",
        "é",
        "abs",
        "bak",
        "[ab]",
        "[a-c]",
        "[^a]",
        ".",
        r"\w",
        r"\b",
        "(?=a)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds("{}{}{}".format, inner, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds("(?{}:{})".format, st.sampled_from(["i", "ai", "u", "-i"]), inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
    ),
    max_leaves=6,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(texts, query.trigrams()).candidates(query).tolist()


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sort_spans(
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.lists(st.lists(FRAGMENTS, max_size=7)))
def test_index_has_no_false_negatives(regex, fragment_lists):
    pattern = re.compile(regex)
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert {i for i, text in enumerate(texts) if pattern.search(text)} <= set(
        candidates(pattern, texts)
    )


def test_index_intersects_and_unions_posting_lists():
    texts = [
        "api_key",
        "APIKEY",
        "api key",
        "pik api ike key",
        "ap",
        "ikey",
        "passwd",
        "",
    ]
    assert candidates(re.compile("api_?key|passwd"), texts) == [0, 1, 3, 6]


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_generic_rules_match_reference_implementation(spark):
    texts = [
        None,
        "",
        f"😀 ToKeN\" =  '{HEX}",
        "token: token: abcdefg",
        "secret=short",
        "to\u212aen=abcdefg",
    ]
    texts += [f"{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX[:23]} {HEX[:24]}"]
    texts += [f"{generate_text(1, 200_000)} apikey:abc+/=", "f" * 10**6]
    actual = collect_by_key(scan_secrets(make_docs_df(spark, texts)), "doc_id", "spans")
    assert [
        [tuple(span.values()) for span in actual[i]] for i in range(len(texts))
    ] == list(map(plain_spans, texts))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\n" + "Made+Up/" * 8),
        ("github_token", "ghp_" + "Xy" * 18),
        ("slack_token", "xoxb-" + "made-up-" * 3),
        ("google_key", "AIza" + "X" * 35),
        ("stripe_key", "sk_live_" + "X" * 24),
        ("web_token", "eyJmadeupXXXX.eyJmadeupYYYY.ZZZZ"),
        ("bearer", "Bearer " + "madeUp" * 5),
        ("url_password", "://ann:made-up@"),
    ],
)
def test_detects_known_secret_formats_via_index(kind, secret):
    (rule,) = (rule for rule in RULES if rule.kind == kind)
    assert candidates(rule.pattern, [generate_text(1), f"see {secret} here"]) == [1]
    assert rule.spans(f"see {secret} here") == [(kind, 4, 4 + len(secret))]


def test_redaction_changes_only_secrets_and_char_count(spark):
    rows = [
        (1, f"é token={HEX} and {ACCESS_KEY}.", 0),
        (2, "clean", 99),
        (2, "clean", 99),
        (None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, n_chars bigint"),
        "_redacted",
        "spans",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, "é [ASSIGN] and [ACCESS].", 24), *rows[1:]]
    assert values(redacted_df) == [(*row, "_redacted", "spans") for row in expected]
    assert "Exchange" not in physical_plan(redacted_df)
    assert physical_plan(redacted_df).count("ArrowEvalPython") == 1


def test_scan_overwrites_conflicting_column_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_docs_df_with_ids(spark, [(None, "plain")]), "spans"
    )
    assert collect_records(scan_secrets(docs_df)) == [
        {"doc_id": None, "text": "plain", "spans": []}
    ]
    assert scan_secrets(docs_df.limit(0)).isEmpty()


def test_secret_spans_query_counts_and_hashes_generic_spans_per_document(
    spark, sample_dir
):
    texts = collect_by_key(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    serialized = {
        key: ",".join(":".join(map(str, span)) for span in plain_spans(text))
        for key, text in texts.items()
    }
    expected = {
        doc_id: (
            spans.count("assign"),
            spans.count("hex"),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in serialized.items()
    }
    assert (
        collect_by_key(
            queries.secret_spans(spark, sample_dir),
            "doc_id",
            "n_assign",
            "n_hex",
            "base_sha256",
        )
        == expected
    )
