"""Credential scanning with a trigram inverted index.

The index is partitioned by document, as in a search engine: each batch indexes its own texts, so postings are
never shuffled. A rule's regex runs only on the texts that match its trigram query. A rule with no required
trigrams runs on every text.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from trackwarden.llm.batches import apply_text_udf
from trackwarden.llm.spans import SPANS_SCHEMA, PatternRule, Span, sort_spans, redact
from trackwarden.llm.trigrams import TrigramQuery, TrigramIndex, build_trigram_query

_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    PatternRule(
        "assign",
        re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII),
        lambda match: len(match[2]) >= 6,
    ),
    PatternRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    PatternRule("hex", re.compile(r"[0-9a-f]{24,}")),
)

# Credentials that can be identified unambiguously by their published formats.
FORMAT_RULES = (
    PatternRule(
        "private_key",
        re.compile(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
        ),
    ),
    PatternRule("github_token", re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}")),
    PatternRule("slack_token", re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}")),
    PatternRule("google_key", re.compile(r"\bAIza[A-Za-z0-9_-]{35}")),
    PatternRule("stripe_key", re.compile(r"\b[rs]k_live_[A-Za-z0-9]{16,}")),
    PatternRule(
        "web_token",
        re.compile(r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*", re.ASCII),
    ),
    PatternRule("bearer", re.compile(r"\bBearer +[A-Za-z0-9._~+/-]{20,}=*")),
    PatternRule("url_password", re.compile(r"://[^\s:/@]++:[^\s/@]{3,}+@")),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[PatternRule] = RULES) -> DataFrame:
    """Add the `spans` of secrets found in each full `text`, sorted by start offset and then by rule order.

    Spans from different rules may overlap. Null or empty text has no spans. Rows are scanned independently, so
    duplicates are preserved and empty input gives empty output. An existing `spans` column is replaced; all other
    columns pass through.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(
            partial(_find_secret_spans, rules=_build_trigram_queries(rules)),
            SPANS_SCHEMA,
        ),
    )


def redact_secrets(docs: DataFrame, rules: Sequence[PatternRule] = RULES) -> DataFrame:
    """Replace each span that `scan_secrets` finds with a placeholder, keeping all rows. See `spans.redact`."""
    return redact(
        docs, partial(_find_secret_spans, rules=_build_trigram_queries(rules))
    )


def _build_trigram_queries(
    rules: Sequence[PatternRule],
) -> list[tuple[PatternRule, TrigramQuery]]:
    return [(rule, build_trigram_query(rule.pattern)) for rule in rules]


def _find_secret_spans(
    texts: Sequence[str], rules: Sequence[tuple[PatternRule, TrigramQuery]]
) -> list[list[Span]]:
    index = TrigramIndex(
        texts, {trigram for _, query in rules for trigram in query.trigrams()}
    )
    spans_by_text = [[] for _ in texts]
    for rule, query in rules:
        for text_idx in index.candidates(query):
            spans_by_text[text_idx] += rule.spans(texts[text_idx])
    return [sort_spans(spans) for spans in spans_by_text]
