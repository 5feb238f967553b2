"""Tests for URL filtering rules and the fallback language models. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest

from tests.llm.support import with_conflicting_columns, words
from tests.support import collect_by_key, collect_records, values
from trackwarden.llm import queries, urls
from trackwarden.llm.urls import UrlRule, filter_urls, train_url_model, apply_url_rules
from trackwarden.operators.frames import create_local_df


def make_pages_df(spark, page_urls):
    return create_local_df(spark, enumerate(page_urls), "page_id bigint, url string")


def make_labelled_urls_df(spark, allowed, blocked):
    rows = [
        *((url, "allow") for url in allowed),
        *((url, "block") for url in blocked),
        ("http://x/", None),
    ]
    return create_local_df(spark, rows, "url string, verdict string")


def make_article_urls(seed, count):
    return [
        f"https://{name}.example.org/articles/{name[::-1]}"
        for name in words(seed, count)
    ]


def make_spam_urls(seed, count):
    return [
        f"http://win-cash{i}.{name}.example/promo/{i * 7919}"
        for i, name in enumerate(words(seed, count))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_labelled_urls_df(spark, make_article_urls(1, 300), make_spam_urls(2, 100))
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTPS://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/1#://x": ("net", "/es/1", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.example.com:80/a\nb": ("É.example.com:80", "/a\nb", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = values(
        apply_url_rules(make_pages_df(spark, expected), queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected


@pytest.mark.parametrize("side", ["accepted", "rejected"])
def test_likelihoods_follow_witten_bell_interpolation(spark, model, side):
    counts = Counter()
    for ngram, count in values(
        model.grams.filter(f"{side}_n > 0"), "gram", f"{side}_n"
    ):
        counts[ngram.to_bytes(8).lstrip(b"\0")[1:]] = count

    def probability(context, byte):
        lower_order_prob = probability(context[1:], byte) if context else 1 / 256
        successor_counts = [
            count for ngram, count in counts.items() if ngram[:-1] == context
        ]
        if not successor_counts:
            return lower_order_prob
        return (counts[context + byte] + len(successor_counts) * lower_order_prob) / (
            sum(successor_counts) + len(successor_counts)
        )

    texts = ["bade.example.org/artiçle", "", "ba" * 20]
    expected = []
    for text in texts:
        padded = b"\xff" * urls.ORDER + text.encode() + b"\xff"
        positions = range(urls.ORDER, len(padded))
        probs = [
            probability(padded[i - urls.ORDER : i], padded[i : i + 1])
            for i in positions
        ]
        expected.append(sum(map(math.log, probs)) / len(probs))
    actual = collect_by_key(
        model.log_likelihoods(create_local_df(spark, zip(texts), "text string")),
        "text",
        side,
    )
    assert [actual[text] for text in texts] == pytest.approx(expected)


def test_large_model_includes_rare_ngrams_in_scores(spark):
    def extract_ngrams_by_position(text):
        padded = b"\xff" * urls.ORDER + text.encode() + b"\xff"
        positions = range(urls.ORDER, len(padded))
        return [
            [padded[i - order : i + 1] for order in range(urls.ORDER + 1)]
            for i in positions
        ]

    def compute_log_likelihoods(labelled_urls, texts):
        train_df = (
            make_pages_df(spark, labelled_urls)
            .selectExpr("substr(url, 8) AS text")
            .filter("pmod(xxhash64(text), 5) != 0")
        )
        counts = Counter(
            ngram
            for text in values(train_df, "text")
            for ngrams in extract_ngrams_by_position(text)
            for ngram in ngrams
        )
        totals = Counter(ngram[:-1] for ngram in counts.elements())
        distinct_successors = Counter(ngram[:-1] for ngram in counts)

        def log_probability(ngrams):
            prob = 1 / 256
            for ngram in ngrams:
                if escape_count := distinct_successors[ngram[:-1]]:
                    prob = (counts[ngram] + escape_count * prob) / (
                        totals[ngram[:-1]] + escape_count
                    )
            return math.log(prob)

        return len(counts), [
            sum(map(log_probability, extract_ngrams_by_position(text)))
            / (len(text.encode()) + 1)
            for text in texts
        ]

    rng = random.Random(0)
    allowed = [
        f"http://a.example/{''.join(rng.choices(string.ascii_letters, k=500))}"
        for _ in range(500)
    ]
    blocked = make_spam_urls(5, 50)
    sample_urls = [*allowed[:10], *blocked[:5]]
    texts = [url.removeprefix("http://") for url in sample_urls]
    (ngram_count, allow_scores), (_, block_scores) = compute_log_likelihoods(
        allowed, texts
    ), compute_log_likelihoods(blocked, texts)
    assert ngram_count > 600_000

    large_model = train_url_model(make_labelled_urls_df(spark, allowed, blocked))
    log_odds = [
        (block - allow) * large_model.slope + large_model.intercept
        for allow, block in zip(allow_scores, block_scores, strict=True)
    ]
    actual = collect_by_key(
        filter_urls(make_pages_df(spark, sample_urls), [], large_model),
        "url",
        "block_probability",
    )
    assert [actual[url] for url in sample_urls] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in log_odds], rel=1e-9
    )


def test_classifies_unseen_urls_and_rules_override_model(spark, model):
    pages_df = make_pages_df(
        spark,
        [
            *make_article_urls(3, 50),
            *make_spam_urls(4, 50),
            "http://win-cash1.friend.example/promo/1",
        ],
    )
    actual = values(
        filter_urls(pages_df, [UrlRule("allow", "friend.example")], model),
        "page_id",
        "verdict",
    )
    assert [verdict for _, verdict in actual] == ["allow"] * 50 + ["block"] * 50 + [
        "allow"
    ]


def test_random_labels_calibrate_to_base_rate(spark):
    page_urls = [f"http://example.org/{i * 7919 % 100_003}" for i in range(4000)]
    # Shuffle to avoid label leakage: in generation order, a URL's digits would predict its label.
    random.Random(0).shuffle(page_urls)
    noise_model = train_url_model(
        make_labelled_urls_df(spark, page_urls[:3000], page_urls[3000:])
    )
    unseen_df = make_pages_df(
        spark, [f"http://example.org/{i * 104_729 % 99_991}" for i in range(100, 200)]
    )
    assert values(
        filter_urls(unseen_df, [], noise_model), "block_probability"
    ) == pytest.approx([0.25] * 100, abs=0.15)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [None, "", "http://a/" + "b" * 1_000_000]),
        "verdict",
        "host",
        "text",
    )
    rows = collect_records(filter_urls(pages_df.union(pages_df), [], model))
    assert [(row["verdict"] in ("allow", "block"), row["text"]) for row in rows] == [
        (True, "text")
    ] * 6
    assert filter_urls(pages_df.limit(0), [], model).isEmpty()


def test_model_without_training_data_blocks_nothing(spark):
    untrained_model = train_url_model(make_labelled_urls_df(spark, [], []))
    assert values(
        filter_urls(make_pages_df(spark, make_spam_urls(1, 2)), [], untrained_model),
        "verdict",
    ) == ["allow", "allow"]


def test_url_verdicts_query_classifies_every_page(spark, sample_dir):
    rows = collect_records(queries.url_verdicts(spark, sample_dir))
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    rule_matches = [row for row in rows if row["rule"]]
    assert sum(
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in rule_matches
    ) > 0.8 * len(rule_matches)
    assert {row["verdict"] for row in rows if not row["rule"]} <= {"allow", "block"}
