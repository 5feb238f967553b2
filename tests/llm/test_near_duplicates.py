"""Tests for the n-gram Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    make_docs_df,
    make_docs_df_with_ids,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key, brute_force_components, values
from trackwarden.llm import near_duplicates, queries
from trackwarden.llm.minhash import Banding, choose_banding, hash_ngram_sets
from trackwarden.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from trackwarden.llm.shuffles import VERSION_EXPR
from trackwarden.operators.frames import create_local_df


def brute_force(texts):
    """Map each document ID to its cluster ID and link count by comparing all pairs."""
    tokens_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams = {
        key: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for key, tokens in tokens_by_id.items()
        if tokens
    }
    links = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b])
    ]
    components = brute_force_components(links)
    link_counts = Counter(doc_id for link in links for doc_id in link)
    return {
        doc_id: (min(components.get(doc_id, [doc_id])), link_counts[doc_id])
        for doc_id in texts
    }


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with a large cluster, a long transitive chain, shared boilerplate and near-threshold pairs."""
    rng = random.Random(0)
    base = words(0, 200)
    chain_words = words(1, 400)
    texts = [
        [f"edit{rng.randrange(3)}" if rng.random() < 0.012 else word for word in base]
        for _ in range(200)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [words(2, 80) + words(seed, 30) for seed in range(100, 160)]
    texts += [words(3, 104), words(3, 84), words(4, 104), words(4, 83)]
    rng.shuffle(texts)
    return dict(
        enumerate([*map(" ".join, texts), None, None, "", " ", "a b", "a\nb", "a b c"])
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(grams_per_block=3000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, corpus, similarity):
    joined_df = jaccard_join(make_docs_df_with_ids(spark, corpus.items()), similarity)
    assert collect_by_key(joined_df, "doc_id", "class_id", "n_links") == brute_force(
        corpus
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(nodes_per_block=4)]
)
def test_keeps_lowest_id_per_cluster(spark, corpus, similarity):
    expected = sorted({class_id for class_id, _ in brute_force(corpus).values()})
    assert (
        values(
            drop_near_duplicates(
                make_docs_df_with_ids(spark, corpus.items()), similarity
            ),
            "doc_id",
        )
        == expected
    )


@pytest.fixture
def sets_in_tiles(spark, monkeypatch):
    """Return an accumulator that counts the n-gram sets passed to `_compare_tile`."""
    counter = spark.sparkContext.accumulator(0)
    original_compare = near_duplicates._compare_tile

    def count_and_compare(tile, threshold):
        counter.add(len(tile))
        return original_compare(tile, threshold)

    monkeypatch.setattr(near_duplicates, "_compare_tile", count_and_compare)
    return counter


def test_links_large_cluster_without_pairwise_comparison(spark, sets_in_tiles):
    base = words(6, 160)
    texts = {
        i: " ".join([*base[: i % 160], f"edit{i}", *base[i % 160 + 1 :]])
        for i in range(20, 320)
    }
    joined_df = jaccard_join(
        make_docs_df_with_ids(spark, texts.items()),
        SimilarityConfig(nodes_per_block=16),
    )
    assert collect_by_key(joined_df, "doc_id", "class_id", "n_links") == brute_force(
        texts
    )
    assert sets_in_tiles.value < 4 * len(texts)


def test_shared_boilerplate_causes_few_comparisons_and_no_missed_links(
    spark, sets_in_tiles
):
    boilerplate = words(7, 164)
    texts = [boilerplate + words(seed, 45) for seed in range(1000, 1300)]
    # Similarity to the boilerplate alone is exactly 0.8 with 40 extra words, and just below 0.8 with 41.
    texts += [
        boilerplate,
        boilerplate + words(8, 40),
        boilerplate + words(9, 41),
        [*texts[150], "more"],
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    joined_df = jaccard_join(
        make_docs_df_with_ids(spark, texts.items()), SimilarityConfig(nodes_per_block=4)
    )
    assert collect_by_key(joined_df, "doc_id", "class_id", "n_links") == brute_force(
        texts
    )
    assert values(joined_df.filter("n_links > 0"), "doc_id") == [150, 300, 301, 303]
    assert 0 < sets_in_tiles.value < 8 * len(texts)


def test_handles_long_texts_duplicate_and_null_ids_and_conflicting_columns(spark):
    long_text = " ".join(words(5, 150_000))
    rows = [
        (1, long_text),
        (2, long_text[5000:]),
        (3, "a b"),
        (3, "a b"),
        (4, "a b"),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        make_docs_df_with_ids(spark, rows), "class_id", "node", "version", "a.b"
    )
    assert values(jaccard_join(docs)) == [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1)]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "class_id") == [
        (doc_id, "class_id") for doc_id in (1, 3, None, None)
    ]


def test_duplicate_id_keeps_compared_text_regardless_of_row_order(spark):
    candidates_df = make_docs_df(
        spark, [" ".join(words(seed, 30)) for seed in (10, 11)]
    )
    compared_text, other_text = (
        row.text for row in candidates_df.orderBy(expr(VERSION_EXPR)).collect()
    )
    rows = [
        (1, other_text, "a"),
        (2, other_text, "a"),
        (2, compared_text, "b"),
        (2, compared_text, "c"),
    ]

    def deduplicate(input_rows):
        docs = create_local_df(
            spark, input_rows, "doc_id bigint, text string, row string"
        )
        return values(
            drop_near_duplicates(docs.withColumn("tags", expr("map(1, 2)"))),
            "doc_id",
            "text",
            "row",
        )

    deduped_rows = deduplicate(rows)
    assert [row[:2] for row in deduped_rows] == [(1, other_text), (2, compared_text)]
    assert deduplicate(rows[::-1]) == deduped_rows


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.99)]
)
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    banding = choose_banding(threshold, recall, 128)
    assert banding.bands * banding.rows <= 128
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)


def test_lsh_collision_rate_matches_theoretical_recall():
    banding = Banding(bands=4, rows=5)
    texts = [words(seed, 104) for seed in range(2000)]
    full_hashes, prefix_hashes = (
        banding.band_hashes(
            hash_ngram_sets([" ".join(text[:end]) for text in texts], 5)
        )
        for end in (104, 84)
    )
    assert np.mean((full_hashes == prefix_hashes).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = collect_by_key(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_by_key(
        queries.near_duplicate_classes(spark, sf_dir), "doc_id", "class_id", "n_links"
    ) == brute_force(texts)
