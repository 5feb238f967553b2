"""Tests for resampling sources to their target sizes."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_by_key, collect_records, values
from trackwarden.llm import queries
from trackwarden.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_targets,
    with_copies,
    with_size_and_weight,
)
from trackwarden.operators.frames import create_local_df

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint, weight double"
DOCS_SCHEMA = "doc_id bigint, source string, text string"


def run_mixing(sized_df, weights, share, seed=0):
    return with_copies(
        sized_df,
        plan_mix(sized_df, compute_source_targets(sized_df, weights, share, 2), seed),
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "é": 100, "😀": 300, None: 590}
    sized_df = create_local_df(
        spark,
        [(0, source, size, 1.0) for source, size in sizes.items()],
        SIZED_DOCS_SCHEMA,
    )
    # A 3,000-word budget is split 5:2:1:5:2. Three sources are capped at 820 in total; the others split the rest evenly.
    targets = collect_by_key(
        compute_source_targets(sized_df, [5, 2, 1], 1.5, 2), "source", "target"
    )
    assert targets == pytest.approx(
        {"B": 20, "a": 1090, "é": 200, "😀": 600, None: 1090}
    )


def test_takes_full_epochs_before_sampling_remainder(spark):
    sized_df = create_local_df(
        spark, [(i, "abc"[i % 3], 10, 1.0) for i in range(300)], SIZED_DOCS_SCHEMA
    )
    copies = Counter(
        values(run_mixing(sized_df, {"a": 1.3, "b": 0.2}, 0.5), "source", "copies")
    )
    assert copies == {
        ("a", 1): 70,
        ("a", 2): 30,
        ("b", 0): 80,
        ("b", 1): 20,
        ("c", 0): 100,
    }


def test_sampling_is_weighted_and_deterministic(spark):
    sized_df = create_local_df(
        spark,
        [(i, "hot", 1, 1.0 + 3 * (i % 2)) for i in range(20_000)],
        SIZED_DOCS_SCHEMA,
    )
    sampled_ids = values(run_mixing(sized_df, [1], 0.05).filter("copies = 1"), "doc_id")
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 1000 == pytest.approx(
        0.8, abs=0.04
    )
    assert (
        values(
            run_mixing(sized_df.repartition(5), [1], 0.05).filter("copies = 1"),
            "doc_id",
        )
        == sampled_ids
    )
    assert (
        values(run_mixing(sized_df, [1], 0.05, seed=1).filter("copies = 1"), "doc_id")
        != sampled_ids
    )


def test_treats_null_sizes_as_zero_and_invalid_weights_as_very_low(spark):
    edge_cases = [
        (0, "a", None, 1.0),
        (1, "a", 1, None),
        (2, "a", 1, -1.0),
        (3, "a", 1, float("nan")),
        (4, "b", 0, 1.0),
    ]
    sized_df = create_local_df(
        spark,
        [*edge_cases, *((i, "a", 1, 100.0) for i in range(5, 8))],
        SIZED_DOCS_SCHEMA,
    )
    assert values(
        run_mixing(sized_df, [1], 0.5).filter("copies * size > 0"), "doc_id"
    ) == [5, 6, 7]


def test_size_is_word_count_and_symbols_reduce_weight(spark):
    docs = create_local_df(
        spark,
        [(0, "a", None), (1, "a", "x\u00a0y\x0bz "), (2, "a", "x## y$$")],
        DOCS_SCHEMA,
    )
    assert collect_by_key(with_size_and_weight(docs), "doc_id", "size", "weight") == {
        0: (0, 1),
        1: (2, 1),
        2: (2, 3 / 19),
    }


def test_upsampling_duplicates_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", generate_text(1, 100_000)),
        (2, None, "x y"),
        (2, None, "x y"),
        (None, "a", "z"),
        (3, "a", None),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCS_SCHEMA),
        "size",
        "weight",
        "copies",
        "row",
        "_plan",
        "a.b",
    )
    upsampled_df = mix_sources(docs, [1], total_share=2)
    assert upsampled_df.columns == docs.columns
    assert values(upsampled_df) == values(docs.union(docs))
    assert mix_sources(docs.limit(0), [1]).isEmpty()


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    by_source = defaultdict(list)
    for row in collect_records(queries.source_mix(spark, sample_dir)):
        by_source[row["source"], row["target"], row["source_size"]].append(row)
    assert sum(target for _, target, _ in by_source) == pytest.approx(
        1.5 * sum(size for _, _, size in by_source)
    )
    for (_, target, size), rows in by_source.items():
        assert size == sum(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] <= 2 * row["size"] for row in rows)
