"""Test that hash-based prefiltering loses no rows or matches and separates out nearly all non-matching rows."""

import pytest

from tests.support import collect_by_key, values
from trackwarden.operators import screening
from trackwarden.operators.frames import create_local_df
from trackwarden.operators.joins import semi_join, anti_join
from trackwarden.operators.profiles import count_duplicates


@pytest.fixture(params=["distinct hashes", "one hash for all"])
def any_hash(request, monkeypatch):
    if request.param == "one hash for all":
        monkeypatch.setattr(
            screening,
            "_key_hash",
            lambda keys: f"xxhash64({', '.join(keys)}) & 0 AS _key_hash",
        )


def test_bloom_split_separates_duplicate_and_unique_keys(spark):
    keys = [*range(5000), 7, 7, 8, None, None]
    duplicates_df, unique_df = screening.bloom_split_duplicates(
        create_local_df(spark, zip(keys), "key int"), ["key"]
    )
    assert values(duplicates_df, "key") == [7, 7, 7, 8, 8, None, None]
    assert values(unique_df, "key") == sorted(set(range(5000)) - {7, 8})


def test_semi_and_anti_joins_handle_mixed_types_nulls_and_hash_collisions(
    spark, any_hash
):
    left_df = create_local_df(spark, zip([*range(3000), 0, 1, None]), "key int")
    right_df = create_local_df(
        spark, zip([*range(0, 3000, 2), 0, 2**40, None]), "key bigint"
    )
    assert values(semi_join(left_df, right_df, ["key"]), "key") == [
        0,
        *range(0, 3000, 2),
        None,
    ]
    assert values(anti_join(left_df, right_df, ["key"]), "key") == [
        1,
        *range(1, 3000, 2),
    ]


def test_duplicate_counts_are_exact_despite_hash_collisions(spark, any_hash):
    rows = [
        ("a", "x"),
        ("a", "x"),
        ("a", "x"),
        ("a", "y"),
        ("b", "y"),
        ("b", None),
        ("b", None),
    ]
    df = create_local_df(spark, rows, "key string, value string")
    assert collect_by_key(count_duplicates(df, ["key"], "value"), "key", "repeats") == {
        "a": 2,
        "b": 0,
    }
    assert values(count_duplicates(df, [], "value"), "repeats") == [3]
    assert values(count_duplicates(df.limit(0), [], "value"), "repeats") == [0]
