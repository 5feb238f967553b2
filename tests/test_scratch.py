"""Test the lifecycle of intermediate tables in the shared checkpoint directory."""

from pathlib import Path

import pytest

from tests.support import values
from trackwarden.storage.scratch import draft, materialize


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the test's tables currently in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("trackwarden-*"))
    return lambda: len(set(checkpoint_dir.glob("trackwarden-*")) - existing_tables)


def test_draft_deletes_intermediate_tables_but_keeps_input_and_output(
    spark, new_tables
):
    input_df = materialize(spark.range(3))
    with draft(lambda: materialize(materialize(input_df).filter("id > 0"))) as df:
        result_df = materialize(df)
        assert new_tables() == 4
    assert new_tables() == 2
    assert (values(input_df, "id"), values(result_df, "id")) == ([0, 1, 2], [1, 2])


def test_outer_draft_cleans_up_tables_derived_from_inner_draft(spark, new_tables):
    def build():
        with draft(lambda: materialize(spark.range(2))) as inner_df:
            return materialize(inner_df)

    with draft(build) as df:
        assert (values(df, "id"), new_tables()) == ([0, 1], 1)
    assert new_tables() == 0


def test_draft_cleans_up_on_failure(spark, new_tables):
    def build():
        materialize(spark.range(2))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"), draft(build):
        pass
    assert new_tables() == 0
