"""Tests that the documentation covers every registered query, model and stream."""

from pathlib import Path

from trackwarden import registry
from trackwarden.plans.layers import LAYERS
from trackwarden.streaming.jobs import STREAMS

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_every_registered_query_is_documented():
    text = (DOCS_DIR / "queries.md").read_text()
    assert [name for name in registry.queries() if f"`{name}`" not in text] == []


def test_every_model_and_stream_is_documented():
    text = (DOCS_DIR / "tables.md").read_text()
    names = [*STREAMS, *(model for models in LAYERS.values() for model in models)]
    assert [name for name in names if f"`{name}`" not in text] == []
