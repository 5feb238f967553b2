"""Synthetic documents and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackwarden.operators.frames import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wä zé".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words. Outputs for different seeds have no 5-gram in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, num_words: int = 100) -> str:
    """Generate synthetic text with one ten-word sentence per line."""
    tokens = words(seed, num_words)
    return "\n".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df_with_ids(spark, enumerate(texts))


def make_docs_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for collisions with an operator's columns."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def run_sql(data_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()
