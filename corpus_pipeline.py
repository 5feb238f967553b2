"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the `documents` schema and pass extra columns through unchanged, regardless of their names. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackwarden.llm import queries
from trackwarden.llm.mixing import mix_sources
from trackwarden.llm.near_duplicates import drop_near_duplicates
from trackwarden.llm.packing import assemble_sequences
from trackwarden.llm.secrets import redact_secrets
from trackwarden.llm.shuffles import stores_result
from trackwarden.llm.toxicity import drop_toxic
from trackwarden.sources.tables import table_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`.

    Null and empty texts are kept. Classification uses only the text, so duplicate rows get the same result and nulls
    in other columns have no effect. A score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each cluster of exact and near duplicates.

    Texts with no words never match and are kept, as are rows with a null `doc_id`. If several rows share a
    `doc_id`, only one is kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder, without dropping any documents.

    Null texts, empty texts and duplicate rows are preserved. Overlapping credentials merge into one placeholder.
    """
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears as two identical rows.

    A null source is treated as a separate source, and a null text has size 0. Duplicate rows rank equally and are
    sampled the same number of times.
    """
    return mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MAX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each piece, with its token `ids`, a sequence and an offset.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null `doc_id` are all
    packed. Pieces of equal length are ordered by their IDs. Other columns are ignored.
    """
    return queries.packed_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so the
    shared checkpoint directory never holds the output of more than two stages.
    """
    return _run_stages(spark, STAGES, sf_dir)


@stores_result
def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return one row per sequence with its token `ids`, ready for training."""
    return assemble_sequences(run(spark, sf_dir))


@stores_result
def _run_stages(spark: SparkSession, stages: Sequence[Stage], sf_dir: str) -> DataFrame:
    *upstream, (_, last_stage) = stages
    docs = (
        _run_stages(spark, upstream, sf_dir)
        if upstream
        else spark.read.parquet(table_path(sf_dir, "documents"))
    )
    return last_stage(spark, docs, sf_dir)
