"""Queries that run each corpus operator with production settings on a full table in a Parquet data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    trim,
)

from trackwarden.functions.sql import named_exprs
from trackwarden.llm import mixing, personal_data, quality, secrets, toxicity, urls
from trackwarden.llm.near_duplicates import jaccard_join
from trackwarden.llm.packing import pack_pieces
from trackwarden.llm.passages import remove_repeated_passages
from trackwarden.llm.search import quantize_embeddings, top_inner_products
from trackwarden.llm.shuffles import checkpoint_and_cleanup
from trackwarden.llm.spans import PatternRule, format_spans, filter_spans_by_kind
from trackwarden.llm.tokenizing import tokenize_pieces
from trackwarden.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SEQUENCE_LENGTH = 2048
URL_RULES = (
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)

# Hold out the labels of a third of the documents from all training, so models can be evaluated on them.
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the pattern-matched spans."""
    tagger = personal_data.train_personal_data_tagger(
        personal_data.load_starter_examples(spark)
    )
    tagged = personal_data.find_personal_data(
        _read(spark, data_dir, "documents"), tagger
    )
    return tagged.select("doc_id", *_span_summary_columns(personal_data.PATTERNS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, its probability of being good, and whether it is kept."""
    signals = checkpoint_and_cleanup(
        quality.with_signals(_read(spark, data_dir, "documents")).select(
            "doc_id", *quality.SIGNALS
        )
    )
    scored = quality.score_quality(signals, quality.fit_label_model(signals))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with the size and target of its source."""
    weighted = mixing.with_size_and_weight(_read(spark, data_dir, "documents"))
    weighted = checkpoint_and_cleanup(
        weighted.select("doc_id", "source", "size", "weight")
    )
    plan = mixing.plan_mix(
        weighted,
        mixing.compute_source_targets(weighted, SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS),
    )
    mixed = mixing.with_copies(weighted, plan)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_exprs(taken="size * copies"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of passages in earlier documents, and hash the remainder."""
    deduplicated = remove_repeated_passages(_read(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to language models trained on the rule-labelled URLs."""
    pages = _read(spark, data_dir, "pages")
    classified = urls.filter_urls(
        pages, URL_RULES, urls.train_url_model(urls.apply_url_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, with counts and a digest of those matched by the generic rules."""
    scanned = secrets.scan_secrets(_read(spark, data_dir, "documents"))
    return scanned.select("doc_id", *_span_summary_columns(secrets.GENERIC_RULES))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out of training."""
    docs = _read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        *named_exprs(held_out=HELD_OUT, score="toxicity"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        format_spans("toxic_spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, ranked by integer inner product."""
    vectors = quantize_embeddings(_read(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and the number of documents it is linked to."""
    return jaccard_join(_read(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(_read(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the `docs` that appear in the `labels` table and are not held out."""
    labels = _read(docs.sparkSession, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return toxicity.train_toxicity_model(docs, labels)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the pieces of `docs` with their sequence and offset, and a checksum in place of their token ids."""
    pieces = tokenize_pieces(docs, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the `packing_layout` output plus each piece's token `ids`, from which sequences can be assembled.

    The ids are joined back after packing, so no task has to hold the token ids of a whole shard.
    """
    extra_columns = {"ids_crc32": crc32("ids"), "number": monotonically_increasing_id()}
    pieces = checkpoint_and_cleanup(
        tokenize_pieces(docs, SEQUENCE_LENGTH).withColumns(extra_columns)
    )
    layout = pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)
    return layout.join(pieces.select("number", "ids"), "number").drop("number")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _span_summary_columns(rules: Sequence[PatternRule]) -> list[Column]:
    kinds = [rule.kind for rule in rules]
    return [
        *(
            size(filter_spans_by_kind("spans", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind("spans", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    ]
