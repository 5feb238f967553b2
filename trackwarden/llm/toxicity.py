"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The tagger trains on token-level labels. When only document-level labels are available, `label_toxic_tokens` first
derives weak token labels from them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from trackwarden.functions.sql import named_exprs
from trackwarden.llm.batches import (
    CLEAN_TEXT_EXPR,
    apply_text_udf,
    map_chunks,
    sizes_to_offsets,
    with_struct_fields,
)
from trackwarden.llm.crf import Crf, fit_crf
from trackwarden.llm.logistic import fit_logistic, sigmoid
from trackwarden.llm.shuffles import checkpoint_and_cleanup
from trackwarden.llm.spans import SPANS_SCHEMA
from trackwarden.llm.tagging import Tokens, hash_features, sample_training_examples
from trackwarden.llm.words import find_true_runs

TOXICITY_THRESHOLD = 0.7

# Prefixes of these lengths supplement the full word so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6)

_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_SHARE = 0.005
_MIN_CUE_PRECISION = 0.9
_EXCERPT_TOKENS = 8
_CLEAN_EXCERPT_SAMPLE_INTERVAL = 16
_CALIBRATION_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic calibration curve that maps its marginals to a document score.

    `curve` holds the intercept and the coefficients for the log expected toxic token count and the log total token
    count. With the uncalibrated defaults, a single token with probability 1 makes a document toxic.
    """

    tagger: Crf
    curve: Sequence[float] = (-5.0, 10.0, 0.0)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Train a calibrated model from documents and `labels` with columns `doc_id` and `toxic` (0 or 1).

    Training uses the first `max_documents` labels in hash order. Null labels are ignored, documents are deduplicated
    by `doc_id`, and conflicting labels resolve to toxic. If either class is missing, the model flags nothing.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(*named_exprs(toxic="max(boolean(toxic))"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_EXPR} AS text"
    ).join(broadcast(sampled_labels), "doc_id")
    training_docs = checkpoint_and_cleanup(
        labelled_docs.groupBy("doc_id", "toxic").agg(*named_exprs(text="max(text)"))
    )
    return _calibrate_model(
        train_toxicity_tagger(label_toxic_tokens(training_docs)), training_docs
    )


def label_toxic_tokens(labelled_docs: DataFrame, max_cues: int = 200_000) -> DataFrame:
    """Build excerpts with `text` and toxic `spans` from documents with `doc_id`, `text` and a boolean `toxic`.

    A cue is a word or stem that occurs in many distinct contexts in toxic documents and rarely in clean ones.
    Counting distinct contexts prevents duplicates of one toxic text from turning all its words into cues. Cues in
    toxic documents are labelled toxic. Cues in clean documents, plus a sample of clean excerpts without cues, serve
    as negative examples. Only the top `max_cues` candidates by context count are evaluated.
    """
    excerpts = map_chunks(
        labelled_docs,
        partial(_extract_excerpts, cues=_select_cues(labelled_docs, max_cues)),
        f"text string, spans {SPANS_SCHEMA}",
    )
    return excerpts.distinct()


def train_toxicity_tagger(
    examples: DataFrame,
    max_rows: int = 30_000,
    max_characters: int = 1_500_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train an uncalibrated model from a DataFrame of `text` and toxic `spans`.

    Training uses a deterministic sample of at most `max_rows` examples and `max_characters` characters. Examples
    without text and spans containing nulls are skipped. If there are no spans, every score is 0.
    """
    texts, spans_by_text = sample_training_examples(examples, max_rows, max_characters)
    tokens = Tokens(texts)
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_index, spans in enumerate(spans_by_text):
        for _, start, end in spans:
            labels[tokens.touched_by(text_index, start, end)] = 1
    if not labels.any():
        bias = _extract_features(Tokens(["any"]))[0]
        return ToxicityModel(
            Crf(bias, np.array([[0, -np.inf], [0, 0]]), np.zeros((2, 2)))
        )
    return ToxicityModel(
        fit_crf(
            _extract_features(tokens), tokens.chains, labels, 2, penalty, iterations=60
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and `toxic_spans` for each full text, without a shuffle.

    A span is a run of tokens that each have a toxic probability above 0.5. Only `text` is read; null text or text
    without tokens scores 0. Rows are scored independently, so duplicates are preserved and empty input returns no
    rows. Existing `toxicity` and `toxic_spans` columns are overwritten; all others pass through.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with all columns unchanged."""
    return docs.where(_toxicity_column(model).toxicity < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    def score_texts(texts: list[str]) -> list[tuple]:
        tokens, toxic_probs = _predict_marginals(texts, model.tagger)
        features = _calibration_features(tokens, toxic_probs)
        scores = np.where(features[:, 1] > 0, sigmoid(features @ model.curve), 0)
        is_toxic = toxic_probs > 0.5
        first_indices = np.flatnonzero(is_toxic & (tokens.before(is_toxic) == 0))
        last_indices = np.flatnonzero(is_toxic & (tokens.after(is_toxic) == 0))
        return list(
            zip(
                scores,
                tokens.spans(
                    ["toxic"] * len(first_indices), first_indices, last_indices
                ),
                strict=True,
            )
        )

    return apply_text_udf(score_texts, f"toxicity double, toxic_spans {SPANS_SCHEMA}")


def _predict_marginals(texts: Sequence[str], tagger: Crf) -> tuple[Tokens, np.ndarray]:
    tokens = Tokens(texts)
    return tokens, tagger.marginals(_extract_features(tokens), tokens.chains)[:, 1]


def _calibration_features(tokens: Tokens, toxic_probs: np.ndarray) -> np.ndarray:
    """Build calibration features per text. Marginals are squared so noise does not accumulate in long texts."""
    expected_counts = np.bincount(tokens.text_index, toxic_probs**2, len(tokens.counts))
    return np.column_stack(
        [
            np.ones(len(expected_counts)),
            np.log1p(expected_counts),
            np.log1p(tokens.counts),
        ]
    )


def _calibrate_model(model: ToxicityModel, labelled_docs: DataFrame) -> ToxicityModel:
    features_col = apply_text_udf(
        lambda texts: _calibration_features(
            *_predict_marginals(texts, model.tagger)
        ).tolist(),
        "array<double>",
    )
    rows = sorted(labelled_docs.select(features_col, "toxic").collect())
    features = np.array([row[0] for row in rows]).reshape(-1, 3)
    labels = np.array([row.toxic for row in rows])
    return ToxicityModel(
        model.tagger,
        fit_logistic(
            features, labels, np.ones(len(rows)), _CALIBRATION_PENALTY, model.curve
        ),
    )


def _extract_features(tokens: Tokens) -> list[np.ndarray]:
    return hash_features(*_hash_word_forms(tokens))


def _hash_word_forms(tokens: Tokens) -> np.ndarray:
    """Return token hashes: one row for the full words, followed by one row per stem length."""
    return np.stack([tokens.words(length) for length in (None, *STEM_LENGTHS)]).view(
        np.int64
    )


def _select_cues(labelled_docs: DataFrame, max_cues: int) -> pd.Index:
    """Return the hashes of words and stems that are significantly associated with toxic documents."""
    agg_exprs = named_exprs(
        documents="count_if(toxic)",
        share="try_divide(sum(int(toxic) * length(text)), sum(length(text)))",
    )
    toxic_stats = labelled_docs.agg(*agg_exprs).first()
    if not toxic_stats.share or toxic_stats.share == 1:
        return pd.Index([], np.int64)

    occurrences = map_chunks(
        labelled_docs.where("toxic"),
        _extract_form_occurrences,
        "form bigint, aspect tinyint, value bigint",
    ).distinct()
    form_stats = occurrences.groupBy("form").agg(
        *named_exprs(
            documents="count_if(aspect = 0)",
            surroundings="least(count_if(aspect = 1), count_if(aspect = 2))",
        )
    )
    # Under the null hypothesis, all n occurrences of a word fall in toxic text with probability share ** n.
    min_significant_count = math.log(max_cues) / -math.log(toxic_stats.share)
    min_contexts = max(min_significant_count, _MIN_CUE_SHARE * toxic_stats.documents)
    candidates = (
        form_stats.where(
            (form_stats.documents >= _MIN_CUE_DOCUMENTS)
            & (form_stats.surroundings >= min_contexts)
        )
        .orderBy(form_stats.surroundings.desc(), "form")
        .limit(max_cues)
        .toArrow()
    )
    forms = pd.Index(candidates["form"].to_numpy())
    partial_clean_counts = map_chunks(
        labelled_docs.where("NOT toxic"),
        partial(_holders, forms=forms),
        "place bigint, documents bigint",
    )
    clean_counts = (
        partial_clean_counts.groupBy("place")
        .agg(*named_exprs(documents="sum(documents)"))
        .toArrow()
    )
    false_positives = np.bincount(
        clean_counts["place"].to_numpy(),
        clean_counts["documents"].to_numpy(),
        len(forms),
    )
    support = candidates["surroundings"].to_numpy()
    return forms[support >= _MIN_CUE_PRECISION * (support + false_positives)]


def _extract_form_occurrences(batch: pa.RecordBatch) -> dict:
    """Return each word form's distinct documents (aspect 0), preceding words (1) and following words (2)."""
    tokens = Tokens(batch["text"].to_pylist())
    forms = _hash_word_forms(tokens)
    aspect_values = [
        batch["doc_id"].to_numpy()[tokens.text_index],
        tokens.before(forms[0]),
        tokens.after(forms[0]),
    ]
    form, aspect, value = np.broadcast_arrays(
        forms[:, None], np.arange(3, dtype=np.int8)[:, None], np.stack(aspect_values)
    )
    occurrences = pd.DataFrame(
        {"form": form.ravel(), "aspect": aspect.ravel(), "value": value.ravel()}
    )
    return dict(occurrences.drop_duplicates().items())


def _holders(batch: pa.RecordBatch, forms: pd.Index) -> dict:
    """Return the document frequency of each form found in the batch, keyed by its index in `forms`."""
    tokens = Tokens(batch["text"].to_pylist())
    form_indices = np.stack(
        [forms.get_indexer(hashes) for hashes in _hash_word_forms(tokens)]
    )
    form_doc_pairs = pd.unique(
        (form_indices * len(batch) + tokens.text_index)[form_indices >= 0]
    )
    matched_indices, doc_counts = np.unique(
        form_doc_pairs // len(batch), return_counts=True
    )
    return {"place": matched_indices, "documents": doc_counts}


def _extract_excerpts(batch: pa.RecordBatch, cues: pd.Index) -> dict:
    """Split texts into short token windows. Keep those with a cue, plus a sample of the rest from clean documents."""
    texts = batch["text"].to_pylist()
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    tokens = Tokens(texts)
    forms = _hash_word_forms(tokens)
    is_cue = np.any([cues.get_indexer(hashes) >= 0 for hashes in forms], axis=0)
    position_in_text = (
        np.arange(len(is_cue)) - sizes_to_offsets(tokens.counts)[tokens.text_index]
    )
    window_starts = np.flatnonzero(position_in_text % _EXCERPT_TOKENS == 0)
    window_ends = np.append(window_starts, len(is_cue))[1:]
    is_sampled = (
        np.add.reduceat(forms[0], window_starts) >> 32
    ) % _CLEAN_EXCERPT_SAMPLE_INTERVAL == 0
    is_selected = np.logical_or.reduceat(is_cue, window_starts) | (
        is_sampled & ~is_toxic[tokens.text_index[window_starts]]
    )

    excerpts = {"text": [], "spans": []}
    for start, end in zip(
        window_starts[is_selected], window_ends[is_selected], strict=True
    ):
        text_index = tokens.text_index[start]
        base_offset = tokens.starts[start]
        char_starts, char_ends = (
            tokens.starts[start:end] - base_offset,
            tokens.ends[start:end] - base_offset,
        )
        cue_runs = (
            zip(*find_true_runs(is_cue[start:end]), strict=True)
            if is_toxic[text_index]
            else []
        )
        excerpt_start = base_offset - tokens.characters.offsets[text_index]
        excerpts["text"].append(
            texts[text_index][excerpt_start : excerpt_start + char_ends[-1]]
        )
        excerpts["spans"].append(
            [
                ("toxic", char_starts[run_start], char_ends[run_end - 1])
                for run_start, run_end in cue_runs
            ]
        )
    return excerpts
