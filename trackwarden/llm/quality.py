"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy from the agreement
between rules alone, and a document is scored by the posterior probability that it is good. A single unreliable rule
therefore cannot filter out a document that the other rules label as good.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from trackwarden.llm.batches import apply_text_udf, with_struct_fields
from trackwarden.llm.words import (
    Characters,
    Words,
    combined,
    is_whitespace,
    find_true_runs,
    shape_of,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_letters",
    "n_capitals",
    "n_words_with_letter",
    "n_distinct_words",
)

# Hard filter: reject documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

BAD, GOOD, ABSTAIN = range(3)

# Smoothing pseudocounts, indexed by class and vote.
_VOTE_PSEUDOCOUNTS = np.array([[1.0, 0.1, 1.0], [0.1, 1.0, 1.0]])
_TERMINAL_PUNCTUATION = tuple(mark.encode() for mark in ".!?\"')”»。")


@dataclass(frozen=True)
class LabellingRule:
    """A rule defined by two SQL predicates. Votes bad if `bad` holds, else good if `good` holds, else abstains."""

    name: str
    good: str = "false"
    bad: str = "false"

    @property
    def vote(self) -> Column:
        return expr(
            f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


_MEAN_WORD_LENGTH = "try_divide(word_chars, n_words)"
_SYMBOLS_PER_WORD = "try_divide(n_symbols, n_words)"
_LETTER_RATIO = "try_divide(n_letters, word_chars)"
_UPPERCASE_RATIO = "try_divide(n_capitals, n_letters)"
_ALPHA_WORD_RATIO = "try_divide(n_words_with_letter, n_words)"
_DISTINCT_WORD_RATIO = "try_divide(n_distinct_words, n_words)"
_TERMINATED_LINE_RATIO = "try_divide(n_closed_lines, n_lines)"
_DUPLICATE_LINE_RATIO = "try_divide(n_dup_lines, n_lines)"
_REPEATED_WORD_RATIO = "try_divide(n_repeat_words, n_words)"

# Low-quality text takes many forms, each of which passes most checks. One failed check is therefore enough for a
# bad vote, while a good vote requires several checks to pass together.
RULES = (
    LabellingRule(
        "sentences",
        good=f"{_LETTER_RATIO} >= 0.9 AND {_UPPERCASE_RATIO} <= 0.2 AND {_TERMINATED_LINE_RATIO} >= 0.7",
    ),
    LabellingRule(
        "varied_wording",
        good=f"{_DISTINCT_WORD_RATIO} >= 0.2 AND {_REPEATED_WORD_RATIO} <= 0.25 AND {_SYMBOLS_PER_WORD} <= 0.05",
    ),
    LabellingRule("too_short", bad="n_words < 20"),
    LabellingRule("odd_word_length", bad=f"{_MEAN_WORD_LENGTH} NOT BETWEEN 3 AND 10"),
    LabellingRule("many_symbols", bad=f"{_SYMBOLS_PER_WORD} > 0.1"),
    LabellingRule("few_letters", bad=f"{_LETTER_RATIO} < 0.8"),
    LabellingRule("shouting", bad=f"{_UPPERCASE_RATIO} > 0.5"),
    LabellingRule("few_real_words", bad=f"{_ALPHA_WORD_RATIO} < 0.7"),
    LabellingRule("poor_vocabulary", bad=f"{_DISTINCT_WORD_RATIO} < 0.15"),
    LabellingRule("open_lines", bad=f"{_TERMINATED_LINE_RATIO} < 0.3"),
    LabellingRule("repeated_lines", bad=f"{_DUPLICATE_LINE_RATIO} > 0.3"),
    LabellingRule("repeated_phrases", bad=f"{_REPEATED_WORD_RATIO} > 0.25"),
)


@dataclass(frozen=True)
class LabelModel:
    """Generative model of rule votes, assumed conditionally independent given a document's class (`BAD` or `GOOD`).

    Attributes:
        class_shares: The prior probability of each class.
        vote_chances: The conditional probability of each vote, indexed by class, rule and vote.
    """

    rules: Sequence[LabellingRule]
    class_shares: np.ndarray
    vote_chances: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.class_shares[:, None, None] * self.vote_chances[:, :, :ABSTAIN]
        rule_accuracies = (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(
            axis=(0, 2)
        )
        return {
            rule.name: accuracy
            for rule, accuracy in zip(self.rules, rule_accuracies.tolist(), strict=True)
        }

    @property
    def posterior(self) -> Column:
        """The posterior probability that a document is good."""
        log_odds = lit(math.log(self.class_shares[GOOD] / self.class_shares[BAD]))
        for rule, log_ratios in zip(
            self.rules,
            np.log(self.vote_chances[GOOD] / self.vote_chances[BAD]),
            strict=True,
        ):
            log_odds += lit(log_ratios.tolist())[rule.vote]
        return 1 / (1 + exp(-log_odds))


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` counts for each full `text` without a shuffle, replacing columns with the same names.

    Blank lines are ignored. `n_dup_lines` counts duplicates of an earlier line, and `n_repeat_words` counts the
    words covered by any 8-gram that occurs more than once. All counts are 0 for null or empty text.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
        ),
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabellingRule] = RULES, iterations: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, without ground-truth labels.

    Only the count of each distinct vote pattern is collected to the driver, so at most 3 ** len(rules) rows. EM is
    initialised from the majority vote, which determines which class is good. Pseudocounts that favour correct
    votes keep every estimate above 0 and fully determine the model when the input is empty.
    """
    patterns = sorted(
        signals.groupBy(array(*(rule.vote for rule in rules)).alias("votes"))
        .count()
        .collect()
    )
    votes = np.eye(3)[
        np.array([row.votes for row in patterns], int).reshape(-1, len(rules))
    ]
    doc_counts = np.array([row["count"] for row in patterns])

    log_joint = votes[:, :, :ABSTAIN].sum(axis=1)
    for _ in range(iterations):
        class_counts = doc_counts[:, None] * np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        class_priors = (class_counts.sum(axis=0) + 1) / (doc_counts.sum() + 2)
        vote_counts = (
            np.einsum("pc,prv->crv", class_counts, votes)
            + _VOTE_PSEUDOCOUNTS[:, None, :]
        )
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        log_joint = np.log(class_priors) + np.einsum(
            "prv,crv->pc", votes, np.log(vote_probs)
        )
    return LabelModel(rules, class_priors, vote_probs)


def score_quality(
    signals: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality` (the probability that a row is good) and the `base_failed` and `kept` flags.

    A row is kept if it does not match `BASE_FAILED` and its quality is at least `threshold`; null or empty text is
    never kept. Duplicate rows each count in the fit and get the same result, and empty input gives empty output.
    Existing columns with these three names are replaced; all others pass through.
    """
    scored = signals.withColumns(
        {"quality": model.posterior, "base_failed": expr(BASE_FAILED)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _compute_signals(texts: Sequence[str]) -> list[dict]:
    encoded = [text.encode() for text in texts]
    columns = _word_counts(Words(encoded)) | _character_counts(Characters(texts))
    rows = np.column_stack(list(columns.values())).tolist()
    return [
        dict(zip(columns, row, strict=True)) | _line_counts(text)
        for row, text in zip(rows, encoded, strict=True)
    ]


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_index[selector], minlength=len(words.counts))

    starts = words.window_starts(REPEAT_WINDOW)
    window_keys = combined(
        words.hash_of(starts, starts + REPEAT_WINDOW), words.text_index[starts]
    )
    _, inverse, occurrences = np.unique(
        window_keys, return_inverse=True, return_counts=True
    )
    in_repeat = np.zeros(len(words.hashes), bool)
    in_repeat[starts[occurrences[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True

    word_keys = combined(words.hashes, words.text_index)
    order = np.argsort(word_keys)
    distinct = order[np.diff(word_keys[order], prepend=np.uint64(0)) != 0]
    return {
        "n_words": words.counts,
        "n_repeat_words": count_per_text(in_repeat),
        "n_distinct_words": count_per_text(distinct),
    }


def _character_counts(characters: Characters) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, characters.offsets[:-1], dtype=np.int64)

    shapes = characters.mapped(
        lambda character: "#" if character in SYMBOLS else shape_of(character)
    )
    in_word = ~is_whitespace(characters.points)
    is_uppercase = shapes == ord("X")
    is_letter = is_uppercase | (shapes == ord("x"))
    word_starts, _ = find_true_runs(in_word)
    return {
        "word_chars": count_per_text(in_word),
        "n_symbols": count_per_text(shapes == ord("#")),
        "n_letters": count_per_text(is_letter),
        "n_capitals": count_per_text(is_uppercase),
        "n_words_with_letter": characters.count_per_text(
            word_starts[np.logical_or.reduceat(is_letter, word_starts)]
        ),
    }


def _line_counts(text: bytes) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_closed_lines": sum(
            line.rstrip().endswith(_TERMINAL_PUNCTUATION) for line in lines
        ),
    }
