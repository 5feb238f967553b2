"""Detect personal data (PII) with four validated regex patterns and a conditional random field (CRF) over word shapes.

The patterns have high precision but limited recall. The tagger is trained on a small labelled dataset to detect other
likely personal data, such as a local phone number, a mistyped card number or a name after a title.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trackwarden.llm.batches import apply_text_udf, concat_ranges
from trackwarden.llm.crf import Chains, Crf, fit_crf
from trackwarden.llm.spans import (
    SPANS_SCHEMA,
    PatternRule,
    Span,
    sort_spans,
    redact,
    add_non_overlapping_spans,
)
from trackwarden.llm.tagging import Tokens, hash_features, sample_training_examples
from trackwarden.llm.words import RollingHasher, combined
from trackwarden.operators.frames import create_local_df

_ANNOTATION_PATTERN = re.compile(r"\[(\w+) ([^\]]+)]")
_MAX_DIGITS = 20

# English, German, French and Spanish honorifics. They share a feature, so a few training examples generalize to all.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora"
)


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


# Every pattern runs in linear time on any input. To ensure this, the email pattern also consumes words without a
# domain, which its validator then rejects, and the IP pattern never starts matching inside a number.
PATTERNS = (
    PatternRule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda m: bool(m[1]),
    ),
    PatternRule("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    PatternRule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    PatternRule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
_PATTERN_PREFILTER = re.compile("[0-9@]")


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF tagger with BIO labels: 0 is outside (O), and kind k uses 2k+1 for begin (B) and 2k+2 for inside (I).

    A linear-chain CRF does not model span length, so a small weight for a word accumulates when a line repeats it
    hundreds of times. A span over `max_span_tokens`, twice the longest training span, is such an artifact but may still
    contain real personal data. Its line is decoded again with that limit on every span. Spans may be adjacent, but one
    starting after the oversized span's first token needs a B label, as in training. All resulting spans are reported.
    """

    kinds: Sequence[str]
    crf: Crf
    max_span_tokens: int

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from the most likely label sequence for each text."""
        tokens = Tokens(texts, across_marks=True)
        features = _extract_features(tokens)
        labels = self.crf.best_labels(features, tokens.chains)
        first_tokens, last_tokens = self._ends(tokens, labels)
        lengths = last_tokens - first_tokens + 1
        if (too_long := lengths > self.max_span_tokens).any():
            inside_tokens = concat_ranges(
                first_tokens[too_long] + 1, lengths[too_long] - 1
            )
            line_ids = np.cumsum(tokens.opens_line)
            retry_tokens = np.flatnonzero(np.isin(line_ids, line_ids[inside_tokens]))
            features, chains = [
                template[retry_tokens] for template in features
            ], Chains(tokens.opens_line[retry_tokens])
            continues_span = self._goes_on
            can_start = ~np.outer(
                np.isin(retry_tokens, inside_tokens), continues_span.diagonal()
            )
            # The decoder must not avoid the cost of an extra span by leaving an oversized span's first token untagged
            # if it is more likely personal data than not, or its last token if that holds for both.
            boundaries = np.searchsorted(
                retry_tokens, [first_tokens[too_long], last_tokens[too_long]]
            )
            can_start[boundaries, 0] = np.logical_or.accumulate(
                self.crf.marginals(features, chains)[boundaries, 0] >= 0.5
            )
            labels[retry_tokens] = self.crf.best_bounded_labels(
                features, chains, continues_span, can_start, self.max_span_tokens
            )
            first_tokens, last_tokens = self._ends(tokens, labels)
        kind_ids = (labels - 1) // 2
        spans_by_text = tokens.spans(
            [self.kinds[kind_id] for kind_id in kind_ids[first_tokens]],
            first_tokens,
            last_tokens,
        )
        return [
            [_include_leading_punctuation(text, span) for span in spans]
            for text, spans in zip(texts, spans_by_text, strict=True)
        ]

    @property
    def _goes_on(self) -> np.ndarray:
        """Boolean matrix of the (previous label, label) transitions that continue a span."""
        prev_label, label = np.indices(self.crf.transitions.shape)
        return (prev_label > 0) & (label == prev_label + prev_label % 2)

    def _ends(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last token of each span."""
        continues_span = self._goes_on[tokens.before(labels), labels]
        return np.flatnonzero((labels > 0) & ~continues_span), np.flatnonzero(
            (labels > 0) & ~np.roll(continues_span, -1)
        )


def train_personal_data_tagger(
    examples: DataFrame,
    max_rows: int = 10_000,
    max_characters: int = 500_000,
    penalty: float = 0.1,
) -> PersonalDataTagger:
    """Train a tagger on a DataFrame of `text` and labelled `spans` of arbitrary kinds.

    Training uses a deterministic sample of at most `max_rows` examples and `max_characters` characters. Examples
    without text and spans containing a null are skipped. A tagger trained without any spans detects nothing.
    """
    texts, annotations = sample_training_examples(examples, max_rows, max_characters)
    kinds = sorted({kind for spans in annotations for kind, _, _ in spans})
    tokens = Tokens(texts, across_marks=True)
    labels = np.zeros(len(tokens.starts), np.int64)
    max_span_length = 0
    for text_index, spans in enumerate(annotations):
        for kind, start, end in spans:
            span_labels = labels[tokens.touched_by(text_index, start, end)]
            span_labels[:1] = 2 * kinds.index(kind) + 1
            span_labels[1:] = 2 * kinds.index(kind) + 2
            max_span_length = max(max_span_length, len(span_labels))
    crf = fit_crf(
        _extract_features(tokens), tokens.chains, labels, 2 * len(kinds) + 1, penalty
    )
    return PersonalDataTagger(kinds, crf, 2 * max_span_length)


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Add the `spans` of personal data found in each full `text`, sorted by start offset. Does not shuffle.

    Every match of `PATTERNS` is a span. Tagger spans that overlap no pattern match are added with kinds such as
    `likely_phone`. Null or empty text has no spans. Rows are processed independently, so duplicates are kept and
    empty input returns no rows. An existing `spans` column is replaced, and other columns pass through.
    """
    return docs.withColumn(
        "spans", apply_text_udf(partial(_find_spans, tagger=tagger), SPANS_SCHEMA)
    )


def redact_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Replace each span detected by `find_personal_data` with its kind, keeping all rows. See `spans.redact`."""
    return redact(docs, partial(_find_spans, tagger=tagger))


def parse_annotated_examples(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a labelled DataFrame from a few lines with inline annotations, e.g. `Ask Dr. [name Ann Lee] first.`"""
    return create_local_df(
        spark, map(_parse_annotated_line, lines), f"text string, spans {SPANS_SCHEMA}"
    )


def load_starter_examples(spark: SparkSession) -> DataFrame:
    """Load the labelled examples bundled with the library. Extend them with examples from your own corpus."""
    lines = (
        (files("trackwarden.llm") / "data" / "personal_data_examples.txt")
        .read_text("utf-8")
        .splitlines()
    )
    return parse_annotated_examples(
        spark, (line for line in lines if line and not line.startswith("# "))
    )


def _parse_annotated_line(line: str) -> tuple[str, list[Span]]:
    text, spans, position = "", [], 0
    for match in _ANNOTATION_PATTERN.finditer(line):
        text += line[position : match.start()] + match[2]
        spans.append((match[1], len(text) - len(match[2]), len(text)))
        position = match.end()
    return text + line[position:], spans


def _find_spans(texts: Sequence[str], tagger: PersonalDataTagger) -> list[list[Span]]:
    return [
        add_non_overlapping_spans(
            _find_pattern_spans(text),
            [(f"likely_{kind}", start, end) for kind, start, end in tagger_spans],
        )
        for text, tagger_spans in zip(texts, tagger.spans(texts), strict=True)
    ]


def _find_pattern_spans(text: str) -> list[Span]:
    if not _PATTERN_PREFILTER.search(text):
        return []
    return sort_spans(span for rule in PATTERNS for span in rule.spans(text))


def _include_leading_punctuation(text: str, span: Span) -> Span:
    """Extend a span to include a leading plus sign or area code parenthesis, since tokens start at a letter or digit."""
    kind, start, end = span
    prev_char = text[start - 1 : start]
    return (
        kind,
        start - (prev_char == "+" or (prev_char == "(" and ")" in text[start:end])),
        end,
    )


def _extract_features(tokens: Tokens) -> list[np.ndarray]:
    """Extract shape and word features for each token and its neighbours. The shape of `Ann.81@mail.org` is `Xx.d@x.x`."""
    shapes = tokens.shapes
    starts = tokens.starts
    ends = tokens.ends
    run_starts = np.flatnonzero(np.diff(shapes, prepend=np.uint32(0)))
    shape = RollingHasher(shapes[run_starts])(
        np.searchsorted(run_starts, starts), np.searchsorted(run_starts, ends)
    )

    def count_per_token(symbol: str) -> np.ndarray:
        token_indices = np.searchsorted(
            ends, positions := np.flatnonzero(shapes == ord(symbol)), "right"
        )
        in_token = positions >= np.append(starts, len(shapes))[token_indices]
        return np.bincount(token_indices[in_token], minlength=len(starts))

    n_digits = count_per_token("d")
    shape_with_digit_count = combined(shape, np.minimum(n_digits, _MAX_DIGITS))
    char_flags = combined(
        count_per_token("@") > 0,
        count_per_token(".") > 0,
        n_digits > 0,
        2 * n_digits > ends - starts,
    )
    word = tokens.words()
    prev_word = tokens.before(word)
    follows_title = np.isin(prev_word, Tokens([_TITLES]).words())
    return hash_features(
        shape,
        shape_with_digit_count,
        char_flags,
        combined(shape, shapes[starts - 1]),
        combined(shape_with_digit_count, tokens.before(shape_with_digit_count)),
        combined(shape_with_digit_count, tokens.after(shape_with_digit_count)),
        word,
        combined(shape, prev_word),
        combined(shape, prev_word, tokens.before(prev_word)),
        combined(shape, tokens.after(word)),
        combined(shape, follows_title, tokens.before(follows_title)),
    )
