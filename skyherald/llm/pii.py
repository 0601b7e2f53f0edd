"""Detect and mask personally identifiable information (PII).

Regexes with validation detect well-formed e-mail addresses, IP addresses, card numbers and international
phone numbers. A conditional random field over word shapes detects PII that has no fixed format or fails
validation: names, street addresses, identity numbers, local phone numbers and mistyped or concatenated
numbers.
"""

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate, iter_blocks, column, sanitize_text
from skyherald.llm.crf import Batch, Crf, Features, fit_crf
from skyherald.llm.tokens import (
    LETTER,
    Tokens,
    WordTable,
    hash_to_buckets,
    combine_hashes,
    distinct,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional trailing groups let a partial match consume its characters, which keeps the search linear.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_FEATURE_BITS = 17
_MIN_WORD_COUNT = 3
_BATCH_CHARS = 8_000
_TRAINING_PARAMS = {
    "rate": 0.3,
    "transition_rate": 0.15,
    "decay": 0.002,
    "head_start": 7.0,
}
_SCHEMA = "pii_spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>, masked string"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger with BIO labels: 0 is non-PII, 2k + 1 begins a span of `kinds[k]` and 2k + 2 continues it."""

    kinds: list[str]
    known_words: WordTable
    crf: Crf

    def tag(self, texts: list[str]) -> list[list[Span]]:
        tokens = Tokens(texts)
        labels = self.crf.best_labels(
            _extract_features(tokens, self.known_words), tokens.offsets
        )
        kind_ids = (labels + 1) // 2
        is_continuation = (
            (labels > 0)
            & (labels % 2 == 0)
            & (tokens.shifted(kind_ids, -1) == kind_ids)
        )
        first_idx = np.flatnonzero((labels > 0) & ~is_continuation)
        last_idx = np.flatnonzero((labels > 0) & ~tokens.shifted(is_continuation, 1))
        spans_by_text = [[] for _ in texts]
        for first, last, text_idx in zip(
            first_idx, last_idx, tokens.owners[first_idx], strict=True
        ):
            start = tokens.starts[first] - tokens.origins[text_idx]
            end = tokens.ends[last] - tokens.origins[text_idx]
            spans_by_text[text_idx].append(
                Span(self.kinds[kind_ids[first] - 1], int(start), int(end), False)
            )
        return spans_by_text


def fit_pii_tagger(
    examples: DataFrame,
    *,
    max_rows: int = 5_000,
    max_example_chars: int = 1_000,
    epochs: int = 4,
) -> PiiTagger:
    """Train a tagger on `text` and `spans` (kind, start, end) columns, e.g. from `generate_synthetic_examples`.

    Up to `max_rows` examples are sampled by hash from those no longer than `max_example_chars`.
    Null spans mean that a text contains no PII. A tagger trained on no examples detects nothing.
    """
    is_valid_span = "span -> span.kind IS NOT NULL AND span.start < span.end"
    rows = (
        examples.select(
            sanitize_text("text").alias("text"),
            F.expr(f"filter(spans, {is_valid_span}) AS spans"),
        )
        .filter(F.length("text") <= max_example_chars)
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_rows)
    )
    kinds = sorted({span.kind for row in rows for span in row.spans or ()})
    tokens = Tokens([row.text for row in rows])
    words, counts = np.unique(tokens.hashes[tokens.kinds == LETTER], return_counts=True)
    common_words = words[counts >= _MIN_WORD_COUNT]
    known_words = WordTable(common_words, np.arange(len(common_words)) + 1)
    blocks = iter_blocks([len(row.text) for row in rows], _BATCH_CHARS)
    batches = [
        _build_training_batch(rows[block], kinds, known_words) for block in blocks
    ]
    crf = fit_crf(
        batches, 2**_FEATURE_BITS, 2 * len(kinds) + 1, epochs=epochs, **_TRAINING_PARAMS
    )
    return PiiTagger(kinds, known_words, crf)


def find_pii(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add `pii_spans` for each full text, and a `masked` copy with each span replaced by `[KIND]`.

    Offsets are in code points, end exclusive. Spans are sorted by kind (regex kinds first), then start.
    All regex matches (`by_pattern`) are kept; tagger spans are added unless they duplicate one.
    Overlapping spans share one mask. Null and empty texts have no spans. `masked` is null for texts
    without spans, to avoid sending unchanged text back to the JVM.
    """
    kind_ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }

    def detect_and_mask(texts: list[str]) -> dict:
        spans_by_text = []
        for text, tagger_spans in zip(texts, tagger.tag(texts), strict=True):
            matches = find_pattern_spans(text)
            new_spans = [
                span
                for span in tagger_spans
                if not any(_is_duplicate_span(span, spans) for spans in matches)
            ]
            spans_by_text.append(
                sorted(
                    sum(matches, new_spans),
                    key=lambda span: (kind_ranks[span.kind], span.start),
                )
            )
        return {
            "pii_spans": spans_by_text,
            "masked": list(map(_mask_spans, texts, spans_by_text)),
        }

    return annotate(docs, text_col, detect_and_mask, _SCHEMA)


def mask_pii(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Mask PII in `text_col`, leaving null texts and all other columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    masked_row = F.col("row").withField(
        f"`{text_col}`", F.coalesce("masked", F.col("row")[text_col])
    )
    return find_pii(nested_df, tagger).select(masked_row.alias("row")).select("row.*")


def find_pattern_spans(text: str) -> list[list[Span]]:
    """Return the valid leftmost regex matches for each kind in `PATTERN_KINDS`; invalid ones are not retried."""
    emails = _EMAIL_PATTERN.finditer(text) if "@" in text else ()
    matches = (
        (match for match in emails if match[1]),
        (
            match
            for match in _IP_PATTERN.finditer(text)
            if match[1] and all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        [Span(kind, *match.span(), True) for match in hits]
        for kind, hits in zip(PATTERN_KINDS, matches)
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_duplicate_span(span: Span, matches: list[Span]) -> bool:
    """Return whether `span` is contained in one of the sorted `matches` or overlaps one of the same kind."""
    last = bisect_left(matches, span.end, key=lambda match: match.start) - 1
    if last < 0 or matches[last].end <= span.start:
        return False
    return (
        matches[last].kind == span.kind
        or matches[last].start <= span.start < span.end <= matches[last].end
    )


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _extract_features(tokens: Tokens, known_words: WordTable) -> Features:
    """Extract word-shape n-gram and known-word features, computing them once per distinct context window."""
    shapes = tokens.shapes()
    words = known_words[tokens.hashes]
    shape = {offset: tokens.shifted(shapes, offset) for offset in range(-2, 4)}
    word = {offset: tokens.shifted(words, offset) for offset in range(-2, 3)}
    unique_idx, inverse = distinct(combine_hashes(*shape.values(), *word.values()))
    shape, word = (
        {offset: values[unique_idx] for offset, values in context.items()}
        for context in (shape, word)
    )
    templates = (
        (shape[0],),
        (shape[-1], shape[0]),
        (shape[0], shape[1]),
        (shape[-2], shape[-1], shape[0]),
        (shape[-1], shape[0], shape[1]),
        (shape[0], shape[1], shape[2]),
        (shape[1], shape[2], shape[3]),
        (word[0], shape[0]),
        (word[-1], shape[0]),
        (word[1], shape[0]),
        (word[-2], shape[-1], shape[0]),
        (word[2], shape[1], shape[0]),
    )
    hashes = np.concatenate(
        [
            combine_hashes(*parts, template_id)
            for template_id, parts in enumerate(templates)
        ]
    )
    return Features(
        hash_to_buckets(hashes, _FEATURE_BITS),
        np.tile(np.arange(len(unique_idx)), len(templates)),
        inverse,
    )


def _build_training_batch(
    rows: Sequence, kinds: list[str], known_words: WordTable
) -> Batch:
    tokens = Tokens([row.text for row in rows])
    labels = np.zeros(len(tokens), int)
    for row, text_start in zip(rows, tokens.origins):
        for span in row.spans or ():
            bounds = text_start + np.clip([span.start, span.end], 0, len(row.text))
            first, stop = np.searchsorted(tokens.starts, bounds)
            labels[first:stop] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(first, stop) > first)
            )
    return Batch(_extract_features(tokens, known_words), labels, tokens.offsets)
