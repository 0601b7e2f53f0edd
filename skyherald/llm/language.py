"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) scores each word's affixes, character n-grams and lexicon entry, with a
transition cost for switching language. Labels are only available per document, so it is trained on
synthetic code-switched sequences built by concatenating runs of words from those documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyherald.llm.blocks import (
    BLOCK_SIZE,
    annotate,
    iter_blocks,
    lengths_to_offsets,
    positions_within_runs,
)
from skyherald.llm.crf import Batch, Crf, Features, fit_crf
from skyherald.llm.samples import sample_labelled_texts
from skyherald.llm.tokens import (
    Tokens,
    WordTable,
    hash_to_buckets,
    combine_hashes,
    distinct,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
_PREFIX, _SUFFIX, _LEXICON = 1, 2, 3
_LEXICON_MIN_COUNT = 3
_PURITY_LEVELS = 5

_BATCH_CHARS = 60_000
_SEQUENCE_WORDS = 64
_MEAN_RUN_WORDS = 16

_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: WordTable
    crf: Crf

    def label(self, texts: list[str]) -> dict:
        tokens = Tokens(texts)
        word_idx = np.flatnonzero(tokens.has_letter() & bool(self.languages))
        offsets = np.searchsorted(word_idx, tokens.offsets)
        text_idx = tokens.owners[word_idx]
        marginals = self.crf.marginals(
            _extract_features(tokens, word_idx, self.lexicon), offsets
        )
        expected_counts = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T], axis=1
        )
        names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(offsets)
        predicted = marginals.argmax(axis=1)
        first_idx = np.flatnonzero(
            np.diff(predicted, prepend=-1) | np.diff(text_idx, prepend=-1)
        )
        last_idx = np.append(first_idx, len(word_idx))[1:] - 1
        text_starts = tokens.origins[text_idx[first_idx]]
        starts = tokens.starts[word_idx[first_idx]] - text_starts
        ends = tokens.ends[word_idx[last_idx]] - text_starts
        spans = pa.StructArray.from_arrays(
            [names.take(predicted[first_idx]), starts, ends], ["lang", "start", "end"]
        )
        return {
            "lang_pred": names.take(
                np.where(
                    word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_idx, offsets).astype(np.int32), spans
            ),
        }


def fit_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 4_000,
    max_chars: int = 3_000_000,
    epochs: int = 2,
) -> LanguageModel:
    """Train on at most `max_rows` texts and `max_chars` characters, drawn by `sample_labelled_texts`."""
    sample_df = sample_labelled_texts(
        docs,
        docs,
        id_col=id_col,
        text_col=text_col,
        label_col=lang_col,
        max_rows=max_rows,
        max_chars=max_chars,
    )
    rows = sorted(
        sample_df.selectExpr("place", "text", "CAST(label AS string)").collect()
    )
    languages = sorted({row.label for row in rows})
    texts = [row.text for row in rows]
    labels = np.array([languages.index(row.label) for row in rows], int)
    runs, run_labels = _shuffle_word_runs(texts, labels)
    blocks = list(
        iter_blocks(
            [len(run) for run in runs], min(_BATCH_CHARS, sum(map(len, runs)) // 16 + 1)
        )
    )
    lexicon = _build_lexicon(
        [(runs[block], run_labels[block]) for block in blocks], len(languages)
    )
    batches = [
        _build_training_batch(runs[block], run_labels[block], lexicon)
        for block in blocks
    ]
    crf = fit_crf(
        batches,
        2**_FEATURE_BITS,
        max(len(languages), 1),
        epochs=epochs,
        rate=0.1,
        transition_rate=0.5,
        decay=0.01,
    )
    return LanguageModel(languages, lexicon, crf)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` (lang, start, end in code points), computed over each full text.

    The prediction is the language with the highest expected word count, and the score is its fraction of
    all words; ties are broken by language name. Null texts and texts without letters get `und`, a score
    of zero and no spans, as do all texts if the model had no training data.
    """
    block_size = BLOCK_SIZE * 16 // max(len(model.languages), 8)
    return annotate(docs, text_col, model.label, _SCHEMA, block_size)


def _extract_features(
    tokens: Tokens, word_idx: np.ndarray, lexicon: WordTable
) -> Features:
    """Extract features for the tokens at `word_idx`, computing them once per distinct word."""
    unique_idx, inverse = distinct(tokens.hashes[word_idx])
    starts = tokens.starts[word_idx[unique_idx]]
    ends = tokens.ends[word_idx[unique_idx]]
    word_ids = np.arange(len(unique_idx))
    features = [
        (
            combine_hashes(lexicon[tokens.hashes[word_idx[unique_idx]]], _LEXICON),
            word_ids,
        )
    ]
    for length in _AFFIX_LENGTHS:
        prefixes = tokens.hash_spans(starts, np.minimum(starts + length, ends))
        suffixes = tokens.hash_spans(np.maximum(ends - length, starts), ends)
        features += [
            (combine_hashes(prefixes, _PREFIX, length), word_ids),
            (combine_hashes(suffixes, _SUFFIX, length), word_ids),
        ]
    for length in _GRAM_LENGTHS:
        counts = np.maximum(ends - starts - length + 1, 0)
        ngram_starts = np.repeat(starts, counts) + positions_within_runs(counts)
        features.append(
            (
                tokens.hash_spans(ngram_starts, ngram_starts + length),
                np.repeat(word_ids, counts),
            )
        )
    feature_ids = np.concatenate(
        [hash_to_buckets(hashes, _FEATURE_BITS) for hashes, _ in features]
    )
    return Features(feature_ids, np.concatenate([ids for _, ids in features]), inverse)


def _shuffle_word_runs(
    texts: list[str], labels: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Split the texts into random-length runs of words and return the shuffled runs with their labels."""
    rng, runs, run_counts = np.random.default_rng(0), [], []
    for text in texts:
        words = text.split()
        run_starts = [
            0,
            *np.flatnonzero(rng.random(len(words)) < 1 / _MEAN_RUN_WORDS) + 1,
        ]
        runs += [
            " ".join(words[start:stop])
            for start, stop in zip(run_starts, [*run_starts[1:], None])
        ]
        run_counts.append(len(run_starts))
    order = rng.permutation(len(runs))
    return [runs[i] for i in order], np.repeat(labels, run_counts)[order]


def _build_lexicon(
    batches: list[tuple[list[str], np.ndarray]], n_languages: int
) -> WordTable:
    """Map each frequent word to its dominant language and purity (how exclusive it is to that language)."""
    occurrences = [(np.zeros(0, np.uint64), np.zeros(0, int))]
    for runs, labels in batches:
        tokens = Tokens(runs)
        is_word = tokens.has_letter()
        occurrences.append((tokens.hashes[is_word], labels[tokens.owners[is_word]]))
    hashes, labels = map(np.concatenate, zip(*occurrences))
    vocabulary, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    pair_keys, pair_counts = np.unique(
        inverse * n_languages + labels, return_counts=True
    )
    word_ids, language_ids = np.divmod(pair_keys, max(n_languages, 1))
    frequencies = pair_counts / np.bincount(labels)[language_ids]
    top_idx = np.lexsort((-frequencies, word_ids))[
        lengths_to_offsets(np.bincount(word_ids))[:-1]
    ]
    purity = (
        (
            frequencies[top_idx]
            / np.bincount(word_ids, frequencies)
            * (_PURITY_LEVELS - 1)
        )
        .round()
        .astype(int)
    )
    is_common = counts >= _LEXICON_MIN_COUNT
    return WordTable(
        vocabulary[is_common],
        (language_ids[top_idx] * _PURITY_LEVELS + purity + 1)[is_common],
    )


def _build_training_batch(
    runs: list[str], labels: np.ndarray, lexicon: WordTable
) -> Batch:
    tokens = Tokens(runs)
    word_idx = np.flatnonzero(tokens.has_letter())
    offsets = np.append(np.arange(0, len(word_idx), _SEQUENCE_WORDS), len(word_idx))
    return Batch(
        _extract_features(tokens, word_idx, lexicon),
        labels[tokens.owners[word_idx]],
        offsets,
    )
