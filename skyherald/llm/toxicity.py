"""Clause-level toxicity scoring with a weighted finite-state grammar.

The grammar is fixed. The corpus-specific parts are learned from labels: additional insults and their
stems, in any language, and the calibration that maps abuse features to a toxicity probability.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate, column
from skyherald.llm.logistic import calibrate, predict_probabilities
from skyherald.llm.samples import sample_labelled_texts
from skyherald.llm.tokens import LETTER, Tokens, WordTable, distinct
from skyherald.llm.toxicity_grammar import (
    KIND_BY_MARKER,
    WORD_CLASSES,
    build_clause_grammar,
)
from skyherald.sources.scratch import materialize_with_metrics

STEM_LENGTHS = range(3, 9)

# An insult must be over MIN_LIFT times as frequent in toxic texts, with a log-likelihood ratio >= MIN_EVIDENCE nats.
MIN_LIFT = 4
MIN_EVIDENCE = 3.0
_FULL_STRENGTH_LIFT = 20

# Prior coefficients for the intercept, the maximum clause weight and the log-scaled abuse per word.
_CALIBRATION_PRIOR = (-4.5, 3.0, 1.5)
_CLASSES = ("word", *WORD_CLASSES)
_SCHEMA = "score double, clauses array<struct<kind: string, start: bigint, end: bigint, weight: double>>"


class ClauseMatcher:
    """Match abusive clauses. `insults` extends the lexicon with words and stems ("stem*") of strength up to 1."""

    def __init__(self, insults: Mapping[str, float]):
        lexicon = {word: ("insult", strength) for word, strength in insults.items()}
        lexicon |= {
            word: (name, 1.0)
            for name, words in WORD_CLASSES.items()
            for word in words.split()
        }
        tokens = Tokens([word.removesuffix("*") for word in lexicon])
        hashes = tokens.hash_spans(tokens.origins[:-1], tokens.origins[1:] - 1)
        entry_ids = np.arange(1, len(lexicon) + 1)
        is_stem = np.array([word.endswith("*") for word in lexicon])
        self.insults = dict(insults)
        self._words = WordTable(hashes[~is_stem], entry_ids[~is_stem])
        self._stems = WordTable(hashes[is_stem], entry_ids[is_stem])
        self._entries = [("word", 0.0), *lexicon.values()]
        self._classes = np.array(
            [_CLASSES.index(name) for name, _ in self._entries], np.uint8
        )
        self._grammar = build_clause_grammar()

    def match(self, texts: list[str]) -> tuple[list[list[tuple]], np.ndarray]:
        """Return each text's abusive clauses and its features: maximum clause weight and log-scaled abuse per word."""
        tokens = Tokens(texts)
        entry_ids = self._look_up(tokens)
        classes = self._classes[entry_ids]
        follows_stop = np.roll(classes == _CLASSES.index("stop"), 1)
        boundaries = np.append(
            np.flatnonzero(tokens.starts_line | follows_stop), len(tokens)
        )
        # The grammar only accepts clauses with an insult or violence token, so skip all other clauses.
        trigger_indices = np.flatnonzero(
            (classes == _CLASSES.index("insult"))
            | (classes == _CLASSES.index("violence"))
        )
        candidates = np.unique(np.searchsorted(boundaries, trigger_indices, "right"))
        clauses = [[] for _ in texts]
        for token_start, token_end in zip(
            boundaries[candidates - 1].tolist(),
            boundaries[candidates].tolist(),
            strict=True,
        ):
            clause_entries = map(
                self._entries.__getitem__, entry_ids[token_start:token_end].tolist()
            )
            weight, marker = self._grammar.best_match(clause_entries, KIND_BY_MARKER)
            if weight:
                text_index = tokens.owners[token_start]
                start, end = (
                    np.array([tokens.starts[token_start], tokens.ends[token_end - 1]])
                    - tokens.origins[text_index]
                )
                clauses[text_index].append((KIND_BY_MARKER[marker], start, end, weight))
        weights = [
            [weight for *_, weight in text_clauses] or [0.0] for text_clauses in clauses
        ]
        n_words = np.bincount(
            tokens.owners[tokens.kinds == LETTER], minlength=len(texts)
        )
        weight_per_word = np.array(list(map(sum, weights))) / np.maximum(n_words, 50)
        return clauses, np.column_stack(
            [list(map(max, weights)), np.log1p(100 * weight_per_word)]
        )

    def _look_up(self, tokens: Tokens) -> np.ndarray:
        """Return each token's lexicon entry id, matching the whole word first and falling back to the longest stem."""
        unique_indices, inverse_indices = distinct(tokens.hashes)
        starts = tokens.starts[unique_indices]
        ends = tokens.ends[unique_indices]
        entry_ids = self._words[tokens.hashes[unique_indices]]
        for length in reversed(STEM_LENGTHS):
            unmatched = np.flatnonzero((entry_ids == 0) & (ends - starts >= length))
            entry_ids[unmatched] = self._stems[
                tokens.hash_spans(starts[unmatched], starts[unmatched] + length)
            ]
        return entry_ids[inverse_indices]


@dataclass(frozen=True)
class ToxicityModel:
    """A clause matcher and its calibration. Defaults to the built-in English lexicon, which needs no labels."""

    matcher: ClauseMatcher = field(default_factory=lambda: ClauseMatcher({}))
    calibration: np.ndarray = field(
        default_factory=lambda: np.array(_CALIBRATION_PRIOR)
    )

    def score(self, texts: list[str]) -> dict:
        clauses, features = self.matcher.match(texts)
        return {
            "score": predict_probabilities(features, self.calibration),
            "clauses": clauses,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 10_000,
    max_chars: int = 32_000_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Learn up to `max_insults` lexicon entries and fit the calibration on texts from `sample_labelled_texts`.

    The sample has at most `max_rows` texts and `max_chars` characters, and stays on the executors.
    Labels other than 0 and 1 are ignored. If there are no labels, the result is the default model.
    """
    binary_labels = labels.filter(column(label_col).cast("int").isin(0, 1))
    sample = sample_labelled_texts(
        docs,
        binary_labels,
        id_col=id_col,
        text_col=text_col,
        label_col=label_col,
        max_rows=max_rows,
        max_chars=max_chars,
    ).withColumn("label", F.col("label").cast("int"))
    ranked_insults = (
        mine_insults(sample)
        .orderBy(F.desc("evidence"), "entry")
        .select("entry", "strength")
    )
    matcher = ClauseMatcher(dict(ranked_insults.take(max_insults)))
    features = annotate(
        sample,
        "text",
        lambda texts: {"evidence": list(matcher.match(texts)[1])},
        "evidence array<double>",
    )
    rows = features.selectExpr(
        "evidence[0]", "evidence[1]", "label", "weight"
    ).collect()
    training_data = np.array(sorted(rows), float).reshape(-1, 4)
    return ToxicityModel(
        matcher,
        calibrate(
            training_data[:, :2],
            training_data[:, 2],
            training_data[:, 3],
            _CALIBRATION_PRIOR,
        ),
    )


def mine_insults(labelled_texts: DataFrame) -> DataFrame:
    """Find words and stems in `text` associated with `label` 1, and return their entry, strength and evidence.

    Occurrences are deduplicated by their neighbouring words, so duplicate texts and lines do not inflate
    the counts. A stem is kept only if no single next letter accounts for most of its toxic occurrences.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    context_expr = "(word, i) -> struct(word, xxhash64(get(words, i - 1), get(words, i + 1)) AS context)"
    occurrences = (
        labelled_texts.select("label", words.alias("words"))
        .selectExpr("label", f"inline(transform(words, {context_expr}))")
        .distinct()
    )
    word_counts, totals = materialize_with_metrics(
        occurrences.groupBy("word").agg(
            F.expr("sum(label) AS toxic"), F.expr("sum(1 - label) AS clean")
        ),
        "words",
        words="count(*)",
        toxic="nvl(sum(toxic), 0)",
        clean="nvl(sum(clean), 0)",
    )
    sum_exprs = [F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean")]
    stem_counts = (
        word_counts.select("*", F.explode(F.lit(list(STEM_LENGTHS))).alias("n"))
        .filter("length(word) >= n")
        .groupBy(
            F.expr("left(word, n) || '*' AS entry"), F.expr("substr(word, n + 1, 1)")
        )
        .agg(*sum_exprs)
        .groupBy("entry")
        .agg(*sum_exprs, F.expr("max(toxic) AS main_branch"))
        .filter("2 * main_branch <= toxic")
    )
    base_odds = (totals["toxic"] + 1) / (totals["clean"] + 1)
    lift = (F.col("toxic") / base_odds + 1) / (F.col("clean") + 1)
    strength = F.least(F.log(float(_FULL_STRENGTH_LIFT), lift), F.lit(1.0))
    is_significant = _log_likelihood_ratio(base_odds) > math.log(totals["words"] + 1)
    return (
        word_counts.withColumnRenamed("word", "entry")
        .union(stem_counts.drop("main_branch"))
        .withColumn("evidence", _log_likelihood_ratio(MIN_LIFT * base_odds))
        .filter(is_significant & (F.col("evidence") >= MIN_EVIDENCE))
        .select("entry", strength.alias("strength"), "evidence")
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add each full text's abusive `clauses`, its toxicity `score` and `predicted`, 1 if score >= `threshold`.

    Clauses end at sentence punctuation and line breaks. Each has a kind, start and end code point
    offsets, and a weight. Null, empty and clean texts have no abusive clauses and get the same low score.
    """
    scored = annotate(docs, text_col, model.score, _SCHEMA)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _log_likelihood_ratio(odds: float) -> Column:
    """Return the one-sided log-likelihood ratio that the odds of `toxic` to `clean` occurrences exceed `odds`."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    expected_rate = odds / (1 + odds)
    observed_rate = toxic / (toxic + clean)
    clean_term = F.when(
        clean > 0, clean * F.log((1 - observed_rate) / (1 - expected_rate))
    ).otherwise(0)
    return F.when(
        observed_rate > expected_rate,
        toxic * F.log(observed_rate / expected_rate) + clean_term,
    ).otherwise(0)
