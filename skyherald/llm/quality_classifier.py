"""Text quality classification with a linear support vector machine on naive Bayes features (NBSVM).

Each binary n-gram feature is scaled by its log-count ratio between high- and low-quality texts
(Wang and Manning, "Baselines and Bigrams", 2012). The hinge loss is minimised by dual coordinate
descent (Hsieh et al., 2008), and cross-validated margins are calibrated into probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate, column
from skyherald.llm.logistic import calibrate, predict_probabilities
from skyherald.llm.samples import sample_labelled_texts
from skyherald.llm.tokens import Tokens, hash_to_buckets, combine_hashes

FEATURE_BITS = 20

_MIN_TEXTS_PER_NGRAM = 3
_CALIBRATION_FOLDS = 4
_MAX_EPOCHS = 100
_TOLERANCE = 0.02
_CALIBRATION_PRIOR = (0.0, 3.0)


@dataclass(frozen=True)
class NbSvm:
    """Linear SVM whose features are the L2-normalised log-count `ratios` of a text's n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, doc_ngrams: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                self.weights[ngrams] @ _build_feature_vector(ngrams, self.ratios)
                + self.bias
                for ngrams in doc_ngrams
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    machine: NbSvm
    calibration: np.ndarray

    def score(self, texts: list[str]) -> dict:
        margins = self.machine.margins(_to_numpy_rows(_extract_ngrams(texts)))
        return {"score": predict_probabilities(margins[:, None], self.calibration)}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 8_000,
    max_chars: int = 24_000_000,
    cost: float = 4.0,
) -> QualityModel:
    """Train a quality model on at most `max_rows` texts and `max_chars` characters from `sample_labelled_texts`.

    Labels other than 0 and 1 are ignored. If there are no labels, every text scores 0.5.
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
    )
    features = annotate(
        sample,
        "text",
        lambda texts: {"ngrams": _extract_ngrams(texts)},
        "ngrams array<int>",
    )
    training_data = (
        features.selectExpr("place", "CAST(label AS int)", "weight", "ngrams")
        .toArrow()
        .sort_by("place")
    )
    doc_ngrams = _to_numpy_rows(training_data["ngrams"].combine_chunks())
    targets = training_data["label"].to_numpy()
    folds = np.argsort(np.argsort(targets, kind="stable")) % _CALIBRATION_FOLDS
    calibration = np.array(_CALIBRATION_PRIOR)
    if np.bincount(targets, minlength=2).min() >= _CALIBRATION_FOLDS:
        margins = np.zeros(len(targets))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = folds == fold
            margins[held_out] = fit_nbsvm(
                doc_ngrams[~held_out], targets[~held_out], cost
            ).margins(doc_ngrams[held_out])
        calibration = calibrate(
            margins[:, None],
            targets,
            training_data["weight"].to_numpy(),
            _CALIBRATION_PRIOR,
        )
    return QualityModel(fit_nbsvm(doc_ngrams, targets, cost), calibration)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`, 1 if score >= `threshold`.

    Null and blank texts have no n-grams, so they all get the same score, determined by the model's bias.
    """
    scored = annotate(docs, text_col, model.score, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_nbsvm(
    doc_ngrams: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> NbSvm:
    """Fit an NBSVM on each document's distinct n-gram feature indices and its 0/1 label."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for ngrams, label in zip(doc_ngrams, labels, strict=True):
        counts[label][ngrams] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_TEXTS_PER_NGRAM
    smoothed = counts[:, is_frequent] + 1
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    ratios[is_frequent] = np.log(positive_probs / negative_probs)
    indices = [ngrams[is_frequent[ngrams]] for ngrams in doc_ngrams]
    values = [_build_feature_vector(ngrams, ratios) for ngrams in indices]
    return NbSvm(
        ratios,
        *dual_coordinate_descent(indices, values, 2.0 * labels - 1, len(ratios), cost),
    )


def dual_coordinate_descent(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus `cost` times the total hinge loss."""
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(indices)
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(indices)).tolist():
            sign = float(signs[row])
            gradient = sign * (float(weights[indices[row]] @ values[row]) + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices[row]] += step * sign * values[row]
                bias += step * sign
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _extract_ngrams(texts: list[str]) -> pa.ListArray:
    """Return each text's distinct hashed n-grams: token unigrams and bigrams, and shape bigrams and trigrams.

    Each shape also encodes whether the token repeats the previous one, which generalises to unseen words.
    """
    tokens = Tokens(texts)
    token_hashes = tokens.hashes
    prev_hashes = tokens.shifted(tokens.hashes, -1)
    shapes = tokens.shapes() * np.uint64(2) + (token_hashes == prev_hashes)
    shape_bigrams = combine_hashes(shapes, tokens.shifted(shapes, -1))
    ngram_hashes = (
        token_hashes,
        combine_hashes(token_hashes, prev_hashes),
        shape_bigrams,
        combine_hashes(shape_bigrams, tokens.shifted(shapes, -2)),
    )
    indices = np.stack(
        [hash_to_buckets(hashes, FEATURE_BITS) for hashes in ngram_hashes],
        dtype=np.int32,
    )
    doc_ngrams = [
        np.sort(part, axis=None)
        for part in np.split(indices, tokens.offsets[1:-1], axis=1)
    ]
    return pa.array(
        [ngrams[np.diff(ngrams, prepend=-1) > 0] for ngrams in doc_ngrams],
        pa.list_(pa.int32()),
    )


def _to_numpy_rows(list_array: pa.ListArray) -> np.ndarray:
    return list_array.to_numpy(zero_copy_only=False)


def _build_feature_vector(ngrams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[ngrams]
    return values / (np.sqrt(values @ values) or 1)
