"""Batched linear-chain conditional random fields over hashed features.

See Lafferty et al., "Conditional Random Fields" (2001). The recurrences iterate over positions, and
each step is vectorized across all sequences.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyherald.llm.blocks import lengths_to_offsets, positions_within_runs

_LOG_ZERO = -1e9


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each step is a slice and needs no padding."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        bounds = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        )
        self._positions = positions_within_runs(lengths)
        self._slots = bounds[self._positions] + np.repeat(length_ranks, lengths)
        self._bounds = bounds.tolist()

    def steps(self, backwards: bool = False):
        """Yield (previous, current) slices into the packed array for each position after the first."""
        bounds = self._bounds
        positions = range(1, len(self._bounds) - 1)
        for position in reversed(positions) if backwards else positions:
            prev_start, start, stop = bounds[position - 1 : position + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (previous, current) packed indices of all adjacent token pairs."""
        successors = np.flatnonzero(self._positions)
        return self._slots[successors - 1], self._slots[successors]

    def pack(self, values: np.ndarray) -> np.ndarray:
        token_idx = np.empty_like(self._slots)
        token_idx[self._slots] = np.arange(len(token_idx))
        return values.take(token_idx, axis=0)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        return packed.take(self._slots, axis=0)


@dataclass(frozen=True)
class Features:
    """Sparse features: feature id `numbers[i]` belongs to item `owners[i]`, and token t maps to item `items[t]`."""

    numbers: np.ndarray
    owners: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class Batch:
    """A batch of training sequences. Sequence i spans tokens `offsets[i]:offsets[i + 1]`."""

    features: Features
    labels: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with feature-label weights, label transition weights and a bias (`head_start`) for label 0."""

    weights: np.ndarray
    transitions: np.ndarray
    head_start: float = 0.0

    def item_scores(self, features: Features) -> np.ndarray:
        scores = _sum_rows(self.weights, features.numbers, features.owners)
        scores[:, 0] += self.head_start
        return scores

    def marginals(self, features: Features, offsets: np.ndarray) -> np.ndarray:
        """Compute each token's marginal label probabilities using the forward-backward algorithm."""
        sequences = PackedSequences(offsets)
        _, forward, backward = self._sweep(features, sequences)
        forward *= backward
        return sequences.unpack(_normalise_rows(forward))

    def best_labels(self, features: Features, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding.

        If label 0 leads by more than any two transitions could offset, every optimal path uses it.
        Such tokens split a sequence into independent segments, so long runs of them need few steps.
        """
        scores = self.item_scores(features)
        transitions = self.transitions
        max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_fixed = (scores[:, :1] >= scores + max_gains).all(axis=1)
        scores[is_fixed, 1:] = _LOG_ZERO
        is_ambiguous = np.pad(~is_fixed[features.items], 1)
        token_idx = np.flatnonzero(
            is_ambiguous[:-2] | is_ambiguous[1:-1] | is_ambiguous[2:]
        )
        segment_starts = np.flatnonzero(
            (np.diff(token_idx, prepend=-2) > 1) | np.isin(token_idx, offsets)
        )
        segments = PackedSequences(np.append(segment_starts, len(token_idx)))
        labels = np.zeros(len(features.items), int)
        labels[token_idx] = segments.unpack(
            self._viterbi(scores[segments.pack(features.items[token_idx])], segments)
        )
        return labels

    def gradients(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active feature ids and the negative log-likelihood gradients for their weights and the transitions."""
        features = batch.features
        sequences = PackedSequences(batch.offsets)
        emissions, forward, backward = self._sweep(features, sequences)
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[
            sequences.pack(batch.labels)
        ]
        token_grads = sequences.unpack(_normalise_rows(forward * backward) - one_hot)
        active_ids, inverse_idx = np.unique(features.numbers, return_inverse=True)
        item_grads = _sum_rows(token_grads, np.arange(len(token_grads)), features.items)
        prev, curr = sequences.neighbours()
        exp_transitions = np.exp(self.transitions)
        messages = (emissions * backward)[curr]
        messages /= (forward[prev] @ exp_transitions * messages).sum(
            axis=1, keepdims=True
        )
        transition_grads = (
            exp_transitions * (forward[prev].T @ messages)
            - one_hot[prev].T @ one_hot[curr]
        )
        return (
            active_ids,
            _sum_rows(item_grads, features.owners, inverse_idx),
            transition_grads,
        )

    def _viterbi(self, scores: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        for prev, curr in sequences.steps():
            best_incoming = (scores[prev, :, None] + self.transitions).max(axis=1)
            scores[curr] += best_incoming - best_incoming[:, :1]
        labels = scores.argmax(axis=1)
        for prev, curr in sequences.steps(backwards=True):
            labels[prev] = (scores[prev] + self.transitions.T[labels[curr]]).argmax(
                axis=1
            )
        return labels

    def _sweep(
        self, features: Features, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-token emissions and forward and backward messages, rescaled at each step to avoid underflow."""
        scores = self.item_scores(features)
        item_emissions = _normalise_rows(
            np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -40))
        )
        emissions = item_emissions.take(sequences.pack(features.items), axis=0)
        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev, curr in sequences.steps():
            message = forward[curr]
            message *= forward[prev].dot(exp_transitions)
            message /= message.dot(ones)
        for prev, curr in sequences.steps(backwards=True):
            message = (emissions[curr] * backward[curr]).dot(exp_transitions.T)
            np.divide(message, message.dot(ones), out=backward[prev])
        return emissions, forward, backward


def fit_crf(
    batches: Sequence[Batch],
    n_features: int,
    n_labels: int,
    *,
    epochs: int,
    rate: float,
    transition_rate: float,
    decay: float,
    head_start: float = 0.0,
) -> Crf:
    """Fit a CRF by maximum conditional likelihood using AdaGrad, with L2 `decay` on active feature weights.

    `head_start` biases the model so that tokens unlike any in the training data get label 0.
    """
    weights, transitions = (
        np.zeros((n_rows, n_labels), np.float32) for n_rows in (n_features, n_labels)
    )
    crf = Crf(weights, transitions, head_start)
    weight_accumulator = np.ones_like(crf.weights)
    transition_accumulator = np.ones_like(crf.transitions)
    for batch in [batch for batch in batches if len(batch.labels)] * epochs:
        active_ids, weight_grads, transition_grads = crf.gradients(batch)
        weight_grads += decay * crf.weights[active_ids]
        weight_accumulator[active_ids] += weight_grads**2
        transition_accumulator += transition_grads**2
        crf.weights[active_ids] -= (
            rate * weight_grads / np.sqrt(weight_accumulator[active_ids])
        )
        crf.transitions[:] -= (
            transition_rate * transition_grads / np.sqrt(transition_accumulator)
        )
    return crf


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= matrix.dot(np.ones((matrix.shape[1], 1), matrix.dtype))
    return matrix


def _sum_rows(
    matrix: np.ndarray, row_idx: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Sum `matrix[row_idx]` by `group_ids`, one column at a time to avoid materializing the full array."""
    sums = [np.bincount(group_ids, values[row_idx]) for values in matrix.T]
    return np.stack(sums, axis=1, dtype=np.float32)
