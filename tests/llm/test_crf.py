from itertools import pairwise, product

import numpy as np
import pytest

from skyherald.llm.crf import Batch, Crf, Features
from skyherald.llm.tokens import Tokens

OFFSETS = np.array([0, 3, 3, 9, 10, 16, 18])
NUM_LABELS = 3


def make_random_crf_case(seed, head_start=0.0):
    rng = np.random.default_rng(seed)
    item_indices = np.arange(OFFSETS[-1])
    weights, transitions = (
        rng.normal(size=(num_rows, NUM_LABELS)).astype(np.float32)
        for num_rows in (12, NUM_LABELS)
    )
    features = Features(
        rng.integers(12, size=2 * len(item_indices)),
        np.tile(item_indices, 2),
        item_indices,
    )
    return Crf(2 * weights, transitions, head_start), features


def score_all_paths(crf, features):
    """For each sequence, yield a mapping from every possible label path to its score."""
    for emissions in np.split(crf.item_scores(features).astype(float), OFFSETS[1:-1]):
        yield {
            path: sum(emissions[range(len(path)), path])
            + sum(float(crf.transitions[pair]) for pair in pairwise(path))
            for path in product(range(NUM_LABELS), repeat=len(emissions))
            if path
        } or {(): 0.0}


@pytest.mark.parametrize(("seed", "head_start"), list(product(range(8), (0.0, 4.0))))
def test_viterbi_matches_brute_force(seed, head_start):
    crf, features = make_random_crf_case(seed, head_start)
    expected = [
        label
        for path_scores in score_all_paths(crf, features)
        for label in max(path_scores, key=path_scores.get)
    ]
    assert crf.best_labels(features, OFFSETS).tolist() == expected


@pytest.mark.parametrize("seed", range(3))
def test_marginals_match_brute_force(seed):
    crf, features = make_random_crf_case(seed)
    expected = []
    for path_scores in score_all_paths(crf, features):
        exp_scores = np.exp(list(path_scores.values()))
        expected += list(
            np.tensordot(
                exp_scores / exp_scores.sum(),
                np.eye(NUM_LABELS)[np.array(list(path_scores), int)],
                1,
            )
        )
    np.testing.assert_allclose(crf.marginals(features, OFFSETS), expected, atol=1e-5)


def test_gradients_match_finite_differences():
    crf, features = make_random_crf_case(0)
    labels = np.random.default_rng(1).integers(NUM_LABELS, size=OFFSETS[-1])

    def compute_loss():
        sequences = zip(score_all_paths(crf, features), np.split(labels, OFFSETS[1:-1]))
        return sum(
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(gold_path)]
            for path_scores, gold_path in sequences
        )

    active_features, weight_grads, transition_grads = crf.gradients(
        Batch(features, labels, OFFSETS)
    )
    cases = (crf.weights, (active_features[2], 1), weight_grads[2, 1]), (
        crf.transitions,
        (0, 2),
        transition_grads[0, 2],
    )
    for params, index, grad in cases:
        params[index] += 0.01
        loss_plus = compute_loss()
        params[index] -= 0.02
        assert (loss_plus - compute_loss()) / 0.02 == pytest.approx(grad, abs=2e-3)
        params[index] += 0.01


def test_tokens_preserve_offsets_and_hash_consistently_across_batches():
    texts = ["Héllo,  wórld 42x!", "", "😀 HÉLLO"]
    tokens = Tokens(texts)
    spans = zip(
        tokens.owners,
        tokens.starts - tokens.origins[tokens.owners],
        tokens.ends - tokens.starts,
    )
    token_texts = [
        texts[text_index][start : start + length] for text_index, start, length in spans
    ]
    assert token_texts == ["Héllo", ",", "wórld", "42", "x", "!", "😀", "HÉLLO"]
    assert tokens.hashes[0] == tokens.hashes[-1] == Tokens(["héllo"]).hashes[0]
    assert tokens.shifted(np.arange(1, 9), 2).tolist() == [3, 4, 5, 6, 0, 0, 0, 0]
    assert tokens.shifted(np.arange(1, 9), -1).tolist() == [0, 1, 2, 3, 4, 5, 0, 7]
