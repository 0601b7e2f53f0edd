from random import Random

import numpy as np
import pytest

from skyherald.llm import quality_classifier as classifier
from skyherald.llm.samples import sample_labelled_texts
from tests.llm.support import collect_by_doc_id, generate_text, table, make_texts_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng):
    words = generate_text(rng, rng.randint(20, 300)).split()
    repeated_words = [word for word in words[:20] for _ in range(8)]
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(repeated_words)]
    )


def test_classifies_held_out_texts_accurately(spark):
    rng = Random(0)
    true_labels = [int(rng.random() < 0.8) for _ in range(500)]
    docs = make_texts_df(
        spark,
        [
            (
                generate_text(rng, rng.randint(20, 900))
                if is_high_quality
                else generate_low_quality_text(rng)
            )
            for is_high_quality in true_labels
        ],
    )
    model = classifier.fit_quality_model(
        docs,
        table(
            spark, [*enumerate(true_labels[:300]), (301, 7), (302, None)], LABEL_SCHEMA
        ),
    )
    scored = collect_by_doc_id(
        classifier.score_quality(docs, model), "score", "predicted"
    )
    assert (
        np.mean(
            [predicted for _, predicted in scored[300:]] == np.array(true_labels[300:])
        )
        >= 0.98
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for score, predicted in scored
    )


def test_nbsvm_computes_smoothed_log_count_ratios():
    ngram_ids = [np.array(ngrams) for ngrams in ([1, 2], [1, 2], [1, 3], [2], [1, 2])]
    model = classifier.fit_nbsvm(ngram_ids, np.array([1, 1, 1, 0, 0]), cost=1.0)
    assert model.ratios[1:4] == pytest.approx(
        [np.log((4 / 7) / (2 / 5)), np.log((3 / 7) / (3 / 5)), 0]
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 2)).astype(np.float32)
    labels = np.sign(features @ [1, -1] + 0.5 + rng.normal(size=60))

    def objective(candidates):
        margins = labels * (candidates[:, :2] @ features.T + candidates[:, 2:])
        return (candidates**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    weights, bias = classifier.dual_coordinate_descent(
        [np.arange(2)] * 60, features, labels, 2, cost=1.0
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 1), (1, 1)], 1), ([(0, 0)], 0)]
)
def test_single_class_or_empty_labels_give_constant_predictions(
    spark, labels, predicted
):
    docs = make_texts_df(spark, ["some words", None, ""])
    model = classifier.fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert (
        collect_by_doc_id(classifier.score_quality(docs, model), "predicted")
        == [predicted] * 3
    )


def test_sample_is_bounded_stratified_and_deterministic(spark):
    texts = [f"text {doc_id:05}" for doc_id in range(3000)] + [
        "copy",
        "copy",
        "disputed",
        "y" * 9000,
    ]
    labels = [
        *((doc_id, int(doc_id >= 10)) for doc_id in range(3000)),
        (3000, 0),
        (3001, 0),
        (3003, 0),
    ]
    docs, labels = make_texts_df(spark, texts), table(
        spark, [*labels, (3002, 0), (3002, 1), (None, 0)], LABEL_SCHEMA
    )
    sample_options = {
        "id_col": "doc_id",
        "text_col": "text",
        "label_col": "quality",
        "max_rows": 100,
    }
    sample, repartitioned_sample, char_limited_sample = (
        sorted(
            sample_labelled_texts(
                df, labels, max_chars=max_chars, **sample_options
            ).collect()
        )
        for df, max_chars in (
            (docs, 10_000),
            (docs.repartition(5), 10_000),
            (docs, 400),
        )
    )
    assert sample == repartitioned_sample and 90 <= len(sample) <= 100
    assert sorted(row.text for row in sample if row.label == 0) == ["copy", *texts[:10]]
    assert sum(row.weight for row in sample if row.label == 1) == pytest.approx(2991)
    assert 0 < sum(len(row.text) for row in char_limited_sample) <= 400
