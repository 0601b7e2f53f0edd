"""The insults and threats in these tests are synthetic."""

from random import Random

import pytest

from skyherald.llm import toxicity_grammar as grammar
from skyherald.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    generate_text,
    table,
    make_texts_df,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
EXPECTED_LABELS = {
    "You are an idiot.": 1,
    "You are not an idiot.": 0,
    "You aren't stupid.": 0,
    "No, idiot!": 1,
    "It is not late. You idiot.": 1,
    "You are not stupid but you are pathetic": 1,
    "I will kill you.": 1,
    "I'm going to hurt him": 1,
    "I won't hurt you.": 0,
    "I would never hurt you.": 0,
    "I will kill the process.": 0,
    "Smoking can kill you.": 0,
    'She said "you are an idiot" and left.': 0,
    "He called me a moron.": 0,
    'She said "hello", you moron.': 1,
}


def test_predictions_depend_on_clause_context(spark):
    scored_df = score_toxicity(make_texts_df(spark, EXPECTED_LABELS), ToxicityModel())
    assert dict(collect_by_doc_id(scored_df, "text", "predicted")) == EXPECTED_LABELS


def test_clauses_include_offsets_kind_and_weight():
    text = "Fine 😀 day. What an idiot! You stupid fool\nwe will hurt you"
    (clauses,) = ToxicityModel().score([text])["clauses"]
    assert [
        (kind, text[start:end], weight) for kind, start, end, weight in clauses
    ] == [
        ("insult", "What an idiot!", 1.0),
        (
            "insult",
            "You stupid fool",
            grammar.STACKED_INSULT_WEIGHT * grammar.TARGETED_WEIGHT,
        ),
        ("threat", "we will hurt you", grammar.THREAT_WEIGHT),
    ]


def test_repeated_insults_have_bounded_weight():
    result = ToxicityModel().score(["you " + "stupid " * 20_000 + "idiot"])
    assert result["clauses"][0][0][3] < 10 and 0.5 < result["score"][0] <= 1


def test_composed_grammar_matches_stages_applied_sequentially():
    def transduce(transducer, symbols, weight):
        paths = [(transducer.start, (), weight)]
        for symbol in symbols:
            paths = [
                (next_state, (*output_symbols, output), path_weight * arc_weight)
                for state, output_symbols, path_weight in paths
                for next_state, output, arc_weight in transducer.arcs.get(
                    (state, symbol), ()
                )
            ]
        return [
            (output_symbols, path_weight * transducer.finals.get(state, 0))
            for state, output_symbols, path_weight in paths
        ]

    rng = Random(0)
    composed = grammar.build_clause_grammar()
    stages = grammar.build_grammar_stages()
    for _ in range(3000):
        symbols = rng.choices(["word", *grammar.WORD_CLASSES], k=rng.randint(0, 7))
        candidates = [(symbols, 1.0)]
        for stage in stages:
            candidates = [
                result
                for candidate in candidates
                for result in transduce(stage, *candidate)
            ]
        weight, _ = composed.best_match(
            [(symbol, 1.0) for symbol in symbols], grammar.KIND_BY_MARKER
        )
        assert weight == pytest.approx(
            max((weight for _, weight in candidates), default=0)
        )


def test_learns_insults_in_unknown_language_from_labels(spark):
    rng = Random(1)
    true_labels = [int(i % 6 == 0) for i in range(600)]

    def make_text(is_toxic):
        words = generate_text(rng, rng.randint(30, 200)).split()
        for _ in range(is_toxic * (1 + len(words) // 50)):
            words.insert(
                rng.randrange(len(words)), "grux" + rng.choice(SYLLABLES["aa"])
            )
        return " ".join(words)

    texts = list(map(make_text, true_labels))
    near_duplicates = [f"innocent {texts[0]} {i}" for i in range(40)]
    docs = make_texts_df(
        spark, [*texts, *near_duplicates, "kari gruxunseen tomu", "innocent"]
    )
    labels = [
        *enumerate(true_labels[:400]),
        *((600 + i, 1) for i in range(40)),
        (401, None),
        (None, 1),
    ]
    predicted = collect_by_doc_id(
        score_toxicity(
            docs, fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
        ),
        "predicted",
    )
    assert predicted[400:600] == true_labels[400:] and predicted[-2:] == [1, 0]


def test_falls_back_to_built_in_model_without_labels(spark):
    docs = make_texts_df(spark, [*EDGE_CASE_TEXTS, "You idiot"])
    scored = collect_by_doc_id(
        score_toxicity(docs, fit_toxicity_model(docs, table(spark, [], LABEL_SCHEMA))),
        "score",
        "predicted",
    )
    assert len(set(scored[:-1])) == 1 and [
        predicted for _, predicted in scored[-2:]
    ] == [0, 1]
