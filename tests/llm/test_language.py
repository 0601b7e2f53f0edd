from random import Random

import pytest

from skyherald.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    generate_text,
    table,
    make_texts_df,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, "s")
        for doc_id, lang in enumerate(["aa"] * 60 + ["bb", "cc"] * 8)
    ]
    edge_case_rows = [
        rows[0],
        (100, None, "aa", None),
        (101, "ung", None, None),
        (None, "ung", "zz", None),
    ]
    return fit_language_model(table(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA))


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = Random(1)
    cases = [
        (generate_text(rng, num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (3, 8, 100, 20_000)
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_texts_df(spark, [text for text, _ in cases]), model),
        "lang_pred",
        "score",
    )
    assert model.languages == sorted(SYLLABLES)
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    segments = [
        ("aa", "kari tomu senpa"),
        ("bb", "schung eiber lichach ökeit zust berung"),
        ("cc", "дани кора мету"),
    ]
    text = " 😀 ".join(segment for _, segment in segments) + "."
    (row,) = identify_languages(make_texts_df(spark, [text]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.5, abs=0.05))


def test_unknown_word_inherits_language_from_context(model):
    spans_by_doc = model.label(
        ["kari tomu qwq senpa loni", "schung eiber qwq lichach zust"]
    )["spans"].to_pylist()
    assert [[span["lang"] for span in spans] for spans in spans_by_doc] == [
        ["aa"],
        ["bb"],
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_texts_df(spark, [None, "", " \n", "12 + 3 😀", "́"]), model
    )
    assert (
        collect_by_doc_id(result_df, "lang_pred", "score", "spans")
        == [("und", 0.0, [])] * 5
    )


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = table(spark, [(1, "some words", None, None)], DOCUMENTS_SCHEMA)
    assert collect_by_doc_id(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]
