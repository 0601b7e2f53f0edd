"""Test that all document operators handle nulls, duplicates, column name conflicts and empty tables."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyherald.llm import (
    bpe,
    compression,
    language,
    mixing,
    pii,
    quality_classifier,
    simhash,
    toxicity,
)
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text, table


def _make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )


OPERATORS = {
    "encode": lambda docs, tokenizer, _: bpe.encode(docs, tokenizer, with_decoded=True),
    "identify_languages": lambda docs, *_: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "near_duplicate_groups": lambda docs, *_: simhash.near_duplicate_groups(docs),
    "find_pii": lambda docs, _, tagger: pii.find_pii(docs, tagger),
    "score_quality": lambda docs, *_: quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_model(docs, _make_labels(docs))
    ),
    "score_toxicity": lambda docs, *_: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, _make_labels(docs))
    ),
    "plan_mix": lambda docs, *_: mixing.plan_mix(
        docs, mixing.cyclic_weights((5, 2, 1))
    ),
    "apply_quality_rules": lambda docs, *_: compression.apply_quality_rules(docs),
}
INTERNAL_COLUMN_NAMES = (
    "id",
    "row",
    "label",
    "weight",
    "draw",
    "origin",
    "place",
    "words",
    "root",
    "a.b",
)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_column_conflicts_and_empty_input(
    spark, tokenizer, tagger, with_siblings, name
):
    rows = [
        (doc_id, text, "aa", "s")
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(Random(0), 180_000)]
        )
    ]
    rows += [
        rows[3],
        (3, "same id", "bb", "t"),
        (None, "no id", None, None),
        (None, None, None, None),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)

    def check_operator(name):
        baseline_df = OPERATORS[name](docs, tokenizer, tagger)
        added_columns = [
            column for column in baseline_df.columns if column not in docs.columns
        ]
        expected = baseline_df.select("doc_id", *added_columns).collect()
        assert Counter(row.doc_id for row in expected) == Counter(
            row[0] for row in rows
        )

        conflicting_columns = [
            F.lit("extra").alias(column)
            for column in (*map(str.upper, added_columns), *INTERNAL_COLUMN_NAMES)
        ]
        with_conflicts_df = OPERATORS[name](
            docs.select("*", *conflicting_columns), tokenizer, tagger
        )
        assert Counter(
            map(repr, with_conflicts_df.select("doc_id", *added_columns).collect())
        ) == Counter(map(repr, expected))

        empty_df = OPERATORS[name](docs.limit(0), tokenizer, tagger)
        assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()

    with_siblings(check_operator)


def test_invalid_utf8_decodes_to_replacement_characters(spark, tokenizer):
    docs = spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.encode(docs, tokenizer, with_decoded=True).select("decoded").first()[0]
        == "a�b".encode()
    )
