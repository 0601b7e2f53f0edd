from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text, table

CONFLICTING_COLUMN_NAMES = (
    "kept",
    "ratio",
    "fingerprint",
    "id",
    "row",
    "masked",
    "size",
    "copies",
    "copy",
    "document",
    "token_ids",
)


def make_documents_df(spark, rows):
    return table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer):
    rng = Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 100), "aa", "large") for doc_id in range(10, 50)
    ]
    original_text = generate_text(rng, 400)
    # The email address is synthetic.
    rows = [
        (1, f"{original_text} jo@example.org", "aa", "a-small"),
        (2, f"{original_text.upper()}  JO@example.org", "aa", "a-small"),
        (3, "again " * 400, "aa", "a-small"),
        (4, None, None, None),
    ]
    make_documents_df(spark, rows + clean_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = tokenizer.decode(pa.array([row.token_ids for row in result])).to_pylist()
    copy_counts = Counter(
        (row.doc_id, text.decode()) for row, text in zip(result, decoded)
    )
    assert copy_counts.pop((1, f"{original_text} [EMAIL]")) == 3
    assert (
        set(copy_counts) < {row[:2] for row in clean_rows}
        and set(copy_counts.values()) == {1}
        and len(copy_counts) > 25
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_and_preserve_unrelated_columns(
    spark, with_siblings, name
):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(Random(1), 80)] * 2]
    rows = [
        *((min(i, 11), text, None, "s") for i, text in enumerate(texts)),
        (None, "x", None, None),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )

    def check_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        result_df = stage(spark, docs, "")
        assert not stage(spark, docs.limit(0), "").collect()
        if stage is corpus_pipeline.encode_tokens:
            assert result_df.filter("n_tokens = size(token_ids)").count() == len(rows)
        else:
            assert result_df.dtypes == docs.dtypes
            assert set() < set(result_df.collect()) <= set(docs.collect())

    with_siblings(check_stage)
