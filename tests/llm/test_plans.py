import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyherald.llm import plans


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("plan", "table", "is_right", "fold"),
    [
        (plans.document_languages, "documents", "lang_pred = lang", (0, 5)),
        (plans.quality_scores, "labels", "predicted = quality", (2, 4)),
        (plans.toxicity_scores, "labels", "predicted = toxic", (0, 5)),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path, texts, plan, table, is_right, fold
):
    scored_df = plan(spark, sample_dir).cache()
    held_out_by_id = {
        doc_id: zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in texts
    }
    assert dict(scored_df.select("doc_id", "held_out").collect()) == held_out_by_id
    evaluation_df = scored_df.filter("held_out").join(
        plans.read_table(spark, sample_dir, table), "doc_id"
    )
    assert evaluation_df.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.95

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id in texts if held_out_by_id[doc_id]]
    )
    for table_name, corrupted_labels in (
        ("documents", {"lang": "xx"}),
        ("labels", {"quality": 0, "toxic": 1}),
    ):
        overrides = {
            column: F.when(is_held_out, value).otherwise(F.col(column))
            for column, value in corrupted_labels.items()
        }
        plans.read_table(spark, sample_dir, table_name).withColumns(
            overrides
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert sorted(plan(spark, str(tmp_path)).collect()) == sorted(scored_df.collect())


def test_token_checksums(spark, sample_dir, texts, tokenizer):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), token_ids in zip(
            texts.items(), tokenizer.encode(list(texts.values())).to_pylist()
        )
    ]
    assert sorted(
        map(tuple, plans.token_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)


def test_pii_spans_match_counts_and_checksums(spark, sample_dir):
    rows = plans.personal_data(spark, sample_dir).collect()
    pattern_only_rows = [
        row for row in rows if row.spans.count(":") == 2 * sum(row[1:5])
    ]
    assert any(row.spans for row in pattern_only_rows) and len(
        pattern_only_rows
    ) > 0.95 * len(rows)
    assert all(
        row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        for row in pattern_only_rows
    )


def test_exact_duplicates_share_a_component(spark, sample_dir, texts):
    rows = (
        plans.near_duplicates(spark, sample_dir)
        .filter("fingerprint RLIKE '^[0-9a-f]{16}$'")
        .collect()
    )
    assert len(rows) == len(texts) > len(set(texts.values()))
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.token_round_trip,
        plans.personal_data,
        plans.toxicity_scores,
        plans.quality_verdicts,
    ],
)
def test_per_document_plans_use_one_udf_pass_and_no_shuffle(spark, sample_dir, plan):
    physical_plan = (
        plan(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        physical_plan.count("ArrowEvalPython") == 1 and "Exchange" not in physical_plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan
