"""Corpus operators configured with production settings, run on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `embeddings` (vec_id, embedding). Plans that train on the documents hold out one fold, flagged
`held_out`, for evaluation. Rows with a null doc_id belong to no fold and are excluded from training.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.llm import (
    bpe,
    compression,
    language,
    mixing,
    neighbours,
    pii,
    quality_classifier,
    simhash,
    toxicity,
)
from skyherald.llm.pii_examples import generate_synthetic_examples

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 checksums of the token ids and decoded bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and checksums."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(
        docs, load_default_tokenizer(tokenizer_dir), with_decoded=True
    ).select("doc_id", *token_digests())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and detect spans written in other languages."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (three-word shingles) differ in at most three bits."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's pattern-matched PII by kind, and list all PII spans as kind:start:end."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    tagged = pii.find_pii(
        read_table(spark, folder, "documents"),
        pii.fit_pii_tagger(generate_synthetic_examples(spark)),
    )
    counts = [
        F.expr(
            f"CAST(size(filter(matched, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}"
        )
        for kind in pii.PATTERN_KINDS
    ]
    return tagged.withColumn(
        "matched", F.expr("filter(pii_spans, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(2, of=4)
    scored = quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_model(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and list the clauses that contribute to the score."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(0, of=5)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "clauses"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every fiftieth vec_id."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        k=5,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    mix_plan = mixing.plan_mix(
        read_table(spark, folder, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the word, symbol, repetition and compression rules, and report metrics and results per document."""
    return compression.apply_quality_rules(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
        "odd_share",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
