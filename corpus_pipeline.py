"""Convert raw documents to token ids for training: filter, deduplicate, mask, mix and encode.

Each stage takes (spark, docs, sf_dir), and all but the last preserve the input columns.
Intermediate results are written to shared storage as Parquet and read back by the next stage, so
losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.llm import bpe, compression, mixing, pii, plans, simhash
from skyherald.llm.pii_examples import generate_synthetic_examples
from skyherald.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents. Null or empty text counts as short."""
    return (
        compression.apply_quality_rules(_pack_document(docs, "text"))
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped."""
    masked = pii.mask_pii(docs, pii.fit_pii_tagger(generate_synthetic_examples(spark)))
    return masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (zero to three copies each) to match each source's target share of words."""
    packed = _pack_document(docs, "doc_id", "text", "source")
    mix_plan = mixing.plan_mix(packed, mixing.cyclic_weights(plans.SOURCE_WEIGHTS))
    return mixing.explode_copies(mix_plan).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with checksums of the ids and the decoded text. Null text yields no tokens."""
    encoded = bpe.encode(docs, plans.load_default_tokenizer(), with_decoded=True)
    return encoded.select(
        "doc_id", *plans.token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. An empty table gives an empty result."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and pack the row into a `document` struct so operators can't overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("document"))
