"""Deterministic, size-limited sampling of labelled texts for model training."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import column, sanitize_text
from skyherald.sources.scratch import materialize
from skyherald.sources.tables import literal_table

MAX_CLASSES = 256


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
    max_chars: int,
) -> DataFrame:
    """Return a stratified sample of at most `max_rows` untruncated texts and `max_chars` total characters.

    The columns are `place` (a pseudorandom sort key), `text`, `label` and `weight` (the number of labels
    the row represents). Classes get equal quotas, so rare classes are included in full.

    Null ids, null labels and ids with conflicting labels are dropped. Texts are deduplicated within each
    class, and an id with several texts uses the first in code point order. Ids are sampled before any
    text is read, so only the sampled texts are shuffled.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    label_type = dict(valid_labels.dtypes)["label"]
    class_counts = dict(valid_labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    class_counts_df = literal_table(
        spark, class_counts.items(), f"label {label_type}, total bigint"
    )
    sampled_ids = (
        valid_labels.join(F.broadcast(class_counts_df), "label")
        .selectExpr(
            "id", "shiftrightunsigned(xxhash64(id), 11) / pow(2, 53) * total AS draw"
        )
        .filter(F.col("draw") <= max_rows)
        .distinct()
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    consistent_labels = (
        valid_labels.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "draw")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    candidates = materialize(
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        .join(F.broadcast(consistent_labels), "id")
        .groupBy(F.xxhash64("id", F.lit(1)).alias("place"), "label", "draw")
        .agg(F.min(sanitize_text("text")).alias("text")),
        "sample",
    )
    selected_labels = _select_within_budget(
        candidates, max_chars // max(len(class_counts), 1)
    )
    sample_counts = Counter(selected_labels.values())
    weights = [
        (sort_key, class_counts[label] / sample_counts[label])
        for sort_key, label in selected_labels.items()
    ]
    weights_df = literal_table(spark, weights, "place bigint, weight double")
    return candidates.join(F.broadcast(weights_df), "place").select(
        "place", "text", "label", "weight"
    )


def _select_within_budget(candidates: DataFrame, chars_per_class: int) -> dict:
    """Greedily select distinct texts in `draw` order within each class's budget; return labels keyed by `place`."""
    summary = candidates.selectExpr(
        "draw", "place", "label", "length(text)", "xxhash64(text, label)"
    )
    selected_labels = {}
    seen = set()
    chars_used = Counter()
    for _, sort_key, label, n_chars, digest in sorted(summary.collect()):
        if digest not in seen and chars_used[label] + n_chars <= chars_per_class:
            seen.add(digest)
            chars_used[label] += n_chars
            selected_labels[sort_key] = label
    return selected_labels
