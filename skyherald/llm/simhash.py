"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in one of their halves. Each
half is therefore used as an index key, every fingerprint probes the small Hamming ball around its own
halves, and candidates are verified on all 64 bits (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). The search has no false negatives.

Fingerprints are deduplicated before the search. Every potentially skewed join has materialized tables
on both sides, which lets adaptive query execution split skewed partitions across tasks.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate, column
from skyherald.operators.graphs import connected_components
from skyherald.sources.scratch import materialize, materialize_with_metrics

HASH_SEED = 42
MAX_BUCKET_SIZE = 256

_BUCKET_JOIN_KEYS = ["free_from", "key"]
_SHINGLES_PER_STEP = 65_536


def with_fingerprints(
    docs: DataFrame, *, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null and blank texts have fingerprint zero.
    """

    def fingerprint_batch(texts: list[str]) -> dict:
        return {
            "fingerprint": [_compute_simhash(text, shingle_words) for text in texts]
        }

    return annotate(docs, text_col, fingerprint_batch, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits, so null and blank texts share
    a group. Duplicate rows and ids are preserved. `component_id` is null only if all ids in the group are null.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words=shingle_words).drop("text"), "prints"
    )
    members, representatives = _cluster_fingerprints(fingerprints, max_distance)
    groups = materialize(
        members.join(representatives, "root").select("fingerprint", "leader"), "groups"
    )
    return fingerprints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept (nulls last). Ties are broken by a digest of the text, then by
    the other columns. Texts are shuffled once, after map-side deduplication.
    """
    row_key = F.struct(
        column(id_col).isNull().alias("is_unnamed"),
        column(id_col).alias("name"),
        F.unhex(F.md5(column(text_col))).alias("digest"),
    )
    texts = docs.select(row_key.alias("id"), column(text_col).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words=shingle_words).drop("text"), "prints"
    )
    _, representatives = _cluster_fingerprints(fingerprints, max_distance)
    tiebreaker = F.to_json(F.col("row").dropFields(f"`{text_col}`"))
    # Use a string join key: a struct would be cast for the join, losing the partitioning from the groupBy.
    keyed_rows = docs.select(
        F.to_json(row_key).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("key").agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(
        representatives.select(F.to_json("leader").alias("key")), "key", "left_semi"
    ).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return every pair (a, b) of the distinct `fingerprints` within `max_distance` bits, at least once.

    A bucket holds fingerprints that match on all but a range of free bits. Buckets with more than
    `max_bucket` fingerprints are re-indexed on the two halves of their free bits instead of being compared.
    This always terminates, since n free bits allow at most 2 ** n fingerprints.
    """
    if not 0 <= max_distance < 8 or max_bucket < 2:
        raise ValueError("max_distance must be from 0 to 7, and max_bucket at least 2")
    index = fingerprints.selectExpr("fingerprint AS a", "0 AS free_from")
    probes = fingerprints.selectExpr(
        "fingerprint AS b", "fingerprint AS probe", "0 AS free_from"
    )
    pair_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        index = _split_free_bits(index, width).selectExpr(
            "a", "free_from", _bucket_key_sql("a", width)
        )
        probes = _expand_hamming_balls(
            _split_free_bits(probes, width), width, max_distance
        )
        if width == 32:
            probes = probes.filter("probe <= b")
        oversized_counts = (
            index.groupBy(*_BUCKET_JOIN_KEYS).count().filter(f"count > {max_bucket}")
        )
        oversized_buckets, metrics = materialize_with_metrics(
            oversized_counts, "crowded", buckets="count(*)"
        )
        if metrics["buckets"] == 0:
            pair_dfs.append(_verify_candidate_pairs(probes, index, max_distance))
            break
        small_buckets = materialize(
            index.join(oversized_buckets, _BUCKET_JOIN_KEYS, "left_anti"), "buckets"
        )
        pair_dfs.append(_verify_candidate_pairs(probes, small_buckets, max_distance))
        index = materialize(
            index.join(oversized_buckets, _BUCKET_JOIN_KEYS, "left_semi"), "buckets"
        )
        probes = materialize(
            probes.join(oversized_buckets, _BUCKET_JOIN_KEYS, "left_semi"), "probes"
        )
    return reduce(DataFrame.union, pair_dfs)


def _split_free_bits(rows: DataFrame, width: int) -> DataFrame:
    """Emit each row twice, using one half of its free bits as the segment to match and leaving the other free."""
    stack_expr = (
        f"stack(2, free_from, free_from + {width}, free_from + {width}, free_from)"
    )
    stacked = rows.selectExpr("*", f"{stack_expr} AS (segment_from, still_free)")
    return stacked.drop("free_from").withColumnRenamed("still_free", "free_from")


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each probe into all variants of its segment within half of its remaining Hamming distance."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    return (
        probes.selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)})) AS flip",
        )
        .filter(f"2 * bit_count(flip) + bit_count(probe ^ b) <= {max_distance}")
        .selectExpr("b", "probe ^ shiftleft(flip, segment_from) AS probe", "free_from")
        .selectExpr("*", _bucket_key_sql("probe", width))
    )


def _bucket_key_sql(fingerprint: str, width: int) -> str:
    return f"{fingerprint} & ~shiftleft({(1 << width) - 1}L, free_from) AS key"


def _verify_candidate_pairs(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    is_match = f"bit_count(a ^ b) <= {max_distance} AND (probe != b OR a < b)"
    return probes.join(index, _BUCKET_JOIN_KEYS).filter(is_match).select("a", "b")


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's component `root`, and each component's smallest id as `leader`."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), "firsts"
    )
    edges = materialize(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance), "links"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("root", F.nvl("root", "fingerprint"))
    members = materialize(clustered, "members")
    return members, materialize(
        members.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
