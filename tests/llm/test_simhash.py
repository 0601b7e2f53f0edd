import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from skyherald.llm import simhash
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    table,
    make_texts_df,
)

UINT64_MASK = 2**64 - 1


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two  WORDS"]
    for _ in range(4):
        words = generate_text(rng, 300).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = "changed"
            texts += [" ".join(words)] * rng.randint(1, 2)
    fingerprints, component_ids = list(map(plain_fingerprint, texts)), list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 3:
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    assert any(
        distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in enumerate(component_ids)
    )
    result_df = simhash.near_duplicate_groups(make_texts_df(spark, texts))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == list(
        zip(fingerprints, component_ids)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (3, 256), (3, 6), (4, 60)]
)
def test_finds_all_pairs_in_skewed_buckets(spark, max_distance, max_bucket):
    rng = Random(1)
    base_fingerprint = rng.getrandbits(64)
    clustered_variants = {
        base_fingerprint ^ rng.getrandbits(7) << shift
        for shift in (0, 29, 57)
        for _ in range(60)
    }
    two_bit_variants = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        for _ in range(60)
    }
    fingerprints = list(map(signed, clustered_variants | two_bit_variants))
    pairs_df = simhash.find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), max_distance, max_bucket
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
    assert set(map(frozenset, pairs_df.collect())) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (
        generate_text(Random(seed), 200) for seed in range(4)
    )
    expected = [
        (1, first, "aa", "a"),
        (1, second, None, None),
        (None, third, "aa", "a"),
        (5, fourth, "aa", "a"),
    ]
    expected.append((7, None, "aa", "a"))
    duplicates = [
        *[expected[0]] * 200,
        (1, first, "aa", "b"),
        (2, first.upper(), "aa", "a"),
        expected[2],
    ]
    duplicates += [(None, fourth, "aa", "a"), (8, " ", "aa", "a")]
    actual = simhash.drop_near_duplicates(
        table(spark, duplicates + expected, DOCUMENTS_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        simhash.drop_near_duplicates(make_texts_df(session, ["a", "b"]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange hashpartitioning") == 2


def test_simhash_accumulates_bit_counts_across_chunks(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_STEP", 7)
    text = generate_text(Random(2), 100)
    assert simhash._compute_simhash(text, 3) == plain_fingerprint(text)
