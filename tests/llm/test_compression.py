import base64
import re
from random import Random

from skyherald.llm.compression import CompressionBand, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    make_texts_df,
)


def reference_text_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    )


def generate_base85_text(rng, num_words):
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


def generate_junk_texts(rng, num_words):
    # Synthetic corrupted text: each word is followed by a run of symbols or pipes.
    suffix_groups = (["#####", "*****"], ["|||||"])
    return [
        " ".join(
            word + rng.choice(suffixes)
            for word in generate_text(rng, num_words).split()
        )
        for suffixes in suffix_groups
    ]


def test_text_counts_match_reference_implementation(spark):
    rng = Random(0)
    fragments = ["a", "b", "A", "é#", "<>", " ", " ", "\n", "\t", "\r"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(100)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["z"] * 50,
        unique_words + ["z"] * 51,
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *map(" ".join, boundary_cases)]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = apply_quality_rules(make_texts_df(spark, texts))
    assert collect_by_doc_id(result_df, *columns) == [
        reference_text_counts(text or "") for text in texts
    ]


def test_compression_bands_reject_texts_that_pass_word_count_rules(spark):
    rng = Random(1)
    boilerplate = " ".join(f"{'very-long-boilerplate-' * 3}{i}" for i in range(90))
    cases = {
        None: "too_short",
        "again " * 400: "repeated_words",
        boilerplate: "repetitive",
        generate_base85_text(rng, 200): "incompressible",
        f"{boilerplate} {generate_base85_text(rng, 200)}": "odd_chunks",
        **{
            generate_text(rng, num_words, lang): None
            for num_words in (60, 500, 60_000)
            for lang in ("aa", "bb", "cc")
        },
    }
    result_df = apply_quality_rules(make_texts_df(spark, cases))
    assert collect_by_doc_id(result_df, "reason", "kept") == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_corpus_thresholds_reject_junk_and_keep_long_and_non_latin_texts(spark):
    rng = Random(3)
    clean_texts = [generate_text(rng, rng.randint(280, 1200)) for _ in range(400)]
    clean_texts += [
        generate_text(rng, 60_000),
        generate_text(rng, 300, "cc"),
        generate_text(rng, 60_000, "cc"),
    ]
    junk_texts = [*generate_junk_texts(rng, 500), *generate_junk_texts(rng, 3000)]
    docs = make_texts_df(spark, clean_texts + junk_texts)
    assert collect_by_doc_id(apply_quality_rules(docs), "kept") == [True] * len(
        clean_texts
    ) + [False] * len(junk_texts)
    assert all(collect_by_doc_id(apply_quality_rules(docs, floors={}), "kept"))


def test_corpus_thresholds_are_robust_to_near_duplicates_and_noise(spark):
    rng = Random(4)
    clean_texts = [generate_text(rng, rng.randint(650, 850)) for _ in range(60)]
    base_text = generate_junk_texts(rng, 450)[0]
    junk_texts = [f"{base_text} {i}" for i in range(200)] + [
        generate_base85_text(rng, 160) for _ in range(200)
    ]
    result_df = apply_quality_rules(make_texts_df(spark, clean_texts + junk_texts))
    assert collect_by_doc_id(result_df, "kept") == [True] * len(clean_texts) + [
        False
    ] * len(junk_texts)


def test_compression_band_is_selected_by_length_with_inclusive_bounds(spark):
    docs = make_texts_df(spark, [generate_text(Random(2), 100)])
    ((ratio, num_bytes),) = collect_by_doc_id(
        apply_quality_rules(docs), "ratio", "n_bytes"
    )
    kept_flags = [
        collect_by_doc_id(
            apply_quality_rules(
                docs,
                bands=[
                    CompressionBand(0, 2.0, 3.0),
                    CompressionBand(min_bytes, ratio, ratio),
                ],
            ),
            "kept",
        )
        for min_bytes in (num_bytes, num_bytes + 1)
    ]
    assert kept_flags == [[True], [False]]
