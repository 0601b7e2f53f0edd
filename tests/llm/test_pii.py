"""All names, addresses and numbers in these tests are synthetic."""

import re
from random import Random

import pytest

from skyherald.llm import pii
from skyherald.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    generate_text,
    table,
    make_texts_df,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def is_valid_pii(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            16 <= len(digits) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_digits) % 10 == 0
        )
    return kind == "email" or 8 <= len(digits) <= 15


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(0)
    fragments = [
        "a",
        "é",
        "@",
        "b.c",
        ".",
        "1.",
        "025.",
        "256",
        "7",
        " ",
        "-",
        "+",
        "+44 ",
        "(",
        "4111 1111 ",
        "11111111",
    ]
    seen_kinds = set()
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)
    ):
        expected = [
            (kind, *match.span(), True)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid_pii(kind, match[0])
        ]
        assert sum(pii.find_pattern_spans(text), []) == expected
        seen_kinds |= {span[0] for span in expected}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_patterns_avoid_catastrophic_backtracking():
    text = f"{'a' * 500_000} @ {'1' * 500_000}.1.1.1 +1{' ' * 500_000}"
    assert not any(pii.find_pattern_spans(text))


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 mail jo.doe@example.org, or 192.0.2.1.", "😀 mail [EMAIL], or [IP]."),
        ("Ask Dr. Zorba Quillfeather about it.", "Ask Dr. [NAME] about it."),
        (
            "She lives at 221 Mulberry Street with a cat.",
            "She lives at [ADDRESS] with a cat.",
        ),
        (
            "Ring (202) 555-0143 and quote 900-12-3456 today.",
            "Ring [PHONE] and quote [ID] today.",
        ),
        ("mistyped 4111 1111 1111 1112 there", "mistyped [CARD] there"),
        ("joined +1 (202) 555-0143 4111111111111111 up", "joined [PHONE] [CARD] up"),
    ],
)
def test_pii_is_masked(spark, tagger, text, masked):
    assert collect_by_doc_id(
        pii.mask_pii(make_texts_df(spark, [text]), tagger), "text"
    ) == [masked]


def test_texts_without_pii_are_unchanged(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "In 1969 the United States spent $25.40 on 3 Big Rockets. Version 2.0 followed on 2021-03-04 at 10:30.",
        *(generate_text(Random(1), 5_000, lang).title() for lang in SYLLABLES),
    ]
    assert (
        collect_by_doc_id(pii.mask_pii(make_texts_df(spark, texts), tagger), "text")
        == texts
    )


def test_pattern_spans_are_preserved_and_listed_first_by_kind(spark, tagger):
    text = "Mr. Abel Baker, +1 (202) 555-0143, b@example.org and a@example.org"
    (spans,) = collect_by_doc_id(
        pii.find_pii(make_texts_df(spark, [text]), tagger), "pii_spans"
    )
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in spans
    ] == [
        ("email", "b@example.org", True),
        ("email", "a@example.org", True),
        ("phone", "+1 (202) 555-0143", True),
        ("name", "Abel Baker", False),
    ]


def test_tagger_finds_exact_spans_in_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, rows=500, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted_spans = tagger.tag([row.text for row in rows])
    actual = {
        (i, *span[:3]) for i, spans in enumerate(predicted_spans) for span in spans
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_tagger_learns_new_entity_type_from_custom_examples(spark):
    rows = [
        (f"badge QX-{1000 + n} was seen {n} times", [("badge", 6, 13)])
        for n in range(2000)
    ]
    malformed_rows = [(None, None), ("x", [("badge", 0, 99), (None, 0, 1), None])]
    custom_tagger = pii.fit_pii_tagger(
        table(spark, rows + malformed_rows, EXAMPLE_SCHEMA)
    )
    assert custom_tagger.tag(["my badge QX-7777 was lost"]) == [
        [("badge", 9, 16, False)]
    ]
    assert pii.fit_pii_tagger(table(spark, [], EXAMPLE_SCHEMA)).tag(
        ["badge QX-7777", ""]
    ) == [[], []]
