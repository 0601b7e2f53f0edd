import base64
import os
import unicodedata
from itertools import product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
import tiktoken

from skyherald.llm import bpe, plans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    table,
    make_texts_df,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], plans.RANKS_FILE).read_bytes().splitlines()
    )
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  we'll   go\n\n",
        *(generate_text(Random(seed), 300, "cc") for seed in range(5)),
    ]
    encoded_df = bpe.encode(make_texts_df(spark, texts), tokenizer)
    assert collect_by_doc_id(
        bpe.decode(encoded_df, tokenizer), "token_ids", "decoded"
    ) == [(expected(text or ""), (text or "").encode()) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(tokenizer, expected):
    assigned_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cn", "Cs")
    ]
    texts = [
        f"a{char}'s 1{char}  {char}!"
        for char in assigned_chars[:9000] + assigned_chars[9000::13]
    ]
    assert tokenizer.encode(texts).to_pylist() == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_ranks(seed):
    """Random vocabularies cover unreachable tokens and tokens with higher merge priority than their parts."""
    rng = Random(seed)
    tokens = rng.sample(
        [bytes(t) for n in range(2, 6) for t in product(b"ab", repeat=n)], 25
    )
    ranks = BYTE_VOCAB | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(300)]
    assert bpe.Tokenizer(ranks).encode(texts).to_pylist() == build_tiktoken_encoder(
        ranks
    ).encode_ordinary_batch(texts)


def test_encoding_scales_linearly_with_word_length(monkeypatch, tokenizer):
    lookups = []
    longest_prefix = tokenizer._automaton.longest_prefix
    automaton_spy = SimpleNamespace(
        longest_prefix=lambda lookahead: lookups.append(lookahead)
        or longest_prefix(lookahead)
    )
    monkeypatch.setattr(tokenizer, "_automaton", automaton_spy)
    scanned_lengths = []
    for repeats in (1_000, 10_000):
        lookups.clear()
        tokenizer.encode(["thestation" * repeats])
        scanned_lengths.append(sum(map(len, lookups)))
    assert scanned_lengths[1] <= 10.1 * scanned_lengths[0]


def test_caches_are_cleared_when_full(monkeypatch, expected):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 8)
    tokenizer = plans.load_default_tokenizer()
    text = generate_text(Random(0), 500)
    assert tokenizer.encode([text]).to_pylist() == [expected(text)]
    assert (
        max(len(tokenizer._pieces), sum(map(len, tokenizer._successors.values()))) <= 8
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [256], [-1], [255]]
    df = table(spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>")
    decoded = collect_by_doc_id(bpe.decode(df, bpe.Tokenizer(BYTE_VOCAB)), "decoded")
    assert decoded == [b"hi", b"", None, None, None, None, b"\xff"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
