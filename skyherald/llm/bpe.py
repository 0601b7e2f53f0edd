"""Linear-time byte-level BPE using greedy longest matching with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore never replays a text's merges: it picks
the longest token compatible with the previous one and backtracks if there is none.
"""

import base64
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate, iter_blocks, column, lengths_to_offsets

# Pre-tokenize into contractions, words, numbers, symbols and whitespace. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The piece and successor caches are each cleared when they reach this many entries.
_MEMO_ENTRIES = 400_000
_LONGEST_MEMOISED_PIECE = 32
# Token ids use more memory than the source text, so keep blocks small.
_BLOCK_SIZE = 125_000


class Tokenizer:
    """A BPE tokenizer over ranked byte strings. A token's rank is both its id and its merge priority.

    Bytes are stored as Latin-1 strings, one character per byte, because the automaton requires strings.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            sys.intern(token.decode("latin-1")): rank
            for token, rank in ranks.items()
            if token
        }
        self._pattern = regex.compile(pattern)
        self._width = max(map(len, ranks))
        self._pieces: dict[str, bytes] = {}
        self._successors: dict[str, dict[str, str]] = defaultdict(dict)
        self._successor_count = 0
        self._histories: dict[str, list] = {}

    def __reduce__(self) -> tuple:
        """Serialize only the vocabulary and pattern. Each worker builds its own automaton and caches."""
        ranks = {token.encode("latin-1"): rank for token, rank in self._ranks.items()}
        return type(self), (ranks, self._pattern.pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        get_cached = self._pieces.get
        split = partial(self._pattern.findall, concurrent=False)
        packed = [
            b"".join([get_cached(m) or self._encode_piece(m) for m in split(text)])
            for text in texts
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        ids = rows.flatten()
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._by_id)))
        tokens = self._by_id.take(pc.if_else(is_in_range, ids, None))
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=rows.is_null()), b""
        )

    def _encode_piece(self, match: str) -> bytes:
        piece = match.encode().decode("latin-1")
        packed_ids = self._packed_ids
        ids = packed_ids.get(piece) or b"".join(
            [packed_ids[token] for token in self._backtrack(piece)]
        )
        if len(self._pieces) >= _MEMO_ENTRIES:
            self._pieces.clear()
        if len(piece) <= _LONGEST_MEMOISED_PIECE:
            self._pieces[match] = ids
        return ids

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize `piece`. Only one compatible sequence ends at each position, so none is entered twice."""
        prefix_len = self._automaton.longest_prefix
        successors = self._successors
        width = self._width
        size = len(piece)
        tokens = []
        last = ""
        position = 0
        prefix = piece[: prefix_len(piece[:width])]
        while True:
            token = successors[last].get(prefix)
            if token is None:
                token = self._successor(last, prefix)
            if token:
                tokens.append(last := token)
                position += len(token)
                if position == size:
                    return tokens
                lookahead = piece[position : position + width]
                prefix = lookahead[: prefix_len(lookahead)]
            else:
                position -= len(last)
                prefix = tokens.pop()[:-1]
                last = tokens[-1] if tokens else ""

    def _successor(self, last: str, prefix: str) -> str:
        """Cache and return the longest token that starts `prefix` and is compatible with `last`; empty if none."""
        if (
            not prefix
            or prefix in self._ranks
            and (not last or self._stay_apart(last, prefix))
        ):
            token = prefix
        elif (token := self._successors[last].get(prefix[:-1])) is None:
            token = self._successor(last, prefix[:-1])
        if self._successor_count >= _MEMO_ENTRIES:
            self._successors.clear()
            self._successor_count = 0
        self._successor_count += 1
        token = self._successors[last][sys.intern(prefix)] = sys.intern(token)
        return token

    def _stay_apart(self, left_token: str, right_token: str) -> bool:
        """Return whether two adjacent tokens are compatible: both form with no merge across their boundary."""
        left_history = self._history(left_token)
        right_history = self._history(right_token)
        left_idx = right_idx = 0
        while left_history and right_history:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            left_idx += left_rank <= right_rank
            right_idx += left_rank > right_rank
        return False

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history, or an empty list if merging its bytes does not produce it.

        Each step is (next merge rank, first part, last part). The lowest rank merges first, leftmost on ties.
        """
        if token not in self._histories:
            parts, steps, rank = list(token), [], -1
            while rank < inf:
                merges = (
                    (self._ranks.get(a + b, inf), idx)
                    for idx, (a, b) in enumerate(pairwise(parts))
                )
                rank, idx = min(merges, default=(inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                parts[idx : idx + 2] = ["".join(parts[idx : idx + 2])]
            self._histories[token] = steps if steps[-1][1] == token else []
        return self._histories[token]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            automaton.add_word(token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {
            token: rank.to_bytes(4, sys.byteorder)
            for token, rank in self._ranks.items()
        }

    @cached_property
    def _by_id(self) -> pa.BinaryArray:
        tokens = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` for each full text and, optionally, the round-trip `decoded` bytes in the same pass.

    Null and empty texts produce no ids. There are no special tokens; their names are encoded as plain text.
    Runtime is linear even for a single very long word. Letters and numbers are classified according to
    the Unicode version of the `regex` package.
    """
    # Broadcast values persist across tasks in a Python worker, which keeps the automaton and caches warm.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_block(texts: list[str]) -> dict:
        cached_tokenizer = worker_cache.value.setdefault("tokenizer", tokenizer)
        ids = cached_tokenizer.encode(texts)
        return {
            "token_ids": ids,
            "decoded": cached_tokenizer.decode(ids) if with_decoded else None,
        }

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return annotate(docs, text_col, encode_block, schema, _BLOCK_SIZE)


def decode(
    rows: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the `decoded` bytes for each list of ids; null if the list is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(
                batch.value_lengths().fill_null(0).to_numpy(), _BLOCK_SIZE
            ):
                yield tokenizer.decode(batch[block])

    return rows.withColumn("decoded", decode_batches(column(ids_col)))
