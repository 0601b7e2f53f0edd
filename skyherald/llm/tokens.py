"""Vectorized tokenization and hashing for a block of texts, with no per-token Python overhead."""

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from skyherald.llm.blocks import lengths_to_offsets

SPACE, LETTER, DIGIT, SIGN = range(4)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_MAX_SHAPE_LENGTH = 20


class Tokens:
    """A tokenized block of texts.

    A token is a run of letters and combining marks, a run of digits, or any other single non-whitespace
    character. `starts` and `ends` are code point offsets into the block, `origins` holds the start offset
    of each text, and the tokens of text i are `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""])
        self.chars = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.chars))
        kinds = self._per_char(_classify_char, np.uint8)
        boundaries = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SIGN)) + 1
        is_token = kinds[boundaries[:-1]] != SPACE
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.kinds = kinds[self.starts]
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def starts_line(self) -> np.ndarray:
        is_first = np.zeros(len(self) + 1, bool)
        is_first[
            np.searchsorted(self.starts, np.flatnonzero(self.chars == ord("\n")))
        ] = True
        return is_first[:-1]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each lowercased span, independent of its position and block."""
        prefix_sums, inverse_powers = self._rolling
        return combine_hashes(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
        )

    def shapes(self) -> np.ndarray:
        """Encode each token's shape: its capitalisation, digit count or symbol, plus the preceding whitespace."""
        lengths = self.ends - self.starts
        first_upper, last_upper = (
            self._per_char(str.isupper, np.int64, positions)
            for positions in (self.starts, self.ends - 1)
        )
        shape_codes = np.select(
            [self.kinds == LETTER, self.kinds == DIGIT],
            [
                first_upper + 2 * last_upper + 4 * (lengths == 1),
                np.minimum(lengths, _MAX_SHAPE_LENGTH),
            ],
            self.chars[self.starts],
        )
        whitespace_codes = (
            self._per_char(str.isspace, np.int64, self.starts - 1) + self.starts_line
        )
        return ((shape_codes * 4 + self.kinds) * 3 + whitespace_codes).astype(np.uint64)

    def has_letter(self) -> np.ndarray:
        """Return a mask of tokens that contain at least one letter, not counting combining marks."""
        if not len(self):
            return np.zeros(0, bool)
        return np.logical_or.reduceat(self._per_char(str.isalpha, bool), self.starts)

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` tokens ahead (behind if negative), or zero if that is outside the token's text."""
        shifted_values = np.roll(values, -offset)
        pad_indices = self.offsets[:, None] + (
            np.arange(-offset, 0) if offset > 0 else np.arange(-offset)
        )
        shifted_values[pad_indices[(pad_indices >= 0) & (pad_indices < len(self))]] = 0
        return shifted_values

    def _per_char(self, func, dtype, positions=slice(None)) -> np.ndarray:
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.chars[positions])

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(self.chars)))

        terms = self._per_char(lambda char: ord(char.lower()[0]) + 1, np.uint64)
        terms *= compute_powers(_HASH_BASE)
        return np.cumsum(terms, out=terms), compute_powers(pow(_HASH_BASE, -1, 2**64))


class WordTable:
    """A read-only lookup table from token hashes to small positive integers; unknown hashes map to zero."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], 0).astype(np.int32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], 0)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into a well-mixed, order-sensitive 64-bit hash."""
    mixed = first.astype(np.uint64)
    for other in (*others, 1):
        mixed *= _HASH_MIX_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += np.asarray(other).astype(np.uint64, copy=False)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to feature indices in the range [0, 2 ** `bits`)."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse indices that rebuild the input."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(hashes))
    return unique_indices, inverse_indices


def _classify_char(char: str) -> int:
    if char.isspace():
        return SPACE
    if unicodedata.category(char)[0] in "LM":
        return LETTER
    return DIGIT if char.isdecimal() else SIGN
