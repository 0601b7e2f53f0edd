"""Text quality rules based on word counts, repetition and compression ratio.

The compression ratio of prose falls within a narrow band. Lower ratios indicate repetition; higher ones
indicate noise, such as encoded binary data. The band depends on length, since longer texts compress better.
Fixed-size chunks are also checked so that repetitive and noisy sections cannot average out.

The minimum ratio of prose depends on its script and vocabulary, so no fixed floor is both safe and tight. Each
band's floor is therefore raised to just below the ratios of corpus texts with similar length and bytes per letter.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import annotate


class CompressionBand(NamedTuple):
    """The allowed compression ratio range (compressed / original size) for texts of at least `from_bytes`."""

    from_bytes: int
    lowest: float
    highest: float


# Outer bounds at COMPRESSION_LEVEL, wide enough for prose in scripts with one to three bytes per letter.
BANDS = (
    CompressionBand(0, 0.35, float("inf")),
    CompressionBand(256, 0.32, 0.90),
    CompressionBand(512, 0.28, 0.82),
    CompressionBand(1024, 0.24, 0.78),
    CompressionBand(2048, 0.21, 0.74),
    CompressionBand(4096, 0.18, 0.70),
    CompressionBand(16384, 0.14, 0.66),
    CompressionBand(65536, 0.10, 0.62),
)
COMPRESSION_LEVEL = 3

# A floor is FLOOR_DEVIATIONS standard deviations (estimated from the IQR) below the peer group's median ratio,
# and at least MIN_FLOOR_MARGIN * median below it. Groups smaller than MIN_PEERS get no floor.
FLOOR_DEVIATIONS = 3.5
MIN_FLOOR_MARGIN = 0.07
MIN_PEERS = 30

# Minimum ratio, keyed by (round(4 * bytes per letter), floor(2 * log2(size in bytes))).
type Floors = Mapping[tuple[int, int], float]

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_WORDS = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IQR_PER_STDDEV = 1.349


def apply_quality_rules(
    docs: DataFrame,
    *,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    bands: Sequence[CompressionBand] = BANDS,
    floors: Floors | None = None,
    chunk_bytes: int = 2048,
    max_odd_share: float = 0.3,
) -> DataFrame:
    """Add quality metrics for each full text, a `kept` flag and a rejection `reason`.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line),
    `n_repeat_words` (words in a trigram that occurs more than once) and `n_bytes`.
    `base_failed` flags texts with too few words or too many repeated words. Any other text is kept if its
    `ratio` is within the band for its length (inclusive) and at most `max_odd_share` of its bytes are in
    outlier chunks, whose `chunk_ratios` fall outside their own band.

    `floors` raise the lower bounds of `bands` by length and `letter_bytes` (bytes per code point). If omitted,
    they are fitted eagerly in a first pass over all of `docs`. Pass `{}` to use the bands unchanged.

    Null and empty texts have zero counts and a null ratio, and are rejected as too short.
    """
    if floors is None:
        floors = fit_floors(docs, text_col=text_col, bands=bands)

    def compute_metrics(texts: list[str]) -> dict:
        compressor = _create_compressor()
        rows = [
            (
                *_compute_text_counts(text),
                *_compute_compression_ratios(data, compressor, chunk_bytes),
                _bytes_per_letter(text, data),
            )
            for text, data in zip(texts, map(str.encode, texts))
        ]
        return dict(
            zip(
                (*_COUNT_COLUMNS, "ratio", "chunk_ratios", "letter_bytes"),
                zip(*rows),
                strict=True,
            )
        )

    def get_ratio_bounds(size: Column) -> tuple[Column, Column]:
        band = _lookup_band(size, bands)
        return F.greatest(band["lowest"], _lookup_floor(size, floors)), band["highest"]

    def count_outlier_bytes(ratio: Column, chunk_idx: Column) -> Column:
        size = F.least(
            F.col("n_bytes") - chunk_idx.cast("long") * chunk_bytes, F.lit(chunk_bytes)
        )
        return F.when(ratio.between(*get_ratio_bounds(size)), 0).otherwise(size)

    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = (
        f"{count_fields}, ratio double, chunk_ratios array<double>, letter_bytes double"
    )
    outlier_bytes = F.aggregate(
        F.transform("chunk_ratios", count_outlier_bytes),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    is_too_short = F.col("n_words") < min_words
    exceeds_repeat_limit = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    min_ratio, max_ratio = get_ratio_bounds(F.col("n_bytes"))
    reason = (
        F.when(is_too_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(F.col("ratio") < min_ratio, "repetitive")
        .when(F.col("ratio") > max_ratio, "incompressible")
        .when(F.col("odd_share") > max_odd_share, "odd_chunks")
    )
    return (
        annotate(docs, text_col, compute_metrics, schema)
        .withColumn("odd_share", outlier_bytes / F.greatest("n_bytes", F.lit(1)))
        .withColumns(
            {"base_failed": is_too_short | exceeds_repeat_limit, "reason": reason}
        )
        .withColumn("kept", F.col("reason").isNull())
    )


def fit_floors(
    docs: DataFrame, *, text_col: str = "text", bands: Sequence[CompressionBand] = BANDS
) -> Floors:
    """Fit ratio floors from all texts within `bands`. Texts sharing a MinHash count once, so duplicates cannot dominate."""

    def compute_metrics(texts: list[str]) -> dict:
        compressor = _create_compressor()
        rows = [
            (
                len(data),
                _compression_ratio(data, compressor),
                _bytes_per_letter(text, data),
                _min_hash(data),
            )
            for text, data in zip(texts, map(str.encode, texts))
        ]
        return dict(
            zip(("n_bytes", "ratio", "letter_bytes", "family"), zip(*rows), strict=True)
        )

    band = _lookup_band(F.col("n_bytes"), bands)
    # A filter would evaluate the UDF twice per text. Rounding limits the distinct values per group.
    ratio = F.when(
        F.col("ratio").between(band["lowest"], band["highest"]), F.round("ratio", 3)
    )
    deduplicated = (
        annotate(
            docs,
            text_col,
            compute_metrics,
            "n_bytes bigint, ratio double, letter_bytes double, family bigint",
        )
        .groupBy(_peer_group_key(F.col("n_bytes")).alias("peers"), "family")
        .agg(F.max(ratio).alias("ratio"))
    )
    group_stats = deduplicated.groupBy("peers").agg(
        F.count("ratio"), F.percentile("ratio", [0.25, 0.5, 0.75])
    )
    floors = {}
    for group_key, count, quartiles in group_stats.collect():
        if count >= MIN_PEERS:
            q1, median, q3 = quartiles
            stddev = (q3 - q1) / _IQR_PER_STDDEV
            floors[tuple(group_key)] = median - max(
                FLOOR_DEVIATIONS * stddev, MIN_FLOOR_MARGIN * median
            )
    return floors


def _peer_group_key(size: Column) -> Column:
    return F.array(F.round(4 * F.col("letter_bytes")), F.floor(2 * F.log2(size))).cast(
        "array<int>"
    )


def _lookup_floor(size: Column, floors: Floors) -> Column:
    """Return the ratio floor for `size` bytes of the row's text, or null if its peer group has none."""
    entries = [
        F.lit(part)
        for group_key, floor in floors.items()
        for part in (list(group_key), floor)
    ]
    return F.try_element_at(
        F.create_map(*entries).cast("map<array<int>, double>"), _peer_group_key(size)
    )


def _lookup_band(size: Column, bands: Sequence[CompressionBand]) -> Column:
    def to_struct(band: CompressionBand) -> Column:
        return F.struct(
            F.lit(band.lowest).alias("lowest"), F.lit(band.highest).alias("highest")
        )

    bounds = to_struct(min(bands))
    for band in sorted(bands)[1:]:
        bounds = F.when(size >= band.from_bytes, to_struct(band)).otherwise(bounds)
    return bounds


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITESPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(data),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _bytes_per_letter(text: str, data: bytes) -> float:
    return len(data) / max(len(text), 1)


def _min_hash(data: bytes) -> int:
    """Return the MinHash of a text's 16-byte shingles, shared by its duplicates and most near-duplicates."""
    data = data.ljust(16)
    half_shingles = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return (
        int(
            (
                (half_shingles[:-8] * _HASH_FACTOR ^ half_shingles[8:]) * _HASH_FACTOR
            ).min()
        )
        >> 1
    )


def _create_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_content_size=False)


def _compression_ratio(
    data: bytes, compressor: zstandard.ZstdCompressor
) -> float | None:
    return len(compressor.compress(data)) / len(data) if data else None


def _compute_compression_ratios(
    data: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple[float | None, list[float]]:
    chunk_ratios = [
        _compression_ratio(data[start : start + chunk_bytes], compressor)
        for start in range(0, len(data), chunk_bytes)
    ]
    if len(chunk_ratios) > 1:
        return _compression_ratio(data, compressor), chunk_ratios
    return next(iter(chunk_ratios), None), chunk_ratios
