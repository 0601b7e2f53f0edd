"""Parse WARC records (ISO 28500) into columns and canonicalize URLs for matching captures."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import column

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# A single regex pass rewrites the record header as the space-separated values of these fields.
_FIELDS = (
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Profile",
    "WARC-Truncated",
    "Content-Length",
)
_ANY_FIELD_PATTERN = "|".join(rf"{name}:[ \t]*+(\S*+)" for name in _FIELDS)
_FIELD_LINES_PATTERN = rf"(?id)^.*+(?:\n(?:{_ANY_FIELD_PATTERN})?.*+)*+"
_FIELD_VALUES_REPLACEMENT = " ".join(f"${index + 1}" for index in range(len(_FIELDS)))

_BLANK_LINE = "\r\n\r\n"
_STATUS_PATTERN = r"^HTTP/[0-9.]{1,3} ([0-9]{3})"
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?@]*+@)?"
    r"(\[[^\]]+\]|[^/?:\s]*[^/?:\s.])\.?(:[0-9]+)?:?"
    r"(?:/([^?]*+))?(?:\?(.*))?$"
)
_PORT_PATTERN = r":[0-9]+$"
_UNRESERVED_ESCAPE_PATTERN = (
    r"(?i)^%(4[1-9a-f]|5[0-9af]|6[1-9a-f]|7[0-9ae]|3[0-9]|2[de])"
)


def parse_records(df: DataFrame, *, record_col: str = "record") -> DataFrame:
    """Parse one uncompressed WARC record per row.

    Returns record_id, record_type, target_uri, captured_at, profile and truncated, plus the status, body
    and headers (name, value) of the HTTP message in the content block. `http_head` holds the status line
    and one line per header as a single string, which is cheaper to store and shuffle. Missing or
    unparseable fields are null, so a null or malformed record produces a row of nulls. A block shorter
    than its Content-Length is marked as truncated.
    """
    record, block, head, status = map(F.col, ("record", "block", "head", "status"))

    def get_field(name: str) -> Column:
        return F.get("fields", _FIELDS.index(name))

    fields = F.split(
        F.regexp_replace(head, _FIELD_LINES_PATTERN, _FIELD_VALUES_REPLACEMENT), " "
    )
    parts_df = (
        df.select(column(record_col).cast("binary").alias("record"))
        .withColumn("head", _extract_headers(record))
        .select(
            record,
            head,
            fields.alias("fields"),
            F.lower(get_header(head, "WARC-Type")).alias("record_type"),
        )
        .withColumn("declared", get_field("Content-Length").try_cast("int"))
        .withColumn("block", F.substring(record, _body_offset(head), "declared"))
        .withColumn("head", _extract_headers(block))
        .withColumn(
            "status", _regexp_extract_or_null(head, _STATUS_PATTERN).cast("int")
        )
    )
    parsed = F.struct(
        get_field("WARC-Record-ID").alias("record_id"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_field("WARC-Profile").alias("profile"),
        (
            (get_field("WARC-Truncated") != "") | (F.length(block) < F.col("declared"))
        ).alias("truncated"),
        status,
        F.when(status.isNotNull(), F.substr(block, _body_offset(head))).alias("body"),
        F.when(status.isNotNull(), _unfold_headers(head)).alias("http_head"),
    )
    # The generator blocks predicate pushdown, which would reparse the record for each filter. record_type
    # stays outside it so that unwanted record types are filtered out before parsing.
    nullable_cols = {
        name: F.nullif(name, F.lit(""))
        for name in ("record_id", "target_uri", "profile")
    }
    records = parts_df.select("record_type", F.inline(F.array(parsed)))
    return records.withColumns(
        nullable_cols | {"headers": parse_headers(F.col("http_head"))}
    )


def get_header(head: Column, name: str) -> Column:
    """Return the first value of the header `name` (case-insensitive), or null if there is none."""
    return _regexp_extract_or_null(
        head, rf"(?is)^.*?\n{re.escape(name)}:[ \t]*+([^\r\n]*[^ \t\r\n])"
    )


def parse_headers(http_head: Column) -> Column:
    """Parse headers into an array of (name, value), preserving order and skipping lines without a name."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(F.rtrim(name).alias("name"), F.trim(value).alias("value"))

    lines = F.filter(
        F.split(http_head, "\n"),
        lambda line, index: (index > 0) & (F.instr(line, ":") > 1),
    )
    return F.transform(lines, parse_line)


def with_canonical_url(df: DataFrame, uri_col: str) -> DataFrame:
    """Add a `url` column with the canonical form of `uri_col`, or null if it is not a valid URL.

    Lowercases the scheme and host, drops user info, default port, fragment and tracking parameters,
    sorts the remaining parameters, and decodes percent-encoded unreserved characters.
    """
    origin, path, query = (F.get("url", index) for index in range(3))
    lower_origin = F.lower(origin)
    base_url = F.when(
        lower_origin.like("http:%:80") | lower_origin.like("https:%:443"),
        F.regexp_replace(lower_origin, _PORT_PATTERN, ""),
    ).otherwise(lower_origin)
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    full_url = F.concat(
        base_url,
        F.lit("/"),
        path,
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )
    url_parts = F.regexp_replace(
        _normalise_percent_encoding(F.substring_index(column(uri_col), "#", 1)),
        _URL_PATTERN,
        "$1$2$3#$4#$5",
    )
    return df.withColumn("url", F.split(url_parts, "#")).withColumn(
        "url", F.rtrim(full_url, F.lit("?"))
    )


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        hex_code = F.substring(part, 2, 2)
        suffix = F.substr(part, F.lit(4))
        return (
            F.when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), suffix),
            )
            .when(
                part.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), suffix),
            )
            .otherwise(part)
        )

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalise_escape), ""),
    ).otherwise(text)


def _extract_headers(message: Column) -> Column:
    """Return everything before the first blank line. The search is bytewise, so the body need not be valid text."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body_offset(head: Column) -> Column:
    return F.octet_length(head) + len(_BLANK_LINE) + 1


def _unfold_headers(head: Column) -> Column:
    """Unfold headers to one LF-delimited line each, replacing tabs with spaces."""
    text = F.make_valid_utf8(head)
    for old, new in (("\r", ""), ("\t", " "), ("\n ", " ")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract an anchored pattern's capture group, or null. `regexp_substr` would evaluate `text` twice in a filter."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)
