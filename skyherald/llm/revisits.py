"""Reconstruct pages that a crawler recorded only as "not modified" revisit records.

These records contain the headers of a 304 response and no body. Each resolves to the latest earlier
full response for its URL, provided that their validators match (RFC 9111, 4.3.4). The stored headers
are then updated with the new ones (RFC 9111, 3.2).

The as-of join runs on rows without bodies, evenly range-partitioned by URL and time, so a URL with
many captures is spread over multiple tasks. Bodies are shuffled only once, in the final join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.llm.warc import get_header, parse_headers, with_canonical_url
from skyherald.operators.sequences import SLICE, Sequences, last_non_null
from skyherald.session import shuffle_partitions
from skyherald.sources.scratch import materialize

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored body.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_OUTPUT_COLUMNS = (
    "record_id",
    "target_uri",
    "url",
    "captured_at",
    "original_id",
    "original_at",
    "outcome",
    "headers",
    "body",
)
_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND body IS NOT NULL"
_IS_NOT_MODIFIED = "record_type = 'revisit' AND nvl(endswith(profile, '/server-not-modified'), status = 304)"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the `parse_records` schema.

    Each row has the revisit's record_id, target_uri, canonical `url` and captured_at, the `original_id`
    and `original_at` of the latest full response strictly before it, and an `outcome`:

    - `resolved`: the row also has the merged `headers` and the original's `body`;
    - `validator_mismatch`: the ETags or, as a fallback, the Last-Modified dates differ;
    - `no_validator`: at least one record has a validator, but they share no validator type;
    - `no_original`: there is no earlier full response;
    - `unusable`: the revisit's URL or timestamp is null or malformed.

    A full response has status 200 and an untruncated body, which may be empty. Timestamp ties are broken
    by the greatest record id. Responses are deduplicated, while duplicate revisits are preserved.
    Other records and other columns are ignored.
    """
    is_response = F.expr(_IS_FULL_RESPONSE)
    is_revisit = F.expr(_IS_NOT_MODIFIED)
    response_key = F.expr(
        "nvl(record_id, '') || ' ' || hex(xxhash64(target_uri, captured_at, http_head, body))"
    )
    http_head = F.col("http_head")
    captures = records.filter(is_response | is_revisit).select(
        "record_id",
        "target_uri",
        "captured_at",
        http_head,
        get_header(http_head, "ETag").alias("tag"),
        get_header(http_head, "Last-Modified").alias("modified"),
        F.when(is_response, response_key).alias("response"),
    )
    canonical_captures = materialize(
        with_canonical_url(captures, "target_uri"), "captures"
    )
    revisits = materialize(_with_originals(canonical_captures), "revisits")
    is_resolved = F.col("outcome") == "resolved"
    bodies = records.filter(is_response).select(response_key.alias("response"), "body")
    duplicate_keys = (
        canonical_captures.filter("response IS NOT NULL")
        .groupBy("response")
        .count()
        .filter("count > 1")
    )
    resolved = _with_bodies(
        revisits.filter(is_resolved), bodies, are_distinct=duplicate_keys.isEmpty()
    )
    parsed = resolved.withColumns(
        {
            "stored": parse_headers(F.col("stored_head")),
            "fresh": parse_headers(http_head),
        }
    )
    merged = parsed.withColumn(
        "headers", _merge_headers(F.col("stored"), F.col("fresh"))
    )
    return merged.unionByName(
        revisits.filter(~is_resolved), allowMissingColumns=True
    ).select(*_OUTPUT_COLUMNS)


def _with_originals(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its original and validate it. On timestamp ties, revisits sort before responses."""
    is_usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    n_slices = max(2, shuffle_partitions(captures.sparkSession))
    history = Sequences.of(
        captures.filter(is_usable),
        ["url"],
        ["captured_at", "response", "record_id"],
        n_slices,
    )
    response_struct = (
        f"struct(response, record_id, captured_at, http_head, tag, modified, {SLICE})"
    )
    latest_response = last_non_null(f"IF(response IS NULL, NULL, {response_struct})")
    revisits = (
        history.look_back(original=latest_response)
        .rows.unionByName(captures.filter(~is_usable), allowMissingColumns=True)
        .filter("response IS NULL")
    )
    original = F.col("original")
    outcome = (
        F.when(~is_usable, "unusable")
        .when(original.isNull(), "no_original")
        .otherwise(_validate_revisit(original))
    )
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "url",
        "captured_at",
        original["record_id"].alias("original_id"),
        original["captured_at"].alias("original_at"),
        "outcome",
        "http_head",
        original["http_head"].alias("stored_head"),
        original["response"].alias("response"),
        (F.col(SLICE) - original[SLICE]).alias("salt"),
    )


def _with_bodies(
    revisits: DataFrame, bodies: DataFrame, *, are_distinct: bool
) -> DataFrame:
    """Attach response bodies with a salted join, replicating each body across the slices its revisits span.

    Only one response's revisits can cross each slice boundary, so the broadcast has fewer rows than slices.
    Bodies are the streamed side of the hash join and are sorted only if they need deduplication.
    """
    max_salts = (
        revisits.filter("salt > 0")
        .groupBy("response")
        .agg(F.max("salt").alias("reach"))
    )
    salted = bodies.join(F.broadcast(max_salts), "response", "left").selectExpr(
        "response", "explode(sequence(0, nvl(reach, 0))) AS salt", "body"
    )
    join_keys = ["response", "salt"]
    return revisits.hint("shuffle_hash").join(
        salted if are_distinct else salted.dropDuplicates(join_keys), join_keys
    )


def _validate_revisit(original: Column) -> Column:
    """Compare the revisit's validators with the original's and return the outcome.

    A strong ETag on the revisit must match exactly; a weak one also matches its strong equivalent.
    """
    old_etag, new_etag = original["tag"], F.col("tag")
    old_date = original["modified"]
    new_date = F.col("modified")
    is_match = F.coalesce(
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        new_date == old_date,
        F.when(F.coalesce(old_etag, new_etag, old_date, new_date).isNull(), True),
    )
    return (
        F.when(is_match.isNull(), "no_validator")
        .when(is_match, "resolved")
        .otherwise("validator_mismatch")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Append the updatable new headers to the stored ones, dropping stored headers with the same names."""

    def get_name(header: Column) -> Column:
        return F.lower(header["name"])

    def filter_updatable(options: Column) -> Column:
        def is_excluded(name: Column) -> Column:
            return name.isin(*NON_UPDATABLE_HEADERS) | (
                F.find_in_set(name, options) > 0
            )

        return F.filter(new_headers, lambda header: ~is_excluded(get_name(header)))

    def apply_updates(updates: Column) -> Column:
        def drop_replaced(names: Column) -> Column:
            return F.filter(
                stored_headers,
                lambda header: ~F.array_contains(names, get_name(header)),
            )

        return F.concat(
            _evaluate_once(F.transform(updates, get_name), drop_replaced), updates
        )

    stored_headers, new_headers = F.coalesce(stored_headers, F.array()), F.coalesce(
        new_headers, F.array()
    )
    connection_options = F.array_join(
        F.filter(new_headers, lambda header: get_name(header) == "connection")["value"],
        ",",
    )
    return _evaluate_once(
        _evaluate_once(
            F.lower(F.replace(connection_options, F.lit(" "))), filter_updatable
        ),
        apply_updates,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once rather than per array element in `func`'s lambdas."""
    return F.transform(F.array(value), func)[0]
