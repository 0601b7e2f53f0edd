"""The WARC records in these tests are synthetic, and some are intentionally malformed."""

from random import Random

from pyspark.sql import functions as F

from skyherald.llm.revisits import resolve_revisits
from skyherald.llm.warc import parse_records, with_canonical_url
from skyherald.sources.scratch import materialize
from tests.llm.support import table

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_type, record_id, uri, offset_seconds, status, headers=(), body=b"", fields=()
):
    content_block = (
        "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + body
    )
    warc_header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: 2026-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z",
        *fields,
        f"Content-Length: {len(content_block)}",
    ]
    return (
        "\r\n".join([*warc_header_lines, "", ""]).encode() + content_block + b"\r\n\r\n"
    )


def make_response_record(
    record_id, uri, offset_seconds, *headers, body=b"page", status=200, fields=()
):
    return make_warc_record(
        "response", record_id, uri, offset_seconds, status, headers, body, fields
    )


def make_revisit_record(
    record_id, uri, offset_seconds, *headers, profile="server-not-modified"
):
    return make_warc_record(
        "revisit",
        record_id,
        uri,
        offset_seconds,
        304,
        headers,
        fields=[PROFILE_HEADER_PREFIX + profile],
    )


def collect_resolved_records(spark, records):
    parsed_df = parse_records(
        table(spark, zip(records), "record binary").withColumn("block", F.lit(1))
    )
    with_conflicts_df = parsed_df.withColumns(
        dict.fromkeys(("url", "response", "outcome", "salt"), F.lit("x"))
    )
    return sorted(
        resolve_revisits(with_conflicts_df).collect(), key=lambda row: row.record_id
    )


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark):
    rng, captures = Random(0), []
    for i in range(1500):
        page_id = 0 if i % 2 else rng.randrange(1, 60)
        is_response = rng.random() < (0.3 if page_id else 0.01)
        captures.append(
            (
                rng.randrange(200),
                f"{i:04}",
                f"http://example.org/{page_id}",
                is_response,
            )
        )
    records = [
        (
            make_response_record(
                record_id, uri, offset_seconds, body=record_id.encode()
            )
            if is_response
            else make_revisit_record(record_id, uri, offset_seconds)
        )
        for offset_seconds, record_id, uri, is_response in captures
    ]
    expected = []
    for offset_seconds, record_id, uri, _ in (
        capture for capture in captures + captures[:300] if not capture[3]
    ):
        original = max(
            (
                candidate
                for candidate in captures
                if candidate[2:] == (uri, True) and candidate[0] < offset_seconds
            ),
            default=None,
        )
        expected.append(
            (record_id, original and original[1], original and original[1].encode())
        )
    actual = collect_resolved_records(spark, records + records[:300])
    assert [(row.record_id, row.original_id, row.body) for row in actual] == sorted(
        expected
    )


def test_cache_validators_must_match(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = [
        (['ETag: "a"'], ['etag:"a"'], "resolved"),
        (['ETag: "a"', monday], ['ETag: W/"a"', tuesday], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "validator_mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        (['ETag: "a"'], [], "no_validator"),
        ([monday], ['ETag: "a"'], "no_validator"),
        ([], [], "resolved"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        uri = f"http://example.org/{i}"
        records += [
            make_response_record("full", uri, 1, *stored_headers),
            make_revisit_record(i, uri, 2, *revisit_headers),
        ]
    assert [
        (row.outcome, row.body is None, row.headers is None)
        for row in collect_resolved_records(spark, records)
    ] == [
        (outcome, outcome != "resolved", outcome != "resolved") for *_, outcome in cases
    ]


def test_merges_only_allowed_headers_and_preserves_body(spark):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n\xc3"
    stored_headers = (
        "Content-Type: a/é",
        "Set-Cookie: old=1",
        "Set-Cookie: old=2",
        "X-Hop: stored",
        "Server: s",
    )
    revisit_headers = (
        "set-cookie: new=1",
        "set-cookie: new=2",
        "Content-Type: b/b",
        "Connection: close , x-hop",
        "X-Hop: 1",
    )
    (row,) = collect_resolved_records(
        spark,
        [
            make_response_record(
                "full", "<http://EXAMPLE.org:80?b=2&a=1>", 1, *stored_headers, body=body
            ),
            make_revisit_record(
                "again",
                "http://example.org/?a=1&b=2#top",
                2,
                *revisit_headers,
                "Expires: at\r\n 12:00",
            ),
        ],
    )
    assert row.body == body
    assert [": ".join(field) for field in row.headers] == [
        stored_headers[0],
        *stored_headers[3:],
        *revisit_headers[:2],
        "Expires: at 12:00",
    ]


def test_malformed_header_lines_do_not_overwrite_protected_headers(spark):
    uri = "http://example.org/"
    stored_headers = (
        "Content-Length: 4",
        "no colon",
        ": no name",
        'ETag:\t"a" ',
        "X-One: stored",
        "X-Two: stored",
        "Empty:",
    )
    revisit_headers = (
        'ETag:\r\n\t"a"',
        "Content-Length : 0",
        "X-One: 1",
        "connection: X-ONE",
        "Connection: x-two,",
        "X-Two: 2",
    )
    (row,) = collect_resolved_records(
        spark,
        [
            make_response_record("full", uri, 1, *stored_headers),
            make_revisit_record("again", uri, 2, *revisit_headers),
        ],
    )
    assert [": ".join(field) for field in row.headers] == [
        stored_headers[0],
        *stored_headers[4:6],
        "Empty: ",
        'ETag: "a"',
    ]


def test_record_type_filter_is_pushed_down_before_parsing(spark, capsys):
    uri = "http://example.org/"
    records_df = table(
        spark,
        zip(
            [
                make_response_record("full", uri, 1, "A: b: c"),
                make_revisit_record("again", uri, 2),
                None,
            ]
        ),
        "record binary",
    )
    responses_df = parse_records(materialize(records_df, "records")).filter(
        "record_type = 'response'"
    )
    responses_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate inline") < plan.index("Filter ")
    assert responses_df.select("record_id", "headers", "body").collect() == [
        ("full", [("A", "b: c")], b"page")
    ]


def test_uses_only_complete_responses_and_not_modified_revisits(spark):
    uri = "http://example.org/"
    records = [
        make_response_record("empty", uri, 1, body=b""),
        make_response_record("missing", uri, 2, status=404),
        make_response_record("marked", uri, 3, fields=["WARC-Truncated: length"]),
        make_response_record("cut", uri, 4, body=b"a long body")[:-9],
        make_response_record("same-instant", uri, 5),
        make_revisit_record("a", uri, 5),
        make_revisit_record("b", uri, 1),
        make_revisit_record("c", "no-url", 5),
        make_revisit_record("d", uri, 99 * 60),
        make_revisit_record("e", uri, 5, profile="identical-payload-digest"),
        None,
        b"",
        b"\xff\xfe junk",
    ]
    assert [
        (row.record_id, row.outcome, row.original_id, row.body)
        for row in collect_resolved_records(spark, records)
    ] == [
        ("a", "resolved", "empty", b""),
        ("b", "no_original", None, None),
        ("c", "unusable", None, None),
        ("d", "unusable", None, None),
    ]


def test_handles_empty_input_and_large_records(spark):
    body = b"x" * 5_000_000
    uri = "http://example.org/"
    assert collect_resolved_records(spark, []) == []
    assert (
        collect_resolved_records(
            spark,
            [
                make_response_record("full", uri, 1, body=body),
                make_revisit_record("again", uri, 2),
            ],
        )[0].body
        == body
    )


def test_canonical_urls(spark):
    cases = {
        "HTTP://user:pw@WWW.Example.ORG.:80": "http://www.example.org/",
        "https://example.org:443/A/b?z=1&utm_source=x&&a=2#f?g": "https://example.org/A/b?a=2&z=1",
        "https://example.org:80/?utm_medium=x": "https://example.org:80/",
        "http://[::1]:8080/%7euser/%2f%zz%": "http://[::1]:8080/~user/%2F%zz%",
        "/relative?a=1": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            with_canonical_url(table(spark, zip(cases), "uri string"), "uri").collect()
        )
        == cases
    )
