import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from podiumprep.llm.warc import parse_records, read_warc, resolve_revisits
from podiumprep.llm.warc.urls import canonicalize_url
from podiumprep.session import temporary_settings
from tests.support import frame

# All WARC records in this file are synthetic.
REVISIT_PROFILE_BASE_URL = "http://netpreserve.org/warc/1.1/revisit"
START_TIME = datetime(2020, 1, 1, tzinfo=UTC)
LAST_MODIFIED_HEADER = "Last-Modified: Tue, 31 Dec 2019 10:00:00 GMT"


def make_record(record_id, url, minute, warc_fields, status, headers, body=b""):
    block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body
    date = (
        "never"
        if minute is None
        else f"{START_TIME + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_header = [
        "WARC/1.1",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"warc-date: {date}",
    ]
    return (
        "\r\n".join(
            [*warc_header, *warc_fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def make_response(record_id, url, minute, *headers, status="200 OK", body=None):
    body = record_id.encode() if body is None else body
    return make_record(
        record_id, url, minute, ["WARC-Type: response"], status, headers, body
    )


def make_revisit(record_id, url, minute, *headers, profile="server-not-modified"):
    warc_fields = [
        "WARC-Type: revisit",
        f"WARC-Profile: {REVISIT_PROFILE_BASE_URL}/{profile}",
    ]
    return make_record(record_id, url, minute, warc_fields, "304 Not Modified", headers)


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        frame(spark, [(record,) for record in records], "record binary")
    )
    conflicting_columns = {
        name: lit("x") for name in ("row", "url", "slice", "outcome", "is_response")
    }
    return resolve_revisits(parsed_df.withColumns(conflicting_columns)).collect()


def test_canonicalize_url(spark):
    cases = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://example.org:443/A?b=2&utm_source=x&a=1&#top>": "https://example.org/A?a=1&b=2",
        "https://Me@example.org:80/?": "https://Me@example.org:80/",
        "no scheme": None,
        None: None,
    }
    urls_df = frame(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


@pytest.mark.parametrize("streamed", [False, True])
def test_read_warc_round_trips_records_and_rejects_truncated_files(
    spark, tmp_path, streamed
):
    bodies = {
        "a": b"\xff\xfe\x00\r\n\r\nWARC/1.1\r\n\r\n",
        "b": b"",
        "c": "é".encode() * 500_000,
    }
    a, b, c = (
        make_response(
            record_id, "http://x.test/", 3, "X-Long: one", "\ttwo: three", body=body
        )
        + b"\r\n\r\n"
        for record_id, body in bodies.items()
    )
    (tmp_path / "plain 100%.warc").write_bytes(a + b)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(c) + gzip.compress(a))
    rows = read_warc(spark, str(tmp_path), streamed).toArrow().to_pylist()
    assert sorted((row["record_id"], row["payload"]) for row in rows) == [
        (record_id, bodies[record_id]) for record_id in "aabc"
    ]
    assert rows[0]["headers"] == [{"name": "x-long", "value": "one two: three"}]
    assert (rows[0]["status"], rows[0]["warc_date"]) == (
        200,
        START_TIME + timedelta(minutes=3),
    )

    # Both files are deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(a[:-9])
    with pytest.raises(PythonException, match="cut.warc ends inside a record"):
        read_warc(spark, str(tmp_path / "cut.warc"), streamed).collect()
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(a)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz cannot be unpacked"):
        read_warc(spark, str(tmp_path / "cut.warc.gz"), streamed).collect()


def test_streamed_read_supports_files_over_binary_file_max_length(spark, tmp_path):
    records = [
        make_response(str(n), "http://x.test/", n) + b"\r\n\r\n" for n in range(50)
    ]
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert len(read_warc(spark, str(tmp_path), streamed=True).collect()) == len(
            records
        )


def test_revisit_resolution_checks_http_cache_validators(spark):
    cases = [
        (['ETag: "1"'], ['etag:"1" '], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            ['ETag: "2"', LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        (['ETag: "1"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER], "resolved"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("10:", "11:")],
            "validator_mismatch",
        ),
        ([], ['ETag: "1"'], "validator_mismatch"),
        ([LAST_MODIFIED_HEADER], [], "no_validator"),
        ([], [], "resolved"),
    ]
    records = []
    for n, (response_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://x.test/{n}"
        records += [
            make_response("full", url, 0, *response_headers),
            make_revisit(n, url, 1, *revisit_headers),
        ]
    rows = sorted(parse_and_resolve_revisits(spark, records))
    assert [row.outcome for row in rows] == [outcome for *_, outcome in cases]
    assert all(
        row.payload == (b"full" if row.outcome == "resolved" else None) for row in rows
    )


def test_header_merge_and_edge_case_records(spark):
    url = "http://x.test/"
    response_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: TE, X-Hop",
        "X-Hop: no",
        "Age: 1",
    ]
    records = [
        make_response("tie-a", url, 1),
        make_response("tie-b", url, 1, *response_headers),
        make_response("tie-b", url, 1, *response_headers),
        make_response("error", url, 2, status="500 Oops"),
        make_response("undated", url, None),
        make_response("same instant", url, 3),
        make_revisit("merged", "HTTP://X.test:80#top", 3, *revisit_headers),
        make_revisit("merged", "HTTP://X.test:80#top", 3, *revisit_headers),
        make_response("plain 304", url, 4, status="304 Not Modified"),
        make_revisit("too early", url, 0),
        make_revisit("no date", url, None),
        make_revisit("no url", "", 5),
        None,
        b"",
        b"\xff not a record",
    ]
    rows = parse_and_resolve_revisits(spark, records)
    assert sorted((row.record_id, row.original_id or row.outcome) for row in rows) == [
        ("merged", "tie-b"),
        ("merged", "tie-b"),
        ("no date", "no_earlier_response"),
        ("no url", "no_earlier_response"),
        ("plain 304", "same instant"),
        ("too early", "no_earlier_response"),
    ]
    assert next(row.headers for row in rows if row.record_id == "merged") == [
        ("content-length", "4"),
        ("server", "old"),
        ("x-hop", "kept"),
        ("set-cookie", "c"),
        ("age", "1"),
    ]


def test_as_of_join_matches_brute_force_when_hot_url_spans_many_partitions(spark):
    rng = random.Random(0)
    urls = ["http://hot.test/"] * 30 + [f"http://{host}.test/" for host in "abcxyz"]
    captures = [(f"{n:03d}", rng.choice(urls), rng.randrange(200)) for n in range(400)]
    responses, revisits = captures[:12], captures[12:]
    expected = {}
    for revisit_id, url, minute in revisits:
        earlier = [
            (resp_minute, resp_id)
            for resp_id, resp_url, resp_minute in responses
            if resp_url == url and resp_minute < minute
        ]
        expected[revisit_id] = max(earlier)[1] if earlier else None
    records = [
        *(make_response(*capture) for capture in responses),
        *(make_revisit(*capture) for capture in revisits),
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert {
            row.record_id: row.original_id
            for row in parse_and_resolve_revisits(spark, records)
        } == expected


def test_empty_table(spark):
    assert parse_and_resolve_revisits(spark, []) == []
