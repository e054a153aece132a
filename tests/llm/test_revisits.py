"""Tests for WARC revisit resolution. All URLs and captures are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import with_clashing_columns
from tillwatch.llm.revisits import canonicalize_url, resolve_revisits
from tillwatch.llm.warc import read_warc

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
SCHEMA = """record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
    truncated string, status int, headers array<struct<name string, value string>>, payload binary"""
ETAG_HEADERS = (("ETag", '"1"'),)


def response(record_id, path, epoch_seconds, headers=ETAG_HEADERS, **fields):
    date = None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)
    record = {
        "record_id": record_id,
        "warc_type": "response",
        "target_uri": path and f"http://a.example/{path}",
    }
    return (
        record
        | {
            "warc_date": date,
            "status": 200,
            "headers": headers,
            "payload": str(record_id).encode(),
        }
        | fields
    )


def revisit(record_id, path, epoch_seconds, headers=ETAG_HEADERS, **fields):
    revisit_defaults = {
        "warc_type": "revisit",
        "profile": PROFILE,
        "status": None,
        "payload": None,
    }
    return response(record_id, path, epoch_seconds, headers) | revisit_defaults | fields


def resolved(spark, records, **options):
    return resolve_revisits(
        with_clashing_columns(spark.createDataFrame(records, SCHEMA)), **options
    ).collect()


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User:pw@A.Example:80#top": "http://a.example/",
        "<https://a.example:443/Path?b=2&utm_source=x&&a=1#f>": "https://a.example/Path?a=1&b=2",
        " https://a.example:80/?gclid=1 ": "https://a.example:80/",
        "http://[::1]:8080/x@y": "http://[::1]:8080/x@y",
        "http://a.example:/%7eme/%c3%a9%2f%41?q=%3d%62&%75tm_term=x": "http://a.example/~me/%C3%A9%2FA?q=%3Db",
        "http://a.example/100%/%zz/%2541%": "http://a.example/100%/%zz/%2541%",
        "http://a.example/a/./b/c/../../d?e=/../f": "http://a.example/a/d?e=/../f",
        "http://a.example/../a//b/%2E%2e": "http://a.example/a//",
        "http://a.example/a/.": "http://a.example/a/",
        "http://a.example/.a/.../b..": "http://a.example/.a/.../b..",
        "dns:a.example": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_revisit_resolution_outcomes(spark):
    last_modified = (("Last-Modified", "Monday"),)
    weak_etag = (("etag", 'W/"1"'),)
    responses = [
        *(
            response(record_id, "p", ts)
            for record_id, ts in [("old", 1), ("tie a", 5), ("tie b", 5), ("tie b", 5)]
        ),
        response("cut", "p", 6, truncated="length"),
        response("error", "p", 7, status=500),
        response("changed", "p", 20, (("ETag", '"2"'), *last_modified)),
        response("weak", "w", 1, weak_etag),
        response("bare", "b", 1, None, payload=None),
        response("undated", "p", None),
        revisit(
            "same digest",
            "p",
            9,
            profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
    ]
    cases = [
        (revisit("before all", "p", 1), "no_earlier_response", None),
        (revisit("at the same time", "p", 5), "resolved", "old"),
        (revisit("after unusable ones", "p#x", 9), "resolved", "tie b"),
        (response("plain 304", "p", 9, status=304), "resolved", "tie b"),
        (revisit("weak for strong", "p", 9, weak_etag), "resolved", "tie b"),
        (revisit("strong for weak", "w", 9), "validator_mismatch", "weak"),
        (
            revisit("tag outranks date", "p", 21, (*ETAG_HEADERS, *last_modified)),
            "validator_mismatch",
            "changed",
        ),
        (revisit("by date", "p", 21, last_modified), "resolved", "changed"),
        (revisit("no headers", "p", 9, None), "no_validator", "tie b"),
        (revisit("none stored", "b", 9), "no_validator", "bare"),
        (revisit("no address", None, 9), "invalid", None),
        (revisit(None, "p", None), "invalid", None),
    ]
    rows = resolved(spark, responses + [record for record, _, _ in cases] * 2)
    assert len(rows) == 2 * len(cases)
    assert {
        row.record_id: (row.outcome, row.original_id, row.payload) for row in rows
    } == {
        record["record_id"]: (
            outcome,
            original_id,
            original_id.encode() if outcome == "resolved" else None,
        )
        for record, outcome, original_id in cases
    }


@pytest.mark.usefixtures("no_broadcast")
def test_resolution_matches_brute_force_under_url_skew(spark):
    rng = Random(0)
    captures = [
        (f"{n:04}", rng.choice(["hot", f"p{n % 50}"]), rng.randrange(500))
        for n in range(1500)
    ]
    originals = captures[:40]
    records = [response(*capture) for capture in originals] + [
        revisit(*capture) for capture in captures[40:]
    ]
    expected = {}
    for record_id, revisit_path, revisit_ts in captures[40:]:
        earlier = [
            (ts, orig_id.encode())
            for orig_id, path, ts in originals
            if path == revisit_path and ts < revisit_ts
        ]
        expected[record_id] = max(earlier, default=(0, None))[1]
    rows = resolved(spark, records, revisits_per_task=10)
    assert (
        len(rows) == len(expected)
        and {row.record_id: row.payload for row in rows} == expected
    )


def test_reads_warc_files_and_merges_allowed_headers(spark, tmp_path):
    def make_record(warc_type: str, day: int, block: bytes) -> bytes:
        header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{day}>\r\nWARC-Profile: {PROFILE}\r\n"
        header += f"WARC-Target-URI: http://a.example/\r\nWARC-Date: 2025-01-0{day}T00:00:00Z\r\n"
        return (
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 100_000
    http_200 = (
        b'HTTP/1.1 200 OK\r\nETag: "1"\r\nContent-Length: 7\r\nLink: a\r\nLink: b\r\nVary: x,\r\n y\r\n\r\n'
        + body
    )
    http_304 = b'HTTP/1.1 304 Same\r\netag: "1"\r\nContent-Length: 0\r\nLINK: c\r\nConnection: Hop\r\nHop: 1\r\n\r\n'
    members = make_record("warcinfo", 1, b""), make_record("response", 2, http_200)
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    # This file is deliberately truncated.
    (tmp_path / "two.warc").write_bytes(
        make_record("revisit", 3, http_304) + make_record("response", 4, http_200)[:400]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert sorted(row.warc_type for row in records_df.collect()) == [
        "damaged",
        "response",
        "revisit",
        "warcinfo",
    ]
    (row,) = resolve_revisits(records_df).collect()
    assert (row.record_id, row.original_id, row.payload) == ("<urn:3>", "<urn:2>", body)
    assert row.headers == [
        ("Content-Length", "7"),
        ("Vary", "x, y"),
        ("etag", '"1"'),
        ("LINK", "c"),
    ]


def test_handles_empty_input(spark):
    assert resolved(spark, []) == []
