"""All crawl records in this file are synthetic test data."""

import base64
import gzip
import zlib
from hashlib import sha1

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from groovelake.llm.jobs import archived_captures
from groovelake.llm.warc import (
    assemble_transactions,
    link_records_to_captures,
    metadata_value,
    read_records,
)
from groovelake.llm.warc_format import format_record
from groovelake.llm.warc_writer import write_archives
from tests.llm.support import EDGE_CASE_TEXTS, make_df
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows, parse_utc

PAGE_SCHEMA = "page_id bigint, url string, html string"
NESTED_WARC_PAYLOAD = (
    "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1."
)


def record(kind, name, *concurrent, block=b"", **extra_fields):
    content_type = (
        "application/warc-fields" if kind == "metadata" else "application/http"
    )
    fields = {
        "WARC-Type": kind,
        "warc-record-id": f"<{name}>",
        "Content-Type": content_type,
        **extra_fields,
    }
    link_headers = b"".join(
        f"WARC-Concurrent-To:\r\n <{record_id}>\r\n".encode()
        for record_id in concurrent
    )
    return format_record(fields, block).replace(b"\r\n", b"\r\n" + link_headers, 1)


def reference_captures(pages):
    first_id_by_payload = {}
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            sha1(payload).digest()
        ).decode(), *type_fields


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_resolves_links_in_both_directions_and_across_files(cluster, tmp_path):
    response = (
        b"HTTP/1.1 404 Not Found\r\nSet-Cookie: a\r\nset-cookie: b\r\n\r\n\xff\x00"
    )
    files = {
        "a": [
            record(
                "request", "q1", "r1", block=b"GET /x HTTP/1.1\r\nHost: a.test\r\n\r\n"
            ),
            record("response", "r2", "q2", "m2"),
            record("metadata", "m3", "q2", block=b"via: seed\r\n"),
            record("metadata", "shared", "r1", "r2", block=b"Via: both\r\n"),
            record("request", "orphan", "nothing"),
        ],
        "deep/b": [
            record(
                "response",
                "r1",
                "q1",
                block=response,
                **{"WARC-Date": "2025-06-01T12:00:00Z"},
            ),
            *[record("request", "q2"), record("metadata", "m2")] * 2,
            record("revisit", "alone"),
            record("warcinfo", "info"),
        ],
    }
    (tmp_path / "deep").mkdir()
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    captures_df = assemble_transactions(read_records(cluster, str(tmp_path)))
    id_cols = [
        F.col(f"{name}.record_id").alias(name) for name in ("requests", "metadata")
    ]
    assert rows_of(captures_df, "capture_id", *id_cols, metadata_value("via")) == [
        ("alone", [], [], None),
        ("r1", ["q1"], ["shared"], "both"),
        ("r2", ["q2"], ["m2", "m3", "shared"], "seed"),
    ]
    (capture,) = captures_df.filter("capture_id = 'r1'").toArrow().to_pylist()
    assert capture["captured_at"] == parse_utc("2025-06-01 12:00")
    assert capture["requests"][0]["line"] == "GET /x HTTP/1.1"
    assert capture["requests"][0]["headers"] == [{"name": "host", "value": "a.test"}]
    assert (capture["response"]["status"], capture["response"]["payload"]) == (
        404,
        b"\xff\x00",
    )
    assert capture["response"]["headers"] == [
        {"name": "set-cookie", "value": value} for value in "ab"
    ]


def test_links_request_to_response_despite_other_references(cluster, tmp_path):
    records = [
        record("request", "q", "absent", "m", "r"),
        record("metadata", "m", "q"),
        record("response", "r", "screenshot"),
        record("resource", "screenshot"),
        record("metadata", "size", "screenshot"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    captures_df = assemble_transactions(read_records(cluster, str(tmp_path)))
    assert rows_of(captures_df, "capture_id", "metadata.record_id") == [
        ("r", ["m"]),
        ("screenshot", ["size"]),
    ]


def test_does_not_link_records_to_non_capture_ids(cluster):
    rows = [
        ("r", "response", []),
        ("q", "request", ["crawl", "r"]),
        (None, "response", None),
    ]
    rows += [(f"m{i}", "metadata", ["crawl", None]) for i in range(300)]
    records_df = make_df(
        cluster,
        rows,
        "record_id string, record_type string, concurrent_to array<string>",
    )
    assert rows_of(link_records_to_captures(records_df)) == [("q", "r")]


def test_reports_corrupt_records_without_affecting_adjacent_records(spark, tmp_path):
    # These records are corrupted on purpose.
    bad_length = record("response", "overlong", block=b"abc").replace(
        b"Length: 3", b"Length: 30"
    )
    bad_digest = record(
        "response",
        "forged",
        block=b"HTTP/1.1 200 OK\r\n\r\nx",
        **{"WARC-Payload-Digest": "sha1:AAAA"},
    )
    content = [
        b"rubbish",
        bad_length,
        record("response", "good"),
        b"WARC/1.1\r\nno length\r\n\r\n",
        bad_digest,
        bad_digest[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(content)))
    assert rows_of(
        read_records(spark, str(tmp_path)), "record_id", "record_type", "intact"
    ) == [
        *[(None, "damaged", None)] * 2,
        ("forged", "damaged", False),
        ("forged", "response", False),
        ("good", "response", None),
        ("overlong", "damaged", None),
    ]


def test_writes_one_gzip_member_per_record_and_round_trips_payloads(spark, tmp_path):
    pages = [
        (1, "http://a.test/é x\r\nInjected: 1#top", NESTED_WARC_PAYLOAD),
        (2, None, "\ufeffé\r\n\r\n"),
        (None, "", "y" * 2**24),
    ]
    write_archives(make_df(spark, pages, PAGE_SCHEMA, partitions=1), f"{tmp_path}/out")
    members = [
        member
        for path in tmp_path.glob("out/*.warc.gz")
        for member in iter_gzip_members(path.read_bytes())
        if member
    ]
    assert len(members) == 1 + 3 * len(pages)
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    captures_df = assemble_transactions(read_records(spark, f"{tmp_path}/out"))
    uris = ["http://a.test/é%20x%0D%0AInjected:%201#top", "about:blank", "about:blank"]
    page_id_col = metadata_value("page-id").cast("int")
    actual = rows_of(
        captures_df, page_id_col, "target_uri", "response.payload", "response.intact"
    )
    assert_same_rows(
        actual,
        [
            (page_id, uri, html.encode(), True)
            for (page_id, _, html), uri in zip(pages, uris)
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(make_df(spark, pages[:1], PAGE_SCHEMA), f"{tmp_path}/out")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        [
            (page_id, None, html)
            for page_id, html in enumerate(["ab", "ab", "éa", "éa"])
        ],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    counts = dict(
        rows_of(read_records(spark, f"{tmp_path}/out").groupBy("record_type").count())
    )
    assert (counts["response"], counts["revisit"]) == (3, 1)


def test_edge_case_duplicate_and_skewed_pages_match_reference(cluster, tmp_path):
    pages = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                NESTED_WARC_PAYLOAD,
                NESTED_WARC_PAYLOAD,
                *["popular"] * 300,
            ],
            -3,
        ),
        (0, "one"),
        (200, "popular"),
    ]
    pages_df = make_df(
        cluster,
        [(page_id, "http://a.test/", html) for page_id, html in pages],
        PAGE_SCHEMA,
    )
    pages_df.withColumns(
        dict.fromkeys(["digest", "payload"], F.lit("clash"))
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        rows_of(archived_captures(cluster, str(tmp_path)).drop("request_line")),
        reference_captures(pages),
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    make_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_captures(spark, str(tmp_path)).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir):
    actual = rows_of(archived_captures(spark, sample_dir))
    pages = [(page["page_id"], page["html"]) for page in read_rows(sample_dir, "pages")]
    assert_same_rows([row[:-1] for row in actual], reference_captures(pages))
    assert all(row[-1].startswith("GET /") for row in actual)
