"""Write web pages to WARC files, deduplicating payloads."""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.folders import Folder
from groovelake.llm.batches import Columns, map_batches, slices, sanitize_text_column
from groovelake.llm.warc_format import encode_base32, format_record, compress_record
from groovelake.operators.joins import join_dimension
from groovelake.runtime import NO_SUCCESS_MARKER, materialize
from groovelake.settings import CAPTURED_AT

SUFFIX = ".warc.gz"
PAGE_ID_FIELD = "page-id"
UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
HOST_AND_TARGET = re.compile(r"(?:[^/]*://([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime = CAPTURED_AT,
    compression_level: int = 1,
) -> None:
    """Write pages to a new folder, each as a request, a response or revisit, and a metadata record with the page ID.

    The payload is the UTF-8 encoded page, or empty if the page is null. Among pages with identical payloads of at
    least `min_revisit_bytes`, the one with the smallest ID becomes the response and the rest become revisits of it.
    Null IDs sort last, the URL breaks ties, and duplicate rows produce duplicate records. A null or empty URL becomes
    "about:blank", and spaces and control characters in URLs are percent-encoded. Other columns are ignored.

    Deduplication uses digests only, so copies of a very common payload are never shuffled to a single task. Each task
    writes one `.warc.gz` file, with one gzip member per record.
    """
    df = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        sanitize_text_column(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("string").cast("binary"), F.lit(b"")).alias(
            "payload"
        ),
    ).withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")})
    df = df.withColumn(
        "capture",
        F.md5(F.concat_ws(" ", F.hex("digest"), F.isnull("page_id"), "page_id", "url")),
    )

    revisits = materialize(
        _find_revisits(
            materialize(df.drop("payload")), F.col("size") >= min_revisit_bytes
        )
    )
    captures = df.join(revisits, "capture", "left_anti").unionByName(
        revisits, allowMissingColumns=True
    )
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        warcinfo_written = False
        for batch in batches:
            for row_slice in slices(batch["payload"].fill_null(b"")):
                rows = batch[row_slice].to_pylist()
                records = (
                    []
                    if warcinfo_written
                    else [_build_warcinfo_record(rows[0]["capture"], date)]
                )
                records += [
                    record
                    for row in rows
                    for record in _build_transaction_records(date=date, **row)
                ]
                warcinfo_written = True
                yield [
                    [
                        _strip_trailing_zero_byte(
                            compress_record(record, compression_level)
                        )
                        for record in records
                    ]
                ]

    _write_lines(
        map_batches(captures, "line binary", serialize_batches),
        Folder(pages.sparkSession, path),
    )


def _find_revisits(captures: DataFrame, is_eligible: Column) -> DataFrame:
    """Return captures that duplicate an earlier capture's payload, with the `original` capture and its URL."""
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "url", "capture"))
    originals = (
        captures.filter(is_eligible)
        .groupBy("digest")
        .agg(first_capture.alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "digest",
            F.col("first.capture").alias("original"),
            F.col("first.url").alias("original_url"),
        )
    )
    matched = join_dimension(
        captures, materialize(originals), ["digest"], "capture", "inner"
    )
    return matched.filter(F.col("capture") != F.col("original"))


def _build_transaction_records(
    capture: str,
    page_id: int | None,
    url: str,
    payload: bytes | None,
    digest: bytes,
    size: int,
    original: str | None,
    original_url: str | None,
    date: str,
) -> list[bytes]:
    """Build a capture's three records. The request and metadata reference the response in WARC-Concurrent-To."""
    uri = _format_target_uri(url)
    response_id = _make_record_id(capture, "response")

    def build_record(
        record_type: str,
        role: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(capture, role),
            "WARC-Date": date,
        }
        return format_record(
            {
                **fields,
                "WARC-Target-URI": uri,
                **extra_fields,
                "Content-Type": content_type,
            },
            block,
        )

    host, target = HOST_AND_TARGET.match(uri).groups("")
    request = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    metadata = b"" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    concurrent_to = {"WARC-Concurrent-To": response_id}
    response_fields = {"WARC-Payload-Digest": f"sha1:{encode_base32(digest)}"}
    if original:
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": _format_target_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
    record_type = "revisit" if original else "response"
    return [
        build_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_to,
        ),
        build_record(
            record_type,
            "response",
            "application/http; msgtype=response",
            head + (payload or b""),
            response_fields,
        ),
        build_record(
            "metadata", "metadata", "application/warc-fields", metadata, concurrent_to
        ),
    ]


def _build_warcinfo_record(capture: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(capture, "warcinfo"),
        "WARC-Date": date,
    }
    block = b"software: groovelake\r\nformat: WARC File Format 1.1\r\n"
    return format_record({**fields, "Content-Type": "application/warc-fields"}, block)


def _make_record_id(capture: str, role: str) -> str:
    """Derive a deterministic UUIDv8 from the capture hash, so retried tasks write identical records."""
    variant = {"warcinfo": "8", "request": "9", "response": "a", "metadata": "b"}[role]
    return f"<urn:uuid:{capture[:8]}-{capture[8:12]}-8{capture[13:16]}-{variant}{capture[17:20]}-{capture[20:]}>"


def _format_target_uri(url: str) -> str:
    return UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) or UNKNOWN_URI


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the gzip size field. It is nonzero for records of 16 MiB or more, so an empty
    member is appended to supply the zero.
    """
    return (member if member[-1] == 0 else member + compress_record(b"", 1))[:-1]


def _write_lines(lines: DataFrame, folder: Folder) -> None:
    """Write with Spark's text writer, which supports any file system and commits each task's file exactly once."""
    lines.select(F.col("line").cast("string")).write.options(**NO_SUCCESS_MARKER).text(
        folder.path, "none", "\0"
    )
    for name in folder.names("part-"):
        (folder / name).move_to(folder / (name.removesuffix(".txt") + SUFFIX))
