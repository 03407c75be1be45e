"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections import deque
from collections.abc import Iterator, Mapping

# The record start marker (shared by all minor versions) and the terminator of a record's header and block.
MARK, BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
CORRUPT_RECORD_TYPE = "damaged"

HeaderFields = dict[str, list[str]]


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding Content-Length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record in a file."""
    return zlib.compress(record, level, zlib.MAX_WBITS + 16)


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32 for WARC headers, without the algorithm prefix."""
    return base64.b32encode(digest).decode()


def split_records(fragments: Iterator[bytes]) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield each record's header fields and block from the fragments of a file split on `MARK`.

    A block may itself contain the marker, so fragments are reassembled using the declared Content-Length. Data that
    cannot be framed this way is yielded as a record of type "damaged", and parsing resumes at the next marker.
    """
    pushback = deque()

    def next_fragment() -> bytes | None:
        return pushback.popleft() if pushback else next(fragments, None)

    if (next_fragment() or b"").strip():
        yield {"warc-type": [CORRUPT_RECORD_TYPE]}, b""
    while (first_fragment := next_fragment()) is not None:
        header, separator, rest = first_fragment.partition(BLANK_LINE)
        fields, parts = _parse_fields(header), [rest]
        declared_length = fields.get("content-length", [""])[0]
        if separator and declared_length.isdecimal() and len(declared_length) < 20:
            length = int(declared_length)
            buffered_bytes = len(rest)
            while (
                buffered_bytes < length + len(BLANK_LINE)
                and (fragment := next_fragment()) is not None
            ):
                parts.append(fragment)
                buffered_bytes += len(MARK) + len(fragment)
            if (block := MARK.join(parts)).startswith(BLANK_LINE, length):
                yield fields, block[:length]
                continue
        pushback.extendleft(reversed(parts[1:]))
        yield {**fields, "warc-type": [CORRUPT_RECORD_TYPE]}, b""


def record_to_row(fields: HeaderFields, block: bytes, include_payload: bool) -> tuple:
    """Convert a record to a row tuple. See `warc.read_records` for the columns."""

    def get_header(name: str) -> str | None:
        return fields[name][0].strip("<>") if name in fields else None

    content_type = (get_header("content-type") or "").lower()
    head = b""
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    record_type = get_header("warc-type")
    declared_digest = get_header("warc-payload-digest")
    algorithm, _, digest = (declared_digest or "").rpartition(":")
    intact = None
    if record_type != "revisit" and (payload or declared_digest):
        actual = hashlib.sha1(payload).digest()
        intact = (
            digest.upper() in (encode_base32(actual), actual.hex().upper())
            if algorithm.lower() == "sha1"
            else None
        )
        digest = encode_base32(actual)
    return (
        get_header("warc-record-id"),
        record_type,
        [record_id.strip("<>") for record_id in fields.get("warc-concurrent-to", ())],
        get_header("warc-refers-to"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        head.decode(errors="replace"),
        payload if include_payload else None,
        len(payload),
        digest.upper() or None,
        intact,
    )


def _parse_fields(header: bytes) -> HeaderFields:
    """Parse a header into lists of values keyed by lowercase field name, unfolding continuation lines."""
    fields = {}
    for line in (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip())
    return fields
