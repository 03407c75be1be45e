"""Decoding of nested encodings in text, with each layer's offsets mapped back to the original."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from math import inf

import zstandard

Span = tuple[int, int]

# Invisible characters, and Unicode ranges of ASCII homoglyphs (full-width, circled, mathematical).
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
HOMOGLYPHS = "\u00a0\u24b6-\u24ea\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
SURROGATE_PAIR = r"[\\%]u[Dd][89ABab][0-9A-Fa-f]{2}[\\%]u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
# Form data encodes a space as "+", which is only distinguishable from a literal plus next to an escaped ":" or "=".
FORM_ENCODED_SPACE = r"\+(?=%3[ADad])|\+(?<=%3[ADad]\+)"
ESCAPE = re.compile(
    rf"{SURROGATE_PAIR}|{FORM_ENCODED_SPACE}|\\u\{{[0-9A-Fa-f]{{1,5}}\}}"
    r"|%[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}|\\[\\/\"'nrt]"
    rf"|&#[0-9]{{1,7}};|&#[xX][0-9A-Fa-f]{{1,6}};|&[A-Za-z]{{2,8}};|[{INVISIBLE_CHARS}{HOMOGLYPHS}]"
)
ESCAPE_START = re.compile(rf"[%\\&{INVISIBLE_CHARS}{HOMOGLYPHS}]")
ESCAPED_HIGH_BYTE = re.compile(r"(?:%|\\x)[89A-Fa-f][0-9A-Fa-f]")
HEX_DIGITS = re.compile("[0-9A-Fa-f]+")
CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
# Email and PEM files wrap base64 at 60 to 76 characters per line. YAML and XML also indent those lines.
WRAPPED_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n[ \t]*+)++[A-Za-z0-9+/]*+={0,2}"
)
TO_STANDARD_BASE64 = str.maketrans("-_", "+/", " \t\r\n=")
PRINTABLE_UTF8 = re.compile(
    rb"(?:[\t\n\r -~]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xf4][\x80-\xbf]{2,3}){12,}+"
)
# ASCII text encoded as UTF-16, in either byte order.
PRINTABLE_UTF16 = re.compile(rb"(?:[\t\n\r -~]\x00){11,}+[\t\n\r -~]?")
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstd>\x28\xb5\x2f\xfd)"
)
CODEC_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError, EOFError)
DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
COMPRESSED_CHUNK_BYTES = 256
# Limit on total input and output bytes across decompression attempts, including failures, as a multiple of the budget.
DECOMPRESSION_BUDGET_FACTOR = 4


@dataclass
class Layer:
    """Text or bytes decoded from a span of a parent layer, with the encoding and the offset mapping to that parent."""

    content: str | bytes | None
    parent: "Layer | None" = None
    encoding: str | None = None
    to_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Map a span of this layer to the original text, and return it with the encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings += [layer.encoding] if layer.encoding else []
            layer = layer.parent
        return start, end, encodings[::-1]


@dataclass
class DecodeBudget:
    """Remaining budget for one text: `content` limits decoded size, and `effort` limits decompression I/O."""

    content: int
    effort: int


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the original text and every text layer that can be decoded from it, breadth first.

    Layers are deduplicated by content and source span, which breaks cycles such as an archive that contains itself.
    At most `budget` characters and bytes are decoded. A span that would exceed this, such as a decompression bomb, is
    yielded as a layer with no content, for which `locate` returns the whole span. The same applies to a span with so
    many false compression headers that trying them all would exhaust the decompression budget.
    """
    queue = deque([Layer(text)])
    seen = {(text, 0, len(text))}
    remaining = DecodeBudget(budget, DECOMPRESSION_BUDGET_FACTOR * budget)
    while queue:
        layer = queue.popleft()
        if isinstance(layer.content, str):
            yield layer
            decoders = (_decode_escapes(layer), _decode_base64(layer))
        else:
            decoders = (
                _decompress_streams(layer, remaining),
                _extract_printable_text(layer),
            )
        for child in (child for decoder in decoders for child in decoder):
            if child.content is None:
                yield child
                continue
            size = len(child.content)
            if not size or (key := (child.content, *child.locate(0, size)[:2])) in seen:
                continue
            if size > remaining.content:
                yield Layer(
                    None,
                    layer,
                    child.encoding,
                    _constant_span_mapper(child.to_parent(0, size)),
                )
            else:
                remaining.content -= size
                seen.add(key)
                queue.append(child)


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Decode one level of URL, Unicode and HTML escapes, homoglyphs and invisible characters, line by line."""
    text, end = layer.content, 0
    while match := ESCAPE_START.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start()) + 1 or len(text)
        if child := _unescape_line(layer, start, end):
            yield child
            # Non-ASCII escapes may encode the raw bytes of UTF-8 text or a compressed stream.
            if ESCAPED_HIGH_BYTE.search(text, start, end):
                yield replace(child, content=child.content.encode("latin-1", "replace"))


def _unescape_line(layer: Layer, start: int, end: int) -> Layer | None:
    text = layer.content
    parts = []
    encodings = set()
    size = 0
    cursor = start
    # Per escape, `starts` holds the replacement's start in the child. `edits` holds its end and its span in the parent.
    starts, edits = [0], [(0, start, start)]
    for escape in ESCAPE.finditer(text, start, end):
        if (replacement := _resolve_escape(escape[0])) != escape[0]:
            parts += [text[cursor : escape.start()], replacement]
            starts.append(size + escape.start() - cursor)
            size = starts[-1] + len(replacement)
            cursor = escape.end()
            edits.append((size, *escape.span()))
            encodings.add(
                {"%": "url", "+": "url", "&": "html"}.get(escape[0][0], "unicode")
            )
    if not parts:
        return None

    def map_offset(pos: int) -> Span:
        edit_end, src_start, src_end = edits[bisect_right(starts, pos) - 1]
        return (
            (src_start, src_end)
            if pos < edit_end
            else (src_end + pos - edit_end, src_end + pos - edit_end + 1)
        )

    line = "".join(parts) + text[cursor:end]
    return Layer(
        line,
        layer,
        "+".join(sorted(encodings)),
        lambda lo, hi: (map_offset(lo)[0], map_offset(hi - 1)[1]),
    )


def _resolve_escape(escape: str) -> str:
    if escape == "+":
        return " "
    if len(escape) == 1:
        return (
            "" if escape in INVISIBLE_CHARS else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return CONTROL_ESCAPES.get(escape[1], escape[1])
    chars = "".join(chr(int(digits, 16)) for digits in HEX_DIGITS.findall(escape))
    return (
        chars
        if len(chars) == 1
        else chars.encode("utf-16", "surrogatepass").decode("utf-16")
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 sequence at all four alignments, in case it is prefixed with unrelated text."""
    text, position = layer.content, 0
    while line_match := BASE64.search(text, position):
        match = WRAPPED_BASE64.match(text, line_match.start()) or line_match
        position = match.end()
        digits = match[0].translate(TO_STANDARD_BASE64)
        for offset in range(4):
            aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            data = binascii.a2b_base64(aligned + "==")
            if (
                PRINTABLE_UTF8.search(data)
                or COMPRESSION_MAGIC.search(data)
                or (0 in data and PRINTABLE_UTF16.search(data))
            ):
                yield Layer(
                    data, layer, "base64", _base64_span_mapper(match, offset, len(data))
                )


def _base64_span_mapper(
    match: re.Match, offset: int, size: int
) -> Callable[[int, int], Span]:
    # Number of base64 digits before each whitespace character (line breaks and indentation).
    breaks = [
        whitespace.start() - i
        for i, whitespace in enumerate(re.finditer(r"\s", match[0]))
    ]

    def map_offset(digit_index: int) -> int:
        return (
            match.start()
            + offset
            + digit_index
            + bisect_right(breaks, offset + digit_index)
        )

    return lambda start, end: (
        map_offset(start * 4 // 3),
        match.end() if end == size else map_offset((end * 4 - 1) // 3) + 1,
    )


def _decompress_streams(layer: Layer, remaining: DecodeBudget) -> Iterator[Layer]:
    """Decompress each embedded stream, truncating just past the budget or at the point of corruption."""
    data, position = memoryview(layer.content), 0
    while magic := COMPRESSION_MAGIC.search(data, position):
        codec, start = magic.lastgroup, magic.start()
        if remaining.effort <= 0:
            yield Layer(None, layer, codec, _constant_span_mapper((start, len(data))))
            return
        content, bytes_read, reached_eof = _inflate(
            codec, data[start:], remaining.content + 1
        )
        remaining.effort -= bytes_read + len(content)
        yield Layer(
            content,
            layer,
            codec,
            _constant_span_mapper(
                (start, start + bytes_read if reached_eof else len(data))
            ),
        )
        position = start + (bytes_read if reached_eof else 1)


def _inflate(
    codec: str, data: memoryview, limit: int, valid_bytes: float = inf
) -> tuple[bytes, int, bool]:
    """Decompress up to about `limit` bytes, and return the content, the bytes read and whether EOF was reached.

    A decoder discards the current chunk's output when it hits corrupt data. The stream is then retried, one byte at a
    time after the first `valid_bytes`, so that a bad checksum does not hide any content.
    """
    decoder = DECOMPRESSORS[codec]()
    content = bytearray()
    offset = 0
    while (
        offset < len(data)
        and not decoder.eof
        and (max_length := limit - len(content)) > 0
    ):
        chunk = data[
            offset : offset + (COMPRESSED_CHUNK_BYTES if offset < valid_bytes else 1)
        ]
        try:
            # Zstandard accepts no output limit, but a chunk this small expands to a few megabytes at most.
            content += (
                decoder.decompress(chunk)
                if codec == "zstd"
                else decoder.decompress(chunk, max_length)
            )
        except CODEC_ERRORS:
            return (
                _inflate(codec, data, limit, offset)
                if offset < valid_bytes
                else (bytes(content), offset, False)
            )
        offset += len(chunk)
    return bytes(content), offset - len(decoder.unused_data), decoder.eof


def _extract_printable_text(layer: Layer) -> Iterator[Layer]:
    """Yield each printable UTF-8 or UTF-16 sequence in a layer's bytes."""
    for match in PRINTABLE_UTF8.finditer(layer.content):
        text = match[0].decode(errors="surrogateescape")
        yield Layer(text, layer, None, _utf8_span_mapper(text, match.start()))
    for match in PRINTABLE_UTF16.finditer(layer.content):
        yield Layer(
            match[0][::2].decode(), layer, "utf-16", _utf16_span_mapper(*match.span())
        )


def _utf8_span_mapper(text: str, offset: int) -> Callable[[int, int], Span]:
    if text.isascii():
        return lambda start, end: (offset + start, offset + end)
    byte_offsets = array(
        "q",
        accumulate(
            (len(char.encode(errors="surrogateescape")) for char in text),
            initial=offset,
        ),
    )
    return lambda start, end: (byte_offsets[start], byte_offsets[end])


def _utf16_span_mapper(src_start: int, src_end: int) -> Callable[[int, int], Span]:
    return lambda start, end: (src_start + 2 * start, min(src_start + 2 * end, src_end))


def _constant_span_mapper(span: Span) -> Callable[[int, int], Span]:
    return lambda start, end: span
