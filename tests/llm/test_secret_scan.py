"""Every credential in this file is made up for the tests."""

import base64
import bz2
import gzip
import json
import lzma
import re
import time
import zlib
from hashlib import sha256
from itertools import product
from random import Random
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from groovelake.llm import encoded_layers
from groovelake.llm.jobs import secret_findings
from groovelake.llm.secret_scan import MASK, find_secrets, mask_secrets, scan_text
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows

ACCESS_KEY = "AKIA" + "DUMMY0" * 3
ASSIGNMENT = "password=dummy-value"
HEX = "0123456789abcdef" * 2
ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(rf"\u{ord(char):04x}" for char in text),
    "html": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
}
CODECS = {"gzip": gzip, "zlib": zlib, "bzip2": bz2, "xz": lzma, "zstd": zstandard}


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)]


def assert_base_columns(result_df, texts):
    rows = rows_of(result_df)
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = plain_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_decodes_nested_encodings_and_reports_source_offsets(depth):
    for encodings in product(ENCODERS, repeat=depth):
        encoded = ACCESS_KEY
        for encoding in reversed(encodings):
            encoded = ENCODERS[encoding](encoded)
        assert scan_text(f"é😀\nsee {encoded} now") == [
            ("access", 7, 7 + len(encoded), list(encodings))
        ]


@pytest.mark.parametrize("codec", CODECS)
def test_compressed_secret_span_covers_entire_stream(codec):
    compressed = CODECS[codec].compress(
        gzip.compress(
            f"{generate_text(1, 300)} {ASSIGNMENT} {generate_text(2, 300)}".encode()
        )
    )
    blob = quote(base64.b64encode(compressed), safe="")
    ((kind, start, end, encodings),) = scan_text(f"data: {blob} end")
    assert (kind, start, end, encodings) == (
        "assign",
        6,
        6 + len(blob),
        ["url", "base64", codec, "gzip"],
    )


def test_decodes_percent_encoded_utf8_and_compressed_streams():
    full_width = quote("password\uff1ddummy-value")
    compressed = quote(gzip.compress(ASSIGNMENT.encode() * 3), safe="")
    assert scan_text(f"歌 {full_width}") == [
        ("assign", 2, 2 + len(full_width), ["url", "unicode"])
    ]
    assert scan_text(f"歌 {compressed} é") == [
        ("assign", 2, 2 + len(compressed), ["url", "gzip"])
    ]
    assert scan_text(f"é%20歌 {ASSIGNMENT} é") == [("assign", 6, 26, [])]


def test_reports_minimal_span_within_base64():
    for prefix_length, encode in product(
        range(40, 46), (base64.b64encode, base64.urlsafe_b64encode, base64.encodebytes)
    ):
        blob = encode(
            f"{'é' * prefix_length} {ACCESS_KEY} {'?>' * 60}".encode()
        ).decode()
        ((_, start, end, _),) = scan_text(blob)
        b64_start, b64_end = (
            len(blob[:offset].replace("\n", "")) for offset in (start, end)
        )
        assert (b64_start, b64_end) == (
            (2 * prefix_length + 1) * 4 // 3,
            -(-(2 * prefix_length + 1 + len(ACCESS_KEY)) * 4 // 3),
        )


def test_detects_base64_after_undelimited_prefix():
    for prefix in ("/v1/", "x/", "abc", "k"):
        assert [
            finding[0]
            for finding in scan_text(prefix + ENCODERS["base64"](f" {ACCESS_KEY} "))
        ] == ["access"]


def test_detects_secrets_with_zero_width_and_full_width_characters():
    assert scan_text("a pass\u200bword\uff1ddummy-value") == [
        ("assign", 2, 23, ["unicode"])
    ]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_decodes_base64_encoded_utf16_in_either_byte_order(codec):
    blob = base64.b64encode(f"set {ASSIGNMENT}".encode(codec)).decode()
    first_byte = "set p".encode(codec).index(b"p")
    assert scan_text(blob) == [
        ("assign", first_byte * 4 // 3, len(blob), ["base64", "utf-16"])
    ]


@pytest.mark.parametrize(
    ("wrapped", "encodings"),
    [
        (quote_plus("password = dummy-value"), ["url"]),
        (quote_plus('password": "dummy-value'), ["url"]),
        ("".join(rf"\u{{{ord(char):x}}}" for char in ASSIGNMENT), ["unicode"]),
        (
            json.dumps("\U0001d429assword=dummy-value").strip('"'),
            ["unicode", "unicode"],
        ),
    ],
)
def test_decodes_form_encoded_spaces_braced_escapes_and_surrogate_pairs(
    wrapped, encodings
):
    assert scan_text(f"a {wrapped} b") == [("assign", 2, 2 + len(wrapped), encodings)]


def test_detects_secret_across_indented_base64_lines():
    lines = (
        base64.encodebytes(f"{'x ' * 24}{ACCESS_KEY}{' y' * 30}".encode())
        .decode()
        .split()
    )
    text = "data: |" + "".join(f"\n    {line}" for line in lines)
    ((kind, start, end, _),) = scan_text(text)
    assert (kind, base64.b64decode(text[start:end] + "==")) == (
        "access",
        ACCESS_KEY.encode(),
    )


@pytest.mark.parametrize("codec", ["gzip", "zlib", "bzip2", "xz"])
def test_scans_readable_prefix_of_corrupt_stream(codec):
    # The end of the stream is corrupted on purpose.
    compressed = CODECS[codec].compress(
        f"{generate_text(1, 300)} {ASSIGNMENT} end".encode()
    )[:-4] + bytes(4)
    blob = base64.b64encode(compressed).decode()
    assert scan_text(blob) == [("assign", 0, len(blob), ["base64", codec])]


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert scan_text(f"100%25 {ASSIGNMENT}") == [("assign", 7, 27, [])]


def test_scan_terminates_on_recursive_archive(monkeypatch):
    monkeypatch.setattr(
        encoded_layers,
        "_inflate",
        lambda codec, data, limit: (bytes(data), len(data), True),
    )
    blob = base64.b64encode(b"\x1f\x8b\x08" + ACCESS_KEY.encode()).decode()
    assert {finding[0] for finding in scan_text(blob)} == {"access"}


def test_reports_decompression_bomb_as_opaque():
    blob = base64.b64encode(bz2.compress(bytes(10**6))).decode()
    assert scan_text(f"a {blob}", budget=1000) == [
        ("opaque", 2, 2 + len(blob), ["base64", "bzip2"])
    ]


def test_no_false_positives_on_corrupt_or_ordinary_text():
    # The streams are truncated and corrupted on purpose.
    corrupt_blobs = [
        base64.b64encode(codec.compress(bytes(99))[:12] + b"\xff" * 9).decode()
        for codec in CODECS.values()
    ]
    edge_case_escapes = r"50% off &amp; \uD800 %zz &#9999999; &nosuch; \U000fffff"
    assert not any(
        map(scan_text, [*corrupt_blobs, generate_text(5, 5000), edge_case_escapes])
    )


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("A", "%41", "%", "token ", "x" * 64 + "\n", "ab" * 10 + " "):
        scan_text(fragment * (300_000 // len(fragment)))
    scan_text(base64.b64encode(Random(1).randbytes(300_000)).decode())
    assert time.process_time() - start_time < 20


def test_scans_many_secrets_in_non_ascii_layer_in_linear_time():
    start_time = time.process_time()
    text = f"é {ACCESS_KEY} " * 60_000
    expected_starts = [
        match.start() * 4 // 3 for match in re.finditer(b"AKIA", text.encode())
    ]
    assert [
        start for _, start, _, _ in scan_text(ENCODERS["base64"](text))
    ] == expected_starts
    assert time.process_time() - start_time < 20


def test_reports_repeated_malformed_headers_and_decompression_bombs_in_bounded_time():
    # Each gzip header sets the FNAME flag, but the file name is never null-terminated.
    malformed_headers = b"\x1f\x8b\x08\x08" * 100_000
    bombs = bz2.compress(bytes(10**7)) * 3000
    start_time = time.process_time()
    for data in (malformed_headers, bombs):
        blob = base64.b64encode(data).decode()
        findings = scan_text(f"{blob} {ENCODERS['base64'](ACCESS_KEY)}", budget=1000)
        assert [(kind, end) for kind, _, end, _ in findings[-2:]] == [
            ("opaque", len(blob)),
            ("access", len(blob) + 33),
        ]
    assert time.process_time() - start_time < 20


def test_base_columns_match_regex_reference_on_edge_cases(spark, tmp_path):
    rng = Random(3)
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "paſſword",
        "to\u212aen",
        *"=: '\"é",
        "ab",
        HEX[:12],
        "AKIA",
        "A1" * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200_000)} token={HEX}",
        "token=a=token=dummy1",
        f"secret: {ACCESS_KEY}%41",
    ]
    texts = dict(
        enumerate(texts + ["".join(rng.choices(fragments, k=200)) for _ in range(300)])
    )
    make_df(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_columns(secret_findings(spark, str(tmp_path)), texts)


def test_sample_matches_regex_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert any(map(plain_spans, texts.values()))
    assert_base_columns(secret_findings(spark, sample_dir), texts)


def test_masks_all_secrets_and_preserves_other_data(spark):
    sensitive_text = f"token='{HEX}' é {ENCODERS['base64'](ACCESS_KEY)} end"
    rows = [
        (1, sensitive_text, "clash"),
        (1, sensitive_text, "clash"),
        (None, None, None),
        (3, "", "clash"),
        (4, "clean", "clash"),
    ]
    masked_df = mask_secrets(
        make_df(spark, rows, "doc_id bigint, text string, secrets string")
    )
    assert_same_rows(
        rows_of(masked_df), [(1, f"{MASK}' é {MASK} end", "clash")] * 2 + rows[2:]
    )
    assert rows_of(find_secrets(masked_df), "secrets") == [([],)] * len(rows)
    assert find_secrets(make_df(spark, [])).isEmpty()
