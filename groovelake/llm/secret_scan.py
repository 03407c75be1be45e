"""Detection and masking of credentials, including those inside nested encodings."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import Columns, add_columns, sliced, sanitize_text_column
from groovelake.llm.encoded_layers import decode_layers

OPAQUE_KIND = "opaque"
MASK = "[REDACTED]"
# Decoding budget per text, in characters and bytes: a base limit plus an allowance per input character.
BUDGET, BUDGET_PER_CHARACTER = 1 << 24, 16
FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"

Finding = tuple[str, int, int, list[str]]


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of secret, using leftmost, non-overlapping matches."""

    kind: str
    pattern: re.Pattern
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each full match whose capture `group` has at least `min_length` characters."""
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if len(match[self.group]) >= self.min_length
        )


# Detect assignments to credential-like names, AWS access key ids, and long lower-case hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector(
        "assign",
        re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
        min_length=6,
        group=2,
    ),
    Detector("access", re.compile("AKIA[A-Z0-9]{16,}")),
    Detector("hex", re.compile("[0-9a-f]{24,}")),
)


def scan_text(
    text: str, detectors: Sequence[Detector] = DETECTORS, budget: int = BUDGET
) -> list[Finding]:
    """Scan a single text for secrets. See `find_secrets` for the format of the findings."""
    kinds = [*(detector.kind for detector in detectors), OPAQUE_KIND]
    findings = {}
    for layer in decode_layers(text, budget + BUDGET_PER_CHARACTER * len(text)):
        if layer.content is None:
            spans = [(len(detectors), (0, 0))]
        else:
            spans = [
                (rank, span)
                for rank, detector in enumerate(detectors)
                for span in detector.spans(layer.content)
            ]
        for rank, span in spans:
            start, end, encodings = layer.locate(*span)
            findings.setdefault((start, rank, end), encodings)
    return [
        (kinds[rank], start, end, encodings)
        for (start, rank, end), encodings in sorted(findings.items())
    ]


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    budget: int = BUDGET,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start`, `end` and `encodings` of every finding in the full text.

    URL, Unicode and HTML escapes, base64, UTF-16 and compression are decoded recursively, and every layer is scanned.
    Spans are code point offsets into the original text, end exclusive, sorted by start and then by detector order.
    `encodings` lists the layers outermost first and is empty for a plaintext secret. A secret inside a compressed
    stream spans the whole stream. Content that exceeds the decoding budget is reported with the kind "opaque" rather
    than skipped. A null or empty text has no findings. Rows are scanned independently, without a shuffle, and an
    existing `secrets` column is replaced.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            [[scan_text(text, detectors, budget) for text in texts.to_pylist()]]
            for texts in sliced(batches)
        )

    return add_columns(
        docs, sanitize_text_column(text_col), FINDINGS_SCHEMA, scan_batches
    )


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = MASK,
) -> DataFrame:
    """Replace each span that `find_secrets` reports with `mask`, merging adjacent or overlapping spans.

    No rows are dropped. Texts without findings (including nulls) and all other columns are unchanged.
    """

    def mask_text(text: str) -> str | None:
        parts, cursor = [], 0
        for _, start, end, _ in scan_text(text, detectors):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None

    @F.arrow_udf("string")
    def mask_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in sliced(batches):
            yield pa.array([mask_text(text) for text in texts.to_pylist()], pa.string())

    return docs.withColumn(
        text_col, F.coalesce(mask_batches(sanitize_text_column(text_col)), text_col)
    )
