"""Helpers for the file table, which has one row per provider file with its lake location and binary content.

Providers deliver many small files. Packing them into Parquet allows filtering by name without opening each
file, and parsing their content in parallel like any other column.
"""

import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column
from groovelake.functions.text import matches_any_glob
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import semi_join_wide

FILE_ORDER = ["modified_at", "file_id"]
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
UNZIP_BATCH_BYTES = 2**24
REPLACEMENT_CHARACTER = "\ufffd"


def filter_files(
    files: DataFrame, zone: str, service: str, *patterns: str
) -> DataFrame:
    """Filter files by zone, service and optional file name glob patterns."""
    service_files = files.filter(
        (F.col("lake_zone") == zone) & (F.col("service") == service)
    )
    return (
        service_files.filter(matches_any_glob("file_name", *patterns))
        if patterns
        else service_files
    )


def get_latest_files(files: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the most recently modified file per key, including its content. Ties go to the highest file id.

    Deduplication uses metadata only, so a hot key's file contents are never shuffled to a single task, and
    superseded files are filtered out at the scan (see `semi_join_wide`).
    """
    return semi_join_wide(files, keep_last(files, keys, FILE_ORDER), FILE_ORDER)


def strip_bom(content: ColumnOrName = "content") -> Column:
    """Remove a leading byte-order mark from binary content."""
    has_bom = F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)
    return F.substr(content, F.when(has_bom, len(BYTE_ORDER_MARK) + 1).otherwise(1))


def decode_utf8_strict(content: ColumnOrName = "content") -> Column:
    """Decode content as UTF-8, returning null if it contains invalid bytes."""
    return F.try_validate_utf8(strip_bom(content).cast("string"))


def decode_utf8_lenient(content: ColumnOrName = "content") -> Column:
    """Decode content as UTF-8, dropping invalid bytes. Intended for saved web pages."""
    replacement = F.lit(REPLACEMENT_CHARACTER)
    text = F.replace(column(content).cast("string"), replacement, F.lit("?"))
    return F.replace(F.make_valid_utf8(text), replacement)


def extract_single_zip_member(archive: ColumnOrName, suffix: str) -> Column:
    """Extract the ZIP member ending in `suffix`. Return null if the archive is corrupt or has no unique match."""

    def extract_member(content: bytes) -> bytes | None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
                names = [name for name in zip_file.namelist() if name.endswith(suffix)]
                return zip_file.read(names[0]) if len(names) == 1 else None
        except MemoryError:
            raise
        except Exception:
            # Each compression codec raises its own exception types for corrupt data.
            return None

    @F.arrow_udf("binary")
    def unzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for archives in batches:
            members, buffered_bytes = [], 0
            for position, content in enumerate(archives.to_pylist(), 1):
                members.append(extract_member(content) if content else None)
                buffered_bytes += len(members[-1] or b"")
                if buffered_bytes >= UNZIP_BATCH_BYTES or position == len(archives):
                    yield pa.array(members, pa.binary())
                    members, buffered_bytes = [], 0

    return unzip(archive)
