"""Parse CSV and TSV files stored in the file table.

Spark's CSV source assumes one header for all files and does not track row positions. Provider exports reorder
and rename columns between files, and later rows correct earlier ones, so per-file headers and row numbers are needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import evaluate_once
from groovelake.sources.fields import Field, FileSchema
from groovelake.sources.files import decode_utf8_strict

# Matches the contents of a quoted cell. Possessive quantifiers stop the regex engine from recursing on long cells.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
# Upper bound on records per file: a file is at most 2 GB, and a record with its line break is at least two bytes.
_MAX_RECORDS = 2**30
LARGE_FILE_BYTES, BLOCK_RECORDS = 2**24, 10_000


def with_header(files: DataFrame, separator: str = ",") -> DataFrame:
    """Add a `header` array of each file's column names, or null if the file is empty or not valid UTF-8."""
    first_record = F.nullif(
        F.regexp_extract(decode_utf8_strict(), _record_pattern(separator), 0), F.lit("")
    )
    files_with_header = files.withColumn("header", evaluate_once(first_record))
    return files_with_header.withColumn(
        "header", evaluate_once(split_cells(F.col("header"), separator))
    )


def extract_data_records(separator: str = ",") -> Column:
    """Extract a file's raw records, excluding the header. Quoted cells may span lines; empty lines are skipped."""
    return F.slice(
        F.regexp_extract_all(
            decode_utf8_strict(), F.lit(_record_pattern(separator)), 0
        ),
        2,
        _MAX_RECORDS,
    )


def read_delimited(
    files: DataFrame,
    schema: FileSchema,
    separator: str = ",",
    normalise: Callable[[Column], Column] | None = None,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Return one row per data record, with the file metadata, `header`, a 1-based `row_no` and the schema's columns.

    `normalise` is applied to header names first, and the leftmost of any duplicates is used. Empty cells become null.
    With `keep_empty_files`, a file without data records yields one row with a null `row_no`.
    """
    files_with_header = (
        files if "header" in files.columns else with_header(files, separator)
    )
    if normalise:
        files_with_header = files_with_header.withColumn(
            "header", F.transform("header", lambda name: normalise(name))
        )
    return _read_records(
        files_with_header,
        extract_data_records(separator),
        schema,
        separator,
        keep_empty_files,
    )


def read_delimited_in_blocks(
    files: DataFrame, schema: FileSchema, separator: str = ","
) -> DataFrame:
    """Like `read_delimited`, but optimized for heavily skewed file sizes.

    The task that reads a file larger than `LARGE_FILE_BYTES` only splits it into blocks of whole records. The blocks
    are then repartitioned so that parsing and casting run in parallel. Smaller files are not shuffled.
    """
    pattern = _record_pattern(separator)
    is_large = (F.col("size_bytes") > LARGE_FILE_BYTES).eqNullSafe(True)
    raw_blocks = F.regexp_extract_all(
        decode_utf8_strict(), F.lit(rf"(?:{pattern}[\r\n]*+){{1,{BLOCK_RECORDS}}}+"), 0
    )
    blocks = (
        with_header(files.filter(is_large), separator)
        .select(
            *files.drop("content").columns,
            "header",
            F.posexplode(raw_blocks).alias("_block", "content"),
        )
        .repartition("file_id", "_block")
    )
    # The first block begins with the header.
    header_offset = (F.col("_block") == 0).cast("int")
    records = F.slice(
        F.regexp_extract_all("content", F.lit(pattern), 0),
        header_offset + 1,
        _MAX_RECORDS,
    )
    row_no = (
        F.col("row_no")
        + F.col("_block").cast("bigint") * BLOCK_RECORDS
        + header_offset
        - 1
    )
    block_rows = (
        _read_records(blocks, records, schema, separator, False)
        .withColumn("row_no", row_no)
        .drop("_block")
    )
    return read_delimited(files.filter(~is_large), schema, separator).unionByName(
        block_rows
    )


def find_header_position(
    names: str | Sequence[str], header_col: str = "header"
) -> Column:
    """Return the 1-based position of the first of `names` found in the header, or null if none is present."""
    names = [names] if isinstance(names, str) else names
    return F.coalesce(
        *[F.nullifzero(F.array_position(header_col, name)) for name in names]
    ).cast("int")


def find_missing_headers(required_names: Sequence[str]) -> Column:
    """Return the required names missing from the header, in order. For an unreadable file, return all of them."""
    return F.array_except(F.lit(list(required_names)), F.coalesce("header", F.array()))


def format_csv_record(cells: Column) -> Column:
    """Format an array of cells as a CSV record, quoting where necessary."""

    def quote(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote), ",", "")


def split_cells(record: Column, separator: str = ",") -> Column:
    """Split a record into unquoted cells. Most records contain no quotes and use a plain split as a fast path."""

    def unquote(cell: Column) -> Column:
        pattern = rf'(?s)\A(?:"({_QUOTED_TEXT_PATTERN})"?+)?+(.*)'
        unescaped = F.replace(
            F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.concat(unescaped, F.regexp_extract(cell, pattern, 2))

    cell_regex = F.lit(f"{separator}({_cell_pattern(separator)})")
    raw_cells = F.regexp_extract_all(F.concat(F.lit(separator), record), cell_regex, 1)
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(record, separator)
    )


def _read_records(
    files_with_header: DataFrame,
    records: Column,
    schema: FileSchema,
    separator: str,
    keep_empty_files: bool,
) -> DataFrame:
    positions = {
        f"_place_{name}": find_header_position(field.source)
        for name, field in schema.items()
    }
    rows = files_with_header.withColumns(positions).select(
        "*", F.posexplode_outer(records).alias("row_no", "cells")
    )
    if not keep_empty_files:
        rows = rows.dropna(subset="row_no")
    values = {
        name: _value(field, F.col(f"_place_{name}")) for name, field in schema.items()
    }
    return (
        rows.withColumn("cells", evaluate_once(split_cells(F.col("cells"), separator)))
        .withColumns({"row_no": F.col("row_no").cast("bigint") + 1, **values})
        .drop("content", "cells", *positions)
    )


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^{separator}\r\n]*+'


def _record_pattern(separator: str) -> str:
    cell = _cell_pattern(separator)
    return rf"(?=[^\r\n]){cell}(?:{separator}{cell})*+"


def _value(field: Field, position: Column) -> Column:
    parsed = field.parse(F.nullif(F.try_element_at("cells", position), F.lit("")))
    return (
        parsed
        if field.absent is None
        else F.when(position.isNull(), field.absent).otherwise(parsed)
    )
