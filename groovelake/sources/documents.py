"""Parse JSON documents and JSON Lines from the file table into VARIANT values."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column, evaluate_once
from groovelake.functions.variants import json_array_elements, member
from groovelake.runtime import ALLOW_DUPLICATE_KEYS_CONF
from groovelake.sources.fields import FileSchema
from groovelake.sources.files import decode_utf8_strict, strip_bom

# Path that selects a top-level JSON array.
ROOT_PATH = ""
# A VARIANT is limited to 128 MiB and is at most 4x its source text, so shorter text that fails to parse is malformed.
ALWAYS_FITS_BYTES = 2**25
JSON_TOO_LARGE_MESSAGE = "a well-formed JSON value is too large to parse and is no list that could be read element by element"

_END_SENTINEL = "end of document"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# This charset maps each byte to one character, so content can be split into lines before UTF-8 decoding.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def with_parsed_json(
    rows: DataFrame, text: ColumnOrName, name: str = "document", **array_paths: str
) -> DataFrame:
    """Parse `text` into column `name` (null unless it is exactly one JSON value) and add a `well_formed` flag.

    `array_paths` maps additional column names to dotted paths of arrays, which are extracted regardless of size.
    If the text exceeds the VARIANT size limit, only those arrays are available; if none of them is present,
    evaluating column `name` fails the job.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array with a sentinel
    that must parse as the second element. Enables `ALLOW_DUPLICATE_KEYS_CONF` if the session has not set it.
    """
    conf = rows.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed = F.col("_parsed")
    oversized = F.col("_oversized")
    is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
    maybe_oversized = parsed.isNull() & (F.octet_length(text) > ALWAYS_FITS_BYTES)
    # The streaming parser validates fields outside the schema without materializing them.
    end_marker = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":true}')),
        "end boolean",
        _STRICT_JSON_OPTIONS,
    ).end
    array_columns = {
        column_name: F.when(oversized, _split_json_array(column(text), path)).otherwise(
            json_array_elements(member(parsed, path) if path else parsed)
        )
        for column_name, path in array_paths.items()
    }
    is_unrecoverable = reduce(
        lambda acc, column_name: acc & F.isnull(column_name), array_paths, oversized
    )
    return (
        rows.withColumn(
            "_parsed",
            evaluate_once(
                F.try_parse_json(
                    F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
                )
            ),
        )
        .withColumn("_oversized", F.when(maybe_oversized, end_marker).isNotNull())
        .withColumn(
            "_parsed", F.when(is_complete, F.try_variant_get(parsed, "$[0]", "variant"))
        )
        .withColumns({**array_columns, "well_formed": parsed.isNotNull() | oversized})
        .withColumn(
            name,
            F.when(is_unrecoverable, F.raise_error(JSON_TOO_LARGE_MESSAGE)).otherwise(
                parsed
            ),
        )
        .drop("_parsed", "_oversized")
    )


def read_documents(files: DataFrame, **array_paths: str) -> DataFrame:
    """Add each file's `document` and array columns using `with_parsed_json`. Invalid UTF-8 is not `well_formed`."""
    return with_parsed_json(files, decode_utf8_strict(), **array_paths)


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array of any size into its elements, or return null if the text is not an array."""
    oversized_fallback = F.when(
        F.octet_length(text) > ALWAYS_FITS_BYTES, _split_json_array(text, ROOT_PATH)
    )
    return F.coalesce(json_array_elements(F.try_parse_json(text)), oversized_fallback)


def read_json_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with file metadata, a 1-based `line_no`, the `line` and its `document`.

    A malformed or undecodable line gets a null document and does not affect other lines in the file.
    """
    raw_lines = F.split(F.decode(strip_bom(), _SINGLE_BYTE_ENCODING), "\n")
    lines = (
        files.select("*", F.posexplode(raw_lines).alias("line_no", "line"))
        .drop("content")
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
        .withColumn("line", F.encode("line", _SINGLE_BYTE_ENCODING).cast("string"))
    )
    return with_parsed_json(lines, F.try_validate_utf8("line")).withColumn(
        "line", F.make_valid_utf8("line")
    )


def extract_json_fields(value: ColumnOrName, schema: FileSchema) -> dict[str, Column]:
    """Extract the columns defined by `schema` from a parsed JSON object."""
    return {
        name: field.parse(member(value, field.source)) for name, field in schema.items()
    }


def explode_with_position(
    rows: DataFrame,
    items: Column,
    position_col: str,
    item_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode `items` into `item_col`, with each element's 1-based position as a bigint in `position_col`."""
    # For an inner explode, Catalyst adds a non-empty filter that evaluates the array expression two more times.
    exploded = rows.select("*", F.posexplode_outer(items).alias(position_col, item_col))
    if not outer:
        exploded = exploded.filter(F.isnotnull(position_col))
    return exploded.withColumn(position_col, F.col(position_col).cast("bigint") + 1)


def _split_json_array(text: Column, path: str) -> Column:
    """Split the array at `path` with Spark's streaming JSON parser, then parse each element separately."""

    def parse_element(element: Column) -> Column:
        size_error = F.when(
            F.octet_length(element) > ALWAYS_FITS_BYTES,
            F.raise_error(JSON_TOO_LARGE_MESSAGE),
        )
        return F.coalesce(F.try_parse_json(element), size_error)

    field_names = path.split(".") if path else []
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>",
        reversed(field_names),
        "array<string>",
    )
    return F.transform(
        reduce(
            lambda outer, name: outer[name],
            field_names,
            F.from_json(text, schema, _STRICT_JSON_OPTIONS),
        ),
        parse_element,
    )
