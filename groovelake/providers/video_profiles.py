"""Extract follower counts from captured profile payloads, whose schema the provider changes without notice."""

import json
import re
from contextlib import suppress
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.sources.files import filter_files, decode_utf8_strict
from groovelake.sources.tables import read_table

FOLLOWER_KEY_PATTERN = re.compile("follower|fan", re.IGNORECASE)
_BIGINT_LIMIT = 2**63
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


def parse_nested_json(text: str) -> object:
    """Parse JSON or raise `ValueError`. Fall back to an iterative parser if nesting exceeds the recursion limit."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
    )
    with suppress(RecursionError):
        return decoder.decode(text)
    root, pos, just_opened = [], 0, False
    stack: list[list | dict] = [root]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched * len(token)
        return matched

    while len(stack) > 1 or not root:
        container, key = stack[-1], None
        if container is not root:
            if consume("]" if isinstance(container, list) else "}"):
                stack.pop()
                just_opened = False
                continue
            if not just_opened and not consume(","):
                raise ValueError(f"a comma is missing at {pos}")
        if isinstance(container, dict):
            if consume('"'):
                key, pos = decoder.raw_decode(text, pos - 1)
            if key is None or not consume(":"):
                raise ValueError(f"a member is missing at {pos}")
        value = [] if consume("[") else {} if consume("{") else None
        if just_opened := value is not None:
            stack.append(value)
        else:
            value, pos = decoder.raw_decode(text, pos)
        if key is None:
            container.append(value)
        else:
            container[key] = value
    if _WHITESPACE_PATTERN.match(text, pos).end() < len(text):
        raise ValueError(f"there is more after the value at {pos}")
    return root[0]


def find_first_positive_field(text: str | None, key_pattern: re.Pattern) -> dict:
    """Search JSON depth-first for the first field whose key matches `key_pattern` and whose value is positive."""
    try:
        stack = [(0, None, parse_nested_json(text or ""))]
    except (ValueError, ArithmeticError):
        return {"readable": False}
    path = []
    while stack:
        depth, key, value = stack.pop()
        path[depth:] = [] if key is None else [key]
        if (
            key
            and isinstance(value, Decimal)
            and 0 < value < _BIGINT_LIMIT
            and key_pattern.search(key)
        ):
            return {
                "readable": True,
                "value": int(value),
                "path": ".".join(path).encode(errors="replace"),
            }
        if isinstance(value, dict):
            stack += [(len(path), *entry) for entry in reversed(value.items())]
        elif isinstance(value, list):
            stack += [(len(path), None, item) for item in reversed(value)]
    return {"readable": True}


def find_metric(json_col: Column, key_pattern: re.Pattern) -> Column:
    """Apply `find_first_positive_field`, returning a struct of `readable`, `value` and the dotted `path`.

    Uses a Python UDF because VARIANT sorts object keys, and the first match in document order is required.
    """
    result_type = pa.struct(
        [("readable", pa.bool_()), ("value", pa.int64()), ("path", pa.string())]
    )

    @F.arrow_udf("readable boolean, value bigint, path string")
    def find_metric_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_first_positive_field(item, key_pattern)
                for item in payloads.to_pylist()
            ],
            result_type,
        )

    return find_metric_udf(json_col)


def follower_count_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first follower or fan count in each captured profile payload, with its JSON path.

    Only positive JSON numbers match, and `member_path` identifies the field the extractor should read in future.
    The count and path are null if there is no match or the payload is not `readable`.
    """
    profiles_df = filter_files(
        read_table(spark, data_dir, "lake_files"), "landing", "video", "profile_*.json"
    )
    return profiles_df.withColumn(
        "found", find_metric(decode_utf8_strict(), FOLLOWER_KEY_PATTERN)
    ).select(
        "file_id",
        "account_id",
        "found.readable",
        F.col("found.value").alias("follower_count"),
        F.col("found.path").alias("member_path"),
    )
