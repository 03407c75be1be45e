"""Reference parsers for provider files, using only the Python standard library, to validate the Spark readers."""

import csv
import io
import json
import re
from datetime import date
from decimal import Decimal
from fnmatch import fnmatchcase


def pick(files, zone, service, *patterns):
    return [
        file
        for file in files
        if (file["lake_zone"], file["service"]) == (zone, service)
        and any(fnmatchcase(file["file_name"], pattern) for pattern in patterns)
    ]


def get_latest_files(files, key=lambda file: file["account_id"]):
    return {
        key(file): file
        for file in sorted(
            files, key=lambda file: (file["modified_at"], file["file_id"])
        )
    }


def decode(content):
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return ""


def table(content, delimiter=",", heading=str):
    """Parse a delimited file into its header and a list of row dicts, omitting empty cells."""
    records = [
        row
        for row in csv.reader(
            io.StringIO(decode(content), newline=""), delimiter=delimiter
        )
        if row
    ]
    header = [heading(name) for name in records[0]] if records else []
    indices = {name: header.index(name) for name in header}
    return header, [
        {name: row[i] for name, i in indices.items() if i < len(row) and row[i]}
        for row in records[1:]
    ]


MALFORMED = object()


def document(content):
    try:
        return json.loads(
            decode(content) if isinstance(content, bytes) else content,
            parse_float=Decimal,
        )
    except ValueError:
        return MALFORMED


def parse_json_lines(content):
    return enumerate(map(document, content.split(b"\n")), 1)


def get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value):
    return value if isinstance(value, list) else []


def text(value):
    return value if isinstance(value, str) else None


def number(value):
    if isinstance(value, str):
        return Decimal(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
    return Decimal(value) if type(value) in (int, Decimal) else None


def whole(value, cut=int):
    parsed = number(value)
    return (
        cut(parsed) if parsed is not None and -(2**63) <= cut(parsed) < 2**63 else None
    )


def integer(value):
    return (
        whole(value)
        if type(value) is int or (isinstance(value, str) and "." not in value)
        else None
    )


def double(value):
    return None if number(value) is None else float(number(value))


def parse_iso_date(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
            else None
        )
    except (TypeError, ValueError):
        return None
