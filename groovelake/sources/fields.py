"""Types for declaring provider file schemas."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column

from groovelake.functions import column


class Field(NamedTuple):
    """Source mapping and parser for a column.

    `source` is a JSON field path, a CSV header, or several headers in order of preference. `parse` returns
    null for invalid values, so one bad value never rejects a row or a file. `absent` is the default used
    when a CSV file has none of the headers.
    """

    source: str | tuple[str, ...]
    parse: Callable[[Column], Column] = column
    absent: object = None


FileSchema = Mapping[str, Field]
