"""Typed access to parsed JSON (VARIANT) values.

Each reader returns null for a value of the wrong kind, so one odd member never spoils its neighbours.
Providers send numbers as JSON numbers or as text; the number readers take both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName
from groovelake.functions.dates import parse_date
from groovelake.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_integer,
    parse_rounded,
    parse_truncated,
)


def member(value: ColumnOrName, path: str) -> Column:
    """The value at a dotted path. It is null only if the member is absent: a JSON null is a value."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_array_elements(value: ColumnOrName) -> Column:
    """The elements of a JSON array."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_object_members(value: ColumnOrName) -> Column:
    """The members of a JSON object, as a map."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: ColumnOrName) -> Column:
    """Whether the value is a JSON object. Unlike `members`, this does not copy what it holds."""
    return F.try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def as_string(value: ColumnOrName) -> Column:
    """Any JSON value but null, written as text."""
    return F.try_variant_get(value, "$", "string")


def as_text(value: ColumnOrName) -> Column:
    """A JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", as_string(value))


def as_date(value: ColumnOrName) -> Column:
    """Text that names a real day as yyyy-MM-dd."""
    return parse_date(as_string(value))


def is_json_integer(value: ColumnOrName) -> Column:
    """Whether the value is a JSON number without fraction or exponent; long ones parse as decimals."""
    return F.schema_of_variant(value).rlike(
        r"\A(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"
    )


def as_integer(value: ColumnOrName) -> Column:
    """A number without a fraction, as bigint."""
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "STRING"),
        parse_integer(as_string(value)),
    )


def as_truncated(value: ColumnOrName) -> Column:
    """A number cut toward zero, as bigint."""
    return F.coalesce(
        parse_truncated(as_string(value)),
        _finite_double_value(value).try_cast("bigint"),
    )


def as_double(value: ColumnOrName) -> Column:
    """A number as double."""
    return F.coalesce(parse_double(as_string(value)), _finite_double_value(value))


def as_rounded(value: ColumnOrName, scale: int) -> Column:
    """A number rounded half-even from its written digits, as double."""
    return F.coalesce(
        parse_rounded(as_string(value), scale).cast("double"),
        F.bround(as_double(value), scale),
    )


def _finite_double_value(value: ColumnOrName) -> Column:
    return F.when(
        F.schema_of_variant(value) == "DOUBLE",
        finite_or_null(F.try_variant_get(value, "$", "double")),
    )
