"""Strict number parsing and safe division.

Provider files format numbers as `-?digits[.digits]`. Spark's casts are more permissive (padding, exponents,
"NaN"), so every parser validates the format first. Values that overflow the result type become null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column

INTEGER_PATTERN = r"\A-?\d+\z"
NUMBER_PATTERN = r"\A(-?\d+)(?:\.\d+)?\z"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer string as a bigint."""
    return F.when(column(text).rlike(INTEGER_PATTERN), column(text).try_cast("bigint"))


def parse_truncated(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero."""
    return F.when(
        column(text).rlike(NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a numeric string as a double."""
    return F.when(
        column(text).rlike(NUMBER_PATTERN),
        finite_or_null(column(text).try_cast("double")),
    )


def parse_rounded(text: ColumnOrName, scale: int) -> Column:
    """Parse a numeric string as a decimal, rounded half-even to `scale` places (at most 16)."""
    # Digits past the 17th decimal place only break rounding ties, so collapse a non-zero tail to a single digit.
    shortened = F.regexp_replace(text, r"(?<=\.\d{17})0*[1-9]\d*", "1")
    return F.when(
        column(text).rlike(NUMBER_PATTERN),
        F.bround(shortened.try_cast("decimal(38,18)"), scale),
    )


def parse_nearest_whole(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, rounded half-even."""
    return parse_rounded(text, 0).try_cast("bigint")


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount as decimal(18,6), rounded half-even to match the scale used for statements."""
    return parse_rounded(text, 6).try_cast("decimal(18,6)")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for a row, treating null as false."""
    return sum(
        (condition.eqNullSafe(True).cast("int") for condition in conditions), F.lit(0)
    )


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum `value`, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null when the divisor is 0."""
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute `(current - previous) / abs(previous)`, returning null when `previous` is 0."""
    return safe_divide(column(current) - column(previous), F.abs(previous))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: compute the Pearson correlation of two non-null columns.

    Return null instead of raising an error if either column is constant.
    """
    x = column(x).cast("double")
    y = column(y).cast("double")
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_have_variance,
        safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def rounded_ratio(dividend: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Return `dividend / count` as a double, rounded half-even, or null when `count` is 0.

    Uses decimal division, because floating-point error can push a tie such as 1/160 to either side.
    """
    return F.bround(_decimal_divide(dividend, count), scale).cast("double")


def rounded_percent(dividend: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Return `100 * dividend / count`, rounded like `rounded_ratio`."""
    return (F.bround(_decimal_divide(dividend, count), scale + 2) * 100).cast("double")


def _decimal_divide(dividend: ColumnOrName, count: ColumnOrName) -> Column:
    return F.try_divide(
        column(dividend).cast("decimal(26,6)"), column(count).cast("decimal(19,0)")
    )
