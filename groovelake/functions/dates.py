"""Strict date parsing and date arithmetic in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return F.when(
        column(text).rlike(rf"\A{_DATE_PATTERN}\z"), column(text).try_cast("date")
    )


def parse_month_day(text: ColumnOrName) -> Column:
    """Parse a month and day such as "June 18", using the leap year 2000 so that February 29 is valid."""
    matches_format = column(text).rlike(rf"\A(?:{'|'.join(MONTH_NAMES)}) \d\d?\z")
    month = F.array_position(F.lit(list(MONTH_NAMES)), F.substring_index(text, " ", 1))
    day = F.substring_index(text, " ", -1)
    return F.when(
        matches_format, F.concat_ws("-", F.lit("2000"), month, day).try_cast("date")
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with an optional Z or offset such as +02:00 (default UTC), or return null if invalid."""

    def parse_two_digits(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("bigint")

    def hh_mm_to_seconds(start: int) -> Column:
        return parse_two_digits(start) * 3600 + parse_two_digits(start + 3) * 60

    # Parse the offset only when present, because a failed cast throws an expensive exception internally.
    sign = F.substring(text, 20, 1)
    offset = (
        F.when(sign == "+", hh_mm_to_seconds(21))
        .when(sign == "-", -hh_mm_to_seconds(21))
        .otherwise(0)
    )
    epoch_day = F.unix_date(F.substring(text, 1, 10).try_cast("date"))
    micros = (
        epoch_day * MICROS_PER_DAY
        + (hh_mm_to_seconds(12) + parse_two_digits(18) - offset) * 1_000_000
    )
    return F.when(column(text).rlike(_TIMESTAMP_PATTERN), F.timestamp_micros(micros))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_HOUR
    ).cast("int")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for range windows and month differences."""
    return F.year(date) * 12 + F.month(date)


def hours_between(start: ColumnOrName, end: ColumnOrName | datetime) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return _micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: ColumnOrName, end: ColumnOrName | datetime) -> Column:
    """Return the elapsed days from `start` to `end`, rounded down."""
    return F.floor(_micros_between(start, end) / MICROS_PER_DAY)


def _micros_between(start: ColumnOrName, end: ColumnOrName | datetime) -> Column:
    return F.unix_micros(
        F.lit(end) if isinstance(end, datetime) else end
    ) - F.unix_micros(start)
