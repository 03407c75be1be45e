"""Time series operators.

Windows are partitioned by entity. Inputs are first reduced to about one row per entity and date, so window size is
bounded by the number of dates regardless of an entity's data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groovelake.functions.dates import month_index, parse_date, parse_month_day
from groovelake.functions.numbers import zero_if_null


def non_negative_delta(value_col: str, keys: Sequence[str], date_col: str) -> Column:
    """Return the increase in `value_col` since the entity's previous row, or 0 for a decrease or the first row."""
    previous_value = F.lag(value_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return F.greatest(F.col(value_col) - previous_value, F.lit(0))


def trailing_days_window(
    keys: Sequence[str], date_col: str, days: int, include_today: bool = True
) -> WindowSpec:
    """Return a range window over the last `days` calendar days. Missing dates are not filled."""
    end = 0 if include_today else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(end - days + 1, end)
    )


def lag_months(
    value_col: str, keys: Sequence[str], month_col: str, months: int
) -> Column:
    """Return `value_col` from exactly `months` calendar months earlier, or null if that month has no row."""
    lag_window = (
        Window.partitionBy(*keys)
        .orderBy(month_index(month_col))
        .rangeBetween(-months, -months)
    )
    return F.max(value_col).over(lag_window)


def date_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, threshold_days: int
) -> DataFrame:
    """Find gaps of more than `threshold_days` between an entity's consecutive dates."""
    previous_date = F.lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(
            *keys, previous_date.alias("gap_from"), F.col(date_col).alias("gap_to")
        )
        .withColumn("gap_days", F.datediff("gap_to", "gap_from").cast("bigint"))
        .filter(F.col("gap_days") > threshold_days)
    )


def find_date_island_starts(
    df: DataFrame, date_col: str, threshold_days: int
) -> DataFrame:
    """Return the table's earliest date and each distinct date that follows a gap of more than `threshold_days`.

    Each date rules out the next `threshold_days` days as island starts, which avoids a global sort.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(threshold_days))).alias("_offset")
    return (
        df.select(date_col)
        .dropna()
        .distinct()
        .select(date_col, offsets)
        .groupBy(F.date_add(date_col, "_offset").alias(date_col))
        .agg(F.max("_offset").alias("_offset"))
        .filter(F.col("_offset") == 0)
        .select(date_col)
    )


def with_inferred_years(
    df: DataFrame,
    file_keys: Sequence[str],
    order_col: str,
    text_col: str,
    output_col: str,
    start_year: int,
) -> DataFrame:
    """Parse `text_col` into the date column `output_col`, inferring the year where it is missing.

    Within each file, the year starts at `start_year` and increments whenever a month-day is not after the
    previous one. Full yyyy-MM-dd dates are used as is; unparseable values become null.
    """
    file_window = Window.partitionBy(*file_keys).orderBy(order_col)
    cumulative_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_day = F.last("_day", ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inferred_date_text = F.concat(
        "_year", F.substring(F.col("_day").cast("string"), 5, 6)
    )
    return (
        df.withColumn("_day", parse_month_day(text_col))
        .withColumn("_wraps", (F.col("_day") <= previous_day).cast("int"))
        .withColumn(
            "_year",
            (zero_if_null(F.sum("_wraps").over(cumulative_window)) + start_year).cast(
                "string"
            ),
        )
        .withColumn(output_col, parse_date(F.coalesce(inferred_date_text, text_col)))
        .drop("_day", "_wraps", "_year")
    )
