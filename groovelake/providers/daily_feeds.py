"""Shared helpers for the short-video and audience feeds, which both redeliver daily rows per artist."""

from pyspark.sql import DataFrame

from groovelake.functions.dates import parse_date
from groovelake.functions.text import trim_to_null
from groovelake.operators.dedup import keep_last

DAY_KEY = ["artist", "stat_date"]
# Providers revise past days, so deduplication keeps the last record in this sort order as the current version.
DELIVERY_ORDER = ["processed_at", "record_id"]


def with_clean_keys(df: DataFrame) -> DataFrame:
    """Trim `artist` and parse `stat_date`, setting blank or invalid values to null."""
    return df.withColumns(
        {
            "artist": trim_to_null("artist"),
            "stat_date": parse_date(df.stat_date.cast("string")),
        }
    )


def get_latest_daily_records(df: DataFrame) -> DataFrame:
    """Return the latest record per artist handle and date, dropping rows without a handle or a valid date."""
    return keep_last(
        with_clean_keys(df).dropna(subset=DAY_KEY), DAY_KEY, DELIVERY_ORDER
    )
