"""Detect when campaigns in the ads stream become inactive and when they resume."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import ChangeLogTable
from groovelake.streaming.inbox import run_incremental, build_checkpointed_writer


def campaign_calendars(lake: Lake) -> ChangeLogTable:
    """Return the table maintained by `track_campaign_days`: one row per campaign, with its sorted active `days`."""
    return lake.change_log("state/campaign_days", ["campaign_id"])


def track_campaign_days(ad_days: DataFrame, lake: Lake) -> DataStreamWriter:
    """Track the set of dates with data for each campaign, and write the sets that change.

    Unlike a counter of inactive days, a set can be corrected by late rows. Its size is bounded by the number of
    calendar days, and partial aggregation before the shuffle prevents skew from high-volume campaigns.
    """
    calendars = ad_days.groupBy("campaign_id").agg(
        F.sort_array(F.collect_set("stat_date")).alias("days")
    )
    return build_checkpointed_writer(
        calendars, lake, "campaign_days", "update"
    ).foreachBatch(campaign_calendars(lake).update)


def find_inactive_periods(
    calendars: DataFrame, today: date, patience: int
) -> DataFrame:
    """Return one row per gap of at least `patience` days that follows a date with data, up to yesterday."""

    def build_gap(day: Column, index: Column) -> Column:
        resumed_on = F.get("days", index + 1)
        return F.struct(
            day.alias("last_data_day"),
            F.date_add(day, patience).alias("inactive_from"),
            (F.datediff(F.coalesce(resumed_on, F.lit(today)), day) - 1)
            .cast("bigint")
            .alias("idle_days"),
            resumed_on.alias("resumed_on"),
        )

    return (
        calendars.withColumn("days", F.filter("days", lambda day: day < today))
        .select("campaign_id", F.inline(F.transform("days", build_gap)))
        .filter(F.col("idle_days") >= patience)
    )


def stream_campaign_inactivity(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    patience: int = 7,
) -> DataFrame:
    """Stream the ad rows to update each campaign's active dates, and return its inactive periods.

    An inactive period is at least `patience` consecutive days without data; `resumed_on` is null while it is ongoing.
    A late-arriving row can shorten, split or remove a period.
    """
    lake = Lake(spark, root)
    run_incremental(
        lake,
        track_campaign_days,
        data_dir,
        "ad_days",
        lambda rows: rows.select("campaign_id", "stat_date"),
    )
    return find_inactive_periods(
        campaign_calendars(lake).read(), as_of.date(), patience
    )
