"""Per-provider pipelines from landing files to curated tables. Each step reads the previous step's persisted output.

The only inputs are the file table and the roster. Every step is idempotent: it either overwrites its table or inserts
only missing records, so an interrupted run can be safely restarted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date
from groovelake.operators.dedup import keep_last
from groovelake.providers import ads_daily, ads_dumps, audience, links, video
from groovelake.providers.promotion import read_raw_zone
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table


def video_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process the latest short-video exports through raw and staging into daily metrics per artist."""
    lake = Lake(spark, root)
    video.video_landing_to_raw(spark, data_dir, lake.root.path)
    daily_df = keep_last(
        video.raw_table(lake).read(), ["file_id", "stat_date"], ["row_no"]
    )
    records = daily_df.withColumnsRenamed({"handle": "artist", "file_id": "record_id"})
    staged_df = video.stage_records(
        lake, records.withColumn("processed_at", F.col("modified_at"))
    )
    return video.publish(lake, staged_df, read_table(spark, data_dir, "artist_roster"))


def audience_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process audience exports through raw into one row per tracked artist and day, taken from the latest export."""
    lake = Lake(spark, root)
    audience.audience_landing_to_raw(spark, data_dir, lake.root.path)
    feed_columns = {
        "artist": F.col("audience_id"),
        "stat_date": F.col("date_text"),
        "processed_at": F.col("modified_at"),
        "record_id": F.struct("file_id", "row_no"),
    }
    daily_df = (
        audience.raw_table(lake).read().withColumns(feed_columns).drop("artist_name")
    )
    return audience.publish(
        lake, daily_df, read_table(spark, data_dir, "artist_roster")
    )


def links_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process captured link-page responses through raw and staging into one row per account and day."""
    lake = Lake(spark, root)
    links.links_landing_to_raw(spark, data_dir, lake.root.path)
    records = links.raw_table(lake).read()
    return links.publish(
        lake,
        records.withColumns(
            {"stat_date": parse_date("date_text"), "line_no": F.lit(1)}
        ),
    )


def ads_daily_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load daily campaign exports into staging, the rolling log and the campaign table; return the campaigns."""
    lake = Lake(spark, root)
    ads_daily.ads_daily_landing_to_raw(spark, data_dir, lake.root.path)
    daily_df = ads_daily.flatten_raw_records(ads_daily.raw_table(lake).read())
    campaigns, *_ = run_concurrently(
        spark,
        lambda: ads_daily.publish_campaigns(lake, daily_df),
        lambda: ads_daily.stage(lake, daily_df),
        lambda: ads_daily.publish_log(lake, daily_df),
    )
    return campaigns


def ads_dump_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Promote landing ad dumps, stage all raw dumps, and merge their new days and ads into the history."""
    lake = Lake(spark, root)
    files = read_table(spark, data_dir, "lake_files")
    ads_dumps.ads_dump_landing_to_raw(spark, data_dir, lake.root.path)
    objects_by_kind = ads_dumps.materialize_objects_by_kind(
        read_raw_zone(lake, files, ads_dumps.SERVICE)
    )
    ads_dumps.stage(lake, objects_by_kind)
    # The denormalized table repeats each insight for every ad in its ad set, so build the history from the insights.
    return ads_dumps.merge_into_history(
        lake, files, ads_dumps.aggregate_daily_insights(objects_by_kind["insight"])
    )
