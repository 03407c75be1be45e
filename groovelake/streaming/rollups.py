"""Event-time aggregates, maintained in Spark's state store and written after every micro-batch.

Each batch writes the current aggregate values rather than deltas, so replaying it after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.functions.dates import utc_day
from groovelake.functions.metrics import engagement_rate
from groovelake.functions.numbers import sum_columns
from groovelake.functions.text import trim_to_null
from groovelake.operations.logins import success_duration, success_aggregates
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import ChangeLogTable, SnapshotTable
from groovelake.streaming.inbox import run_incremental, build_checkpointed_writer


def video_totals(lake: Lake) -> ChangeLogTable:
    """Return the target table of `roll_up_video_readings`."""
    return lake.change_log("curated/video_reading_totals", ["artist", "stat_date"])


def roll_up_video_readings(
    posts: DataFrame, lake: Lake, lateness: str | None = None
) -> DataStreamWriter:
    """Aggregate video readings into daily totals per channel by event time. Each batch writes only updated days.

    By default, late readings are always included. A `lateness` such as "30 days" sets a watermark, which
    bounds the state size but drops readings that arrive later than that.
    """
    readings = posts.withColumn("artist", trim_to_null("artist")).dropna(
        subset="artist"
    )
    if lateness:
        readings = readings.withWatermark("observed_at", lateness)
    followers_order = F.when(
        F.isnotnull("followers"), F.struct("observed_at", "video_id")
    )
    window_totals = readings.groupBy(
        "artist", F.window("observed_at", "1 day").alias("stat_date")
    ).agg(
        F.count("*").alias("videos"),
        *sum_columns("video_views", "likes", "comments", "shares"),
        F.max_by("followers", followers_order).alias("followers"),
    )
    daily_totals = window_totals.withColumns(
        {
            "stat_date": utc_day("stat_date.start"),
            "engagement_rate": engagement_rate(scale=4),
        }
    )
    return build_checkpointed_writer(
        daily_totals, lake, "video_reading_totals", "update"
    ).foreachBatch(video_totals(lake).update)


def stream_video_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Stream video readings into daily totals per channel and return the totals.

    A `lateness` such as "30 days" sets a watermark that bounds the state size: later readings are dropped.
    """
    lake = Lake(spark, root)
    run_incremental(
        lake, roll_up_video_readings, data_dir, "video_posts", lateness=lateness
    )
    return video_totals(lake).read()


def login_windows(lake: Lake) -> SnapshotTable:
    """Return the target table of `track_login_success`."""
    return lake.snapshot("health/login_windows")


def track_login_success(runs: DataFrame, lake: Lake) -> DataStreamWriter:
    """Aggregate login metrics per service over seven-day sliding windows that start every midnight.

    The state is one row per service and day, small enough to retain indefinitely and write in complete mode.
    """
    windows = runs.groupBy("service", F.window("run_at", "7 days", "1 day")).agg(
        *success_aggregates(), F.avg(success_duration()).alias("avg_duration_seconds")
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    metrics = windows.select("service", *bounds, *windows.columns[2:])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        login_windows(lake).publish(batch_df)

    return build_checkpointed_writer(
        metrics, lake, "login_windows", "complete"
    ).foreachBatch(process_batch)


def stream_refresh_success_rate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream login attempts into sliding seven-day success rates per service and return the rates.

    A window starts at every UTC midnight, so each attempt counts in seven windows, however late it arrives.
    """
    lake = Lake(spark, root)
    run_incremental(lake, track_login_success, data_dir, "refresh_runs")
    return login_windows(lake).read()
