"""Apply a per-channel high-water mark to the short-video stream, quarantining late rows instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import join_dimension, union_by_name
from groovelake.providers.daily_feeds import DAY_KEY, with_clean_keys
from groovelake.runtime import cached, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.streaming.inbox import build_checkpointed_writer, replay_in_order

ACCEPTED_TABLE = "staging/video_accepted"
QUARANTINE_TABLE = "staging/video_set_aside"
WATERMARKS_TABLE = "state/video_marks"
VERDICTS = ("accepted", "late", "invalid")


def compute_date_arrival_times(
    rows: DataFrame, watermarks: DataFrame | None
) -> DataFrame:
    """Compute when each channel first delivered each date or a later one (`reached_at`), given prior `watermarks`.

    The window runs over a channel's distinct dates rather than its rows, so it stays small for high-volume channels.
    """
    batch_arrivals = rows.dropna(subset="stat_date").select(
        *DAY_KEY, F.col("processed_at").alias("reached_at")
    )
    all_arrivals = (
        batch_arrivals if watermarks is None else batch_arrivals.unionByName(watermarks)
    )
    date_desc_window = Window.partitionBy("artist").orderBy(F.desc("stat_date"))
    return all_arrivals.groupBy(*DAY_KEY).agg(
        F.min(F.min("reached_at")).over(date_desc_window).alias("reached_at")
    )


def with_verdict(rows: DataFrame, arrival_times: DataFrame) -> DataFrame:
    """Deduplicate rows and classify each as one of `VERDICTS`.

    A row is late if its channel had already delivered the same date or a later one.
    """
    is_late = F.col("reached_at") < F.col("processed_at")
    verdict = (
        F.when(F.isnull("stat_date"), "invalid")
        .when(is_late, "late")
        .otherwise("accepted")
    )
    joined = join_dimension(
        rows.distinct(), arrival_times, DAY_KEY, spread_by="record_id", counted=rows
    )
    return joined.withColumn("verdict", verdict).drop("reached_at")


def sort_out_late_rows(days: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append accepted rows to staging and quarantine the rest. Micro-batches must arrive in time order.

    Watermarks are committed last, so a replayed batch sees the same watermarks as its first attempt.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermarks = lake.snapshot(WATERMARKS_TABLE)
        if watermarks.last_commit().get("batch_id") == batch_id:
            return
        is_accepted = F.col("verdict") == "accepted"
        with lake.all_or_nothing() as transaction, cached(
            compute_date_arrival_times(batch, watermarks.read())
        ) as arrival_times:
            # Writing the watermarks materializes the cache, whose size determines whether it can be broadcast.
            new_watermarks = keep_last(arrival_times, ["artist"], ["stat_date"])
            transaction.snapshot(WATERMARKS_TABLE).publish(
                new_watermarks, batch_id=F.lit(batch_id)
            )
            with cached(with_verdict(batch, arrival_times)) as classified_rows:
                run_concurrently(
                    lake.spark,
                    lambda: lake.appending(ACCEPTED_TABLE).append_batch(
                        classified_rows.filter(is_accepted), batch_id
                    ),
                    lambda: lake.appending(QUARANTINE_TABLE).append_batch(
                        classified_rows.filter(~is_accepted), batch_id
                    ),
                )

    return build_checkpointed_writer(
        with_clean_keys(days).dropna(subset="artist"), lake, "video_marks"
    ).foreachBatch(process_batch)


def summarize_lateness(lake: Lake) -> DataFrame:
    """Return each channel's row counts by verdict, number of dates with only late rows, and high-water mark."""
    rows = union_by_name(
        lake.appending(name).read() for name in (ACCEPTED_TABLE, QUARANTINE_TABLE)
    )
    count_columns = [f"{verdict}_rows" for verdict in VERDICTS]
    return (
        rows.groupBy(*DAY_KEY)
        .agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(name)
                for verdict, name in zip(VERDICTS, count_columns)
            ]
        )
        .groupBy("artist")
        .agg(
            F.count_if((F.col("late_rows") > 0) & (F.col("accepted_rows") == 0)).alias(
                "lost_days"
            ),
            F.max("stat_date").alias("high_water_mark"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .select("artist", *count_columns, "lost_days", "high_water_mark")
    )


def stream_late_video_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the short-video rows through the high-water mark check and summarize late data per channel.

    The high-water mark is the latest date a channel has delivered; subsequent rows on or before that date are late.
    `lost_days` counts the dates that have only late rows and are therefore missing from the accepted table.
    """
    lake = Lake(spark, root)
    replay_in_order(lake, sort_out_late_rows, data_dir, "video_days", "processed_at")
    return summarize_lateness(lake)
