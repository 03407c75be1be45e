"""Short-video analytics pipelines that turn provider exports into daily metrics per artist."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.errors import NoDataError
from groovelake.functions.metrics import engagement_rate
from groovelake.functions.numbers import zero_if_null, parse_integer, sum_columns
from groovelake.functions.text import file_stem
from groovelake.functions.variants import as_integer, member
from groovelake.operators.roster import with_artist_name
from groovelake.operators.series import non_negative_delta, with_inferred_years
from groovelake.providers.daily_feeds import (
    DAY_KEY,
    DELIVERY_ORDER,
    get_latest_daily_records,
)
from groovelake.runtime import cached, run_concurrently
from groovelake.settings import VIDEO_STAGING_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from groovelake.sinks.tables import AppendTable, SnapshotTable
from groovelake.sources.delimited import read_delimited
from groovelake.sources.documents import read_documents
from groovelake.sources.fields import Field
from groovelake.sources.files import (
    filter_files,
    get_latest_files,
    extract_single_zip_member,
)
from groovelake.sources.tables import read_table

COUNTS = ["video_views", "profile_views", "likes", "comments", "shares"]
EXPORT_SCHEMA = {
    "date_text": Field("Date"),
    "video_views": Field("Video Views", parse_integer, absent=0),
    "profile_views": Field("Profile Views", parse_integer, absent=0),
    "likes": Field("Likes", parse_integer, absent=0),
    "comments": Field("Comments", parse_integer, absent=0),
    "shares": Field("Shares", parse_integer, absent=0),
}
CHANNEL_KEY = ["account_id", "handle"]


def raw_table(lake: Lake) -> SnapshotTable:
    """Return the raw table, stored as JSON Lines."""
    return lake.snapshot("raw/video", "json")


def staging_table(lake: Lake) -> AppendTable:
    """Return the staging table of daily records for all channels."""
    return lake.appending("staging/video")


def curated_table(lake: Lake) -> SnapshotTable:
    """Return the curated table of daily metrics per artist."""
    return lake.snapshot("curated/video_daily")


def read_exports(files: DataFrame, start_year: int) -> DataFrame:
    """Read each channel's latest export, tagging rows with their file's `rejection` reason, if any.

    A file with no rows yields a placeholder row with a null `row_no`, so it can still be reported.
    """
    exports = filter_files(files, "landing", "video", "*.csv", "*.zip").withColumn(
        "handle", F.substring_index(file_stem("file_name"), "_", -1)
    )
    is_zip = F.col("file_name").endswith(".zip")
    csv_content = F.when(
        is_zip, extract_single_zip_member(F.when(is_zip, F.col("content")), ".csv")
    ).otherwise(F.col("content"))
    latest_exports = get_latest_files(exports, CHANNEL_KEY).withColumn(
        "content", csv_content
    )
    rows = read_delimited(
        latest_exports.withColumn("bad_archive", F.isnull("content")),
        EXPORT_SCHEMA,
        keep_empty_files=True,
    )
    row_has_null_count = F.isnotnull("row_no") & F.greatest(*map(F.isnull, COUNTS))
    file_has_null_count = F.bool_or(row_has_null_count).over(
        Window.partitionBy(*CHANNEL_KEY)
    )
    rejection_reason = (
        F.when(F.col("bad_archive"), "bad_archive")
        .when(F.col("header").isNull(), "unreadable")
        .when(~F.array_contains("header", "Date"), "no_date_column")
    )
    flagged_rows = (
        rows.withColumn("rejection", rejection_reason)
        .drop("header", "bad_archive")
        .withColumn(
            "rejection",
            F.coalesce("rejection", F.when(file_has_null_count, "bad_count")),
        )
    )
    dated_rows = with_inferred_years(
        flagged_rows, CHANNEL_KEY, "row_no", "date_text", "stat_date", start_year
    )
    return dated_rows.select(
        *CHANNEL_KEY,
        "file_id",
        "file_name",
        "modified_at",
        "rejection",
        "row_no",
        "stat_date",
        *COUNTS,
    )


def read_follower_counts(files: DataFrame) -> DataFrame:
    """Read each channel's `followers` from its latest snapshot file. Unreadable counts are null."""
    snapshots = filter_files(files, "landing", "video", "*.json").withColumn(
        "handle", F.substring_index("file_name", "_", 1)
    )
    snapshots = snapshots.filter(
        F.startswith("file_name", F.concat("handle", F.lit("_followers_")))
    )
    documents = read_documents(get_latest_files(snapshots, CHANNEL_KEY))
    return documents.select(
        *CHANNEL_KEY, as_integer(member("document", "count")).alias("followers")
    )


def video_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None, start_year: int = 2024
) -> DataFrame:
    """Convert each channel's latest CSV or ZIP export to raw JSON Lines, adding its latest follower count.

    One empty or non-integer count rejects the whole file, with no fallback to an older export, so a partially
    corrupt download is reported rather than silently loaded. Export dates have no year; `start_year` is the year
    of the first row.
    """
    files = read_table(spark, data_dir, "lake_files")
    lake = Lake(spark, root)
    with cached(read_exports(files, start_year)) as rows:
        valid_rows = rows.filter(F.col("rejection").isNull())
        rejected_files = (
            rows.filter(F.col("rejection").isNotNull())
            .groupBy(*CHANNEL_KEY, "file_name", F.col("rejection").alias("reason"))
            .agg(
                F.struct(
                    *[F.count_if(F.isnull(name)).alias(name) for name in COUNTS]
                ).alias("missing_values")
            )
        )
        no_valid_rows, _ = run_concurrently(
            spark,
            valid_rows.isEmpty,
            lambda: lake.report("video_rejected_files", rejected_files),
        )
        if no_valid_rows:
            raise NoDataError("no short-video export could be processed")
        records = (
            valid_rows.dropna(subset="stat_date")
            .join(read_follower_counts(files), CHANNEL_KEY, "left")
            .drop("rejection")
        )
        raw_records = raw_table(lake).publish(
            records.withColumns(
                {"followers": zero_if_null("followers"), "processed_at": F.now()}
            )
        )
    return raw_records.select(*CHANNEL_KEY, "row_no", "stat_date", *COUNTS, "followers")


def filter_after_high_water_mark(
    days: DataFrame, staged: DataFrame | None
) -> DataFrame:
    """Keep records dated after the artist's latest staged date, and all records for artists not yet staged."""
    if staged is None:
        return days
    high_water_marks = staged.groupBy("artist").agg(F.max("stat_date").alias("mark"))
    is_new = F.col("mark").isNull() | (F.col("stat_date") > F.col("mark"))
    return days.join(high_water_marks, "artist", "left").filter(is_new).drop("mark")


def stage_records(
    lake: Lake, records: DataFrame, cutoffs: Sequence[datetime] = ()
) -> DataFrame:
    """Append raw records to staging and return the full table. Its own high-water marks make reruns idempotent."""
    table = staging_table(lake)
    for load in get_pending_loads(table, records, "processed_at", cutoffs):
        new_records = (
            filter_after_high_water_mark(
                get_latest_daily_records(load.rows), table.read()
            )
            .select(
                *DAY_KEY,
                "record_id",
                *COUNTS,
                "followers",
                "processed_at",
                F.lit(load.number).alias("load_run"),
            )
            .fillna(0, [*COUNTS, "followers"])
        )
        commit, input_count = run_concurrently(
            lake.spark,
            partial(table.append, new_records, **load.figures),
            load.rows.count,
        )
        lake.note(
            "video_staging_runs",
            load_run=load.number,
            added=commit["rows"],
            dropped=input_count - commit["rows"],
        )
    return table.read()


def video_raw_to_staging(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = VIDEO_STAGING_LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load raw records into staging, appending only dates after each channel's high-water mark.

    Staging is append-only, so late-arriving records and revisions are dropped. `cutoffs` split the records into
    their original loads by processing time. After the last cutoff, each run is one additional load.
    """
    return stage_records(
        Lake(spark, root), read_table(spark, data_dir, "video_days"), cutoffs
    ).drop("processed_at")


def build_curated_days(days: DataFrame, roster: DataFrame) -> DataFrame:
    """Sum counts across channels per artist and day, and compute engagement rate and new followers."""
    follower_sort_key = F.when(
        F.col("followers").isNotNull(), F.struct(*DELIVERY_ORDER)
    )
    return (
        with_artist_name(get_latest_daily_records(days), roster)
        # Partition by artist so the aggregation and the follower delta window share one shuffle.
        .repartition("artist_name")
        .groupBy("artist_name", "stat_date")
        .agg(
            *sum_columns(*COUNTS),
            zero_if_null(F.max_by("followers", follower_sort_key)).alias("followers"),
        )
        .select(
            "artist_name",
            "stat_date",
            *COUNTS,
            F.year("stat_date").alias("stat_year"),
            engagement_rate(scale=4).alias("engagement_rate"),
            "followers",
            non_negative_delta("followers", ["artist_name"], "stat_date").alias(
                "new_followers"
            ),
        )
    )


def publish(lake: Lake, days: DataFrame, roster: DataFrame) -> DataFrame:
    """Write the output of `build_curated_days` as Parquet and CSV, archiving the previous snapshot."""
    return curated_table(lake).publish(build_curated_days(days, roster), with_csv=True)


def video_staging_to_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish daily short-video metrics per artist, with engagement rate and new followers.

    The latest records per channel and day are summed across an artist's channels. Follower count is a point-in-time
    metric, so it uses the latest non-null value; a decrease is reported as zero new followers.
    """
    days = read_table(spark, data_dir, "video_days", require=DAY_KEY)
    return publish(
        Lake(spark, root), days, read_table(spark, data_dir, "artist_roster")
    )
