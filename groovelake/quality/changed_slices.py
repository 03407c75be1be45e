"""Incrementally publish the audience slices (artist-months) whose content has changed.

Artist-month cardinality is too high for directory partitioning. Rows are instead appended with a
publication number, and a fingerprint index tracks the current publication for each slice.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start
from groovelake.functions.hashing import fingerprint
from groovelake.functions.numbers import zero_if_null
from groovelake.providers.audience import COUNT_COLUMNS
from groovelake.providers.daily_feeds import DAY_KEY, get_latest_daily_records
from groovelake.runtime import materialize, run_concurrently
from groovelake.settings import AUDIENCE_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from groovelake.sources.tables import read_table

SLICE_KEY = ["artist", "month_start"]
ROWS_TABLE = "curated/audience_slices"
INDEX_TABLE = "curated/audience_slice_index"
ARCHIVE_TABLE = "archive/audience_slices"


def read_published(lake: Lake, index_df: DataFrame | None = None) -> DataFrame:
    """Read the rows of the slices in `index_df`, defaulting to all currently published slices."""
    index_df = lake.snapshot(INDEX_TABLE).read() if index_df is None else index_df
    return (
        lake.appending(ROWS_TABLE)
        .read()
        .join(index_df, [*SLICE_KEY, "publication"], "left_semi")
    )


def publish_snapshot(lake: Lake, days: DataFrame, **metrics: Column) -> DataFrame:
    """Publish the audience snapshot in `days`, writing only new and changed slices, and return the index."""
    rows_table = lake.appending(ROWS_TABLE)
    index_table = lake.snapshot(INDEX_TABLE)
    latest_df = materialize(
        get_latest_daily_records(days).select(
            *DAY_KEY, month_start("stat_date").alias("month_start"), *COUNT_COLUMNS
        )
    )
    new_slices_df = latest_df.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("new_rows"),
        fingerprint(latest_df.drop(*SLICE_KEY).schema).alias("new_fingerprint"),
        F.lit(rows_table.next_number()).alias("publication"),
    )
    prev_index_df = index_table.read()
    old_slices_df = (
        new_slices_df.limit(0) if prev_index_df is None else prev_index_df
    ).select(
        *SLICE_KEY,
        F.col("new_rows").alias("old_rows"),
        F.col("new_fingerprint").alias("old_fingerprint"),
        F.col("publication").alias("old_publication"),
    )
    is_unchanged = F.col("old_fingerprint") == F.col("new_fingerprint")
    index_df = new_slices_df.join(old_slices_df, SLICE_KEY, "left").select(
        *SLICE_KEY,
        zero_if_null("old_rows").alias("old_rows"),
        "new_rows",
        F.when(is_unchanged, "unchanged")
        .when(~is_unchanged, "changed")
        .otherwise("new")
        .alias("outcome"),
        "old_fingerprint",
        "new_fingerprint",
        F.when(is_unchanged, F.col("old_publication"))
        .otherwise(F.col("publication"))
        .alias("publication"),
    )
    index_df = materialize(index_df)
    changed_df = index_df.filter(F.col("outcome") != "unchanged").select(
        *SLICE_KEY, "publication"
    )
    if (
        prev_index_df is not None
        and changed_df.isEmpty()
        and not index_table.last_commit().get("loaded_until")
    ):
        return index_df
    write_tasks = [lambda: rows_table.append(latest_df.join(changed_df, SLICE_KEY))]
    if prev_index_df is not None:
        superseded_df = read_published(
            lake, prev_index_df.join(index_df, [*SLICE_KEY, "publication"], "left_anti")
        )
        write_tasks.append(lambda: lake.appending(ARCHIVE_TABLE).append(superseded_df))
    run_concurrently(lake.spark, *write_tasks)
    return index_table.publish(index_df, **metrics)


def publish_changed_slices(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = AUDIENCE_LOAD_CUTOFFS,
) -> DataFrame:
    """Publish the audience feed and report whether each artist-month is new, changed or unchanged.

    First publishes a snapshot as of each of the `cutoffs` that the stored table has not yet passed.
    """
    daily_df = read_table(spark, data_dir, "audience_days")
    lake = Lake(spark, root)
    for load in get_pending_loads(
        lake.snapshot(INDEX_TABLE), daily_df, "processed_at", cutoffs
    ):
        with lake.all_or_nothing() as transaction:
            index_df = publish_snapshot(transaction, load.so_far, **load.figures)
    return index_df.drop("publication")
