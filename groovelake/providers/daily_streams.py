"""Curated daily streams table shared by both distributors, each of which owns its own slices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date
from groovelake.functions.numbers import zero_if_null, parse_nearest_whole
from groovelake.functions.text import rank_in
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import anti_join
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.groups import GroupedTable, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.delimited import read_delimited
from groovelake.sources.fields import Field, FileSchema
from groovelake.sources.files import get_latest_files
from groovelake.sources.tables import read_table

DISTRIBUTORS = ("distro_a", "distro_b")
SLICE_KEY = ["account_id", "source"]
STORE_COLUMNS = ["main_streams", "second_streams"]
STREAM_COLUMNS = [*STORE_COLUMNS, "combined_streams"]
COLUMNS = [*SLICE_KEY, "stat_date", *STREAM_COLUMNS]
STAGING_SCHEMA = {
    "stat_date": Field("date", parse_date),
    **{name: Field(name, parse_nearest_whole) for name in STORE_COLUMNS},
}
CURATED_SCHEMA = {**STAGING_SCHEMA, "source": Field("source")}
ARCHIVE_TABLE = "archive/daily_streams"


def staging_table(lake: Lake, distributor: str) -> SnapshotTable:
    """Return the staging table for a distributor's daily streams."""
    return lake.snapshot(f"staging/{distributor}_daily_streams")


def curated_table(lake: Lake) -> GroupedTable:
    """Return the shared curated table, which is overwritten per (account, source) slice."""
    return GroupedTable(lake, "curated/daily_streams")


def is_valid_point() -> Column:
    """Check that a time series point has both a date and a stream count."""
    return F.col("stat_date").isNotNull() & F.col("streams").isNotNull()


def merge_stores(points: DataFrame) -> DataFrame:
    """Pivot the main and second stores' points into one row per account and date.

    Duplicate dates keep the last point, and a date missing from one store defaults to 0 for that store.
    A single aggregation replaces two deduplications and a full outer join.
    """

    def get_last_stream_count(store_filter: Column) -> Column:
        return zero_if_null(
            F.max_by("streams", F.when(store_filter, F.col("point_no")))
        )

    return (
        points.filter(is_valid_point())
        .groupBy("account_id", "stat_date")
        .agg(
            get_last_stream_count(F.col("main")).alias("main_streams"),
            get_last_stream_count(~F.col("main")).alias("second_streams"),
        )
        .withColumn("combined_streams", F.col("main_streams") + F.col("second_streams"))
    )


def read_curated_history(files: DataFrame) -> DataFrame:
    """Read each account's latest curated daily streams file."""
    curated_files = files.filter(
        (F.col("lake_zone") == "curated")
        & (F.col("file_name") == "tidy_daily_streams.csv")
    )
    return _read_streams(
        get_latest_files(curated_files, ["account_id"]), CURATED_SCHEMA
    ).dropna()


def read_staged_slices(files: DataFrame) -> DataFrame:
    """Read the latest staging file for each account and distributor.

    A file with no valid rows yields a placeholder row with a null date, so the delivery still clears its slice.
    """
    staging_files = files.filter(
        (F.col("lake_zone") == "staging")
        & F.col("service").isin(*DISTRIBUTORS)
        & (F.col("file_name") == "daily_streams.csv")
    )
    return _read_streams(
        get_latest_files(
            staging_files.withColumnRenamed("service", "source"), SLICE_KEY
        ),
        STAGING_SCHEMA,
    )


def replace_slices(lake: Lake, incoming: DataFrame) -> None:
    """Write the `incoming` slices that differ from the stored ones, and archive the rows they replace."""
    table = curated_table(lake)
    has_date = F.isnotnull("stat_date")
    changed_slices = table.changed(
        compute_group_fingerprints(incoming, SLICE_KEY, has_date)
    )
    if table.is_current(changed_slices):
        return
    old_rows = table.read(changed_slices)
    new_rows = table.rows_of(incoming.filter(has_date), changed_slices)
    with lake.all_or_nothing() as transaction:
        writes = [lambda: curated_table(transaction).replace(changed_slices, new_rows)]
        if old_rows is not None:
            writes.append(lambda: transaction.appending(ARCHIVE_TABLE).append(old_rows))
        run_concurrently(lake.spark, *writes)


def publish_slices(
    lake: Lake, history: DataFrame, staged: DataFrame, skip_export: bool = False
) -> DataFrame:
    """Backfill slices from `history` that were never loaded, then overwrite the slices present in `staged`.

    Returns the full table, with `fresh` flagging the slices present in `staged`.
    """
    table = curated_table(lake)
    staged, _ = run_concurrently(
        lake.spark,
        lambda: materialize(staged.select(*COLUMNS)),
        lambda: replace_slices(
            lake, materialize(anti_join(history, table.index.read(), SLICE_KEY))
        ),
    )
    replace_slices(lake, staged)

    ranked = table.read().withColumn("source_rank", rank_in("source", DISTRIBUTORS))
    export_table = lake.snapshot("curated/daily_streams_export", "csv")
    version = table.index.last_commit()["version"]
    if not skip_export and export_table.last_commit().get("exported") != version:
        export_table.publish(
            ranked.orderBy("source_rank", "stat_date", *SLICE_KEY),
            exported=F.lit(version),
        )
    flagged = ranked.join(
        staged.select(*SLICE_KEY, F.lit(True).alias("fresh")).distinct(),
        SLICE_KEY,
        "left",
    )
    return flagged.select(
        *COLUMNS, F.col("fresh").isNotNull().alias("fresh"), "source_rank"
    )


def daily_streams_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    skip_export: bool = False,
) -> DataFrame:
    """Publish each distributor's staged rows to the shared table, leaving other sources unchanged.

    A slice is the set of rows for one account and source. A staging file overwrites its slice even if it is empty,
    and only changed slices are written. Unless `skip_export` is set, the job also maintains a CSV export of the
    full table, sorted by source and date.
    """
    files = read_table(spark, data_dir, "lake_files")
    return publish_slices(
        Lake(spark, root),
        read_curated_history(files),
        read_staged_slices(files),
        skip_export,
    )


def _read_streams(files: DataFrame, schema: FileSchema) -> DataFrame:
    rows = read_delimited(files, schema, keep_empty_files=True).fillna(0, STORE_COLUMNS)
    return (
        keep_last(rows, [*SLICE_KEY, "stat_date"], ["row_no"])
        .withColumn("combined_streams", F.col("main_streams") + F.col("second_streams"))
        .select(*COLUMNS)
    )
