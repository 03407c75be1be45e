"""Retention jobs that archive superseded files and purge expired login attempts.

These jobs never modify their input. Retained and removed data is recorded by committing new table versions.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start, utc_day, whole_days_between
from groovelake.functions.numbers import total
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import (
    anti_join,
    semi_join_wide,
    join_dimension,
    union_by_name,
)
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.groups import ROW_COUNT, STAMP, GroupedTable
from groovelake.sinks.lake import Lake
from groovelake.sources.files import FILE_ORDER
from groovelake.sources.tables import read_table

FILE_FAMILY_KEY = ["account_id", "lake_zone", "family"]
LIVE, ARCHIVED = "live", "archived"

# Matches a file extension: everything from the last dot, unless that dot is the first or last character.
_EXTENSION_PATTERN = r"(?<!\A)\.[^.]+\z"
# Matches the timestamp that distinguishes versions of a file, and everything after it.
_TIMESTAMP_SUFFIX_PATTERN = r"(?s)(?<!\A)_\d{8}.*"


def retained_files_table(lake: Lake) -> GroupedTable:
    """Return the table of all landing and raw files and their content, partitioned by `shelf` (live or archived)."""
    return GroupedTable(
        lake, "retention/files", partition_by=["shelf"], rebalance=False
    )


def archive_name(as_of: datetime) -> Column:
    """Return the file name with the archival timestamp inserted before the extension."""
    label = F.lit(f" [ARCHIVED ON {as_of:%Y-%m-%d_%H%M%S}]")
    return F.concat(
        F.regexp_replace("file_name", _EXTENSION_PATTERN, ""),
        label,
        F.regexp_extract("file_name", _EXTENSION_PATTERN, 0),
    )


def plan_archival(files: DataFrame, as_of: datetime, retention_days: int) -> DataFrame:
    """Add `family`, `days_old` and `kept_file_id`, plus `archive_name` for superseded files past retention."""
    stem = F.regexp_replace("file_name", _EXTENSION_PATTERN, "")
    enriched_files = files.withColumns(
        {
            "family": F.regexp_replace(stem, _TIMESTAMP_SUFFIX_PATTERN, ""),
            "days_old": whole_days_between("modified_at", as_of),
        }
    )
    latest_files = keep_last(enriched_files, FILE_FAMILY_KEY, FILE_ORDER).select(
        *FILE_FAMILY_KEY, F.col("file_id").alias("kept_file_id")
    )
    should_archive = (F.col("file_id") != F.col("kept_file_id")) & (
        F.col("days_old") > retention_days
    )
    return join_dimension(
        enriched_files, latest_files, FILE_FAMILY_KEY, "file_id"
    ).withColumn("archive_name", F.when(should_archive, archive_name(as_of)))


def file_retention_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    retention_days: int = 7,
) -> DataFrame:
    """Archive superseded landing and raw files, and return the files archived by this run.

    Planning uses only file names and timestamps. Only files that are new or change `shelf` are written, in a single
    commit, so an interruption cannot lose a file or leave it both live and archived, and a run with no changes writes
    nothing. Archived files keep their zone, service and folder, so their paths cannot collide.
    """
    table = retained_files_table(Lake(spark, root))
    files = read_table(spark, data_dir, "lake_files").filter(
        F.col("lake_zone").isin("landing", "raw")
    )
    file_metadata = files.select(
        "file_id", "account_id", "lake_zone", "file_name", "modified_at"
    )
    if table.index.exists():
        file_metadata = anti_join(
            file_metadata,
            table.index.read().filter(F.col(STAMP) == ARCHIVED),
            ["file_id"],
        )
    plan = materialize(
        plan_archival(file_metadata, as_of, retention_days).drop("modified_at")
    )
    target_status = F.when(F.isnull("archive_name"), LIVE).otherwise(ARCHIVED)
    changed_df = table.changed(
        plan.select("file_id", target_status.alias(STAMP), F.lit(1).alias(ROW_COUNT))
    )

    def build_partition(status: str, file_name: Column) -> DataFrame:
        column_updates = {
            "shelf": F.lit(status),
            "original_name": F.col("file_name"),
            "file_name": file_name,
        }
        return semi_join_wide(
            files, changed_df.filter(F.col(STAMP) == status), ["file_id"]
        ).withColumns(column_updates)

    table.replace(
        changed_df,
        union_by_name(
            [
                build_partition(LIVE, F.col("file_name")),
                build_partition(ARCHIVED, archive_name(as_of)),
            ]
        ),
    )
    return plan.dropna(subset="archive_name")


def refresh_history_purge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    retention_days: int = 90,
) -> DataFrame:
    """Purge expired login attempts from the stored run table, and count deleted and retained runs per service.

    The table is initialized from the input, partitioned by month, and new runs are added incrementally. Partitions
    before the cutoff are dropped entirely and later ones are untouched, so the purge rewrites only one month.
    """
    table = Lake(spark, root).sliced("state/refresh_runs", by="month", rebalance=False)
    runs = read_table(spark, data_dir, "refresh_runs").withColumn(
        "month", month_start(utc_day("run_at"))
    )
    cutoff = as_of.astimezone(timezone.utc) - timedelta(days=retention_days)
    is_expired = F.col("run_at") < cutoff
    if table.exists():
        table.upsert(
            materialize(anti_join(runs.filter(~is_expired), table.read(), ["run_id"])),
            ["run_id"],
        )
    else:
        table.replace(runs)
    affected_months = [
        month for month in table.slices() if month <= f"{cutoff:%Y-%m-%d}"
    ]
    affected_runs = table.read_slices(affected_months)
    deleted_counts = materialize(
        affected_runs.filter(is_expired)
        .groupBy("service")
        .agg(F.count("*").alias("deleted_runs"))
    )
    table.replace(affected_runs.filter(~is_expired), also_clear=affected_months)
    return (
        union_by_name([deleted_counts, table.read()])
        .groupBy("service")
        .agg(
            total("deleted_runs").alias("deleted_runs"),
            F.count("run_id").alias("kept_runs"),
            F.min("run_at").alias("oldest_kept_at"),
        )
    )
