"""Data freshness and bottleneck checks for each lake zone, based on file metadata only."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import hours_between, whole_days_between
from groovelake.functions.numbers import zero_if_null
from groovelake.functions.text import matches_any_glob
from groovelake.providers import distro_b
from groovelake.settings import CAPTURED_AT, SERVICES, ZONES
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

DATA_FILES = ("*.json", "*.csv", "*.ndjson", "*.parquet", "*.tsv", "*.html")
WARNING_HOURS, CRITICAL_HOURS = 24, 48
SERVICE_KEY = ["account_id", "service"]


def build_account_service_grid(
    files_df: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Return the cross product of the accounts in `files_df` and `services`, including services with no files."""
    return (
        files_df.select("account_id")
        .distinct()
        .withColumn("service", F.explode(F.lit(list(services))))
    )


def freshness_severity(hours_old: Column) -> Column:
    """Map the age of a zone's latest file to a severity: "critical", "warning" or null."""
    return F.when(hours_old > CRITICAL_HOURS, "critical").when(
        hours_old > WARNING_HOURS, "warning"
    )


def zone_freshness(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Return the latest data file per account, service and zone, and report stale zones as issues.

    A zone's status is "warning" after 24 hours and "critical" after 48. Zones without data files are listed as
    "missing", so every account has the same 24 rows.
    """
    files_df = read_table(spark, data_dir, "lake_files")
    keys = [*SERVICE_KEY, "lake_zone"]
    latest_df = (
        files_df.filter(matches_any_glob("file_name", *DATA_FILES))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("file_count"),
            F.max_by("file_name", F.struct("modified_at", "file_id")).alias(
                "latest_file"
            ),
            F.max("modified_at").alias("latest_at"),
        )
    )
    hours_old = hours_between("latest_at", as_of)
    freshness_cols = {
        "file_count": zero_if_null("file_count"),
        "hours_old": hours_old,
        "days_old": whole_days_between("latest_at", as_of),
        "status": F.coalesce(
            freshness_severity(hours_old),
            F.when(hours_old.isNull(), "missing").otherwise("healthy"),
        ),
    }
    grid_df = build_account_service_grid(files_df).withColumn(
        "lake_zone", F.explode(F.lit(list(ZONES)))
    )
    lake = Lake(spark, root)
    zones_df = lake.snapshot("health/zone_freshness").publish(
        grid_df.join(latest_df, keys, "left").withColumns(freshness_cols)
    )
    lake.report(
        "freshness_issues", zones_df.filter(F.col("status").isin("warning", "critical"))
    )
    return zones_df


def get_file_arrivals(files_df: DataFrame) -> DataFrame:
    """Return each data file's `arrived_at` timestamp, copied into a `<location>_at` column for each matching location.

    The locations are the four zones and the second distributor's two raw locations: `streams`, the folder the
    cleaner has always read, and `loose`, the files directly in the raw zone.
    """
    zone, folder = F.col("lake_zone"), F.col("folder")
    is_raw_series = (
        (F.col("service") == distro_b.SERVICE)
        & (zone == "raw")
        & F.col("file_name").endswith(".json")
    )
    location_filters = {
        **{name: zone == name for name in ZONES},
        "loose": is_raw_series & (folder == ""),
        "streams": is_raw_series & (folder == distro_b.STREAMS_FOLDER),
    }
    return files_df.filter(matches_any_glob("file_name", *DATA_FILES)).select(
        *SERVICE_KEY,
        F.col("modified_at").alias("arrived_at"),
        *[
            F.when(condition, F.col("modified_at")).alias(f"{location}_at")
            for location, condition in location_filters.items()
        ],
    )


def get_latest_arrivals(
    arrivals_df: DataFrame, keys: Sequence[str] = tuple(SERVICE_KEY)
) -> DataFrame:
    """Group by `keys` and return the maximum of every other column."""
    return arrivals_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in arrivals_df.columns if name not in keys]
    )


def bottlenecks(checked_at: Column) -> list[Column]:
    """Return one struct column per bottleneck check, to evaluate on the output of `get_latest_arrivals`.

    Each struct has `lake_zone`, `kind` (null if there is no bottleneck) and `days_behind`.
    """

    def build_bottleneck(zone: str, kind: Column, days_behind: Column) -> Column:
        return F.struct(
            F.lit(zone).alias("lake_zone"),
            kind.alias("kind"),
            days_behind.alias("days_behind"),
        )

    def check_zone(zone: str) -> Column:
        lag = whole_days_between(f"{zone}_at", checked_at) - whole_days_between(
            "landing_at", checked_at
        )
        is_empty = F.isnotnull("landing_at") & F.isnull(f"{zone}_at")
        return build_bottleneck(
            zone,
            F.when(is_empty, "no_data").when(lag > 1, "behind"),
            F.when(lag > 1, lag),
        )

    location_issue = F.when(
        F.isnotnull("loose_at") & F.isnull("streams_at"), "wrong_location"
    ).when(F.col("loose_at") > F.col("streams_at"), "newer_unread")
    return [
        *map(check_zone, ZONES[1:]),
        build_bottleneck("raw", location_issue, F.lit(None)),
    ]


def zone_bottlenecks(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """List downstream zones that are empty or lag behind landing, and raw zones with misplaced files.

    A zone lags if the age of its latest file, in whole days, exceeds landing's by more than one. A service without
    landing files has nothing to process, so its empty zones are not listed.
    """
    latest_df = get_latest_arrivals(
        get_file_arrivals(read_table(spark, data_dir, "lake_files"))
    )
    return latest_df.select(
        *SERVICE_KEY, F.inline(F.array(*bottlenecks(F.lit(as_of))))
    ).dropna(subset="kind")
