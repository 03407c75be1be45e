"""Archive old statement lines to cold storage, verify their integrity, and restore them."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import ReconciliationError
from groovelake.functions.hashing import fingerprint
from groovelake.functions.numbers import total
from groovelake.operators.joins import anti_join, union_by_name
from groovelake.runtime import run_concurrently
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import AppendTable
from groovelake.sources.tables import read_table

PARTITION_COLUMNS = ["year", "quarter"]
ACTIVE_TABLE = "active/royalty_lines"
MANIFEST_TABLE = "cold/manifest"
MANIFEST_KEY = ["tier", "distributor", "quarter_start"]


def cold_table(lake: Lake) -> AppendTable:
    """Return the compressed archive table, partitioned by year and quarter of sale."""
    return lake.appending("cold/royalty_lines", partition_by=PARTITION_COLUMNS)


def build_quarterly_manifest(lines_df: DataFrame, tier: str) -> DataFrame:
    """Compute row counts, date ranges, totals and a checksum of statement lines, per distributor and quarter."""
    quarter = F.trunc("sale_date", "quarter").alias("quarter_start")
    return lines_df.groupBy(F.lit(tier).alias("tier"), "distributor", quarter).agg(
        F.count("*").alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        total("quantity").alias("total_quantity"),
        total("earnings_usd").alias("total_earnings_usd"),
        fingerprint(lines_df.schema).alias("checksum"),
    )


def build_tier_manifest(lake: Lake) -> DataFrame:
    """Build the quarterly manifest of the archive and active tiers from the files currently in storage."""
    tiers = {
        "archive": cold_table(lake).read().drop(*PARTITION_COLUMNS),
        "active": lake.snapshot(ACTIVE_TABLE).read(),
    }
    return union_by_name(
        build_quarterly_manifest(lines_df, tier) for tier, lines_df in tiers.items()
    )


def archive_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Append the lines that are not yet archived, then verify by checksum that the archive holds all of `lines_df`."""
    archive = cold_table(lake)
    existing_df = archive.read()
    partition_exprs = {"year": F.year("sale_date"), "quarter": F.quarter("sale_date")}
    missing_df = anti_join(lines_df, existing_df, ["line_id"]).withColumns(
        partition_exprs
    )
    checksum = fingerprint(lines_df.schema)
    expected, _ = run_concurrently(
        lake.spark, lines_df.agg(checksum).first, lambda: archive.append(missing_df)
    )
    archived_df = (
        archive.read()
        if existing_df is None
        else archive.read().join(lines_df, "line_id", "left_semi")
    )
    if archived_df.agg(checksum).first() != expected:
        raise ReconciliationError(
            "the archive does not hold the lines that it is to replace"
        )


def restore_lines(lake: Lake, start_date: date, end_date: date) -> DataFrame:
    """Return the original archived lines sold in the inclusive date range, pruning partitions by year."""
    pruned_df = (
        cold_table(lake)
        .read()
        .filter(F.col("year").between(start_date.year, end_date.year))
    )
    return pruned_df.filter(F.col("sale_date").between(start_date, end_date)).drop(
        *PARTITION_COLUMNS
    )


def cold_history_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    keep_years: int = 2,
) -> DataFrame:
    """Move old statement lines to cold storage by year and quarter, and return the manifest of both tiers.

    Lines are removed from the active table only after the archive has been read back and its checksum verified.
    The source data is never modified.
    """
    lines_df = read_table(spark, data_dir, "royalty_lines")
    cutoff = date(as_of.year - keep_years, as_of.month, 1) + timedelta(
        days=as_of.day - 1
    )
    should_archive = F.col("sale_date") < cutoff
    lake = Lake(spark, root)
    archive_lines(lake, lines_df.filter(should_archive))
    lake.snapshot(ACTIVE_TABLE).publish(
        lines_df.filter(~should_archive | F.isnull("sale_date"))
    )
    provenance = {
        "source": F.lit("royalty_lines"),
        "archived_on": F.lit(as_of.date()),
        "retention_rule": F.lit(f"archive sales before {cutoff}"),
    }
    return (
        lake.snapshot(MANIFEST_TABLE)
        .publish(build_tier_manifest(lake).withColumns(provenance))
        .drop(*provenance)
    )


def cold_archive_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the stored statement lines against the manifest checksums, per tier, distributor and quarter.

    `status` is "intact", "changed", "missing" (only in the manifest) or "unlisted" (only in storage). If no manifest
    exists yet, the archive job runs first.
    """
    lake = Lake(spark, root)
    manifest = lake.snapshot(MANIFEST_TABLE)
    if not manifest.exists():
        cold_history_archive(spark, data_dir, lake.root.path)
    manifests = {"listed": manifest.read(), "found": build_tier_manifest(lake)}
    status = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .when(F.col("found") == F.col("listed"), "intact")
        .otherwise("changed")
    )
    return (
        union_by_name(
            df.select(*MANIFEST_KEY, F.struct("row_count", "checksum").alias(side))
            for side, df in manifests.items()
        )
        .groupBy(*MANIFEST_KEY)
        .agg(*[F.max(side).alias(side) for side in manifests])
        .select(
            *MANIFEST_KEY,
            *[F.col(side).row_count.alias(f"{side}_rows") for side in manifests],
            status.alias("status"),
        )
    )
