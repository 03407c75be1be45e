"""Promote validated landing files to the raw zone, copying each version once, byte for byte."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.text import file_stem
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import (
    anti_join,
    semi_join_wide,
    fits_broadcast,
    apply_bloom_filter,
)
from groovelake.runtime import materialize
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import AppendTable
from groovelake.sources.files import FILE_ORDER, filter_files

PATH_KEY = ["account_id", "folder", "file_name"]
VERSION_KEY = [*PATH_KEY, *FILE_ORDER, "size_bytes"]
DIGEST_COLUMNS = ["digest", "content_md5"]
OUTCOMES = ("new", "changed", "unchanged", "invalid")


def promoted_files_table(lake: Lake, service: str) -> AppendTable:
    """Return the append-only table of a service's promoted files and their digests."""
    return lake.appending(f"raw/{service}_files")


def with_digests(files: DataFrame) -> DataFrame:
    """Add each file's SHA-256 `digest` and its `content_md5`."""
    return files.withColumns(
        {"digest": F.sha2("content", 256), "content_md5": F.md5("content")}
    )


def read_raw_zone(lake: Lake, files: DataFrame, service: str) -> DataFrame:
    """Return the union of a service's pre-existing raw files and its promoted files."""
    existing_files = filter_files(files, "raw", service)
    promoted_files = promoted_files_table(lake, service).read()
    return (
        existing_files
        if promoted_files is None
        else existing_files.unionByName(promoted_files.drop(*DIGEST_COLUMNS))
    )


def get_raw_digests(lake: Lake, files: DataFrame, service: str) -> DataFrame:
    """Return each raw file's `VERSION_KEY` and `DIGEST_COLUMNS`. Digests are stored so files are hashed only once."""
    table = lake.appending(f"raw/{service}_digests")
    existing_files = filter_files(files, "raw", service)
    file_versions = existing_files.select(*VERSION_KEY)
    digests = table.read()
    if digests is None:
        table.append(with_digests(existing_files).select(*VERSION_KEY, *DIGEST_COLUMNS))
        digests = table.read()
    else:
        if not (
            unhashed := materialize(anti_join(file_versions, digests, VERSION_KEY))
        ).isEmpty():
            table.append(
                with_digests(
                    semi_join_wide(existing_files, unhashed, FILE_ORDER)
                ).select(*VERSION_KEY, *DIGEST_COLUMNS)
            )
        digests = table.read().join(file_versions, VERSION_KEY, "left_semi")
    promoted_files = promoted_files_table(lake, service).read()
    return (
        digests
        if promoted_files is None
        else digests.unionByName(promoted_files.select(*digests.columns))
    )


def outcome(valid: Column, digest_column: str, raw_digest_column: str) -> Column:
    """Classify a file as one of `OUTCOMES` by its validity and whether its digest matches the raw file's."""
    return (
        F.when(~valid, "invalid")
        .when(F.col(raw_digest_column).isNull(), "new")
        .when(F.col(raw_digest_column) == F.col(digest_column), "unchanged")
        .otherwise("changed")
    )


def version_suffix(digest_column: str) -> Column:
    """Return the name suffix for a changed file. It is derived from the content, so reruns are idempotent."""
    suffix = F.concat(F.lit("__"), F.substring(digest_column, 1, 16))
    return F.when(F.col("outcome") == "changed", suffix).otherwise("")


def compare_with_raw(
    landing_files: DataFrame, raw_digests: DataFrame, valid: Column
) -> DataFrame:
    """Add `DIGEST_COLUMNS`, `outcome` and `raw_modified_at` to landing files, using the `get_raw_digests` result."""
    latest_raw_digests = keep_last(raw_digests, PATH_KEY, FILE_ORDER).select(
        *PATH_KEY,
        F.col("digest").alias("raw_digest"),
        F.col("modified_at").alias("raw_modified_at"),
    )
    hashed_files = (
        with_digests(landing_files).withColumn("valid", valid).drop("content")
    )
    return hashed_files.join(latest_raw_digests, PATH_KEY, "left").withColumn(
        "outcome", outcome(F.col("valid"), "digest", "raw_digest")
    )


def promote_files(
    lake: Lake, files: DataFrame, service: str, outcomes: DataFrame
) -> int:
    """Copy the new and changed files in `outcomes` to raw unless already present, and return the number copied."""
    landing_files = filter_files(files, "landing", service)
    target_name = F.concat(
        file_stem("file_name"),
        version_suffix("digest"),
        F.lit("."),
        F.substring_index("file_name", ".", -1),
    )
    candidates = outcomes.filter(F.col("outcome").isin("new", "changed")).select(
        "file_id", target_name.alias("file_name")
    )
    targets = landing_files.select("file_id", "account_id", "folder").join(
        candidates, "file_id"
    )
    return copy_to_raw(
        lake,
        service,
        landing_files,
        anti_join(targets, read_raw_zone(lake, files, service), PATH_KEY),
    )


def copy_to_raw(
    lake: Lake, service: str, landing_files: DataFrame, targets: DataFrame
) -> int:
    """Copy each landing file listed by `file_id` in `targets` to its target `folder` and `file_name` in raw."""
    targets = materialize(targets.select("file_id", "folder", "file_name"))
    candidates = (
        landing_files
        if fits_broadcast(targets)
        else apply_bloom_filter(landing_files, targets, ["file_id"])
    )
    copies = (
        candidates.drop("folder", "file_name")
        .join(targets, "file_id")
        .withColumn("lake_zone", F.lit("raw"))
    )
    return promoted_files_table(lake, service).append(
        with_digests(copies.select(*landing_files.columns))
    )["rows"]
