"""Distributor B pipelines for daily streams, delivered as one JSON time series per store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import ReconciliationError
from groovelake.functions.dates import hours_between
from groovelake.functions.numbers import zero_if_null, total
from groovelake.functions.text import matches_any_glob
from groovelake.functions.variants import (
    as_date,
    as_integer,
    as_string,
    as_text,
    is_json_integer,
    member,
)
from groovelake.operators.dedup import keep_last
from groovelake.providers.daily_streams import (
    STORE_COLUMNS,
    STREAM_COLUMNS,
    merge_stores,
    staging_table,
    is_valid_point,
)
from groovelake.providers.promotion import (
    OUTCOMES,
    compare_with_raw,
    promote_files,
    get_raw_digests,
)
from groovelake.runtime import materialize
from groovelake.sinks.lake import Lake
from groovelake.sources.documents import (
    explode_with_position,
    read_documents,
    extract_json_fields,
)
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files, get_latest_files
from groovelake.sources.tables import read_table

SERVICE = "distro_b"
MAIN_FILES, MAIN_MEMBER = "main_*.json", "streams"
SECOND_FILES = "second_*.json"
SECOND_MEMBER = "totalStreams"
SERIES = {"main_records": MAIN_MEMBER, "second_records": SECOND_MEMBER}
POINT_SCHEMA = {
    "stat_date": Field("date", as_date),
    "streams": Field("streams", as_integer),
}
STREAMS_FOLDER = "streams"
# An identical file redelivered after this many hours suggests the provider is serving cached responses.
STALE_AFTER_HOURS = 48


def with_rejection_reason(files: DataFrame) -> DataFrame:
    """Add each invalid file's rejection `reason` and the position of its first invalid record, `bad_record_no`."""

    def is_valid_record(record: Column) -> Column:
        count = member(record, "streams")
        is_digits = as_string(count).rlike(r"\A\d+\z") & (
            is_json_integer(count) | as_text(count).isNotNull()
        )
        has_valid_count = F.when(F.col("main"), is_digits).otherwise(
            is_json_integer(count)
        )
        return (
            as_string(member(record, "date")).rlike(r"\A\d{4}-\d\d-\d\d\z")
            & has_valid_count
        ).eqNullSafe(True)

    return (
        read_documents(files, **SERIES)
        .withColumn(
            "main",
            F.isnotnull("main_records") | member("document", MAIN_MEMBER).isNotNull(),
        )
        .withColumn("records", _select_store_records())
        .withColumn(
            "bad_record_no",
            F.nullifzero(
                F.array_position(F.transform("records", is_valid_record), False)
            ),
        )
        .withColumn(
            "reason",
            F.when(~F.col("well_formed"), "not_json")
            .when(F.col("records").isNull(), "unknown_schema")
            .when(F.col("bad_record_no").isNotNull(), "bad_record"),
        )
    )


def promote(lake: Lake, files: DataFrame) -> DataFrame:
    """Validate landing files, copy new and changed ones to raw, and return each file's outcome."""
    landing_files = with_rejection_reason(
        filter_files(files, "landing", SERVICE, "*.json")
    )
    classified_files = compare_with_raw(
        landing_files,
        get_raw_digests(lake, files, SERVICE),
        valid=F.col("reason").isNull(),
    )
    is_stale = (F.col("outcome") == "unchanged") & (
        hours_between("raw_modified_at", "modified_at") >= STALE_AFTER_HOURS
    )
    counts = {name: F.count_if(F.col("outcome") == name) for name in OUTCOMES} | {
        "stale": F.count_if("stale")
    }
    table = lake.snapshot(f"raw/{SERVICE}_verdicts")
    outcomes = table.publish(
        classified_files.withColumn("stale", is_stale).select(
            "file_id",
            "account_id",
            "file_name",
            "outcome",
            "reason",
            "bad_record_no",
            "stale",
            "digest",
        ),
        **counts,
    )
    promoted_count = promote_files(lake, files, SERVICE, outcomes)
    skipped_count = table.last_commit()["rows"] - promoted_count
    lake.note(
        "distro_b_promotion",
        promoted=promoted_count,
        skipped=skipped_count,
        **table.figures(*counts),
    )
    return outcomes.drop("digest")


def distro_b_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the JSON files, promote new and changed ones, and flag stale redeliveries.

    One invalid record rejects the whole file. A file is `stale` if it is byte-identical to the raw copy and arrives
    at least two days after it. Returns the outcome for each landing file.
    """
    return promote(Lake(spark, root), read_table(spark, data_dir, "lake_files"))


def compute_store_totals(points: DataFrame) -> dict:
    """Sum each store's streams across all accounts, using the last valid point for each date."""
    deduplicated = keep_last(
        points.filter(is_valid_point()),
        ["account_id", "main", "stat_date"],
        ["point_no"],
    )
    streams = F.col("streams").cast("decimal(28,0)")
    is_main = F.col("main")
    return dict(
        zip(
            STORE_COLUMNS,
            deduplicated.agg(
                total(F.when(is_main, streams)), total(F.when(~is_main, streams))
            ).first(),
        )
    )


def reconcile_totals(totals: dict) -> None:
    """Raise `ReconciliationError` if the combined total differs from the sum of both stores' totals."""
    main, second, combined = (totals[name] for name in STREAM_COLUMNS)
    if combined != main + second:
        raise ReconciliationError(
            f"the stores' totals {main} and {second} do not add up to {combined}"
        )


def stage(lake: Lake, files: DataFrame) -> DataFrame:
    """Stage daily streams from the latest raw file for each account and store, and log the source files."""
    # Extractors have written to both the service's root folder and its subfolder, so read from both.
    series_files = filter_files(files, "raw", SERVICE, MAIN_FILES, SECOND_FILES).filter(
        F.col("folder").isin(STREAMS_FOLDER, "")
    )
    latest_files = get_latest_files(
        series_files.withColumn("main", matches_any_glob("file_name", MAIN_FILES)),
        ["account_id", "main"],
    )
    points = materialize(
        explode_with_position(
            read_documents(latest_files, **SERIES),
            _select_store_records(),
            "point_no",
            "point",
        )
        .withColumns(extract_json_fields("point", POINT_SCHEMA))
        .select("account_id", "main", "point_no", *POINT_SCHEMA)
    )
    staged = staging_table(lake, SERVICE).publish(
        merge_stores(points),
        check=lambda metrics: reconcile_totals(metrics | compute_store_totals(points)),
        combined_streams=total(F.col("combined_streams").cast("decimal(28,0)")),
    )

    source_files = latest_files.groupBy("account_id").agg(
        F.sort_array(F.collect_list("file_name")).alias("source_files")
    )
    account_stats = staged.groupBy("account_id").agg(
        F.count("*").alias("row_count"),
        F.min("stat_date").alias("first_date"),
        F.max("stat_date").alias("last_date"),
    )
    status = F.when(F.col("row_count").isNull(), "failed").otherwise("ok")
    log = source_files.join(account_stats, "account_id", "left")
    lake.report(
        "distro_b_processing_log",
        log.withColumns({"status": status, "row_count": zero_if_null("row_count")}),
    )
    return staged


def distro_b_raw_to_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge both stores' latest series by date. An account with no usable series is logged as failed.

    Records that lack a valid date or an integer count are dropped. The table is committed only if its combined total
    equals the sum of the two stores' totals, computed independently from the unmerged points.
    """
    return stage(Lake(spark, root), read_table(spark, data_dir, "lake_files"))


def _select_store_records() -> Column:
    return F.when(F.col("main"), F.col("main_records")).otherwise(
        F.col("second_records")
    )
