"""Streaming audience metrics: transform the provider's CSV exports into one row per tracked artist and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import NoDataError
from groovelake.functions.numbers import parse_truncated, total
from groovelake.functions.text import file_stem
from groovelake.functions.variants import (
    as_date,
    as_text,
    as_truncated,
    json_object_members,
)
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import join_dimension
from groovelake.operators.roster import with_artist_name, with_roster_entry
from groovelake.providers.daily_feeds import DAY_KEY, DELIVERY_ORDER, with_clean_keys
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.delimited import (
    find_missing_headers,
    read_delimited,
    with_header,
)
from groovelake.sources.documents import read_json_lines, extract_json_fields
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files
from groovelake.sources.tables import read_table, read_tables

COUNT_COLUMNS = ["listeners", "streams", "followers"]
EXPORT_SCHEMA = {
    "date_text": Field("date"),
    **{name: Field(name, parse_truncated) for name in COUNT_COLUMNS},
}
RAW_SCHEMA = {
    "audience_id": Field("artist_id", as_text),
    "artist_name": Field("artist_name", as_text),
    "stat_date": Field("date", as_date),
    **{name: Field(name, as_truncated) for name in COUNT_COLUMNS},
}
DATA_SOURCE = "audience_export"
UNKNOWN = "unknown"


def raw_table(lake: Lake) -> SnapshotTable:
    """Return the raw audience table, stored as JSON Lines."""
    return lake.snapshot("raw/audience", "json")


def curated_table(lake: Lake) -> SnapshotTable:
    """Return the curated table, which holds the latest row per tracked artist and date."""
    return lake.snapshot("curated/audience_daily")


def with_missing_columns(exports: DataFrame) -> DataFrame:
    """Add each export's `header` and a `missing_columns` array of the required columns it lacks."""
    required_cols = [field.source for field in EXPORT_SCHEMA.values()]
    return with_header(exports).withColumn(
        "missing_columns", find_missing_headers(required_cols)
    )


def with_export_artist(exports: DataFrame, roster: DataFrame) -> DataFrame:
    """Add each export's `audience_id`, which is only available in the file name, and look up its `artist_name`."""
    audience_id = F.coalesce(
        F.get(F.split(file_stem("file_name"), "_"), 2), F.lit(UNKNOWN)
    )
    lookup = roster.select(F.col("alias").alias("audience_id"), "artist_name")
    enriched = join_dimension(
        exports.withColumn("audience_id", audience_id),
        lookup,
        ["audience_id"],
        spread_by="file_id",
    )
    return enriched.withColumn(
        "artist_name",
        F.coalesce("artist_name", F.concat(F.lit("artist_"), "audience_id")),
    )


def audience_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest audience exports into the raw zone as JSON Lines. Dates stay unparsed and are validated in staging.

    Files that lack a required column are skipped and reported.
    """
    files, roster = read_tables(spark, data_dir, "lake_files", "artist_roster")
    exports = filter_files(files, "landing", "audience", "*.csv")
    has_required_cols = F.size("missing_columns") == 0
    invalid_exports = with_missing_columns(exports).filter(~has_required_cols)
    skipped_files = invalid_exports.select(
        "file_id", "account_id", "file_name", "missing_columns"
    )
    valid_exports = with_missing_columns(with_export_artist(exports, roster)).filter(
        has_required_cols
    )
    export_rows = (
        read_delimited(valid_exports, EXPORT_SCHEMA)
        .dropna(subset="date_text")
        .fillna(0, COUNT_COLUMNS)
    )
    records = export_rows.select(
        "file_id",
        "row_no",
        "account_id",
        "audience_id",
        "artist_name",
        *EXPORT_SCHEMA,
        F.col("file_name").alias("source_file"),
        "modified_at",
        F.lit(DATA_SOURCE).alias("data_source"),
        F.now().alias("extracted_at"),
    )
    lake = Lake(spark, root)
    raw, _ = run_concurrently(
        spark,
        lambda: raw_table(lake).publish(records),
        lambda: lake.report("audience_skipped_files", skipped_files),
    )
    return raw.drop("modified_at", "data_source", "extracted_at")


def read_raw_records(files: DataFrame) -> DataFrame:
    """Parse each non-blank raw line into a typed record. Invalid lines get a rejection reason in `problem`."""
    lines = read_json_lines(filter_files(files, "raw", "audience", "*.ndjson"))
    rejection_reason = (
        F.when(F.col("stat_date").isNotNull(), None)
        .when(json_object_members("document").isNull(), "malformed")
        .otherwise("invalid_date")
    )
    return (
        lines.withColumns(extract_json_fields("document", RAW_SCHEMA))
        .fillna(
            {
                "audience_id": UNKNOWN,
                "artist_name": UNKNOWN,
                **dict.fromkeys(COUNT_COLUMNS, 0),
            }
        )
        .withColumnRenamed("file_name", "source_file")
        .withColumn("problem", rejection_reason)
        .withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
        .select(
            "file_id",
            "line_no",
            "account_id",
            *RAW_SCHEMA,
            "source_file",
            "problem",
            "line",
        )
    )


def audience_raw_to_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse raw JSON Lines into typed staging rows, quarantining each line that is malformed or has no valid date.

    An unparseable count defaults to 0 and its row is kept. Deduplication is deferred to the curated zone.
    The job fails if there are no valid lines.
    """
    lake = Lake(spark, root)
    staging_table = lake.snapshot("staging/audience")
    # Materialize because Spark does not always get a cache hit on this plan, and each consumer would reparse the lines.
    records = materialize(read_raw_records(read_table(spark, data_dir, "lake_files")))
    valid = records.filter(F.col("problem").isNull()).drop("problem", "line")
    quarantined = records.dropna(subset="problem").select(
        "file_id", "source_file", "line_no", "problem", "line"
    )
    error_counts = {
        f"{reason}_lines": F.count_if(F.col("problem") == reason)
        for reason in ("malformed", "invalid_date")
    }
    staged, _ = run_concurrently(
        spark,
        lambda: staging_table.publish(
            valid.withColumn("processed_at", F.now()), require_rows=True
        ),
        lambda: lake.report("audience_quarantine", quarantined, **error_counts),
    )
    return staged.drop("processed_at")


def publish(lake: Lake, days: DataFrame, roster: DataFrame) -> DataFrame:
    """Publish the latest row per tracked artist and date, and report the dropped row counts.

    If no row qualifies, the previous snapshot is kept and an empty DataFrame is returned.
    """
    days = with_clean_keys(days).withColumn("dated", F.isnotnull("stat_date"))
    is_tracked = F.col("tracked").eqNullSafe(True)
    has_date = F.col("dated")
    dropped_counts = with_roster_entry(
        days.groupBy("artist", "dated").count(), roster
    ).agg(
        total(F.when(~is_tracked, F.col("count"))).alias("untracked"),
        total(F.when(is_tracked & ~has_date, F.col("count"))).alias("undated"),
    )
    tracked_rows = with_roster_entry(
        days.filter(has_date), roster, spread_by="record_id"
    ).filter(is_tracked)
    curated = (
        keep_last(tracked_rows, ["artist_name", "stat_date"], DELIVERY_ORDER)
        .select(
            "artist_name",
            "stat_date",
            *COUNT_COLUMNS,
            "audience_id",
            "source_file",
            "processed_at",
        )
        .fillna(0, COUNT_COLUMNS)
    )
    try:
        published, _ = run_concurrently(
            lake.spark,
            lambda: curated_table(lake).publish(curated, require_rows=True),
            lambda: lake.report("audience_dropped_rows", dropped_counts),
        )
    except NoDataError:
        return curated.limit(0)
    return published


def audience_staging_to_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the most recently processed audience row per tracked artist and date.

    Rows are deduplicated across all aliases of an artist, without merging columns from different rows. Rows dropped
    for an untracked artist or invalid date are counted in a report. If no rows remain, the previous snapshot is kept.
    """
    days = read_table(
        spark,
        data_dir,
        "audience_days",
        require=[*DAY_KEY, *COUNT_COLUMNS, *DELIVERY_ORDER],
    )
    return publish(
        Lake(spark, root), days, read_table(spark, data_dir, "artist_roster")
    )


def get_latest_artist_days(days: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the latest row per artist and date across all of the artist's aliases. Null counts default to 0."""
    enriched = with_artist_name(
        with_clean_keys(days).dropna(subset=DAY_KEY), roster, spread_by="record_id"
    )
    return keep_last(enriched, ["artist_name", "stat_date"], DELIVERY_ORDER).fillna(
        0, COUNT_COLUMNS
    )
