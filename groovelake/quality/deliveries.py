"""Quality gates that validate each delivery or file independently, so one failure does not block the rest."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date, utc_day
from groovelake.functions.hashing import digest, hash_sum
from groovelake.functions.numbers import parse_integer, total, sum_columns
from groovelake.functions.text import trim_to_null
from groovelake.operators.joins import join_dimension, union_by_name
from groovelake.operators.roster import with_roster_entry
from groovelake.quality.datasets import AUDIENCE, VIDEO, DatasetContract
from groovelake.quality.rules import engagement_exceeds_views
from groovelake.runtime import materialize
from groovelake.sinks.lake import Lake
from groovelake.sources.delimited import find_missing_headers, read_delimited
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files
from groovelake.sources.tables import read_with_file_schema, read_table, read_tables

DELIVERY_KEY = ["artist", "processed_at"]
VIDEO_DAYS_CONTRACT = VIDEO.renamed(date="stat_date")
ROW_VIOLATION_COLUMNS = [
    "null_rows",
    "bad_date_rows",
    "duplicate_rows",
    "negative_rows",
    "overengaged_rows",
]
CELL_VIOLATION_COLUMNS = ["null_cells", "type_errors", "negative_cells"]


def validate_deliveries(
    df: DataFrame, roster_df: DataFrame, contract: DatasetContract = VIDEO_DAYS_CONTRACT
) -> DataFrame:
    """Return one row per delivery with its check metrics, `passed` flag and `content_hash`."""
    violation_conditions = {
        "null_rows": F.greatest(*map(F.isnull, contract.columns)),
        "bad_date_rows": F.isnotnull("stat_date") & F.isnull("day"),
        "negative_rows": F.least(*contract.ranges) < 0,
        "overengaged_rows": engagement_exceeds_views(),
    }
    previous_day = F.lag("day").over(Window.partitionBy(*DELIVERY_KEY).orderBy("day"))
    daily_df = (
        df.withColumn("day", parse_date("stat_date"))
        .groupBy(*DELIVERY_KEY, "day")
        .agg(
            F.count("*").alias("row_count"),
            hash_sum(df.schema).alias("hashes"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violation_conditions.items()
            ],
        )
        .withColumn(
            "duplicate_rows",
            F.when(F.isnotnull("day") & (F.col("row_count") > 1), F.col("row_count")),
        )
        .withColumn("gap", F.datediff("day", previous_day) > contract.max_gap_days)
    )
    deliveries_df = daily_df.groupBy(*DELIVERY_KEY).agg(
        *sum_columns("row_count", *ROW_VIOLATION_COLUMNS, "hashes"),
        F.datediff(utc_day("processed_at"), F.max("day"))
        .cast("bigint")
        .alias("staleness_days"),
        F.count_if("gap").alias("date_gaps"),
    )
    passed = (F.greatest(*ROW_VIOLATION_COLUMNS) == 0) & (
        F.col("staleness_days") <= contract.max_staleness_days
    )
    return with_roster_entry(
        deliveries_df, roster_df, spread_by="processed_at", costly=True
    ).select(
        *DELIVERY_KEY,
        "row_count",
        *ROW_VIOLATION_COLUMNS,
        "staleness_days",
        passed.eqNullSafe(True).alias("passed"),
        "date_gaps",
        F.isnotnull("artist_name").alias("known_artist"),
        digest("row_count", "hashes").alias("content_hash"),
    )


def curated_quality_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate each short-video delivery and promote only the rows of those that pass.

    Date gaps and artists missing from the roster are warnings; any other violation fails the delivery.
    """
    VIDEO_DAYS_CONTRACT.require_schema(
        read_with_file_schema(spark, data_dir, "video_days")
    )
    daily_df, roster_df = read_tables(spark, data_dir, "video_days", "artist_roster")
    deduped_df = materialize(
        daily_df.distinct().withColumn("artist", trim_to_null("artist"))
    )
    lake = Lake(spark, root)
    report_df = lake.snapshot("validation/video_deliveries").publish(
        validate_deliveries(deduped_df, roster_df), require_rows=True
    )
    valid_df = join_dimension(
        deduped_df,
        report_df.filter("passed").select(*DELIVERY_KEY),
        DELIVERY_KEY,
        "record_id",
        how="inner",
    )
    lake.snapshot("curated/video_deliveries").publish(
        valid_df.withColumn("stat_date", parse_date("stat_date"))
    )
    return report_df.drop("content_hash")


def validate_files(files_df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Return one row per CSV file with its missing columns and counts of invalid cells and duplicate-key rows."""
    parsed_df = read_delimited(
        files_df,
        {name: Field(name) for name in contract.columns},
        normalise=lambda header: F.translate(F.lower(header), " ", "_"),
        keep_empty_files=True,
    )
    typed_cols = {name: parse_date(name) for name in contract.of_kind("date")}
    typed_cols |= {name: parse_integer(name) for name in contract.of_kind("integer")}

    def count_cells(conditions: list[Column]) -> Column:
        return sum(map(F.count_if, conditions))

    def has_cell(name: str) -> Column:
        return F.array_contains("header", name) & F.isnotnull("row_no")

    key_cols = [*contract.primary_key]
    key_counts_df = parsed_df.groupBy(
        "file_id",
        "service",
        find_missing_headers(list(contract.columns)).alias("absent"),
        *key_cols,
    ).agg(
        F.count("row_no").alias("row_count"),
        count_cells(
            [has_cell(name) & F.isnull(name) for name in contract.columns]
        ).alias("null_cells"),
        count_cells(
            [F.isnotnull(name) & value.isNull() for name, value in typed_cols.items()]
        ).alias("type_errors"),
        count_cells(
            [typed_cols[name] < low for name, (low, _) in contract.ranges.items()]
        ).alias("negative_cells"),
    )
    is_duplicate = (F.col("row_count") > 1) & ~F.arrays_overlap(
        "absent", F.lit(key_cols)
    )
    no_violations = F.greatest(*CELL_VIOLATION_COLUMNS, "duplicate_rows") == 0
    return (
        key_counts_df.groupBy("file_id", "service", "absent")
        .agg(
            *sum_columns("row_count"),
            F.array_join("absent", ",").alias("missing_columns"),
            *sum_columns(*CELL_VIOLATION_COLUMNS),
            total(F.when(is_duplicate, F.col("row_count"))).alias("duplicate_rows"),
        )
        .withColumn(
            "passed",
            (F.col("row_count") > 0) & (F.col("missing_columns") == "") & no_violations,
        )
        .drop("absent")
    )


def curated_file_schema_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the columns, types, ranges and key uniqueness of every curated short-video and audience file.

    Headers are matched in lower case, with spaces as underscores. A file passes if it has rows and no violations;
    an unreadable file is treated as having no rows or columns.
    """
    files_df = read_table(spark, data_dir, "lake_files")
    report_df = union_by_name(
        validate_files(
            filter_files(files_df, "curated", contract.name, "*.csv"), contract
        )
        for contract in (VIDEO, AUDIENCE)
    )
    return Lake(spark, root).snapshot("validation/curated_files").publish(report_df)
