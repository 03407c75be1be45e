"""Migrate stored short-video files from legacy schemas to the current schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators.joins import anti_join
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.delimited import (
    extract_data_records,
    format_csv_record,
    find_header_position,
    read_delimited,
    split_cells,
    with_header,
)
from groovelake.sources.fields import Field
from groovelake.sources.tables import read_table

# Maps each column to its current and legacy header names, in lowercase.
STORED_SCHEMA = {
    "artist": Field("artist"),
    "date_text": Field("date"),
    "video_views": Field(("video views", "video_views", "reach")),
    "profile_views": Field(("profile views", "profile_views", "page_views")),
    "likes": Field("likes"),
    "comments": Field("comments"),
    "shares": Field("shares"),
    "followers": Field("followers", absent="0"),
    "new_followers": Field("new_followers", absent="0"),
}
CURRENT_HEADER = [
    "artist",
    "date",
    "Video Views",
    "Profile Views",
    "Likes",
    "Comments",
    "Shares",
    "Followers",
    "new_followers",
]
LEGACY_HEADERS = ["reach", "page_views", "video_views", "profile_views"]


def with_migration_plan(files: DataFrame) -> DataFrame:
    """Inspect each file's header and add `migrated` (whether it needs migration) and its target `layout`.

    The layout lists each target column's name (`heading`), source position (`place`), and `default` if missing.
    """

    def build_layout_entry(
        column_name: Column | str, position: Column, default: str | None = None
    ) -> Column:
        default = F.lit(default).cast("string")
        return F.struct(
            F.lit(column_name).alias("heading"),
            position.alias("place"),
            default.alias("default"),
        )

    def build_passthrough_entry(column_name: Column, index: Column) -> Column:
        # Prefix superseded legacy columns, or the file would be flagged for migration on every run.
        target_name = F.when(
            column_name.isin(LEGACY_HEADERS), F.concat(F.lit("old_"), column_name)
        ).otherwise(column_name)
        return build_layout_entry(target_name, index + 1)

    schema_entries = [
        build_layout_entry(
            column_name, find_header_position(field.source, "folded"), field.absent
        )
        for column_name, field in zip(CURRENT_HEADER, STORED_SCHEMA.values())
    ]
    passthrough_entries = F.filter(
        F.transform("header", build_passthrough_entry),
        lambda entry: ~F.array_contains(F.array_compact("layout.place"), entry.place),
    )
    has_followers = F.array_contains("header", "Followers") & F.array_contains(
        "header", "new_followers"
    )
    return (
        with_header(files)
        .filter(F.col("header").isNotNull())
        .withColumn(
            "migrated",
            ~has_followers | F.arrays_overlap("header", F.lit(LEGACY_HEADERS)),
        )
        .withColumn(
            "folded", F.transform("header", lambda column_name: F.lower(column_name))
        )
        .withColumn("layout", F.array(*schema_entries))
        .withColumn("layout", F.concat("layout", passthrough_entries))
        .drop("folded")
    )


def describe_plan(plan: DataFrame) -> DataFrame:
    """List the columns that the migration renames and adds in each file."""
    changes = F.transform(
        F.filter("layout", lambda _: F.col("migrated")),
        lambda entry: F.struct(
            F.try_element_at("header", entry.place).alias("old"),
            entry.heading.alias("new"),
        ),
    )
    return plan.withColumn("changes", changes).select(
        "file_id",
        "account_id",
        "lake_zone",
        "file_name",
        "migrated",
        F.filter("changes", lambda change: change.old != change.new).alias("renamed"),
        F.filter("changes", lambda change: change.old.isNull()).new.alias("added"),
    )


def migrate_content() -> Column:
    """Return a file's bytes rewritten in its target layout. Columns are reordered but values are unchanged."""

    def migrate_row(cells: Column) -> Column:
        def get_cell_value(entry: Column) -> Column:
            return F.when(entry.place.isNull(), entry.default).otherwise(
                F.try_element_at(cells, entry.place)
            )

        return format_csv_record(F.transform("layout", get_cell_value))

    rows = F.transform(
        F.transform(extract_data_records(), lambda record: split_cells(record)),
        migrate_row,
    )
    lines = F.concat(
        F.array(format_csv_record(F.col("layout.heading"))), rows, F.array(F.lit(""))
    )
    return F.array_join(lines, "\n").cast("binary")


def video_schema_migration(
    spark: SparkSession, data_dir: str, root: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Migrate outdated staging and curated short-video files, and return rows from both migrated and current files.

    Originals are backed up before their replacements are written. A `dry_run` writes only the plan.
    """
    files = read_table(spark, data_dir, "lake_files")
    video_files = files.filter(
        (F.col("service") == "video")
        & F.col("lake_zone").isin("staging", "curated")
        & F.col("file_name").endswith(".csv")
    )
    lake = Lake(spark, root)
    plan = with_migration_plan(video_files)

    def write_plan() -> None:
        lake.report("video_migration_plan", describe_plan(plan))

    def migrate() -> None:
        originals = plan.filter("migrated")
        rewritten = originals.withColumn("content", migrate_content())
        rewritten = rewritten.withColumn(
            "size_bytes", F.length("content").cast("bigint")
        )
        for table_name, file_versions in (
            ("backup/video_files", originals),
            ("migrated/video_files", rewritten),
        ):
            table = lake.appending(table_name)
            table.append(
                anti_join(
                    file_versions.select(*files.columns), table.read(), ["file_id"]
                )
            )

    run_concurrently(spark, *([write_plan] if dry_run else [write_plan, migrate]))
    rows = read_delimited(plan, STORED_SCHEMA, normalise=F.lower)
    return rows.select("file_id", "row_no", *STORED_SCHEMA, "migrated")
