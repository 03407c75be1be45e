"""Distributor A pipelines for scraped statistics pages and tab-separated earnings statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date
from groovelake.functions.numbers import parse_integer, parse_money
from groovelake.functions.text import matches_any_glob
from groovelake.providers.daily_streams import (
    merge_stores,
    staging_table,
    is_valid_point,
)
from groovelake.providers.promotion import (
    compare_with_raw,
    promote_files,
    get_raw_digests,
)
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.charts import (
    extract_chart_by_id,
    explode_chart_points,
    extract_longest_chart,
)
from groovelake.sources.delimited import read_delimited_in_blocks
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files, decode_utf8_lenient, get_latest_files
from groovelake.sources.tables import read_table

SERVICE = "distro_a"
MAIN_PAGE_GLOB = "streams_stats_*.html"
SECOND_PAGE_GLOB = "second_stats_*.html"
STATEMENT_GLOB = "bank_details_*.tsv"

YEAR_CHART_ID = "trend365day"
# These patterns distinguish a statistics page from other scraped pages, such as a login form.
MAIN_PAGE_PATTERN = (
    rf'(?s)\A(?>.*?"{YEAR_CHART_ID}")(?>.*?"dataProvider"\s*:\s*\[).*?\]'
)
SECOND_PAGE_PATTERN = r"(?s)\A(?>.*?var\s+chartData\s*=).+?;\s*\n"

STATEMENT_SCHEMA = {
    "reporting_date": Field("Reporting Date", parse_date),
    "store": Field("Store"),
    "artist": Field("Artist"),
    "title": Field("Title"),
    "isrc": Field("ISRC"),
    "upc": Field("UPC"),
    "content_type": Field("Song/Album"),
    "country": Field("Country of Sale"),
    "quantity": Field("Quantity", parse_integer),
    "earnings_usd": Field("Earnings (USD)", parse_money),
}


def promote(lake: Lake, files: DataFrame) -> DataFrame:
    """Validate landing pages and statements, copy new and changed ones to raw, and return each file's outcome."""
    is_valid = (
        F.when(
            matches_any_glob("file_name", MAIN_PAGE_GLOB),
            decode_utf8_lenient().rlike(MAIN_PAGE_PATTERN),
        )
        .when(
            matches_any_glob("file_name", SECOND_PAGE_GLOB),
            decode_utf8_lenient().rlike(SECOND_PAGE_PATTERN),
        )
        .otherwise(F.length("content") > 0)
    )
    landing_files = filter_files(
        files, "landing", SERVICE, MAIN_PAGE_GLOB, SECOND_PAGE_GLOB, STATEMENT_GLOB
    )
    classified_files = compare_with_raw(
        landing_files, get_raw_digests(lake, files, SERVICE), is_valid
    )
    outcomes = lake.snapshot(f"raw/{SERVICE}_verdicts").publish(
        classified_files.select(
            "file_id", "account_id", "file_name", "outcome", "content_md5", "digest"
        )
    )
    promote_files(lake, files, SERVICE, outcomes)
    return outcomes.drop("digest")


def distro_a_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate pages and statements, promote new and changed ones, and return one row per landing file.

    The scraper saves the login form when its session expires, so a page is valid only if it contains a chart. A file
    that differs from the raw file at the same path is stored alongside it under a versioned name.
    """
    return promote(Lake(spark, root), read_table(spark, data_dir, "lake_files"))


def stage(lake: Lake, files: DataFrame) -> DataFrame:
    """Stage daily streams from the latest raw page for each account and store."""
    pages = filter_files(files, "raw", SERVICE, MAIN_PAGE_GLOB, SECOND_PAGE_GLOB)
    latest_pages = get_latest_files(
        pages.withColumn("main", matches_any_glob("file_name", MAIN_PAGE_GLOB)),
        ["account_id", "main"],
    )
    html = decode_utf8_lenient()
    chart = F.when(F.col("main"), extract_chart_by_id(html, YEAR_CHART_ID)).otherwise(
        extract_longest_chart(html)
    )
    # Materialize because Spark's cache lookup misses this plan, so each consumer would re-parse the pages.
    points = materialize(
        explode_chart_points(
            latest_pages.select("account_id", "main", "file_name", "content"), chart
        )
    )
    unusable_pages = (
        points.groupBy("account_id", "file_name")
        .agg(F.count_if(is_valid_point()).alias("usable_points"))
        .filter(F.col("usable_points") == 0)
    )
    staged, _ = run_concurrently(
        lake.spark,
        lambda: staging_table(lake, SERVICE).publish(merge_stores(points)),
        lambda: lake.report("distro_a_unusable_pages", unusable_pages),
    )
    return staged


def distro_a_raw_to_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract daily streams from the charts in the latest pages and merge both stores by date.

    The main store uses the one-year chart, and the second store uses the longest chart on its page. A page without
    a usable series is reported, with no fallback to an older page.
    """
    return stage(Lake(spark, root), read_table(spark, data_dir, "lake_files"))


def get_statement_files(files: DataFrame) -> DataFrame:
    """Return the non-empty earnings statements in the landing zone."""
    return filter_files(files, "landing", SERVICE, STATEMENT_GLOB).filter(
        F.length("content") > 0
    )


def publish_statements(lake: Lake, files: DataFrame) -> DataFrame:
    """Parse each account's latest statement and write the typed rows as Parquet and CSV if they have changed."""
    rows = read_delimited_in_blocks(
        get_latest_files(get_statement_files(files), ["account_id"]),
        STATEMENT_SCHEMA,
        separator="\t",
    )
    line_items = rows.select(
        "account_id",
        "row_no",
        F.col("file_name").alias("source_file"),
        *STATEMENT_SCHEMA,
    )
    return lake.snapshot("curated/earnings_statement").publish_if_changed(
        line_items, with_csv=True
    )


def earnings_statement_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each account's latest earnings statement as typed rows, skipping the write if nothing changed.

    A statement covers the account's full history, so it supersedes older ones. Codes and countries remain
    strings because leading zeros are significant and "NA" is Namibia's country code.
    """
    return publish_statements(
        Lake(spark, root), read_table(spark, data_dir, "lake_files")
    )
