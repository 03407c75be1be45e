"""Declared schemas and readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from groovelake.folders import Folder
from groovelake.operators.conform import require_columns
from groovelake.operators.joins import union_by_name
from groovelake.sinks.groups import GroupedTable
from groovelake.sinks.lake import Lake

IMPORTS_DIR = "imports"
SCHEMAS = {
    "ad_days": """
        record_id bigint, account_id bigint, campaign_id bigint, campaign_name string, adset_id bigint,
        stat_date date, platform string, objective string, status string, effective_status string,
        reach bigint, impressions bigint, clicks bigint, spend_usd decimal(12,2), cpc decimal(12,4),
        ctr decimal(9,4), purchase_value_usd decimal(12,2),
        actions array<struct<action_type: string, value: string>>, extracted_at timestamp
    """,
    "artist_roster": "alias string, kind string, artist_name string, tracked boolean",
    "audience_days": """
        record_id bigint, artist string, audience_id string, stat_date string, listeners bigint,
        streams bigint, followers bigint, source_file string, processed_at timestamp
    """,
    "bank_entries": """
        entry_id bigint, account_id bigint, entry_date date, description string, amount decimal(15,2),
        currency string, category string, status string
    """,
    "fx_rates": "currency string, rate_date date, usd_rate decimal(12,6)",
    "lake_files": """
        file_id bigint, account_id bigint, lake_zone string, service string, folder string,
        file_name string, modified_at timestamp, size_bytes bigint, content binary
    """,
    "log_lines": "account_id bigint, log_file string, line_no bigint, logged_at timestamp, message string",
    "promo_links": """
        link_id string, stat_date date, artist string, track string, traffic_source string, country string,
        campaign_id bigint, opened bigint, visitors bigint, clicked bigint, conversions bigint
    """,
    "refresh_runs": """
        run_id bigint, account_id bigint, service string, run_at timestamp, success boolean,
        duration_seconds double, error_message string, cookie_age_days double, strategy string
    """,
    "royalty_lines": """
        line_id bigint, account_id bigint, distributor string, reporting_date date, sale_date date,
        store string, artist string, title string, isrc string, upc string, content_type string,
        country string, quantity bigint, earnings_usd decimal(18,6), fee_usd decimal(18,6)
    """,
    "video_days": """
        record_id bigint, artist string, stat_date string, video_views bigint, profile_views bigint,
        likes bigint, comments bigint, shares bigint, followers bigint, processed_at timestamp
    """,
    "video_posts": """
        video_id bigint, artist string, title string, content_category string, hashtags string,
        duration_seconds bigint, followers bigint, posted_at string, observed_at timestamp,
        video_views bigint, likes bigint, comments bigint, shares bigint, completion_rate decimal(5,4)
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def imported_table(spark: SparkSession, data_dir: str, name: str) -> GroupedTable:
    """Return the table that stores the rows added to an input table by the import commands."""
    return GroupedTable(Lake(spark, f"{data_dir}/{IMPORTS_DIR}"), name)


def has_imports(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table has any committed imports."""
    return (
        Folder(spark, f"{data_dir}/{IMPORTS_DIR}").exists()
        and imported_table(spark, data_dir, name).index.exists()
    )


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files."""
    return _read_with_imports(spark, spark.read, data_dir, name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, require: Sequence[str] = ()
) -> DataFrame:
    """Read an input table's Parquet files and imported rows with its declared schema.

    Columns missing from the files are read as null, unless listed in `require`, which raises `SchemaError`.
    """
    if require:
        require_columns(read_with_file_schema(spark, data_dir, name), require)
    return _read_with_imports(spark, spark.read.schema(SCHEMAS[name]), data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def _read_with_imports(
    spark: SparkSession, reader: DataFrameReader, data_dir: str, name: str
) -> DataFrame:
    source = Folder(spark, table_path(data_dir, name))
    if not has_imports(spark, data_dir, name):
        return reader.parquet(source.path)
    imported_rows = (
        imported_table(spark, data_dir, name)
        .read()
        .select(*StructType.fromDDL(SCHEMAS[name]).names)
    )
    return (
        union_by_name([reader.parquet(source.path), imported_rows])
        if source.exists()
        else imported_rows
    )
