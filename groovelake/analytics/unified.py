"""Build a unified streaming table from sources with different schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName
from groovelake.functions.dates import parse_date
from groovelake.functions.numbers import zero_if_null, total
from groovelake.functions.text import strip_non_alphanumeric, title_case
from groovelake.operators.conform import conform_to_schema
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import anti_join, union_by_name
from groovelake.providers.daily_feeds import DELIVERY_ORDER
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

# The most selective column comes first, because Spark resolves most sort comparisons on the first sort key.
UNIFIED_KEY = ["stat_date", "artist_name", "track_name", "platform"]
STANDARD_SCHEMA = {
    "platform": "string",
    "stat_date": "date",
    "artist_name": "string",
    "track_name": "string",
    "track_code": "string",
    "streams": "bigint",
    "revenue_usd": "decimal(18,6)",
    "processed_at": "timestamp",
    "record_id": "bigint",
}
AUDIENCE_PLATFORM = "audience"


def get_platform_mappings() -> dict[str, dict[str, ColumnOrName]]:
    """Return each source table's mapping from standard column names to source expressions."""
    artist_name = title_case(F.trim("artist"))
    return {
        "royalty_lines": {
            "platform": "distributor",
            "stat_date": "sale_date",
            "artist_name": artist_name,
            "track_name": F.trim("title"),
            "track_code": "isrc",
            "streams": "quantity",
            "revenue_usd": "earnings_usd",
            "record_id": "line_id",
        },
        "audience_days": {
            "platform": F.lit(AUDIENCE_PLATFORM),
            "stat_date": parse_date("stat_date"),
            "artist_name": artist_name,
            "streams": zero_if_null("streams"),
            "processed_at": "processed_at",
            "record_id": "record_id",
        },
    }


def unified_streaming_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage statements and the audience feed as one table, with one row per platform, day, artist and track.

    Statement lines are summed across stores and countries. Audience rows are deduplicated to the latest
    version per key. When both sources have the same key, statement lines take precedence.
    """

    def read_conformed(table_name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, table_name).filter(
            F.trim("artist") != ""
        )
        return conform_to_schema(
            source_df, STANDARD_SCHEMA, get_platform_mappings()[table_name]
        ).dropna(subset="stat_date")

    lines_df = read_conformed("royalty_lines")
    sales_df = lines_df.groupBy(*UNIFIED_KEY).agg(
        strip_non_alphanumeric(F.min_by("track_code", "record_id")).alias("track_code"),
        total("streams").alias("streams"),
        total("revenue_usd").alias("revenue_usd"),
    )
    audience_df = keep_last(
        read_conformed("audience_days"), UNIFIED_KEY, DELIVERY_ORDER
    ).select(*UNIFIED_KEY, "streams")
    override_keys_df = (
        lines_df.filter(F.col("platform") == AUDIENCE_PLATFORM)
        .select(*UNIFIED_KEY)
        .distinct()
    )
    stat_date = F.col("stat_date")
    date_parts = {
        "stat_year": F.year(stat_date),
        "stat_month": F.month(stat_date),
        "day_of_week": F.weekday(stat_date),
    }
    output_columns = [name for name in STANDARD_SCHEMA if name not in DELIVERY_ORDER]
    unified_df = (
        union_by_name([sales_df, anti_join(audience_df, override_keys_df, UNIFIED_KEY)])
        .select(*output_columns)
        .withColumns(date_parts)
    )
    return Lake(spark, root).snapshot("staging/unified_streaming").publish(unified_df)
