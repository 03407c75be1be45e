"""Dashboard datasets: daily label-wide KPIs and monthly metrics per artist."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.analytics.sales import sales_totals
from groovelake.functions import ColumnOrName
from groovelake.functions.metrics import engagement_rate
from groovelake.functions.numbers import zero_if_null, total, sum_columns
from groovelake.operators.joins import union_by_name
from groovelake.plans.warehouse_run import get_or_load_warehouse
from groovelake.providers.ads_daily import get_latest_adset_days
from groovelake.providers.daily_feeds import get_latest_daily_records
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily streams, revenue, ad spend and mean short-video engagement.

    Sales are grouped by sale date rather than statement date. A day is included if any of the three sources has
    data for it.
    """
    royalties, video_days, ad_days = read_tables(
        spark, data_dir, "royalty_lines", "video_days", "ad_days"
    )
    kpi_date = F.col("stat_date").alias("kpi_date")
    sales = (
        royalties.dropna(subset="sale_date")
        .groupBy(F.col("sale_date").alias("kpi_date"))
        .agg(*sales_totals())
    )
    ad_spend = (
        get_latest_adset_days(ad_days)
        .groupBy(kpi_date)
        .agg(F.sum("spend_usd").alias("spend_usd"))
    )
    engagement = (
        get_latest_daily_records(video_days)
        .groupBy(kpi_date)
        .agg(F.avg(engagement_rate()).alias("engagement_rate"))
    )
    return (
        sales.join(ad_spend, "kpi_date", "full")
        .join(engagement, "kpi_date", "full")
        .select(
            "kpi_date",
            zero_if_null("streams").alias("total_streams"),
            zero_if_null("revenue_usd").alias("revenue_usd"),
            zero_if_null("spend_usd").alias("ad_spend_usd"),
            "engagement_rate",
        )
    )


def aggregate_monthly_artist_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the warehouse `tables` into one row per artist and month with metrics from all platforms.

    The fact tables are unioned and aggregated once before the join to the artist dimension.
    """

    def select_measures(table: str, *columns: ColumnOrName) -> DataFrame:
        return tables[table].select("artist_id", "month", *columns)

    ad_spend = (
        tables["advertising_performance"]
        .groupBy("campaign_id", "month")
        .agg(*sum_columns("spend_usd"))
    )
    facts = [
        select_measures("financial_transactions", "amount"),
        select_measures("streaming_performance", "listeners", "streams"),
        select_measures(
            "social_media_performance", "video_views", "likes", "engagement_rate"
        ),
        select_measures("link_analytics", F.col("clicked").alias("link_clicks")),
        ad_spend.join(
            tables["campaigns"].select("campaign_id", "artist_id"), "campaign_id"
        ),
    ]
    grouped_facts = union_by_name(facts).groupBy(
        "artist_id", F.col("month").alias("month_start")
    )
    monthly_metrics = grouped_facts.agg(
        total("amount").alias("earnings_usd"),
        total("spend_usd").alias("ad_spend_usd"),
        *sum_columns("listeners", "streams", "video_views", "likes", "link_clicks"),
        F.avg("engagement_rate").alias("mean_engagement"),
    )
    return (
        tables["artists"]
        .select("artist_id", "artist_name")
        .join(monthly_metrics, "artist_id")
    )


def warehouse_artist_months(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return monthly earnings, ad spend, audience, short-video and link click metrics per artist from the star schema.

    The warehouse is built first if it does not exist in the lake.
    """
    return aggregate_monthly_artist_metrics(
        get_or_load_warehouse(Lake(spark, root), data_dir)
    )
