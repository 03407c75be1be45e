"""Advertising ROI per track: ad spend compared with subsequent earnings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.analytics.sales import track_sales
from groovelake.functions.dates import month_start
from groovelake.functions.numbers import zero_if_null, safe_divide, total, sum_columns
from groovelake.functions.text import folded
from groovelake.operators.joins import join_dimension, apply_bloom_filter, union_by_name
from groovelake.providers.ads_daily import get_latest_adset_days
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables
from groovelake.warehouse.dimensions import TRACK_KEY, build_campaign_attributes

MONEY_TYPE = "decimal(30,6)"


def aggregate_monthly_campaign_spend(
    ad_days: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return spend and `first_day` per campaign and month, with `TRACK_KEY` parsed from its name where possible."""
    monthly_spend = (
        get_latest_adset_days(ad_days)
        .groupBy("campaign_id", month_start("stat_date").alias("month_start"))
        .agg(*sum_columns("spend_usd"), F.min("stat_date").alias("first_day"))
    )
    campaign_tracks = build_campaign_attributes(ad_days, roster).select(
        "campaign_id",
        "campaign_name",
        F.lower("artist_name").alias("artist_key"),
        folded("track_title").alias("title_key"),
    )
    return monthly_spend.join(campaign_tracks, "campaign_id")


def track_ad_return(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each advertised track's monthly ad spend with its net streaming earnings and compute cumulative ROI.

    Earnings count from the track's first advertised day. `balance_usd` is cumulative earnings minus spend, and `roi` is
    that balance divided by cumulative spend. Spend of campaigns missing an artist or track is reported separately.
    """
    ad_days, royalties, roster = read_tables(
        spark, data_dir, "ad_days", "royalty_lines", "artist_roster"
    )
    monthly_spend = materialize(aggregate_monthly_campaign_spend(ad_days, roster))
    has_track = F.isnotnull("artist_key") & F.isnotnull("title_key")
    ad_starts = (
        monthly_spend.filter(has_track)
        .groupBy(*TRACK_KEY)
        .agg(F.min("first_day").alias("first_day"))
    )

    net_earnings = zero_if_null("earnings_usd") - zero_if_null("fee_usd")
    net_royalties = royalties.withColumns(
        {"title_key": folded("title"), "earnings_usd": net_earnings}
    )
    sales = track_sales(
        apply_bloom_filter(net_royalties, ad_starts, ["title_key"]), roster, "sale_date"
    ).withColumns(
        {
            "artist_key": F.lower("artist_name"),
            "title_key": F.col("track"),
            "month_start": month_start("sale_date"),
        }
    )
    eligible_sales = join_dimension(sales, ad_starts, TRACK_KEY, how="inner").filter(
        F.col("sale_date") >= F.col("first_day")
    )
    running_window = Window.partitionBy(*TRACK_KEY).orderBy("month_start")
    monthly_roi = (
        union_by_name([monthly_spend.filter(has_track), eligible_sales])
        .groupBy(*TRACK_KEY, "month_start")
        .agg(
            total("spend_usd").cast("decimal(22,2)").alias("spend_usd"),
            *sum_columns("streams"),
            total("revenue_usd").cast(MONEY_TYPE).alias("earned_usd"),
        )
        .withColumn(
            "balance_usd",
            F.sum(F.col("earned_usd") - F.col("spend_usd"))
            .over(running_window)
            .cast(MONEY_TYPE),
        )
        .withColumn(
            "roi", safe_divide("balance_usd", F.sum("spend_usd").over(running_window))
        )
    )
    unassigned = (
        monthly_spend.filter(~has_track)
        .groupBy("campaign_id", "campaign_name")
        .agg(*sum_columns("spend_usd"))
    )
    lake = Lake(spark, root)
    published, _ = run_concurrently(
        spark,
        lambda: lake.snapshot("curated/track_ad_return").publish(monthly_roi),
        lambda: lake.report(
            "unassigned_ad_spend", unassigned, spend_usd=total("spend_usd")
        ),
    )
    return published
