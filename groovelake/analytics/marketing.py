"""Cost and performance reports for advertising and promotion links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.ads import (
    POST_ENGAGEMENT_ACTION,
    PURCHASE_ACTION,
    sum_action_values,
)
from groovelake.functions.metrics import link_score
from groovelake.functions.numbers import zero_if_null, safe_divide, total, sum_columns
from groovelake.functions.text import folded
from groovelake.operators.ranking import with_global_row_number
from groovelake.operators.summaries import describe_measures
from groovelake.providers.ads_daily import CAMPAIGN_DAY_KEY, get_latest_adset_days
from groovelake.runtime import materialize
from groovelake.sources.tables import read_table, read_tables

# Floating-point means vary slightly with summation order, so round them before comparing.
COMPARISON_SCALE = 9


def ad_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for daily impressions, clicks, spend and reach."""
    adset_days = get_latest_adset_days(read_table(spark, data_dir, "ad_days"))
    return describe_measures(
        adset_days, ["impressions", "clicks", "spend_usd", "reach"]
    )


def campaign_efficiency(
    spark: SparkSession, data_dir: str, top_n: int = 5, target_roas: float = 2.0
) -> DataFrame:
    """Compute campaign conversions and return on ad spend (ROAS); rank the `top_n` by ROAS and flag those below target.

    Conversions are pixel-tracked purchases. `mean_roas` is the unweighted mean of daily ROAS over the days
    with spend.
    """
    ad_days = read_table(spark, data_dir, "ad_days").withColumn(
        "conversions", sum_action_values(PURCHASE_ACTION)
    )
    count_cols = ["impressions", "clicks", "conversions"]
    campaigns = materialize(
        get_latest_adset_days(ad_days)
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(*sum_columns("spend_usd", "purchase_value_usd", *count_cols))
        .groupBy("campaign_id")
        .agg(
            *sum_columns("spend_usd", *count_cols),
            F.avg(safe_divide("purchase_value_usd", "spend_usd")).alias("mean_roas"),
        )
    )
    roas = F.bround("mean_roas", COMPARISON_SCALE)
    sort_keys = campaigns.dropna(subset="mean_roas").select(
        F.struct(-roas, "campaign_id").alias("standing")
    )
    top_ids = (
        sort_keys.orderBy("standing")
        .limit(top_n)
        .agg(F.sort_array(F.collect_list("standing")).campaign_id)
    )
    return campaigns.select(
        "campaign_id",
        F.col("spend_usd").cast("decimal(22,2)"),
        *count_cols,
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("spend_usd", "clicks").alias("cpc"),
        safe_divide("spend_usd", "conversions").alias("cost_per_conversion"),
        safe_divide("conversions", "clicks").alias("conversion_rate"),
        "mean_roas",
        F.nullifzero(F.array_position(top_ids.scalar(), F.col("campaign_id")))
        .cast("int")
        .alias("top_rank"),
        (roas < target_roas).eqNullSafe(True).alias("needs_optimizing"),
    )


def platform_daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertising platform's daily engagement rate and return on ad spend, as ratios of sums."""
    ad_days = read_table(spark, data_dir, "ad_days").withColumn(
        "interactions", sum_action_values(POST_ENGAGEMENT_ACTION)
    )
    return (
        get_latest_adset_days(ad_days)
        .groupBy("platform", "stat_date")
        .agg(
            *sum_columns("interactions", "impressions", "spend_usd"),
            total("purchase_value_usd").alias("revenue_usd"),
        )
        .withColumn("engagement_rate", safe_divide("interactions", "impressions"))
        .withColumn("return_on_ad_spend", safe_divide("revenue_usd", "spend_usd"))
    )


def traffic_source_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank promotion link traffic sources by conversion rate.

    Source names are normalized for case and surrounding whitespace. Click and conversion rates are unweighted means
    over the exported rows, so each row counts equally regardless of volume.
    """
    source = F.coalesce(folded("traffic_source"), F.lit("unknown")).alias(
        "traffic_source"
    )
    sources = (
        read_table(spark, data_dir, "promo_links")
        .distinct()
        .groupBy(source)
        .agg(
            total("clicked").alias("total_clicks"),
            total("visitors").alias("total_visitors"),
            F.avg(safe_divide("clicked", "opened")).alias("click_rate"),
            F.avg(safe_divide("conversions", "clicked")).alias("conversion_rate"),
        )
        .withColumn(
            "performance_score",
            link_score("total_clicks", "click_rate", "conversion_rate"),
        )
    )
    order_by = [
        F.bround("conversion_rate", COMPARISON_SCALE).desc_nulls_last(),
        "traffic_source",
    ]
    return with_global_row_number(sources, order_by, "source_rank").withColumn(
        "source_rank", F.col("source_rank").cast("int")
    )


def campaign_link_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's spend with the metrics of its tagged links, using a full outer join.

    `coverage` flags campaigns with no tagged links and links with no matching campaign. Both sides are
    aggregated before the join to avoid fan-out.
    """
    ad_days, links = read_tables(spark, data_dir, "ad_days", "promo_links")
    ad_measures = {"spend_usd": "spend_usd", "ad_clicks": "clicks"}
    link_measures = {
        "link_opens": "opened",
        "link_clicks": "clicked",
        "link_conversions": "conversions",
    }

    def sum_by_campaign(df: DataFrame, measures: dict[str, str]) -> DataFrame:
        return df.groupBy("campaign_id").agg(
            *[total(measure).alias(name) for name, measure in measures.items()]
        )

    ad_totals = sum_by_campaign(get_latest_adset_days(ad_days), ad_measures)
    link_totals = sum_by_campaign(
        links.dropna(subset="campaign_id").distinct(), link_measures
    )
    coverage = (
        F.when(F.isnull("link_opens"), "ads_only")
        .when(F.isnull("spend_usd"), "links_only")
        .otherwise("both")
    )
    return ad_totals.join(link_totals, "campaign_id", "full").select(
        "campaign_id",
        coverage.alias("coverage"),
        *[zero_if_null(name).alias(name) for name in ad_measures | link_measures],
        safe_divide("spend_usd", "link_clicks").alias("cost_per_link_click"),
        safe_divide("spend_usd", "link_conversions").alias("cost_per_conversion"),
    )
