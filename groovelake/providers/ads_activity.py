"""Track which campaigns still return data and should be polled from the ads API."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.dates import utc_day
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

CAMPAIGN_KEY = ["account_id", "campaign_id"]


def compute_activity_state(ad_days: DataFrame, inactivity_threshold: int) -> DataFrame:
    """Count, for each campaign, the consecutive extraction days of its account that returned no data for it.

    Numbering each account's checks gives streak lengths by subtraction, which avoids a cross join of
    campaigns and checks.
    """
    days_with_data = ad_days.select(
        *CAMPAIGN_KEY, utc_day("extracted_at").alias("day")
    ).distinct()
    account_window = Window.partitionBy("account_id")
    checks = (
        days_with_data.select("account_id", "day")
        .distinct()
        .withColumn("check_no", F.row_number().over(account_window.orderBy("day")))
        .withColumn("end", F.count("*").over(account_window) + 1)
    )
    next_check_with_data = F.lead("check_no").over(
        Window.partitionBy(*CAMPAIGN_KEY).orderBy("day")
    )
    return (
        days_with_data.join(checks, ["account_id", "day"])
        .withColumn(
            "silence", F.coalesce(next_check_with_data, "end") - F.col("check_no") - 1
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.max(F.col("end") - F.col("check_no")).alias("checks"),
            F.max("day").alias("last_data_day"),
            F.max_by("silence", "day").alias("inactive_streak"),
            F.max("silence").alias("longest_streak"),
        )
        .withColumn("is_active", F.col("inactive_streak") < inactivity_threshold)
    )


def campaigns_to_poll(campaigns: DataFrame, state: DataFrame | None) -> DataFrame:
    """Return the campaigns not marked inactive, or all campaigns if there is no state yet."""
    return (
        campaigns
        if state is None
        else campaigns.join(
            state.filter(~F.col("is_active")), CAMPAIGN_KEY, "left_anti"
        )
    )


def campaign_activity_state(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    inactivity_threshold: int = 7,
) -> DataFrame:
    """Publish each campaign's activity state and the list of campaigns to poll next.

    A campaign becomes inactive after `inactivity_threshold` consecutive checks without data. A check is a UTC day
    on which anything was extracted for its account. New data resets the streak and reactivates the campaign.
    """
    ad_days = read_table(spark, data_dir, "ad_days")
    lake = Lake(spark, root)
    state = lake.snapshot("state/campaign_activity").publish(
        compute_activity_state(ad_days, inactivity_threshold)
    )
    lake.snapshot("state/campaigns_to_poll").publish(
        campaigns_to_poll(ad_days.select(*CAMPAIGN_KEY).distinct(), state)
    )
    return state
