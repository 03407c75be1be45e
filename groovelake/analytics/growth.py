"""Artist, release and audience growth, and market penetration by country."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.analytics.sales import (
    REVENUE_TYPE,
    TRACK,
    named_sales,
    sales_totals,
    track_sales,
)
from groovelake.functions.dates import month_index, month_start
from groovelake.functions.numbers import safe_divide, relative_change, total
from groovelake.operators.joins import join_dimension
from groovelake.operators.series import lag_months
from groovelake.providers.audience import get_latest_artist_days
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT
from groovelake.sources.tables import read_tables

ARTIST_MONTH_KEY = ["artist_name", "month_start"]
DAYS_PER_WEEK = 7


def artist_performance_trends(
    spark: SparkSession, data_dir: str, trend_months: int = 6
) -> DataFrame:
    """Compute each artist's monthly sales growth, revenue trend, store diversity and streams relative to peers.

    `store_diversity` is the probability that two of the month's streams came from different stores (0 for a single
    store). `revenue_trend_usd` is the regression slope of monthly revenue over the last `trend_months`, excluding
    months without sales. `streams_vs_mean` is the ratio to the mean across all artists with sales that month.
    """
    royalties, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    dated_sales = royalties.dropna(subset="sale_date").withColumn(
        "month_start", month_start("sale_date")
    )
    store_streams = F.when(
        F.isnotnull("store") & (F.col("streams") > 0), F.col("streams").cast("double")
    )
    month_idx = month_index("month_start")
    trend_window = (
        Window.partitionBy("artist_name")
        .orderBy(month_idx)
        .rangeBetween(1 - trend_months, 0)
    )
    trend_columns = {
        "stream_growth": relative_change("streams", _previous_month_value("streams")),
        "revenue_growth": relative_change(
            "revenue_usd", _previous_month_value("revenue_usd")
        ),
        "revenue_trend_usd": F.regr_slope("revenue_usd", month_idx).over(trend_window),
    }
    monthly_sales = materialize(
        named_sales(dated_sales, roster, "month_start", "store")
        .groupBy(*ARTIST_MONTH_KEY, "store")
        .agg(*sales_totals())
        .groupBy(*ARTIST_MONTH_KEY)
        .agg(
            total("streams").alias("streams"),
            total("revenue_usd").cast(REVENUE_TYPE).alias("revenue_usd"),
            F.count(store_streams).alias("stores"),
            (
                1 - safe_divide(F.sum(store_streams**2), F.sum(store_streams) ** 2)
            ).alias("store_diversity"),
        )
        .withColumns(trend_columns)
    )
    peer_means = monthly_sales.groupBy("month_start").agg(
        F.avg("streams").alias("mean_streams")
    )
    sales_with_means = join_dimension(
        monthly_sales, peer_means, ["month_start"], spread_by="artist_name"
    )
    return sales_with_means.withColumn(
        "streams_vs_mean", safe_divide("streams", "mean_streams")
    ).drop("mean_streams")


def release_velocity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURED_AT,
    launch_days: int = 28,
) -> DataFrame:
    """Compute each track's streams in its first week and first `launch_days`, and its daily rate during launch.

    Statements have no release dates, so the first sale date is used instead. If the launch period is still in
    progress at `as_of`, `streams_per_day` covers only the elapsed days.
    """
    royalties, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    daily_sales = track_sales(
        royalties.filter(F.col("sale_date") < as_of.date()), roster, "sale_date"
    )

    def sum_streams_within(num_days: int) -> Column:
        return total(
            F.when(F.datediff("sale_date", "released_on") < num_days, F.col("streams"))
        )

    elapsed_days = F.least(
        F.datediff(F.lit(as_of.date()), "released_on"), F.lit(launch_days)
    )
    return (
        daily_sales.withColumn(
            "released_on", F.min("sale_date").over(Window.partitionBy(*TRACK))
        )
        .groupBy(*TRACK, "released_on")
        .agg(
            sum_streams_within(DAYS_PER_WEEK).alias("first_week_streams"),
            sum_streams_within(launch_days).alias("launch_streams"),
            total("streams").alias("total_streams"),
        )
        .withColumn("streams_per_day", safe_divide("launch_streams", elapsed_days))
    )


def geographic_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's share of an artist's streams with its share of all artists' streams.

    A `penetration` below 1 means the artist underperforms the catalogue in that market. `untapped_streams` is the
    shortfall from the streams expected at the catalogue share.
    """
    royalties, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    artist_markets = materialize(
        named_sales(royalties.dropna(subset="country"), roster, "country")
        .groupBy("artist_name", "country")
        .agg(*sales_totals())
        .filter(F.col("streams") > 0)
        .withColumn(
            "artist_streams", F.sum("streams").over(Window.partitionBy("artist_name"))
        )
    )
    total_streams = artist_markets.agg(F.sum("streams")).scalar()
    country_totals = artist_markets.groupBy("country").agg(
        F.sum("streams").alias("streams")
    )
    catalogue_shares = country_totals.select(
        "country", safe_divide("streams", total_streams).alias("catalogue_share")
    )
    artist_share = safe_divide("streams", "artist_streams")
    expected = F.col("catalogue_share") * F.col("artist_streams")
    return join_dimension(
        artist_markets, catalogue_shares, ["country"], spread_by="artist_name"
    ).select(
        "artist_name",
        "country",
        "streams",
        "revenue_usd",
        artist_share.alias("artist_share"),
        "catalogue_share",
        safe_divide(artist_share, "catalogue_share").alias("penetration"),
        F.greatest(expected - F.col("streams"), F.lit(0.0)).alias("untapped_streams"),
    )


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month listener and follower growth per artist.

    Daily listener counts are not additive, because the same person may be counted on many days. Months are therefore
    compared by mean daily listeners, which also keeps months with missing days comparable.
    """
    daily_audience = get_latest_artist_days(
        *read_tables(spark, data_dir, "audience_days", "artist_roster")
    )
    monthly_audience = daily_audience.groupBy(
        "artist_name", month_start("stat_date").alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        F.avg("listeners").alias("daily_listeners"),
        safe_divide(F.sum("streams"), F.sum("listeners")).alias("streams_per_listener"),
        F.max_by("followers", "stat_date").alias("followers"),
    )
    return monthly_audience.withColumns(
        {
            "listener_growth": relative_change(
                "daily_listeners", _previous_month_value("daily_listeners")
            ),
            "follower_change": F.col("followers") - _previous_month_value("followers"),
        }
    )


def _previous_month_value(value_col: str) -> Column:
    return lag_months(value_col, ["artist_name"], "month_start", 1)
