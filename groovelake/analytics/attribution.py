"""Time-decay attribution of streaming revenue to the marketing that preceded it.

Providers supply no listener-level exposure data, so the model uses daily totals. A touch is a marketing
interaction: an ad click, a promotion link click, or a profile visit from a short video.
Each day's revenue is allocated across the touches in its lookback window, with recent touches weighted higher.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.ads import campaign_artist
from groovelake.functions.numbers import safe_divide, total, sum_columns
from groovelake.operators.joins import union_by_name
from groovelake.operators.roster import with_artist_name
from groovelake.providers.ads_daily import get_latest_adset_days
from groovelake.providers.daily_feeds import get_latest_daily_records
from groovelake.runtime import materialize
from groovelake.sources.tables import read_tables

ARTIST_DAY_KEY = ["artist_name", "day"]
TOUCHPOINT_KEY = ["artist_name", "channel", "touchpoint"]
ORGANIC = "organic"


def aggregate_daily_touches(
    ad_days: DataFrame, links: DataFrame, video_days: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the positive `touches` counts and their `day` for each artist's campaigns, links and video channels."""

    def select_touches(
        df: DataFrame, channel: str, touchpoint_col: str, count_col: str
    ) -> DataFrame:
        return df.filter((F.col(count_col) > 0) & F.isnotnull("stat_date")).select(
            "artist",
            F.lit(channel).alias("channel"),
            F.col(touchpoint_col).cast("string").alias("touchpoint"),
            F.col("stat_date").alias("day"),
            F.col(count_col).alias("touches"),
        )

    ads = get_latest_adset_days(ad_days).withColumn(
        "artist", campaign_artist("campaign_name")
    )
    channels = [
        select_touches(ads, "ad_campaign", "campaign_id", "clicks"),
        select_touches(links.distinct(), "promo_link", "link_id", "clicked"),
        select_touches(
            get_latest_daily_records(video_days),
            "short_video",
            "artist",
            "profile_views",
        ),
    ]
    return materialize(
        with_artist_name(
            union_by_name(channels), roster, spread_by="day", costly=True
        ).drop("artist")
    )


def attribute_revenue(
    sales: DataFrame, touches: DataFrame, window_days: int, half_life_days: float
) -> DataFrame:
    """Attribute `sales` (artist, day, `revenue`) to `aggregate_daily_touches` output; unattributed revenue is organic.

    Two windows per artist avoid a range join between sales and touches. A lookback window sums the decayed touch
    weights for each day's revenue, and a lookahead window sums the revenue credited to one touch on each day.
    """
    epoch_day = F.unix_date("day")
    artist_window = Window.partitionBy("artist_name").orderBy(epoch_day)

    def collect_in_range(value: Column, start_offset: int, end_offset: int) -> Column:
        entry = F.when(
            value != 0, F.struct(epoch_day.alias("day"), value.alias("value"))
        )
        return F.collect_list(entry).over(
            artist_window.rangeBetween(start_offset, end_offset)
        )

    def sum_with_decay(array_col: str) -> Column:
        return F.aggregate(
            array_col,
            F.lit(0.0),
            lambda acc, x: acc
            + x.value * F.pow(0.5, F.abs(x.day - epoch_day) / half_life_days),
        )

    daily_totals = materialize(
        union_by_name([sales, touches])
        .groupBy(*ARTIST_DAY_KEY)
        .agg(*sum_columns("revenue", "touches"))
        .withColumn("competing", collect_in_range(F.col("touches"), 1 - window_days, 0))
        .withColumn("competing", sum_with_decay("competing"))
        .withColumn(
            "touch_value",
            collect_in_range(safe_divide("revenue", "competing"), 0, window_days - 1),
        )
        .select(
            *ARTIST_DAY_KEY,
            "revenue",
            "competing",
            sum_with_decay("touch_value").alias("touch_value"),
        )
        .withColumn(
            "artist_revenue_usd",
            F.sum("revenue").over(Window.partitionBy("artist_name")).cast("double"),
        )
    )
    attributed = touches.join(daily_totals, ARTIST_DAY_KEY).withColumn(
        "revenue", F.col("touches") * F.col("touch_value")
    )
    organic = daily_totals.filter(
        (F.col("competing") == 0) & (F.col("revenue") != 0)
    ).withColumns({"channel": F.lit(ORGANIC), "touchpoint": F.lit(ORGANIC)})
    return (
        union_by_name([attributed, organic])
        .groupBy(*TOUCHPOINT_KEY)
        .agg(
            *sum_columns("touches"),
            total("revenue").alias("attributed_usd"),
            F.max("artist_revenue_usd").alias("artist_revenue_usd"),
        )
        .withColumn(
            "revenue_share", safe_divide("attributed_usd", "artist_revenue_usd")
        )
    )


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 28,
    half_life_days: float = 7.0,
) -> DataFrame:
    """Attribute each artist's streaming revenue to ad campaigns, promotion links and short-video channels.

    Revenue with no touch in its lookback window, or with no sale date, is classified as organic, so an artist's
    rows sum to the artist's total revenue.
    """
    royalties, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    touches = aggregate_daily_touches(
        *read_tables(spark, data_dir, "ad_days", "promo_links", "video_days"), roster
    )
    sales = royalties.groupBy("artist", F.col("sale_date").alias("day")).agg(
        total("earnings_usd").alias("revenue")
    )
    return attribute_revenue(
        with_artist_name(sales, roster), touches, window_days, half_life_days
    )
