"""Content performance by video, category, hashtag and posting time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.dates import (
    hours_between,
    month_start,
    parse_instant,
    utc_day,
    utc_hour,
)
from groovelake.functions.metrics import engagement_rate, reactions, viral_score
from groovelake.functions.numbers import zero_if_null, safe_divide, rounded_ratio, total
from groovelake.operators.ranking import exact_quantiles
from groovelake.operators.series import lag_months
from groovelake.sources.tables import read_table


def with_posting_time(posts: DataFrame) -> DataFrame:
    """Add `posted_utc` and `hours_live` (hours until `observed_at`); both are null if `posted_at` is unparseable."""
    parsed = posts.withColumn("posted_utc", parse_instant("posted_at"))
    return parsed.withColumn("hours_live", hours_between("posted_utc", "observed_at"))


def video_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's UTC posting time, engagement rate and viral score.

    Posting times without an offset are treated as UTC. A video with an unparseable posting time keeps its row and
    engagement rate but has a null score.
    """
    posts = with_posting_time(read_table(spark, data_dir, "video_posts")).withColumn(
        "day", utc_day("posted_utc")
    )
    return posts.select(
        "video_id",
        "posted_utc",
        F.year("day").alias("posted_year"),
        F.month("day").alias("posted_month"),
        F.weekday("day").alias("day_of_week"),
        "hours_live",
        engagement_rate().alias("engagement_rate"),
        viral_score("hours_live").alias("viral_score"),
    )


def content_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content categories by views, engagement, completion and viral score.

    A few viral videos skew mean views, so the exact median is reported too.
    """
    posts = read_table(spark, data_dir, "video_posts").dropna(subset="content_category")
    posts = with_posting_time(posts).withColumn(
        "video_views", zero_if_null("video_views")
    )
    volume_aggs = {
        "videos": F.count("*"),
        "total_views": F.sum("video_views"),
        "mean_views": rounded_ratio(F.sum("video_views"), F.count("*"), 4),
    }
    engagement_aggs = {
        "mean_engagement": F.bround(F.avg(engagement_rate()), 4),
        "mean_completion": rounded_ratio(
            F.sum("completion_rate"), F.count("completion_rate"), 4
        ),
        "mean_viral_score": F.bround(F.avg(viral_score("hours_live")), 4),
    }
    medians = exact_quantiles(
        posts, ["content_category"], "video_views", {"median_views": 0.5}
    )
    return (
        posts.groupBy("content_category")
        .agg(
            *[
                expr.alias(name)
                for name, expr in (volume_aggs | engagement_aggs).items()
            ]
        )
        .join(medians, "content_category")
        .select("content_category", *volume_aggs, "median_views", *engagement_aggs)
    )


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video count, views and engagement by hashtag and posting month.

    Hashtags are case-insensitive and deduplicated per video. `views_growth` is null if the hashtag had no views in
    the previous calendar month.
    """
    posts = with_posting_time(read_table(spark, data_dir, "video_posts")).dropna(
        subset="posted_utc"
    )
    previous_views = lag_months("total_views", ["hashtag"], "month_start", 1)
    return (
        posts.withColumn("month_start", month_start(utc_day("posted_utc")))
        .withColumn(
            "hashtag", F.explode(F.array_distinct(F.split(F.lower("hashtags"), " ")))
        )
        .filter(F.col("hashtag").startswith("#") & (F.col("hashtag") != "#"))
        .groupBy("hashtag", "month_start")
        .agg(
            F.count("*").alias("videos"),
            total("video_views").alias("total_views"),
            safe_divide(F.sum(reactions()), F.sum("video_views")).alias(
                "engagement_rate"
            ),
        )
        .withColumn("views_growth", safe_divide("total_views", previous_views) - 1)
    )


def posting_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank UTC posting hours within each weekday (Monday is 0) by video performance.

    Hours are ranked by views per follower to avoid bias towards the hours when large channels post.
    """
    posts = with_posting_time(read_table(spark, data_dir, "video_posts")).dropna(
        subset="posted_utc"
    )
    has_followers = F.col("followers") > 0
    reach = safe_divide(
        total(F.when(has_followers, F.col("video_views"))),
        F.sum(F.when(has_followers, F.col("followers"))),
    )
    rank_window = Window.partitionBy("day_of_week").orderBy(
        F.desc_nulls_last("views_per_follower"), "hour_of_day"
    )
    return (
        posts.withColumns(
            {
                "day_of_week": F.weekday(utc_day("posted_utc")),
                "hour_of_day": utc_hour("posted_utc"),
            }
        )
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("videos"),
            reach.alias("views_per_follower"),
            F.avg(engagement_rate()).alias("mean_engagement"),
        )
        .withColumn("hour_rank", F.row_number().over(rank_window))
    )
