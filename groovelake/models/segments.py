"""K-means segmentation of artists by audience metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start
from groovelake.functions.metrics import reactions
from groovelake.functions.numbers import zero_if_null, safe_divide, sum_columns
from groovelake.models import kmeans
from groovelake.operators.joins import union_by_name
from groovelake.operators.roster import with_artist_name
from groovelake.runtime import materialize
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables

FEATURES = ["monthly_streams", "engagement_rate", "social_followers"]


def build_artist_features(
    lines_df: DataFrame, posts_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Compute `FEATURES` for every artist who has both dated sales and videos."""
    sales_by_month = lines_df.dropna(subset="sale_date").groupBy(
        "artist", month_start("sale_date").alias("month")
    )
    channel_stats_df = posts_df.groupBy("artist").agg(
        F.sum(reactions()).alias("reactions"),
        *sum_columns("video_views"),
        F.max(zero_if_null("followers")).alias("followers"),
    )
    return (
        with_artist_name(
            union_by_name(
                [sales_by_month.agg(*sum_columns("quantity")), channel_stats_df]
            ),
            roster_df,
        )
        .groupBy("artist_name")
        .agg(
            safe_divide(F.sum("quantity"), F.count_distinct("month")).alias(
                "monthly_streams"
            ),
            zero_if_null(safe_divide(F.sum("reactions"), F.sum("video_views"))).alias(
                "engagement_rate"
            ),
            F.max("followers").alias("social_followers"),
        )
        .dropna()
    )


def with_standardised_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a `point` array of the features at zero mean and unit variance, so that none dominates due to its scale."""
    stats_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in feature_cols
    ]
    scaled_cols = [
        (
            (F.col(name) - _round_float_noise(mean)) / _round_float_noise(stddev)
            if has_variance
            else F.lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(
            feature_cols, df.agg(*stats_exprs).first()
        )
    ]
    return df.withColumn("point", F.array(*scaled_cols))


def artist_segments(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    counts: Sequence[int] = range(2, 10),
) -> DataFrame:
    """Cluster artists by streams, engagement and followers for each k in `counts`, and save the centroids.

    Each clustering's `inertia` (within-cluster sum of squared distances) is saved for use in an elbow plot.
    """
    features_df = build_artist_features(
        *read_tables(spark, data_dir, "royalty_lines", "video_posts", "artist_roster")
    )
    points_df = with_standardised_features(materialize(features_df), FEATURES)
    lake = Lake(spark, root)
    clustered_df = lake.snapshot("models/artist_segments").publish(
        kmeans.assign(points_df, *kmeans.fit(points_df, counts))
    )
    segments_df = clustered_df.groupBy("k", "segment").agg(
        F.count("*").alias("artists"),
        *[F.avg(name).alias(name) for name in FEATURES],
        F.sum(F.col("distance") ** 2).alias("squared_distance"),
    )
    centroids_df = segments_df.groupBy("k").agg(
        F.sort_array(F.collect_list(F.struct("segment", "artists", *FEATURES))).alias(
            "centres"
        ),
        F.sum("squared_distance").alias("inertia"),
    )
    lake.snapshot("models/artist_segment_centres").publish(centroids_df)
    return clustered_df.select("k", "artist_name", *FEATURES, "segment", "distance")


def _round_float_noise(value: float) -> float:
    """Round to 11 significant digits to remove floating-point noise from Spark's nondeterministic summation order."""
    return float(f"{value:.11g}")
