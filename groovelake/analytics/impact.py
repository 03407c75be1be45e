"""Impact of short videos and ad campaigns on an artist's streams and link clicks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.numbers import (
    correlation,
    zero_if_null,
    safe_divide,
    relative_change,
    total,
)
from groovelake.operators.joins import join_dimension, union_by_name
from groovelake.operators.roster import with_artist_name
from groovelake.providers.audience import get_latest_artist_days
from groovelake.providers.video import build_curated_days
from groovelake.runtime import materialize
from groovelake.sources.tables import read_tables
from groovelake.warehouse.dimensions import build_campaign_attributes

ARTIST_DAY_KEY = ["artist_name", "stat_date"]
CAMPAIGN_COLUMNS = ["campaign_id", "artist_name", "start_date", "end_date"]
RESPONSE_METRICS = ["streams", "link_clicks"]


def video_streaming_correlation(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Correlate each artist's daily video views with streams at each day offset in `lags` (0 is the same day).

    A correlation that peaks at a positive lag suggests that video views are a leading indicator of streams.
    """
    video_days, audience_days, roster = read_tables(
        spark, data_dir, "video_days", "audience_days", "artist_roster"
    )
    lagged_views = (
        build_curated_days(video_days, roster)
        .select(
            *ARTIST_DAY_KEY,
            "video_views",
            F.explode(F.lit(list(lags))).alias("lag_days"),
        )
        .withColumn("stat_date", F.date_add("stat_date", "lag_days"))
    )
    daily_streams = get_latest_artist_days(audience_days, roster).select(
        *ARTIST_DAY_KEY, "streams"
    )
    return (
        lagged_views.join(daily_streams, ARTIST_DAY_KEY)
        .groupBy("artist_name", "lag_days")
        .agg(
            F.count("*").alias("days"),
            correlation("video_views", "streams").alias("correlation"),
        )
    )


def aggregate_daily_responses(
    royalties: DataFrame, links: DataFrame, roster: DataFrame
) -> DataFrame:
    """Aggregate `RESPONSE_METRICS` by artist and day, with one row per source and artist name variant."""
    streams = royalties.groupBy("artist", F.col("sale_date").alias("stat_date")).agg(
        total("quantity").alias("streams")
    )
    clicks = (
        links.distinct()
        .groupBy("artist", "stat_date")
        .agg(total("clicked").alias("link_clicks"))
    )
    return with_artist_name(
        union_by_name([streams, clicks]).dropna(subset="stat_date"), roster
    ).drop("artist")


def campaign_lift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, min_days: int = 7
) -> DataFrame:
    """Compare an artist's daily streams and link clicks during each campaign with the `baseline_days` before it.

    A source's coverage runs from its first to its last date for the artist. Averages use only covered days, and the
    day counts are returned. Lift is null if the baseline has fewer than `min_days` covered days.

    To avoid a range join between campaigns and days, each period's sum is the difference between the artist's
    running totals at its boundaries, so a campaign needs only three rows regardless of duration.
    """
    ad_days, royalties, links, roster = read_tables(
        spark, data_dir, "ad_days", "royalty_lines", "promo_links", "artist_roster"
    )
    bounds = {
        "before_baseline": F.date_sub("start_date", baseline_days + 1),
        "before_start": F.date_sub("start_date", 1),
        "at_end": F.col("end_date"),
    }
    campaigns = (
        build_campaign_attributes(ad_days, roster).select(*CAMPAIGN_COLUMNS).dropna()
    )
    boundary_rows = materialize(
        campaigns.withColumns(bounds).unpivot(
            CAMPAIGN_COLUMNS, list(bounds), "edge", "stat_date"
        )
    )
    artist_window = Window.partitionBy("artist_name")
    coverage = {
        f"{name}_{suffix}": agg_fn(F.when(F.isnotnull(name), F.col("stat_date"))).over(
            artist_window
        )
        for name in RESPONSE_METRICS
        for suffix, agg_fn in (("from", F.min), ("to", F.max))
    }
    running_totals = (
        union_by_name(
            [
                aggregate_daily_responses(royalties, links, roster),
                boundary_rows.select(*ARTIST_DAY_KEY, "edge"),
            ]
        )
        .groupBy(*ARTIST_DAY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in RESPONSE_METRICS],
            F.count("edge").alias("readings"),
        )
        .withColumns(
            coverage
            | {
                name: zero_if_null(F.sum(name).over(artist_window.orderBy("stat_date")))
                for name in RESPONSE_METRICS
            }
        )
        .filter(F.col("readings") > 0)
    )

    def sum_between(metric: str, start: str, end: str) -> Column:
        start_total, end_total = (
            F.max(F.when(F.col("edge") == boundary, F.col(metric)))
            for boundary in (start, end)
        )
        return end_total - start_total

    def count_covered_days(metric: str, start_date: Column, end_date: Column) -> Column:
        coverage_start = F.max(f"{metric}_from")
        coverage_end = F.max(f"{metric}_to")
        overlap = (
            F.datediff(
                F.least(end_date, coverage_end), F.greatest(start_date, coverage_start)
            )
            + 1
        )
        return F.greatest(F.when(coverage_start.isNotNull(), overlap), F.lit(0))

    aggs = []
    for name in RESPONSE_METRICS:
        days_before = count_covered_days(
            name, bounds["before_baseline"] + 1, bounds["before_start"]
        )
        days_during = count_covered_days(name, F.col("start_date"), F.col("end_date"))
        baseline_mean = safe_divide(
            sum_between(name, "before_baseline", "before_start"), days_before
        )
        campaign_mean = safe_divide(
            sum_between(name, "before_start", "at_end"), days_during
        )
        aggs += [
            days_before.alias(f"{name}_days_before"),
            days_during.alias(f"{name}_days_during"),
            baseline_mean.alias(f"daily_{name}_before"),
            campaign_mean.alias(f"daily_{name}_during"),
            F.when(
                days_before >= min_days, relative_change(campaign_mean, baseline_mean)
            ).alias(f"{name}_lift"),
        ]
    return (
        join_dimension(
            boundary_rows,
            materialize(running_totals),
            ARTIST_DAY_KEY,
            spread_by="campaign_id",
        )
        .groupBy(*CAMPAIGN_COLUMNS)
        .agg(*aggs)
    )
