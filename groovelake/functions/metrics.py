"""Shared definitions of the label's marketing metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column
from groovelake.functions.numbers import zero_if_null, safe_divide, rounded_ratio


def reactions() -> Column:
    """Sum the likes, comments and shares of a short-video row, treating nulls as 0."""
    return zero_if_null("likes") + zero_if_null("comments") + zero_if_null("shares")


def engagement_rate(scale: int | None = None) -> Column:
    """Compute reactions per view for a short-video row, rounded half-even if `scale` is given.

    The denominator defaults to 1 when views are zero or null, so the row's reactions are still reported.
    """
    views = F.when(F.col("video_views") != 0, F.col("video_views")).otherwise(1)
    return (
        safe_divide(reactions(), views)
        if scale is None
        else rounded_ratio(reactions(), views, scale)
    )


def viral_score(hours_live: ColumnOrName) -> Column:
    """Score a video as a weighted sum of views per hour, engagement rate and completion rate."""
    hours = F.when(column(hours_live) < 1, 1.0).otherwise(column(hours_live))
    completion_rate = F.col("completion_rate").cast("double")
    return (
        0.4 * zero_if_null("video_views") / hours
        + 35 * engagement_rate()
        + 12.5 * completion_rate
    )


def link_score(
    clicks: ColumnOrName, click_rate: ColumnOrName, conversion_rate: ColumnOrName
) -> Column:
    """Score a promotion link as a weighted sum of clicks, click rate and conversion rate."""
    return (
        0.4 * column(clicks)
        + 0.35 * column(click_rate)
        + 0.25 * column(conversion_rate)
    )


def performance_tier(
    revenue: ColumnOrName, streams: ColumnOrName, engagement: ColumnOrName
) -> Column:
    """Return the first performance tier whose thresholds the artist exceeds."""
    revenue = column(revenue)
    streams = column(streams)
    engagement = column(engagement)
    return (
        F.when((revenue > 1000) & (engagement > 0.05), "High Performer")
        .when((streams > 10000) & (engagement > 0.02), "Rising Star")
        .when(revenue > 100, "Monetizing")
        .otherwise("Developing")
    )
