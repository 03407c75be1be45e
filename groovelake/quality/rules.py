"""Business rules and reference values for music data plausibility checks."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stores that the label sells through, in lower case.
KNOWN_STORES = (
    "sonavia",
    "pellotune",
    "klipvo",
    "vidorra",
    "wavenook",
    "brontal",
    "dulzeo",
    "maretide",
    "frenbo",
    "glimsta",
)
# Expected payout range per stream, in USD.
LOWEST_PAYOUT = Decimal("0.001")
HIGHEST_PAYOUT = Decimal("0.01")


def is_plausible_payout(streams_col: str, revenue_col: str) -> Column:
    """Return whether the payout per stream is in the expected range, or null unless both values are positive."""
    streams = F.col(streams_col)
    revenue = F.col(revenue_col)
    return F.when(
        (streams > 0) & (revenue > 0),
        revenue.between(streams * LOWEST_PAYOUT, streams * HIGHEST_PAYOUT),
    )


def engagement_exceeds_views() -> Column:
    """Return whether a short-video row has views and more reactions than views; may be null if a count is missing."""
    views = F.col("video_views")
    return (views > 0) & (F.col("likes") + F.col("comments") + F.col("shares") > views)
