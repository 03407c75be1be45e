"""Resolve artist name variants and handles against the curated roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension


def with_roster_entry(
    df: DataFrame, roster: DataFrame, spread_by: str | None = None, costly: bool = False
) -> DataFrame:
    """Left-join the roster by matching the normalized `artist` column to an alias. Unmatched rows get nulls.

    If `artist` may be skewed, `spread_by` must name a column that varies within an artist (see `join_dimension`).
    """
    normalized_df = df.withColumn("alias", F.lower(F.trim("artist")))
    return join_dimension(
        normalized_df, roster.drop("kind"), ["alias"], spread_by, costly=costly
    ).drop("alias")


def with_artist_name(
    df: DataFrame, roster: DataFrame, spread_by: str | None = None, costly: bool = False
) -> DataFrame:
    """Add `artist_name` from the roster, falling back to the trimmed `artist`. Drop rows without an artist."""
    enriched_df = with_roster_entry(
        df.filter(F.trim("artist") != ""), roster.drop("tracked"), spread_by, costly
    )
    return enriched_df.withColumn(
        "artist_name", F.coalesce("artist_name", F.trim("artist"))
    )
