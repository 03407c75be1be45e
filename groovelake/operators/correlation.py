"""Pairwise correlations for a small number of series with many shared observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.functions.numbers import correlation


def compute_pairwise_correlations(
    df: DataFrame,
    series_col: str,
    observation_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the Pearson correlation of each measure for every pair of series, over their shared observations.

    `df` must have one row per `series_col` (a string) and `observation_keys`, with no nulls. The result has `series_a`
    and `series_b` in sort order, the observation count `shared`, and one column per measure, which is null if either
    series is constant.

    The few series of each observation are collected into one row. The exploded pairs feed directly into a partial
    aggregate, which avoids shuffling them as a self-join would.
    """
    entry = F.struct(
        series_col, *[F.col(name).cast("double").alias(name) for name in measures]
    )
    return (
        df.groupBy(*observation_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("entries", F.posexplode("entries").alias("place", "a"))
        .select(
            "a",
            F.explode(F.slice("entries", F.col("place") + 2, F.size("entries"))).alias(
                "b"
            ),
        )
        .groupBy(
            F.col("a")[series_col].alias("series_a"),
            F.col("b")[series_col].alias("series_b"),
        )
        .agg(
            F.count("*").alias("shared"),
            *[correlation(f"a.{name}", f"b.{name}").alias(name) for name in measures],
        )
    )
