"""Grouped summaries that need more than one aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.numbers import zero_if_null, total, sum_columns
from groovelake.operators.ranking import exact_quantiles
from groovelake.runtime import materialize


def aggregate_with_top_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    top_value_cols: Mapping[str, str],
    rank_by: str,
) -> DataFrame:
    """Sum each measure per key and find the top value of each given dimension column.

    `top_value_cols` maps output names to dimension columns. The top value is the non-null value with the highest total
    of measure `rank_by`, with ties broken by ascending value. Grouping sets compute everything in a single scan.
    """
    dimensions = list(top_value_cols.values())
    subtotals = df.groupingSets(
        [[*keys, name] for name in dimensions], *keys, *dimensions
    ).agg((F.grouping(dimensions[0]) == 0).alias("_first_set"), *sum_columns(*measures))

    def get_top_value(name: str) -> Column:
        sort_key = F.struct((-F.col(rank_by)).alias("behind"), name)
        return F.min(F.when(F.col(name).isNotNull(), sort_key))[name]

    return subtotals.groupBy(*keys).agg(
        *[
            total(F.when(F.col("_first_set"), F.col(name))).alias(name)
            for name in measures
        ],
        *[
            get_top_value(name).alias(output_col)
            for output_col, name in top_value_cols.items()
        ],
    )


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with its count, mean, sample standard deviation, min, max and exact quartiles."""
    numeric_df = materialize(
        df.select(*[F.col(name).cast("double") for name in measures])
    )
    unpivoted_df = numeric_df.unpivot([], list(measures), "measure", "value")
    stats = unpivoted_df.groupBy("measure").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = exact_quantiles(
        unpivoted_df, ["measure"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    all_measures = df.sparkSession.tvf.explode(F.lit(list(measures))).toDF("measure")
    return (
        all_measures.join(stats, "measure", "left")
        .join(quartiles, "measure", "left")
        .withColumn("value_count", zero_if_null("value_count"))
        .select(
            "measure",
            "value_count",
            "mean",
            "std_dev",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        )
    )
