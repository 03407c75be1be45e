"""Global row numbering and exact quantiles, without shuffling a table or a group into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName
from groovelake.runtime import get_checkpoint_dir

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
# Quantile buckets are about 0.4 percent wide, so a few thousand of them cover any bigint.
_BUCKETS_PER_LOG_UNIT = 256


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers in `output_col`, ordered by `order_by` and starting at `after + 1`.

    Rows are range-partitioned, and each partition is offset by the row count of the preceding ones. Range
    bounds are sampled, so the sorted rows are checkpointed to prevent a retry from sampling different bounds.
    """
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    get_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: position})
        .checkpoint()
    )
    num_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_df.groupBy("_range").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions)),
        initial=after + 1,
    )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + F.lit(list(offsets))[F.col("_range")]
    ).drop("_range")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of `value_col` per key with linear interpolation, ignoring null values.

    Spark's built-in `percentile` collects all distinct values of a group in one task. This instead builds a
    histogram with narrow logarithmic buckets, finds the buckets that contain the target positions, and sorts
    only the distinct values in those buckets. Keys must not be null.
    """
    value = F.col("_value")
    value_counts = (
        df.select(*keys, F.col(value_col).cast("double").alias("_value"))
        .dropna()
        .groupBy(*keys, "_value")
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_band",
            F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
        )
    )
    positions = {
        name: (F.col("_total") - 1) * probability
        for name, probability in quantiles.items()
    }
    key_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_copies"))
        .withColumn("_total", F.sum("_copies").over(key_window))
        .withColumn(
            "_first",
            F.sum("_copies").over(key_window.orderBy("_band")) - F.col("_copies"),
        )
    )
    adjacent_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets = histogram.filter(
        F.greatest(*map(_covers_position, adjacent_positions))
    ).drop("_copies")

    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked_values = value_counts.join(target_buckets, [*keys, "_band"]).withColumn(
        "_first",
        F.col("_first") + F.sum("_copies").over(bucket_window) - F.col("_copies"),
    )
    return ranked_values.groupBy(*keys).agg(
        *[_interpolate(position).alias(name) for name, position in positions.items()]
    )


def _covers_position(position: Column) -> Column:
    """Return whether a position in the sorted values is within the row's range [`_first`, `_first` + `_copies`)."""
    return (position >= F.col("_first")) & (
        position < F.col("_first") + F.col("_copies")
    )


def _interpolate(position: Column) -> Column:
    """Return an aggregate that linearly interpolates between the two values adjacent to a fractional position."""
    lower = F.max(F.when(_covers_position(F.floor(position)), F.col("_value")))
    upper = F.max(F.when(_covers_position(F.ceil(position)), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
