"""Deduplication and top-N selection per key. Spark does not preserve file order, so ordering is always explicit.

Spark optimizes a row number filtered by a constant into a window group limit that also runs before the shuffle.
Each input task therefore emits at most `limit` rows per key, regardless of how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName

# The top rows of very many tasks can overload one reducer. Limits above this are first applied within salt buckets.
SMALL_TOP_N_LIMIT = 10
SALT_BUCKETS = 256


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`. Null is treated as a regular key value."""

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > SMALL_TOP_N_LIMIT:
        df = rank_and_limit(
            df.withColumn("_heat", F.spark_partition_id() % SALT_BUCKETS),
            *keys,
            "_heat"
        ).drop("_heat")
    return rank_and_limit(df, *keys)


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def keep_last(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Its nulls are not filled from other rows."""
    return keep_first(df, keys, [F.desc(name) for name in order_by])
