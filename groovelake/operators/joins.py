"""Joins and unions that keep partitions balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groovelake.runtime import materialize

# Splits of a skewed key are this many times smaller than an average partition, so they spread evenly across tasks.
SPLITS_PER_TASK = 4
# Keys that share a hash bucket with a skewed key are salted too. Small buckets limit these collisions.
BUCKETS_PER_SPLIT = 8
# Maximum number of 64-bit words in a Bloom filter, regardless of key count, and the bits each key sets in one word.
FILTER_WORDS, FILTER_PROBES = 1 << 22, 4
# Spark estimates table size from compressed files. Names and keys expand by about this factor in memory.
DECOMPRESSION_FACTOR = 8
# A task's hash table cannot spill, so above this many dimension bytes per task a sort-merge join is used instead.
HASHED_BYTES_PER_TASK = 2**26
_MAX_DAY_SENTINEL = 2**31 - 1


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for `frame` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def should_broadcast(build_df: DataFrame, probe_df: DataFrame) -> bool:
    """Return whether to broadcast `build_df` via the driver for a join with `probe_df` instead of shuffling both.

    It must fit the broadcast threshold. If it fits only when compressed, `probe_df` must be streaming or much larger.
    """
    if _estimate_size_bytes(
        build_df
    ) * DECOMPRESSION_FACTOR <= _get_broadcast_threshold(build_df):
        return True
    return fits_broadcast(build_df) and (
        probe_df.isStreaming
        or _estimate_size_bytes(build_df) * DECOMPRESSION_FACTOR
        <= _estimate_scanned_bytes(probe_df)
    )


def apply_join_hint(build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to `build_df` if Spark would auto-broadcast it but `should_broadcast` is false."""
    return (
        build_df.hint("merge")
        if fits_broadcast(build_df) and not should_broadcast(build_df, probe_df)
        else build_df
    )


def find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash bucket (`_bucket`) of each skewed key and the number of splits it needs (`_pieces`).

    Rows are counted per bucket rather than per key, so the number of shuffle partitions bounds what is collected.
    If a `_rows` column is present, it is used as the row weight.
    """
    count_expr = F.sum("_rows") if "_rows" in df.columns else F.count("*")
    bucket_sizes = dict(df.groupBy(_bucket(df, join_keys)).agg(count_expr).collect())
    split_size = sum(bucket_sizes.values()) / _get_total_splits(df)
    split_counts = {
        bucket: ceil(size / split_size)
        for bucket, size in bucket_sizes.items()
        if size > split_size
    }
    table = pa.table(
        {
            "_bucket": pa.array(split_counts.keys(), pa.int32()),
            "_pieces": pa.array(split_counts.values(), pa.int32()),
        }
    )
    return df.sparkSession.createDataFrame(table)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
    costly: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a dimension that has few rows per key; `how` is "left" or "inner".

    The dimension is broadcast if `should_broadcast` allows it. Otherwise skewed keys (see `find_skewed_keys`) are
    salted, and only their dimension rows are replicated per salt. The salt is derived from column `spread_by` and the
    partition ID, so identical rows are distributed too, and a retried task produces the same salts.
    Omit `spread_by` to skip salting when `df` has already been reduced to a few rows per key.

    Skew detection takes an extra pass. Set `costly` if `df` is the result of a shuffle, to materialize it rather
    than compute it twice. Preferably, pass a cheap DataFrame with the same keys as `counted` to scan that instead.
    """
    columns = [
        *df.columns,
        *(name for name in dimension.columns if name not in join_keys),
    ]
    if should_broadcast(dimension, df):
        return df.join(F.broadcast(dimension), list(join_keys), how).select(*columns)
    fits_hash_table = _estimate_size_bytes(
        dimension
    ) * DECOMPRESSION_FACTOR <= HASHED_BYTES_PER_TASK * _get_shuffle_partitions(df)
    join_strategy = "shuffle_hash" if fits_hash_table else "merge"
    if spread_by is None:
        return df.join(dimension.hint(join_strategy), list(join_keys), how).select(
            *columns
        )

    if costly:
        df = materialize(df)
    skewed_buckets = F.broadcast(
        find_skewed_keys(df if counted is None else counted, join_keys)
    )
    num_splits = F.coalesce("_pieces", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = input_df.withColumn("_bucket", _bucket(df, join_keys)).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed_df.select(*input_df.columns, salt.alias("_salt"))

    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    salted_df = add_salt(
        df, F.pmod(F.hash(spread_by, F.spark_partition_id()), num_splits)
    )
    return salted_df.join(
        replicated_dimension.hint(join_strategy), [*join_keys, "_salt"], how
    ).select(*columns)


def anti_join(
    incoming_df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`, using null-safe equality."""
    if existing_df is None:
        return incoming_df
    existing_keys = apply_join_hint(
        existing_df.select(*[F.col(key).alias(f"_stored_{key}") for key in keys]),
        incoming_df,
    )
    return incoming_df.join(
        existing_keys,
        [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys],
        "left_anti",
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` with a broadcast Bloom filter built from `keys_df`. The result may include false positives."""
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = F.pmod(key_hash, FILTER_WORDS)
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.pmod(F.shiftright(key_hash, 58 - 6 * probe), 64).cast("int")
        for probe in range(FILTER_PROBES)
    ]
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def semi_join_wide(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join wide rows, such as files, to `keys_df`, dropping unmatched rows during the scan.

    If the keys can be broadcast, `df` is not shuffled. Keys estimated to be too large are materialized to get their
    actual size. If they still do not fit, only the rows that pass `apply_bloom_filter` are shuffled.
    """
    keys_df = keys_df.select(*keys)
    if not fits_broadcast(keys_df):
        keys_df = materialize(keys_df)
    candidates = (
        df if fits_broadcast(keys_df) else apply_bloom_filter(df, keys_df, keys)
    )
    return candidates.join(keys_df, list(keys), "left_semi").select(*df.columns)


def anti_join_wide(
    df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Apply `anti_join` to wide rows of which few are new. Only the keys are compared, and they must not be null."""
    return (
        df
        if existing_df is None
        else semi_join_wide(
            df, materialize(anti_join(df.select(*keys), existing_df, keys)), keys
        )
    )


def as_of_join(
    df: DataFrame,
    quotes: DataFrame,
    join_key: str,
    date_col: str,
    quote_date_col: str,
    spread_by: str,
) -> DataFrame:
    """Join each row to the latest quote for its `join_key` on or before the row's date.

    Rows with a null date get the latest quote; rows before the first quote get nulls. `quotes` must have one row
    per key and date. Quotes are resolved for the distinct dates in `df` and then equi-joined back, so the rows of
    a skewed key are never sorted in a single task.
    """
    dated_df = df.withColumn(
        "_day", F.coalesce(F.unix_date(date_col), F.lit(_MAX_DAY_SENTINEL))
    )
    quote_struct = F.struct(*quotes.drop(join_key).columns).alias("_quote")
    daily_quotes = quotes.select(
        join_key, F.unix_date(quote_date_col).alias("_day"), quote_struct
    )
    effective_quote = F.last("_quote", ignorenulls=True).over(
        Window.partitionBy(join_key).orderBy("_day", F.desc("_quote"))
    )
    # Spark's size estimate ignores the low date cardinality, so materialize the lookup to see if it can be broadcast.
    quote_lookup = materialize(
        union_by_name(
            [daily_quotes, dated_df.select(join_key, "_day").dropna().distinct()]
        )
        .withColumn("_in_force", effective_quote)
        .filter(F.isnull("_quote"))
        .select(join_key, "_day", "_in_force.*")
    )
    return join_dimension(dated_df, quote_lookup, [join_key, "_day"], spread_by).drop(
        "_day"
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_scanned_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate capped at the total input size, since Spark multiplies both sides of a join."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return min(
        _estimate_size_bytes(df),
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_total_splits(df: DataFrame) -> int:
    return SPLITS_PER_TASK * _get_shuffle_partitions(df)


def _bucket(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the join key's hash bucket. Keys are cast to their types in `df` so both sides hash identically."""
    key_cols = [F.col(name).cast(df.schema[name].dataType) for name in join_keys]
    return F.pmod(F.hash(*key_cols), BUCKETS_PER_SPLIT * _get_total_splits(df))
