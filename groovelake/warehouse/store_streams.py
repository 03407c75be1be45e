"""Daily streaming facts per store, from the distributors' shared curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.errors import ReconciliationError
from groovelake.functions.dates import month_start
from groovelake.functions.numbers import total
from groovelake.operators.joins import join_dimension, union_by_name
from groovelake.providers.daily_streams import SLICE_KEY
from groovelake.runtime import run_concurrently
from groovelake.sinks.groups import ROW_COUNT, GroupedTable, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.warehouse.dimensions import load_platforms, read_platform_keys

STORES = ["main", "second"]


def stream_facts(lake: Lake) -> GroupedTable:
    """Return the fact table with one row per account, source, store and day, overwritten per account and source."""
    return GroupedTable(lake, "warehouse/store_streams", partition_by=["month"])


def load_store_streams(lake: Lake, daily_streams: DataFrame) -> DataFrame:
    """Sync the facts with the curated `daily_streams`, writing only changed account/source groups. Return all facts."""
    fingerprints = compute_group_fingerprints(daily_streams, SLICE_KEY).withColumn(
        ROW_COUNT, F.col(ROW_COUNT) * len(STORES)
    )
    with lake.all_or_nothing() as txn:
        changed_groups, _ = run_concurrently(
            lake.spark,
            lambda: stream_facts(lake).changed(
                fingerprints, or_empty=stream_facts(lake).index.read()
            ),
            lambda: load_platforms(txn, stores=STORES),
        )
        if not stream_facts(lake).is_current(changed_groups):
            changed_streams = stream_facts(lake).rows_of(daily_streams, changed_groups)
            per_store = changed_streams.withColumnsRenamed(
                {f"{store}_streams": store for store in STORES}
            ).unpivot([*SLICE_KEY, "stat_date"], STORES, "platform", "streams")
            with_keys = join_dimension(
                per_store, read_platform_keys(txn), ["platform"], spread_by="stat_date"
            )
            stream_facts(txn).replace(
                changed_groups, with_keys.withColumn("month", month_start("stat_date"))
            )
            reconcile(stream_facts(txn).last_written(), changed_streams)
    return (
        stream_facts(lake)
        .read()
        .select(*SLICE_KEY, "platform", "stat_date", "platform_id", "streams")
    )


def reconcile(facts: DataFrame, daily_streams: DataFrame) -> None:
    """Raise `ReconciliationError` if the facts for any account and source do not sum to the curated combined streams."""
    sums = [
        total(F.col(name).cast("decimal(28,0)")).alias(name)
        for name in ("streams", "combined_streams")
    ]
    unioned = union_by_name(
        [
            facts.select(*SLICE_KEY, "streams"),
            daily_streams.select(*SLICE_KEY, "combined_streams"),
        ]
    )
    if (
        mismatch := unioned.groupBy(*SLICE_KEY)
        .agg(*sums)
        .filter(F.col("streams") != F.col("combined_streams"))
        .first()
    ):
        raise ReconciliationError(
            f"account {mismatch.account_id} has {mismatch.streams} streams of {mismatch.source} in its facts "
            f"but {mismatch.combined_streams} in the curated table"
        )
