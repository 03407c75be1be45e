"""Advertising and pixel event fact tables, which are updated when the provider restates past days."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.ads import events
from groovelake.functions.dates import month_start
from groovelake.functions.numbers import zero_if_null, rounded_ratio, sum_columns
from groovelake.operators.joins import anti_join
from groovelake.operators.ranking import with_global_row_number
from groovelake.providers.ads_daily import (
    ADSET_DAY_KEY,
    CAMPAIGN_DAY_KEY,
    EXTRACTION_ORDER,
)
from groovelake.runtime import materialize
from groovelake.settings import ADVERTISING_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from groovelake.sinks.tables import PartitionedTable
from groovelake.sources.tables import read_table

MEASURES = ["spend_usd", "impressions", "clicks", "reach"]
FACT_KEY = "ad_performance_id"


def monthly_table(lake: Lake, name: str) -> PartitionedTable:
    """Return a warehouse table that is updated by overwriting month partitions."""
    return lake.sliced(f"warehouse/{name}", by="month")


def load_advertising_facts(
    lake: Lake, ad_days: DataFrame, **commit_metrics: Column
) -> None:
    """Upsert one extract and rebuild the fact partitions for months with new or updated rows.

    The latest row per ad set and day is also stored, so a campaign's daily totals can be recomputed when one
    ad set is restated without losing the metrics of the others.
    """
    adset_table = monthly_table(lake, "adset_days")
    incoming = ad_days.dropna(subset="stat_date").select(
        *ADSET_DAY_KEY,
        *EXTRACTION_ORDER,
        *MEASURES,
        "actions",
        month_start("stat_date").alias("month"),
    )
    if (existing := adset_table.sharing_slices(incoming)) is not None:
        key_conditions = [
            incoming[name].eqNullSafe(existing[name]) for name in ADSET_DAY_KEY
        ]
        incoming_order, existing_order = (
            F.struct(*[df[name] for name in EXTRACTION_ORDER])
            for df in (incoming, existing)
        )
        if (
            incoming := materialize(
                incoming.join(
                    existing,
                    [*key_conditions, incoming_order <= existing_order],
                    "left_anti",
                )
            )
        ).isEmpty():
            return
    months = adset_table.upsert(incoming, ADSET_DAY_KEY, EXTRACTION_ORDER)
    daily_totals = (
        adset_table.read_slices(months)
        .groupBy(*CAMPAIGN_DAY_KEY, "month")
        .agg(*sum_columns(*MEASURES), F.count("*").alias("adsets"))
        .withColumn("cpc", zero_if_null(rounded_ratio("spend_usd", "clicks", 4)))
    )
    table = monthly_table(lake, "advertising_performance")
    existing_facts = table.read_slices(months)
    last_key = table.last_commit().get("last_key", 0)
    facts = with_global_row_number(
        anti_join(daily_totals, existing_facts, CAMPAIGN_DAY_KEY),
        CAMPAIGN_DAY_KEY,
        FACT_KEY,
        last_key,
    )
    if existing_facts is not None:
        facts = facts.unionByName(
            daily_totals.join(
                existing_facts.select(*CAMPAIGN_DAY_KEY, FACT_KEY), CAMPAIGN_DAY_KEY
            )
        )
    table.replace(
        facts, last_key=F.greatest(F.max(FACT_KEY), F.lit(last_key)), **commit_metrics
    )


def advertising_fact_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = ADVERTISING_LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load daily campaign metrics. The result does not depend on how `cutoffs` batch the extracts.

    The latest row per ad set and day is used. A restatement updates a fact's measures but never its
    `ad_performance_id`, and each load overwrites only the affected month partitions.
    """
    lake = Lake(spark, root)
    table = monthly_table(lake, "advertising_performance")
    for load in get_pending_loads(
        table, read_table(spark, data_dir, "ad_days"), "extracted_at", cutoffs
    ):
        with lake.all_or_nothing() as txn:
            load_advertising_facts(txn, load.rows, **load.figures)
    return table.read().select(*CAMPAIGN_DAY_KEY, FACT_KEY, *MEASURES, "adsets", "cpc")


def load_facts_and_events(lake: Lake, ad_days: DataFrame) -> DataFrame:
    """Load the advertising facts, then rebuild event counts for the affected months so no stale events remain."""
    load_advertising_facts(lake, ad_days)
    adset_table = monthly_table(lake, "adset_days")
    event_table = monthly_table(lake, "pixel_events")
    months = adset_table.slices(
        newer_than=event_table.last_commit().get("built_from", "")
    )
    event_counts = (
        adset_table.read_slices(months)
        .select(*CAMPAIGN_DAY_KEY, F.inline(events()))
        .groupBy(*CAMPAIGN_DAY_KEY, "event_type")
        .agg(*sum_columns("event_count"))
    )
    ad_facts = monthly_table(lake, "advertising_performance").read_slices(months)
    event_facts = event_counts.join(
        ad_facts.select(*CAMPAIGN_DAY_KEY, FACT_KEY, "month"), CAMPAIGN_DAY_KEY
    )
    event_table.replace(
        event_facts,
        also_clear=months,
        built_from=F.lit(adset_table.last_commit()["version"]),
    )
    return event_table.read()


def pixel_event_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate ad action lists into event counts per campaign and day, each linked to its advertising fact.

    Known provider action types are mapped to standard event names; other types pass through unchanged. Events
    from a restated row replace all of that row's previous events.
    """
    with Lake(spark, root).all_or_nothing() as lake:
        return load_facts_and_events(lake, read_table(spark, data_dir, "ad_days")).drop(
            FACT_KEY, "month"
        )
