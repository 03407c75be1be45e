"""Load campaigns, advertising facts and pixel events from daily campaign exports. IDs are scoped to an account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start, parse_date
from groovelake.functions.numbers import zero_if_null, rounded_ratio
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.groups import ROW_COUNT, GroupedTable, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.warehouse import dimensions, facts

CAMPAIGN = ["account_id", "campaign_id"]
CAMPAIGN_DAY = [*CAMPAIGN, "stat_date"]
READ_ORDER = ["stat_date", "source_file", "file_id", "row_no"]
MEASURES = {
    "spend_usd": "decimal(22,2)",
    "impressions": "bigint",
    "clicks": "bigint",
    "reach": "double",
}


def export_facts(lake: Lake) -> GroupedTable:
    """Return the ad performance fact table, with one row per `CAMPAIGN_DAY`."""
    return GroupedTable(lake, "warehouse/ad_export_performance", partition_by=["month"])


def export_events(lake: Lake) -> GroupedTable:
    """Return the pixel event table, with one row per `export_facts` row and `event_type`."""
    return GroupedTable(lake, "warehouse/ad_export_events", partition_by=["month"])


def get_latest_records(raw: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Flatten `raw`, union it with `staged`, and return the latest record per campaign, ad set and valid date."""
    records = raw.select(
        *CAMPAIGN,
        "adset_id",
        parse_date("date_text").alias("stat_date"),
        "campaign_name",
        *[f"metrics.{name}" for name in MEASURES],
        "pixel_events",
        *READ_ORDER[1:],
    )
    if staged is not None:
        records = records.unionByName(staged)
    return keep_last(
        records.dropna(subset=CAMPAIGN_DAY), [*CAMPAIGN_DAY, "adset_id"], READ_ORDER
    )


def load_ad_records(lake: Lake, records: DataFrame, roster: DataFrame) -> None:
    """Sync the warehouse with the output of `get_latest_records`, writing only new or changed campaign days."""
    fingerprints = compute_group_fingerprints(records, CAMPAIGN_DAY).withColumn(
        ROW_COUNT, F.lit(1)
    )
    changed_groups = export_facts(lake).changed(
        fingerprints, or_empty=export_facts(lake).index.read()
    )
    if export_facts(lake).is_current(changed_groups):
        return
    rounded_spend = zero_if_null(
        F.bround(F.col("spend_usd").try_cast("decimal(38,18)"), 2)
    )
    changed_records = export_facts(lake).rows_of(records, changed_groups)
    changed_records = changed_records.withColumns(
        {"month": month_start("stat_date"), "spend_usd": rounded_spend}
    )
    measure_aggs = [
        F.try_sum(name).try_cast(data_type).alias(name)
        for name, data_type in MEASURES.items()
    ]
    daily_totals = (
        changed_records.groupBy(*CAMPAIGN_DAY, "month")
        .agg(*measure_aggs, F.count("*").alias("adsets"))
        .withColumn("cpc", zero_if_null(rounded_ratio("spend_usd", "clicks", 4)))
    )
    events = (
        changed_records.select(
            *CAMPAIGN_DAY,
            "month",
            F.explode("pixel_events").alias("event_type", "event_count"),
        )
        .groupBy(*CAMPAIGN_DAY, "month", "event_type")
        .agg(F.try_sum("event_count").alias("event_count"))
    )
    event_row_counts = events.groupBy(*CAMPAIGN_DAY).agg(F.count("*").alias(ROW_COUNT))
    event_groups = (
        changed_groups.drop(ROW_COUNT)
        .join(event_row_counts, CAMPAIGN_DAY, "left")
        .fillna(0, [ROW_COUNT])
    )
    with lake.all_or_nothing() as txn:
        _load_campaigns(txn, records, roster)
        run_concurrently(
            lake.spark,
            lambda: export_facts(txn).replace(changed_groups, daily_totals),
            lambda: export_events(txn).replace(event_groups, events),
        )


def read_enriched_facts(lake: Lake) -> DataFrame:
    """Read the facts with campaign, artist and track names, the number of pixel event types and the event total."""
    name_columns = ["campaign_name", "artist_name", "track_title"]
    campaigns = (
        dimensions.dimension(lake, "account_campaigns")
        .read()
        .select(*CAMPAIGN, *name_columns)
    )
    event_aggs = {"event_kinds": F.count("*"), "event_total": F.try_sum("event_count")}
    events = (
        export_events(lake)
        .read()
        .groupBy(*CAMPAIGN_DAY)
        .agg(*[expr.alias(name) for name, expr in event_aggs.items()])
    )
    return (
        join_dimension(export_facts(lake).read(), campaigns, CAMPAIGN)
        .join(events, CAMPAIGN_DAY, "left")
        .select(
            *CAMPAIGN_DAY,
            *name_columns,
            *MEASURES,
            "adsets",
            "cpc",
            *[zero_if_null(name).alias(name) for name in event_aggs],
        )
    )


def _load_campaigns(lake: Lake, records: DataFrame, roster: DataFrame) -> None:
    """Load each campaign with its latest name, after loading the artist and track parsed from that name."""
    latest_name = F.max_by(
        "campaign_name", F.when(F.isnotnull("campaign_name"), F.struct(*READ_ORDER))
    )
    campaign_names = records.groupBy(*CAMPAIGN).agg(latest_name.alias("campaign_name"))
    campaigns = materialize(
        dimensions.with_campaign_artist_and_track(campaign_names, roster)
    )
    mentions, *_ = run_concurrently(
        lake.spark,
        lambda: dimensions.extract_track_mentions(roster, ad_days=campaigns),
        lambda: dimensions.load_artists(
            lake, roster, dimensions.extract_campaign_artists(campaigns)
        ),
        lambda: dimensions.load_platforms(lake),
    )
    dimensions.load_tracks(lake, mentions, per_artist=True)
    enriched = facts.with_track_key(
        lake, campaigns, "track_title", spread_by="campaign_id", per_artist=True
    )
    enriched = join_dimension(
        enriched,
        dimensions.read_artist_keys(lake),
        ["artist_name"],
        spread_by="campaign_id",
        counted=campaigns,
    )
    platform_id = dimensions.lookup_platform_key(lake, "ads")
    dimensions.dimension(lake, "account_campaigns").publish(
        enriched.withColumn("platform_id", platform_id)
    )
