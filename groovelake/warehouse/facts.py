"""Append-only fact tables: financial transactions, streaming audience, short video and promotion links.

Each load looks up its surrogate keys in the dimensions and appends, in one commit, the rows whose natural
key is not yet in the table. Loads are therefore idempotent.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start
from groovelake.functions.metrics import engagement_rate
from groovelake.functions.numbers import (
    zero_if_null,
    rounded_percent,
    total,
    sum_columns,
)
from groovelake.functions.text import folded, trim_to_null
from groovelake.operators.dedup import keep_last
from groovelake.operators.joins import (
    anti_join,
    fits_broadcast,
    join_dimension,
    union_by_name,
)
from groovelake.operators.roster import with_roster_entry
from groovelake.providers import audience, video
from groovelake.providers.daily_feeds import (
    DELIVERY_ORDER,
    get_latest_daily_records,
    with_clean_keys,
)
from groovelake.runtime import materialize, run_concurrently
from groovelake.settings import AUDIENCE_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from groovelake.sinks.tables import AppendTable
from groovelake.sources.tables import read_tables
from groovelake.warehouse.dimensions import (
    TRACK_KEY,
    read_artist_keys,
    dimension,
    get_line_variants,
    load_artists,
    load_platforms,
    load_tracks,
    lookup_platform_key,
    read_platform_keys,
    build_unique_artist_keys,
    extract_track_mentions,
)

# Default values for transaction fields that are null in the source.
DEFAULT_DATE = date(2024, 1, 1)
BANK_DEFAULTS = {
    "description": "Bank Transaction",
    "currency": "USD",
    "category": "Business Expense",
    "status": "Posted",
}
TRANSACTION_COLUMNS = [
    "origin",
    "source_id",
    "transaction_date",
    "platform",
    "description",
    "amount",
    "currency",
    "category",
    "status",
    "country",
    "artist_name",
    "artist_id",
    "track_id",
]
TRANSACTION_KEY = ["origin", "source_id"]
ARTIST_DAY = ["artist_id", "stat_date"]
LINK_KEY = [
    "link_id",
    "stat_date",
    "artist_id",
    "artist_name",
    "track_title",
    "traffic_source",
    "country",
    "campaign_id",
]


def fact_table(lake: Lake, name: str, rebalance: bool = True) -> AppendTable:
    """Return the named append-only fact table, partitioned by month."""
    return lake.appending(
        f"warehouse/{name}", partition_by=["month"], rebalance=rebalance
    )


def refresh_dimensions(
    lake: Lake,
    roster: DataFrame,
    lines: DataFrame | None = None,
    links: DataFrame | None = None,
) -> None:
    """Refresh the dimensions for a standalone fact load. Tracks are loaded with `per_artist=True`."""
    has_tracks = lines is not None or links is not None
    mentions, *_ = run_concurrently(
        lake.spark,
        lambda: extract_track_mentions(roster, lines, links) if has_tracks else None,
        lambda: load_artists(lake, roster),
        lambda: load_platforms(lake, lines),
    )
    if has_tracks:
        load_tracks(lake, mentions, per_artist=True)


def join_roster_to_artists(lake: Lake, roster: DataFrame) -> DataFrame:
    """Map each roster alias to its `artist_name` and `artist_id`."""
    aliases = roster.select("alias", "artist_name")
    return materialize(
        join_dimension(
            aliases, read_artist_keys(lake), ["artist_name"], spread_by="alias"
        )
    )


def with_track_key(
    lake: Lake,
    df: DataFrame,
    title_column: str,
    spread_by: str | None = None,
    per_artist: bool = False,
) -> DataFrame:
    """Add `track_id` by matching `artist_name` and `title_column` to the keys from `load_tracks`; null if unmatched."""
    tracks = dimension(lake, "tracks").read().select(*TRACK_KEY, "track_id")
    if per_artist:
        with_artist_key = join_dimension(
            df,
            build_unique_artist_keys(lake),
            ["artist_name"],
            spread_by or title_column,
            costly=True,
        )
    else:
        with_artist_key = df.withColumn("artist_key", F.lower("artist_name"))
    with_join_keys = with_artist_key.withColumn("title_key", folded(title_column))
    return join_dimension(
        with_join_keys, tracks, TRACK_KEY, spread_by, costly=True
    ).drop(*TRACK_KEY)


def with_line_keys(
    lake: Lake,
    royalties: DataFrame,
    variants: DataFrame,
    roster: DataFrame,
    per_artist: bool,
    listed_only: bool = True,
) -> DataFrame:
    """Add `artist_name` and the platform, artist and track surrogate keys to the output of `earnings`.

    Key lookups and skew detection use the output of `get_line_variants`, so the lines are scanned and joined only once.
    """
    join_keys = ["platform", "artist", "title"]
    normalized = variants.withColumnRenamed("distributor", "platform").fillna(
        "", join_keys
    )
    key_counts = normalized.groupBy(*join_keys).agg(F.sum("_rows").alias("_rows"))
    enriched = with_roster_entry(
        key_counts, roster.drop("tracked"), spread_by="title", costly=True
    )
    if not listed_only:
        enriched = enriched.withColumn(
            "artist_name", F.coalesce("artist_name", trim_to_null("artist"))
        )
    lookup = join_dimension(
        enriched,
        read_artist_keys(lake),
        ["artist_name"],
        spread_by="title",
        costly=True,
    )
    lookup = with_track_key(lake, lookup, "title", per_artist=per_artist)
    lookup = materialize(
        join_dimension(
            lookup,
            read_platform_keys(lake),
            ["platform"],
            spread_by="title",
            counted=normalized,
        )
    )
    return join_dimension(
        royalties.fillna("", join_keys),
        lookup.drop("_rows"),
        join_keys,
        spread_by="source_id",
        counted=lookup,
    )


def earnings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert statement lines with non-zero earnings to transactions, passing through any `extra_columns`."""
    return lines.filter(F.col("earnings_usd") != 0).select(
        "account_id",
        F.lit("royalty").alias("origin"),
        F.col("line_id").alias("source_id"),
        F.coalesce("reporting_date", F.lit(DEFAULT_DATE)).alias("transaction_date"),
        F.col("distributor").alias("platform"),
        F.concat_ws(
            " earnings for ", "distributor", F.coalesce("title", F.lit("Unknown Track"))
        ).alias("description"),
        F.col("earnings_usd").cast("decimal(19,6)").alias("amount"),
        F.lit("USD").alias("currency"),
        F.lit("Streaming Revenue").alias("category"),
        F.lit("Completed").alias("status"),
        F.coalesce("country", F.lit("Unknown")).alias("country"),
        "artist",
        "title",
        *extra_columns,
    )


def to_bank_transactions(bank_entries: DataFrame) -> DataFrame:
    """Convert bank entries with a non-null amount to transactions."""
    return bank_entries.dropna(subset="amount").select(
        "account_id",
        F.lit("bank").alias("origin"),
        F.col("entry_id").alias("source_id"),
        F.coalesce("entry_date", F.lit(DEFAULT_DATE)).alias("transaction_date"),
        F.lit("bank").alias("platform"),
        "amount",
        *[
            F.coalesce(name, F.lit(default)).alias(name)
            for name, default in BANK_DEFAULTS.items()
        ],
        F.lit("US").alias("country"),
    )


def transactions(lines: DataFrame, bank_entries: DataFrame) -> DataFrame:
    """Union the outputs of `earnings` and `to_bank_transactions` into a common schema."""
    return union_by_name([earnings(lines), to_bank_transactions(bank_entries)])


def revenue_and_expense_aggs() -> dict[str, Column]:
    """Return aggregate expressions for total revenue and expenses over `transactions`."""
    amount = F.col("amount")
    return {
        "revenue": total(F.when(amount > 0, amount)),
        "expenses": total(F.when(amount < 0, -amount)),
    }


def load_financial_facts(
    lake: Lake,
    lines: DataFrame,
    variants: DataFrame,
    bank_entries: DataFrame,
    roster: DataFrame,
    per_artist: bool = False,
) -> DataFrame:
    """Append new transactions. Rows with an unknown artist or track get a null key and are never rejected."""
    bank_transactions = to_bank_transactions(bank_entries).withColumn(
        "platform_id", lookup_platform_key(lake, "bank")
    )
    combined = union_by_name(
        [
            with_line_keys(lake, earnings(lines), variants, roster, per_artist),
            bank_transactions,
        ]
    )
    facts = combined.select(
        *TRANSACTION_COLUMNS,
        "platform_id",
        month_start("transaction_date").alias("month"),
    )
    # Rebalance by month only for small inputs; large ones already produce well-sized files per task and month.
    table = fact_table(lake, "financial_transactions", rebalance=fits_broadcast(lines))
    line_ids = variants.select(
        F.explode(F.array("line_id", "last_line_id")).alias("source_id")
    )
    existing = table.read_range(line_ids.union(bank_transactions.select("source_id")))
    load_metrics = table.append(
        anti_join(facts, existing, TRANSACTION_KEY), **revenue_and_expense_aggs()
    )
    lake.note("financial_loads", transactions=load_metrics.pop("rows"), **load_metrics)
    return table.read()


def financial_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the required dimensions, then load distributor earnings and bank entries into one transaction table.

    Lines with no earnings and entries with a null amount are filtered out. All other rows are loaded, with defaults
    for missing values and null keys for artists not on the roster. Amounts stay in their original currency.
    """
    lines, bank_entries, roster = read_tables(
        spark, data_dir, "royalty_lines", "bank_entries", "artist_roster"
    )
    lake = Lake(spark, root)
    variants = get_line_variants(lines)
    refresh_dimensions(lake, roster, lines=variants)
    facts = load_financial_facts(
        lake, lines, variants, bank_entries, roster, per_artist=True
    )
    return facts.select(*TRANSACTION_COLUMNS)


def load_streaming_facts(
    lake: Lake,
    days: DataFrame,
    roster: DataFrame,
    cutoffs: Sequence[datetime] = AUDIENCE_LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally append daily audience facts. Late-arriving days are added; updates to existing days are ignored."""
    days, aliases = with_clean_keys(days), join_roster_to_artists(lake, roster)
    table = fact_table(lake, "streaming_performance")

    def append_loads() -> None:
        for load in get_pending_loads(
            table, days.dropna(subset="stat_date"), "processed_at", cutoffs
        ):
            matched = with_roster_entry(
                load.rows, aliases, spread_by="record_id"
            ).dropna(subset="artist_id")
            facts = keep_last(matched, ARTIST_DAY, DELIVERY_ORDER).select(
                *ARTIST_DAY,
                "artist_name",
                F.lit("audience").alias("platform"),
                *[zero_if_null(name).alias(name) for name in audience.COUNT_COLUMNS],
                F.lit(load.number).alias("load_run"),
                lookup_platform_key(lake, "audience").alias("platform_id"),
            )
            _append_new_facts(
                table, facts, ARTIST_DAY, source=load.rows, **load.figures
            )

    run_concurrently(
        lake.spark,
        append_loads,
        lambda: lake.report(
            "streaming_fact_rejects", _count_rejected_rows(days, aliases)
        ),
    )
    return table.read()


def streaming_fact_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = AUDIENCE_LOAD_CUTOFFS,
) -> DataFrame:
    """Load daily audience metrics for roster artists. `cutoffs` split the rows into loads by processing time.

    Each load is deduplicated to the latest row per artist and day. Late-arriving days are added, but updates to
    existing days are ignored. Rows with an invalid date or an artist not on the roster are reported as rejects.
    """
    days, roster = read_tables(spark, data_dir, "audience_days", "artist_roster")
    lake = Lake(spark, root)
    refresh_dimensions(lake, roster)
    return load_streaming_facts(lake, days, roster, cutoffs).drop(
        "platform_id", "month"
    )


def load_social_facts(lake: Lake, days: DataFrame, roster: DataFrame) -> DataFrame:
    """Append daily short-video facts, summed across each artist's channels."""
    aliases = join_roster_to_artists(lake, roster)
    facts = (
        with_roster_entry(get_latest_daily_records(days), aliases)
        .dropna(subset="artist_id")
        .groupBy(*ARTIST_DAY, "artist_name")
        .agg(F.lit("video").alias("platform"), *sum_columns(*video.COUNTS))
        .withColumns(
            {
                "engagement_rate": engagement_rate(scale=4),
                "platform_id": lookup_platform_key(lake, "video"),
            }
        )
    )
    table = fact_table(lake, "social_media_performance")
    run_concurrently(
        lake.spark,
        lambda: _append_new_facts(
            table, facts, ARTIST_DAY, source=with_clean_keys(days)
        ),
        lambda: lake.report(
            "social_fact_rejects", _count_rejected_rows(with_clean_keys(days), aliases)
        ),
    )
    return table.read()


def social_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load daily short-video metrics for roster artists; other channels are reported as rejects.

    The grain is one row per artist and day, summed over the latest records of the artist's channels. Existing
    days are not updated.
    """
    days, roster = read_tables(spark, data_dir, "video_days", "artist_roster")
    lake = Lake(spark, root)
    refresh_dimensions(lake, roster)
    return load_social_facts(lake, days, roster).drop("platform_id", "month")


def load_link_facts(
    lake: Lake, links: DataFrame, roster: DataFrame, per_artist: bool = False
) -> DataFrame:
    """Append promotion-link visits, dropping exact duplicates and then summing by `LINK_KEY`."""
    aliases = join_roster_to_artists(lake, roster)
    visits = (
        with_roster_entry(links.distinct(), aliases, spread_by="stat_date", costly=True)
        .dropna(subset=ARTIST_DAY)
        .withColumns(
            {
                "track_title": trim_to_null("track"),
                "traffic_source": folded("traffic_source"),
            }
        )
        .groupBy(*LINK_KEY)
        .agg(*sum_columns("opened", "clicked"))
        .withColumn(
            "conversion_rate", zero_if_null(rounded_percent("clicked", "opened", 2))
        )
    )
    facts = with_track_key(
        lake, visits, "track_title", spread_by="stat_date", per_artist=per_artist
    )
    table = fact_table(lake, "link_analytics")
    run_concurrently(
        lake.spark,
        lambda: _append_new_facts(table, facts, LINK_KEY, source=links),
        lambda: lake.report("link_fact_rejects", _count_rejected_rows(links, aliases)),
    )
    return table.read()


def link_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load promotion-link exports for roster artists, with conversion rates as percentages.

    Exact duplicates are dropped, then rows for the same link, day, source and country are summed. Rows with a
    null date or an artist not on the roster are reported as rejects.
    """
    links, roster = read_tables(spark, data_dir, "promo_links", "artist_roster")
    lake = Lake(spark, root)
    refresh_dimensions(lake, roster, links=links)
    return load_link_facts(lake, links, roster, per_artist=True).drop(
        "track_id", "month"
    )


def _append_new_facts(
    table: AppendTable,
    facts: DataFrame,
    key: Sequence[str],
    source: DataFrame,
    **commit_metrics: Column,
) -> None:
    """Append facts whose key is not in the table, scanning only the month partitions that `source` spans."""
    month = month_start("stat_date").alias("month")
    table.append(
        anti_join(facts, table.read_range(source.select(month)), key).select(
            "*", month
        ),
        **commit_metrics,
    )


def _count_rejected_rows(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rejected rows by artist and rejection reason."""
    row_counts = df.groupBy("artist", F.isnull("stat_date").alias("undated")).count()
    reason = F.when(F.isnull("artist_id"), "unknown_artist").when(
        F.col("undated"), "invalid_date"
    )
    rejected = (
        with_roster_entry(row_counts, aliases)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return rejected.groupBy("artist", "reason").agg(F.sum("count").alias("row_count"))
