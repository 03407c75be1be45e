"""Dimension tables: artists, tracks, campaigns and platforms."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions import evaluate_once
from groovelake.functions.ads import (
    campaign_artist,
    campaign_name_prefix,
    campaign_track,
)
from groovelake.functions.dates import parse_date
from groovelake.functions.text import clean_code, translate, trim_to_null
from groovelake.operators.conform import create_empty_df
from groovelake.operators.dedup import keep_first
from groovelake.operators.joins import anti_join, join_dimension, union_by_name
from groovelake.operators.roster import with_artist_name, with_roster_entry
from groovelake.providers.ads_daily import EXTRACTION_ORDER
from groovelake.runtime import materialize, run_concurrently
from groovelake.settings import STATEMENT_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import IncrementalLoad, get_pending_loads
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.tables import read_tables
from groovelake.warehouse.members import merge_members

# Default platforms and their types, seeded in every warehouse. Distributors are derived from royalty statements.
PLATFORM_TYPES = {
    "bank": "Banking",
    "audience": "Streaming",
    "video": "Social",
    "ads": "Advertising",
    "links": "Analytics",
}
CAMPAIGN_STATUSES = ("ACTIVE", "PAUSED", "COMPLETED")
CODE_COLUMNS = ["isrc", "upc"]
TRACK_KEY = ["artist_key", "title_key"]
MENTION_SCHEMA = {
    "source": "int",
    "line_id": "bigint",
    **dict.fromkeys(["artist", "title", "content_type", *CODE_COLUMNS], "string"),
}


def dimension(lake: Lake, name: str) -> SnapshotTable:
    """Return the snapshot table for the named dimension."""
    return lake.snapshot(f"warehouse/{name}")


def get_line_variants(lines: DataFrame) -> DataFrame:
    """Aggregate statement lines into distinct combinations of distributor and track attributes in a single scan.

    Each variant has its first `line_id`, its `last_line_id` and its row count (`_rows`), so dimension loads can
    use the variants in place of the full statements.
    """
    aggs = (
        F.min("line_id").alias("line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("_rows"),
    )
    return materialize(
        lines.groupBy(
            "distributor", "artist", "title", "content_type", *CODE_COLUMNS
        ).agg(*aggs)
    )


def load_platforms(
    lake: Lake, lines: DataFrame | None = None, stores: Sequence[str] = ()
) -> DataFrame:
    """Merge the default platforms, the distributors in `lines` and any streaming `stores` into the platform dimension."""
    platform_types = PLATFORM_TYPES | dict.fromkeys(stores, "Streaming")
    platforms = lake.spark.tvf.explode(F.lit(list(platform_types))).toDF("platform")
    if lines is not None:
        platforms = platforms.union(lines.select("distributor")).distinct()
    platform_type = F.coalesce(
        translate("platform", platform_types), F.lit("Distribution")
    )
    incoming = platforms.withColumns(
        {"platform_type": platform_type, "load_run": F.lit(1)}
    )
    return merge_members(
        dimension(lake, "platforms"), incoming, ["platform"], "platform_id"
    )


def read_platform_keys(lake: Lake) -> DataFrame:
    """Read the lookup from `platform` to `platform_id`."""
    return dimension(lake, "platforms").read().select("platform", "platform_id")


def lookup_platform_key(lake: Lake, platform: str) -> Column:
    """Return the `platform_id` of a single platform as a scalar subquery."""
    return (
        read_platform_keys(lake)
        .filter(F.col("platform") == platform)
        .select("platform_id")
        .scalar()
    )


def read_artist_keys(lake: Lake) -> DataFrame:
    """Read the lookup from `artist_name` to `artist_id`."""
    return dimension(lake, "artists").read().select("artist_name", "artist_id")


def build_unique_artist_keys(lake: Lake) -> DataFrame:
    """Build a unique `artist_key` for every `artist_name` in the artist dimension.

    The key is the lowercased name, suffixed with the artist's ID if an earlier artist's name differs only in case.
    """
    lower_name = F.lower("artist_name")
    needs_suffix = F.col("artist_id") > F.min("artist_id").over(
        Window.partitionBy(lower_name)
    )
    return read_artist_keys(lake).select(
        "artist_name",
        F.concat_ws(" ID ", lower_name, F.when(needs_suffix, F.col("artist_id"))).alias(
            "artist_key"
        ),
    )


def extract_campaign_artists(ad_days: DataFrame) -> DataFrame:
    """Parse the `artist` from each distinct campaign name."""
    return (
        ad_days.select("campaign_name")
        .distinct()
        .select(evaluate_once(campaign_artist("campaign_name")).alias("artist"))
    )


def extract_audience_artists(audience_days: DataFrame) -> DataFrame:
    """Return each `artist` in the audience feed and, as `sighting`, its earliest record with a provider ID, if any."""
    stat_date = parse_date("stat_date")
    id_record = F.when(
        stat_date.isNotNull() & F.isnotnull("audience_id"),
        F.struct(stat_date, "record_id", "audience_id"),
    )
    return audience_days.groupBy("artist").agg(F.min(id_record).alias("sighting"))


def load_artists(
    lake: Lake,
    roster: DataFrame,
    *sources: DataFrame,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Merge artists from the roster (load run 1) and the `artist` column of `sources` (load run 2) into the dimension.

    `audience` is an additional source that also supplies each artist's audience provider ID.
    """
    source_artists = [source.select("artist").distinct() for source in sources]
    audience_id = F.lit(None).cast("string")
    if audience is not None:
        source_artists.append(extract_audience_artists(audience))
        audience_id = F.min("sighting").audience_id
    mentions = [roster.select("artist_name", F.lit(1).alias("load_run"))]
    if source_artists:
        mentions.append(
            with_artist_name(union_by_name(source_artists), roster).withColumn(
                "load_run", F.lit(2)
            )
        )
    incoming = (
        union_by_name(mentions)
        .groupBy("artist_name")
        .agg(F.min("load_run").alias("load_run"), audience_id.alias("audience_id"))
    )
    return merge_members(
        dimension(lake, "artists"),
        incoming,
        ["artist_name"],
        "artist_id",
        refresh=["audience_id"],
    )


def artist_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the roster artists, then all other artists found in the sources. Surrogate keys are stable across loads.

    A name with no roster match becomes a separate artist. New artists are assigned IDs in name order,
    and `audience_id` is the provider ID from the artist's earliest audience day.
    """
    roster, audience, ad_days = read_tables(
        spark, data_dir, "artist_roster", "audience_days", "ad_days"
    )
    sources = read_tables(spark, data_dir, "royalty_lines", "video_days", "promo_links")
    lake = Lake(spark, root)
    load_artists(lake, roster)
    return load_artists(
        lake, roster, *sources, extract_campaign_artists(ad_days), audience=audience
    ).drop("filled_run")


def extract_track_mentions(
    roster: DataFrame,
    lines: DataFrame | None = None,
    links: DataFrame | None = None,
    ad_days: DataFrame | None = None,
) -> DataFrame:
    """Extract the distinct track mentions from the given sources, each with a `precedence` sort key.

    Statements (the output of `get_line_variants`) rank first, in line order, then promotion links, then campaign names.
    """
    mentions = [create_empty_df(roster.sparkSession, MENTION_SCHEMA)]
    if lines is not None:
        mentions.append(lines.withColumn("source", F.lit(1)).select(*MENTION_SCHEMA))
    if links is not None:
        mentions.append(
            links.select(
                F.lit(2).alias("source"), "artist", F.col("track").alias("title")
            ).distinct()
        )
    if ad_days is not None:
        campaign_names = ad_days.select("campaign_name").distinct()
        artist = campaign_name_prefix("campaign_name")
        title = campaign_track("campaign_name")
        parsed_name = F.struct(artist.alias("artist"), title.alias("title"))
        mentions.append(
            campaign_names.select(evaluate_once(parsed_name).alias("subject")).select(
                F.lit(3).alias("source"), "subject.*"
            )
        )
    valid_mentions = (
        union_by_name(mentions)
        .withColumn("track_title", trim_to_null("title"))
        .dropna(subset="track_title")
    )
    normalized = with_artist_name(
        valid_mentions, roster, spread_by="title", costly=True
    ).select(
        F.lower("artist_name").alias("artist_key"),
        F.lower("track_title").alias("title_key"),
        F.struct("source", "line_id", "artist_name", "track_title").alias("precedence"),
        F.when(F.trim("content_type") == "Album", "Album")
        .otherwise("Song")
        .alias("content_type"),
        *[clean_code(code).alias(code) for code in CODE_COLUMNS],
    )
    return materialize(normalized)


def build_track_catalogue(
    mentions: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate mentions case-insensitively to one row per track, keeping the first spelling and non-null codes.

    An ISRC identifies one recording, so it is assigned to the first track mentioned with it, unless a track in
    `existing` already has it.
    """
    first_per_isrc = keep_first(
        mentions.dropna(subset="isrc"), ["isrc"], ["precedence"]
    )
    existing_isrcs = None if existing is None else existing.dropna(subset="isrc")
    new_isrcs = anti_join(first_per_isrc, existing_isrcs, ["isrc"]).select(
        *TRACK_KEY, "precedence", "isrc"
    )
    return (
        union_by_name([mentions.drop("isrc"), new_isrcs])
        .groupBy(*TRACK_KEY)
        .agg(
            F.min("precedence").artist_name.alias("artist_name"),
            F.min("precedence").track_title.alias("track_title"),
            *[
                _first_non_null(name, "precedence")
                for name in ("content_type", *CODE_COLUMNS)
            ],
        )
    )


def load_tracks(lake: Lake, mentions: DataFrame, per_artist: bool = False) -> DataFrame:
    """Merge the output of `extract_track_mentions` into the track dimension, skipping tracks of unknown artists.

    By default, artists whose names differ only in case share tracks, and skipped tracks are reported as rejects.
    With `per_artist`, each artist in the dimension has separate tracks, and unmatched mentions are silently dropped.
    """
    table = dimension(lake, "tracks")
    if per_artist:
        artist_mentions = mentions.withColumn(
            "artist_name", F.col("precedence.artist_name")
        ).drop("artist_key")
        mentions = join_dimension(
            artist_mentions,
            build_unique_artist_keys(lake),
            ["artist_name"],
            spread_by="title_key",
            how="inner",
        )
    catalogue = build_track_catalogue(mentions, table.read())
    enriched = join_dimension(
        catalogue,
        read_artist_keys(lake),
        ["artist_name"],
        spread_by="title_key",
        costly=True,
    )

    def merge_tracks(matched: DataFrame) -> DataFrame:
        incoming = matched.withColumn("load_run", F.lit(table.next_number()))
        return merge_members(table, incoming, TRACK_KEY, "track_id", fill=CODE_COLUMNS)

    if per_artist:
        return merge_tracks(enriched)
    enriched, is_unmatched = materialize(enriched), F.isnull("artist_id")
    tracks, _ = run_concurrently(
        lake.spark,
        lambda: merge_tracks(enriched.filter(~is_unmatched)),
        lambda: lake.report(
            "rejected_tracks",
            enriched.filter(is_unmatched).select("artist_name", "track_title"),
        ),
    )
    return tracks


def track_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the track dimension from statements, promotion links and campaign names, and write a track listing report.

    Tracks are matched case-insensitively on artist and title, and keep their first spelling. Each ISRC is assigned
    only to the first track mentioned with it. Tracks whose artist is not in the artist dimension are rejected.
    """
    roster, lines, links, ad_days, videos, audience = read_tables(
        spark,
        data_dir,
        "artist_roster",
        "royalty_lines",
        "promo_links",
        "ad_days",
        "video_days",
        "audience_days",
    )
    lake = Lake(spark, root)
    variants = get_line_variants(lines)
    mentions, _ = run_concurrently(
        spark,
        lambda: extract_track_mentions(roster, variants, links, ad_days),
        lambda: load_artists(
            lake,
            roster,
            variants,
            links,
            videos,
            extract_campaign_artists(ad_days),
            audience=audience,
        ),
    )
    tracks = load_tracks(lake, mentions).select(
        "artist_name", "track_title", "content_type", *CODE_COLUMNS
    )
    lake.report("track_listing", tracks.orderBy("artist_name", "track_title"))
    return tracks


def upsert_statement_tracks(
    lake: Lake, load: IncrementalLoad, roster: DataFrame
) -> DataFrame:
    """Upsert one load of statement lines into `statement_tracks`, preserving the source spelling of titles."""
    variants = (
        load.rows.groupBy("artist", "title", *CODE_COLUMNS)
        .agg(F.min("line_id").alias("line_id"))
        .withColumns(
            {
                "track_title": trim_to_null("title"),
                **{code: clean_code(code) for code in CODE_COLUMNS},
            }
        )
        .dropna(subset="track_title")
    )
    natural_key = ["artist_name", "track_title"]
    incoming = (
        with_artist_name(variants, roster, spread_by="title", costly=True)
        .groupBy(*natural_key)
        .agg(
            *[_first_non_null(code, "line_id") for code in CODE_COLUMNS],
            F.lit(load.number).alias("load_run"),
        )
    )
    return merge_members(
        dimension(lake, "statement_tracks"),
        incoming,
        natural_key,
        "track_id",
        fill=CODE_COLUMNS,
        **load.figures,
    )


def track_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[date] = STATEMENT_LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert statement tracks: insert new tracks and fill null codes without overwriting values.

    `cutoffs` split the statements into loads by reporting date. `outcome` is the last load's effect on each track.
    """
    lines, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    lake = Lake(spark, root)
    for load in get_pending_loads(
        dimension(lake, "statement_tracks"), lines, "reporting_date", cutoffs
    ):
        tracks = upsert_statement_tracks(lake, load, roster)
    outcome = (
        F.when(F.col("load_run") == load.number, "inserted")
        .when(F.col("filled_run") == load.number, "filled")
        .otherwise("unchanged")
    )
    return tracks.select(
        "artist_name",
        "track_title",
        "track_id",
        *CODE_COLUMNS,
        outcome.alias("outcome"),
    )


def build_campaign_attributes(ad_days: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per campaign with its latest non-null attributes, date range, and parsed artist and track."""
    latest_aggs = [
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*EXTRACTION_ORDER))).alias(
            name
        )
        for name in ("campaign_name", "objective", "status")
    ]
    date_aggs = F.min("stat_date").alias("start_date"), F.max("stat_date").alias(
        "end_date"
    )
    status = F.when(F.upper("status").isin(*CAMPAIGN_STATUSES), F.upper("status"))
    campaigns = ad_days.groupBy("campaign_id").agg(*latest_aggs, *date_aggs)
    return with_campaign_artist_and_track(
        campaigns.withColumn("status", status), roster
    )


def with_campaign_artist_and_track(
    campaigns: DataFrame, roster: DataFrame
) -> DataFrame:
    """Add `artist_name` and `track_title`, parsed from `campaign_name` where present."""
    parsed = campaigns.withColumn("artist", campaign_artist("campaign_name"))
    derived_columns = {
        "artist_name": F.coalesce("artist_name", "artist"),
        "track_title": campaign_track("campaign_name"),
    }
    enriched = with_roster_entry(parsed, roster, spread_by="campaign_id", costly=True)
    return enriched.withColumns(derived_columns).drop("artist", "tracked")


def load_campaigns(lake: Lake, ad_days: DataFrame, roster: DataFrame) -> DataFrame:
    """Overwrite the campaign dimension. The artist and platform dimensions must be loaded first."""
    campaigns = build_campaign_attributes(ad_days, roster)
    enriched = join_dimension(
        campaigns,
        read_artist_keys(lake),
        ["artist_name"],
        spread_by="campaign_id",
        costly=True,
    )
    return dimension(lake, "campaigns").publish(
        enriched.withColumn("platform_id", lookup_platform_key(lake, "ads"))
    )


def campaign_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the campaign dimension, parsing each campaign's artist and track from its name.

    Campaign names follow the pattern "ARTIST - TRACK - goal". Name, objective and status each take the latest
    non-null value, and the start and end dates are the first and last days with data.
    """
    ad_days, roster = read_tables(spark, data_dir, "ad_days", "artist_roster")
    lake = Lake(spark, root)
    run_concurrently(
        spark,
        lambda: load_artists(lake, roster, extract_campaign_artists(ad_days)),
        lambda: load_platforms(lake),
    )
    return load_campaigns(lake, ad_days, roster).drop("artist_id", "platform_id")


def _first_non_null(name: str, order_by: str) -> Column:
    """Return an aggregate expression for the first non-null value of column `name`, ordered by `order_by`."""
    return F.min_by(name, F.when(F.isnotnull(name), F.col(order_by))).alias(name)
