"""Merge duplicate artists identified by curation and cascade the key changes to tracks and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.numbers import total, sum_columns
from groovelake.functions.text import folded, trim_to_null
from groovelake.operators.joins import (
    anti_join,
    semi_join_wide,
    join_dimension,
    anti_join_wide,
    union_by_name,
)
from groovelake.operators.ranking import with_global_row_number
from groovelake.operators.roster import with_roster_entry
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.groups import ROW_COUNT, STAMP, GroupedTable
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.tables import read_tables

SPELLED = ["spelling", "title_key"]
TRACK = ["artist_id", "title_key"]
# Facts are stored and replaced in groups keyed by load and their spelling's original artist ID (NO_ARTIST if none).
ORIGIN, NO_ARTIST = ["load", "first_artist_id"], 0


class Catalogue:
    """The tables of a small star schema of statement lines, plus its merge audit tables."""

    def __init__(self, lake: Lake):
        self.spellings = lake.snapshot("catalogue/spellings")
        self.artists = lake.snapshot("catalogue/artists")
        self.tracks = lake.snapshot("catalogue/tracks")
        self.facts = GroupedTable(lake, "catalogue/facts")
        self.artist_merges = lake.appending("catalogue/artist_merges")
        self.track_merges = lake.appending("catalogue/track_merges")


def load_unmerged_lines(lake: Lake, lines: DataFrame) -> None:
    """Insert one fact per line not yet in the catalogue, first adding an artist per new spelling and any new tracks."""
    fact_table = Catalogue(lake).facts
    new_lines = (
        anti_join_wide(lines, fact_table.read(), ["line_id"])
        .select(
            "line_id",
            "earnings_usd",
            trim_to_null("artist").alias("spelling"),
            folded("title").alias("title_key"),
        )
        .fillna("")
    )
    pair_counts = materialize(
        new_lines.groupBy(*SPELLED).agg(F.count("*").alias("_rows"))
    )
    if fact_table.is_current(pair_counts):
        return
    with lake.all_or_nothing() as txn:
        tables = Catalogue(txn)
        new_spellings = _assign_surrogate_keys(
            tables.spellings,
            pair_counts.filter("spelling <> ''").select("spelling"),
            "first_artist_id",
        )
        new_spellings = new_spellings.withColumn("artist_id", F.col("first_artist_id"))
        artists = new_spellings.select(
            F.col("spelling").alias("artist_name"),
            F.lit(False).alias("curated"),
            "artist_id",
        )
        spellings, _ = run_concurrently(
            lake.spark,
            lambda: _append_rows(tables.spellings, new_spellings, "first_artist_id"),
            lambda: _append_rows(tables.artists, artists, "artist_id"),
        )
        with_artists = join_dimension(
            pair_counts, spellings, ["spelling"], spread_by="title_key"
        ).fillna(NO_ARTIST, ["first_artist_id"])
        track_keys = with_artists.filter(
            "artist_id IS NOT NULL AND title_key <> ''"
        ).select(*TRACK)
        tracks = _append_rows(
            tables.tracks,
            _assign_surrogate_keys(tables.tracks, track_keys, "track_id"),
            "track_id",
        )
        key_lookup = materialize(
            with_artists.join(tracks, TRACK, "left").withColumn(
                "load", F.lit(fact_table.index.next_number())
            )
        )
        facts = join_dimension(
            new_lines,
            key_lookup.drop("_rows"),
            SPELLED,
            spread_by="line_id",
            counted=key_lookup,
        )
        groups = key_lookup.groupBy(*ORIGIN).agg(
            F.lit("loaded").alias(STAMP), F.sum("_rows").alias(ROW_COUNT)
        )
        tables.facts.replace(groups, facts.drop(*SPELLED))


def merge_artists(lake: Lake, roster: DataFrame) -> None:
    """Apply roster names, merge artists with the same name into the lowest key, and deduplicate their tracks by title.

    Names that came from the roster are never looked up again, so the merge is idempotent. Only the facts of
    artists whose key changes are rewritten, and all tables are updated in a single commit.
    """
    catalogue = Catalogue(lake)
    artists = catalogue.artists.read().withColumnsRenamed(
        {"artist_id": "old_artist_id", "artist_name": "old_name"}
    )
    with_lookup_name = artists.withColumn(
        "artist", F.when(~F.col("curated"), F.col("old_name"))
    )
    renamed = with_roster_entry(
        with_lookup_name, roster, spread_by="old_artist_id"
    ).withColumns(
        {
            "renamed": F.isnotnull("artist_name"),
            "artist_name": F.coalesce("artist_name", "old_name"),
        }
    )
    renamed = materialize(renamed)
    merged_artists = renamed.groupBy("artist_name").agg(
        F.bool_or(F.col("curated") | F.col("renamed")).alias("curated"),
        F.min("old_artist_id").alias("artist_id"),
    )
    changes = renamed.select("old_artist_id", "old_name", "artist_name").join(
        merged_artists.drop("curated"), "artist_name"
    )
    id_changed = F.col("artist_id") != F.col("old_artist_id")
    changes = materialize(
        changes.filter(id_changed | (F.col("artist_name") != F.col("old_name")))
    )
    if catalogue.artist_merges.exists() and changes.isEmpty():
        return
    artist_id_map = changes.filter(id_changed).select("old_artist_id", "artist_id")

    spellings = _remap_artist_ids(
        catalogue.spellings.read(), artist_id_map, "spelling"
    ).drop("old_artist_id")
    tracks = catalogue.tracks.read().withColumnRenamed("track_id", "old_track_id")
    remapped_tracks = _remap_artist_ids(tracks, artist_id_map, "title_key")
    # The surviving artist keeps all of its track IDs, so its facts do not need to be rewritten.
    merged_tracks = remapped_tracks.groupBy(*TRACK).agg(
        F.min_by("old_track_id", "old_artist_id").alias("track_id")
    )

    with lake.all_or_nothing() as txn:
        tables = Catalogue(txn)
        published_tracks, *_ = run_concurrently(
            lake.spark,
            lambda: _publish(tables.tracks, merged_tracks, "track_id"),
            lambda: _publish(tables.artists, merged_artists, "artist_id"),
            lambda: _publish(tables.spellings, spellings, "first_artist_id"),
            lambda: tables.artist_merges.append(changes),
        )
        track_id_pairs = remapped_tracks.join(published_tracks, TRACK).select(
            "old_track_id", "track_id"
        )
        track_id_map = materialize(
            track_id_pairs.filter(F.col("track_id") != F.col("old_track_id"))
        )
        run_concurrently(
            lake.spark,
            lambda: tables.track_merges.append(track_id_map),
            lambda: _remap_fact_keys(tables.facts, artist_id_map, track_id_map),
        )


def summarize_merges(lake: Lake) -> DataFrame:
    """Return each artist's counts of spellings, pre- and post-merge tracks, facts and remapped facts, and total earnings."""
    tables = Catalogue(lake)
    totals_by_origin = (
        tables.facts.read()
        .dropna(subset="artist_id")
        .groupBy("artist_id", "first_artist_id")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("track_id").alias("tracks_before"),
            *sum_columns("earnings_usd"),
        )
    )
    return (
        union_by_name([tables.artists.read(), tables.tracks.read(), totals_by_origin])
        .groupBy("artist_id")
        .agg(
            F.max("artist_name").alias("artist_name"),
            F.count("first_artist_id").alias("spellings"),
            *sum_columns("tracks_before"),
            F.count("track_id").alias("tracks_after"),
            *sum_columns("facts"),
            total(
                F.when(F.col("first_artist_id") != F.col("artist_id"), F.col("facts"))
            ).alias("moved_facts"),
            total("earnings_usd").cast("decimal(28,6)").alias("earnings_usd"),
        )
    )


def artist_merge_cascade(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply roster names to a catalogue loaded with the statements' raw spellings and return a per-artist summary.

    Lines missing from the catalogue are loaded first. Surviving keys are not renumbered, and each old-to-new key
    mapping is recorded in an audit table.
    """
    lines, roster = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    lake = Lake(spark, root)
    load_unmerged_lines(lake, lines)
    merge_artists(lake, roster)
    return summarize_merges(lake)


def _assign_surrogate_keys(
    table: SnapshotTable, members: DataFrame, key: str
) -> DataFrame:
    """Return the distinct members missing from `table`, keyed in sort order after the highest key ever assigned."""
    new_members = anti_join(members.distinct(), table.read(), members.columns)
    return with_global_row_number(
        new_members, members.columns, key, table.last_commit().get("last_key", 0)
    )


def _append_rows(table: SnapshotTable, new_df: DataFrame, key: str) -> DataFrame:
    return _publish(
        table, union_by_name([table.read(), new_df]) if table.exists() else new_df, key
    )


def _publish(table: SnapshotTable, df: DataFrame, key: str) -> DataFrame:
    return table.publish(
        df,
        last_key=F.greatest(F.max(key), F.lit(table.last_commit().get("last_key", 0))),
    )


def _remap_artist_ids(
    df: DataFrame, artist_id_map: DataFrame, spread_by: str
) -> DataFrame:
    joined = join_dimension(
        df.withColumnRenamed("artist_id", "old_artist_id"),
        artist_id_map,
        ["old_artist_id"],
        spread_by,
    )
    return joined.withColumn("artist_id", F.coalesce("artist_id", "old_artist_id"))


def _remap_fact_keys(
    table: GroupedTable, artist_id_map: DataFrame, track_id_map: DataFrame
) -> None:
    facts = table.read().withColumnsRenamed(
        {"artist_id": "old_artist_id", "track_id": "old_track_id"}
    )
    affected_facts = materialize(
        semi_join_wide(facts, artist_id_map, ["old_artist_id"])
    )
    joined = join_dimension(
        affected_facts, artist_id_map, ["old_artist_id"], spread_by="line_id"
    )
    joined = join_dimension(
        joined,
        track_id_map,
        ["old_track_id"],
        spread_by="line_id",
        counted=affected_facts,
    )
    remapped_facts = joined.withColumn(
        "track_id", F.coalesce("track_id", "old_track_id")
    ).select(*table.read().columns)
    groups = affected_facts.groupBy(*ORIGIN).agg(
        F.lit("merged").alias(STAMP), F.count("*").alias(ROW_COUNT)
    )
    table.replace(groups, remapped_facts)
