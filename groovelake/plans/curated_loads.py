"""Pipelines that validate statements, ad exports and daily streams and load them from landing into the warehouse.

Each zone is persisted before the next reads it. Only the accounts or days whose content changed are loaded, in a single
commit, so an interrupted run can be safely restarted and a run with no new data changes no tables.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from groovelake.errors import NoDataError
from groovelake.plans.daily_streams_run import daily_streams_end_to_end
from groovelake.providers import ads_daily, daily_streams, distro_a
from groovelake.quality.datasets import AD_EXPORTS, DAILY_STREAMS, STATEMENTS
from groovelake.quality.gate import validate_and_quarantine
from groovelake.settings import CAPTURED_AT, STATEMENT_FILE_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from groovelake.sources.tables import read_table, read_tables
from groovelake.warehouse import ad_exports, statements, store_streams


def statements_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    cutoffs: Sequence[datetime] = STATEMENT_FILE_LOAD_CUTOFFS,
) -> DataFrame:
    """Load earnings statements into the artist, track, financial fact and profit report tables; return the facts.

    A statement covers its account's full history, so a newer one replaces all of that account's facts. Lines without
    a reporting date or earnings fail validation, and lines with zero earnings are skipped. `cutoffs` split the files
    into incremental loads by modification time.
    """
    files, roster = read_tables(spark, data_dir, "lake_files", "artist_roster")
    lake = Lake(spark, root)
    for load in get_pending_loads(
        statements.statement_facts(lake).index, files, "modified_at", cutoffs
    ):
        valid_lines = validate_and_quarantine(
            lake, distro_a.publish_statements(lake, load.so_far), STATEMENTS, as_of
        )
        statements.load_statements(
            lake, valid_lines, distro_a.get_statement_files(load.so_far), roster, load
        )
    return statements.statement_facts(lake).read().select(*statements.COLUMNS)


def ad_exports_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Load daily campaign exports into the campaign, advertising fact and pixel event tables; return the facts.

    Only the latest record per ad set and day is kept, ordered by file name and position. If any of its metrics is
    negative it fails validation, with no fallback to an earlier record.
    """
    lake = Lake(spark, root)
    ads_daily.ads_daily_landing_to_raw(spark, data_dir, lake.root.path)
    return load_raw_ad_exports(
        lake, read_table(spark, data_dir, "artist_roster"), as_of
    )


def load_raw_ad_exports(lake: Lake, roster: DataFrame, as_of: datetime) -> DataFrame:
    """Stage the stored raw ad records and load those that pass validation."""
    staging_table = lake.snapshot("staging/ad_export_records")
    staged_df = staging_table.publish_if_changed(
        ad_exports.get_latest_records(
            ads_daily.raw_table(lake).require(), staging_table.read()
        )
    )
    ad_exports.load_ad_records(
        lake, validate_and_quarantine(lake, staged_df, AD_EXPORTS, as_of), roster
    )
    return ad_exports.read_enriched_facts(lake)


def daily_streams_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Load both distributors' files into one streaming fact per account, source, store and day; return the facts.

    A curated day with a negative count fails validation for both stores. The facts are committed only if they
    reconcile with the combined streams of the valid days.
    """
    lake = Lake(spark, root)
    daily_streams_end_to_end(spark, data_dir, lake.root.path)
    return load_curated_streams(lake, as_of)


def load_curated_streams(lake: Lake, as_of: datetime) -> DataFrame:
    """Load the curated daily streams that pass validation."""
    if (curated_df := daily_streams.curated_table(lake).read()) is None:
        raise NoDataError("there is no curated table of daily streams")
    return store_streams.load_store_streams(
        lake, validate_and_quarantine(lake, curated_df, DAILY_STREAMS, as_of)
    )
