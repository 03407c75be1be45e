"""Entry point for loading the full star schema."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import DataError, NoDataError
from groovelake.operators.joins import union_by_name
from groovelake.plans.journal import RunJournal
from groovelake.runtime import run_concurrently
from groovelake.settings import AUDIENCE_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables
from groovelake.warehouse import advertising, dimensions, facts
from groovelake.warehouse.schema import TABLES, read_warehouse

SOURCES = (
    "artist_roster",
    "royalty_lines",
    "bank_entries",
    "audience_days",
    "video_days",
    "ad_days",
    "promo_links",
)
STAGES_FOR_SUCCESS = 2


def load_master_data(
    lake: Lake,
    roster: DataFrame,
    lines: DataFrame,
    links: DataFrame,
    ad_days: DataFrame,
    videos: DataFrame,
    audience: DataFrame,
) -> None:
    """Load the four dimensions from every source that references their members."""
    campaign_artists = dimensions.extract_campaign_artists(ad_days)
    track_mentions, *_ = run_concurrently(
        lake.spark,
        lambda: dimensions.extract_track_mentions(roster, lines, links, ad_days),
        lambda: dimensions.load_artists(
            lake, roster, lines, videos, links, campaign_artists, audience=audience
        ),
        lambda: dimensions.load_platforms(lake, lines),
    )
    run_concurrently(
        lake.spark,
        lambda: dimensions.load_tracks(lake, track_mentions),
        lambda: dimensions.load_campaigns(lake, ad_days, roster),
    )


def table_counts(lake: Lake) -> DataFrame:
    """Return the load stage and row count of every warehouse table. Empty or missing tables have a count of 0."""
    table_metadata = [
        F.struct(F.lit(name).alias("table_name"), F.lit(table.stage).alias("stage"))
        for name, table in TABLES.items()
    ]
    tagged_rows = [
        table.select(F.lit(name).alias("table_name"))
        for name, table in read_warehouse(lake).items()
    ]
    return (
        union_by_name([lake.spark.tvf.inline(F.array(*table_metadata)), *tagged_rows])
        .groupBy("table_name")
        .agg(
            F.max("stage").alias("stage"),
            F.count_if(F.isnull("stage")).alias("row_count"),
        )
    )


def warehouse_full_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = AUDIENCE_LOAD_CUTOFFS,
) -> DataFrame:
    """Load master data, then run all fact stages concurrently, and return each table's row count.

    Facts need the dimension keys, so a master data failure aborts the run. A failed fact stage does not block
    the others, but the run fails if none of them succeeds. The royalty statements, by far the largest source,
    are scanned twice in total. `cutoffs` split the daily audience data into incremental batches.
    """
    lake = Lake(spark, root)
    journal = RunJournal(lake, "warehouse")
    roster, lines, bank_entries, audience, videos, ad_days, links = read_tables(
        spark, data_dir, *SOURCES
    )
    line_variants = dimensions.get_line_variants(lines)

    def make_atomic_stage(
        load_fn: Callable[..., object], *sources: DataFrame
    ) -> Callable[[], None]:
        def run_stage() -> None:
            with lake.all_or_nothing() as transaction:
                load_fn(transaction, *sources)

        return run_stage

    fact_stages = {
        "financial": make_atomic_stage(
            facts.load_financial_facts, lines, line_variants, bank_entries, roster
        ),
        "streaming": make_atomic_stage(
            facts.load_streaming_facts, audience, roster, cutoffs
        ),
        "social": make_atomic_stage(facts.load_social_facts, videos, roster),
        "advertising": make_atomic_stage(advertising.load_facts_and_events, ad_days),
        "links": make_atomic_stage(facts.load_link_facts, links, roster),
    }
    master_data_stage = make_atomic_stage(
        load_master_data, roster, line_variants, links, ad_days, videos, audience
    )
    results = {"master_data": journal.step("master_data", master_data_stage)}
    fact_results = run_concurrently(
        spark,
        *[partial(journal.attempt, name, stage) for name, stage in fact_stages.items()],
    )
    results.update(zip(fact_stages, fact_results))

    summary = lake.snapshot("warehouse/table_counts")
    row_counts = summary.publish(table_counts(lake), total_records=F.sum("row_count"))
    success_count = sum(result["status"] == "ok" for result in results.values())
    succeeded = success_count >= STAGES_FOR_SUCCESS
    journal.finish(
        status="ok" if succeeded else "failed",
        total_records=summary.last_commit()["total_records"],
        stages=results,
    )
    if not succeeded:
        raise DataError(
            f"only {success_count} of {len(results)} warehouse stages passed"
        )
    return row_counts


def get_or_load_warehouse(lake: Lake, data_dir: str) -> dict[str, DataFrame]:
    """Return all warehouse tables by name, running a full load first if any are missing."""
    if len(tables := read_warehouse(lake)) < len(TABLES):
        warehouse_full_load(lake.spark, data_dir, lake.root.path)
        tables = read_warehouse(lake)
    if missing := TABLES.keys() - tables.keys():
        raise NoDataError(
            f"these warehouse tables could not be loaded: {', '.join(sorted(missing))}"
        )
    return tables
