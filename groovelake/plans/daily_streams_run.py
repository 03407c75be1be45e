"""Pipeline that loads both distributors' stream counts from landing into the shared curated table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators.joins import union_by_name
from groovelake.plans.journal import RunJournal
from groovelake.providers import daily_streams, distro_a, distro_b
from groovelake.providers.daily_streams import SLICE_KEY
from groovelake.providers.promotion import read_raw_zone
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

DISTRIBUTORS = {distro_a.SERVICE: distro_a, distro_b.SERVICE: distro_b}


def daily_streams_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Promote, stage and publish both distributors' files. Each zone reads the previous zone's persisted output.

    Invalid landing files are never promoted to raw, so they cannot affect the result. A restarted run skips the
    zones it had already completed.
    """
    files = read_table(spark, data_dir, "lake_files")
    lake = Lake(spark, root)
    journal = RunJournal(lake, "daily_streams")

    def promote_and_stage(service: str) -> None:
        distributor = DISTRIBUTORS[service]
        journal.step(f"{service}_raw", lambda: distributor.promote(lake, files))
        journal.step(
            f"{service}_staging",
            lambda: distributor.stage(lake, read_raw_zone(lake, files, service)),
        )

    def publish() -> None:
        staged_df = union_by_name(
            daily_streams.staging_table(lake, service)
            .read()
            .withColumn("source", F.lit(service))
            for service in DISTRIBUTORS
        )
        # Accounts with no data from the raw zone fall back to their existing staging file.
        fallback_df = daily_streams.read_staged_slices(files).join(
            staged_df.select(*SLICE_KEY).distinct(), SLICE_KEY, "left_anti"
        )
        daily_streams.publish_slices(
            lake,
            daily_streams.read_curated_history(files),
            staged_df.unionByName(fallback_df),
        )

    run_concurrently(
        spark, *[partial(promote_and_stage, service) for service in DISTRIBUTORS]
    )
    journal.step("curated", publish)
    journal.finish(status="ok")
    return daily_streams.curated_table(lake).read().select(*daily_streams.COLUMNS)
