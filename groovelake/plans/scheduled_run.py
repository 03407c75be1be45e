"""The nightly run: every provider's cleaners, then the warehouse."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from inspect import signature

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groovelake.plans.journal import RunJournal
from groovelake.plans.warehouse_run import warehouse_full_load
from groovelake.providers import (
    ads_dumps,
    audience,
    daily_streams,
    distro_a,
    distro_b,
    links,
    video,
)
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake

CLEANERS = {
    "video": (
        video.video_landing_to_raw,
        video.video_raw_to_staging,
        video.video_staging_to_curated,
    ),
    "audience": (
        audience.audience_landing_to_raw,
        audience.audience_raw_to_staging,
        audience.audience_staging_to_curated,
    ),
    "distro_a": (
        distro_a.distro_a_landing_to_raw,
        distro_a.distro_a_raw_to_staging,
        distro_a.earnings_statement_publish,
    ),
    "distro_b": (
        distro_b.distro_b_landing_to_raw,
        distro_b.distro_b_raw_to_staging,
        daily_streams.daily_streams_publish,
    ),
    "links": (links.links_landing_to_raw, links.links_raw_to_curated),
    "ads": (
        ads_dumps.ads_dump_landing_to_raw,
        ads_dumps.ads_dump_raw_to_staging,
        ads_dumps.ads_dump_staging_to_curated,
    ),
}
RUN_LOG_SCHEMA = pa.schema(
    {
        "job_name": "string",
        "service": "string",
        "job_no": "int32",
        "status": "string",
        "row_count": "int64",
    }
)
Steps = Mapping[str, Callable[[], DataFrame]]


def build_steps(
    lake: Lake,
    data_dir: str,
    jobs: Iterable[Callable[..., DataFrame]],
    **options: object
) -> Steps:
    """Jobs by name, each bound to the input folder, the lake, and those of the `options` that it takes."""

    def bound(job: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        own = {
            name: value
            for name, value in options.items()
            if name in signature(job).parameters
        }
        return partial(job, lake.spark, data_dir, lake.root.path, **own)

    return {job.__name__: bound(job) for job in jobs}


def run_steps(
    lake: Lake, name: str, cleaners: Mapping[str, Steps], warehouse: Steps
) -> DataFrame:
    """Run each service's `cleaners`, then the `warehouse` steps, and return the `RUN_LOG`.

    Services do not depend on one another and run side by side, each with its steps in order.
    """
    journal = RunJournal(lake, name)

    def run_in_order(service: str, steps: Steps) -> list[dict]:
        return [
            {
                "job_name": job_name,
                "service": service,
                **journal.attempt(job_name, partial(_output_size, step)),
            }
            for job_name, step in steps.items()
        ]

    services = run_concurrently(
        lake.spark,
        *[partial(run_in_order, service, steps) for service, steps in cleaners.items()]
    )
    services.append(run_in_order("warehouse", warehouse))
    in_order = (entry for service in services for entry in service)
    entries = [{**entry, "job_no": number} for number, entry in enumerate(in_order, 1)]
    failures = sum(entry["status"] == "failed" for entry in entries)
    journal.finish(
        status="failed" if failures else "ok", failed_jobs=failures, jobs=entries
    )
    return lake.spark.createDataFrame(pa.Table.from_pylist(entries, RUN_LOG_SCHEMA))


def lake_scheduled_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Run all cleaners and then the warehouse load, and return each job's status and output size.

    A failed job is counted and the rest go on. Started again after a stop, the run skips the jobs it had finished.
    `cutoffs`, if given, replace those at which each incremental load would divide the history of an empty lake.
    """
    lake = Lake(spark, root)
    options = {} if cutoffs is None else {"cutoffs": cutoffs}
    cleaners = {
        service: build_steps(lake, data_dir, jobs, **options)
        for service, jobs in CLEANERS.items()
    }
    return run_steps(
        lake,
        "scheduled",
        cleaners,
        build_steps(lake, data_dir, [warehouse_full_load], **options),
    )


def _output_size(step: Callable[[], DataFrame]) -> int:
    return step().count()
