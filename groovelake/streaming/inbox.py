"""Feeding streaming jobs: from a folder in which Parquet files arrive, or from a stored table."""

import json
from collections.abc import Callable
from hashlib import sha256
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.errors import NoDataError
from groovelake.folders import Folder
from groovelake.runtime import NO_SUCCESS_MARKER
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import (
    SCHEMAS,
    has_imports,
    imported_table,
    read_table,
    table_path,
)

StreamingJob = Callable[[DataFrame, Lake], DataStreamWriter]
# A stored table is spread over this many batches, or more if it is large, so a stop never costs all of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_inbox(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The files arriving anywhere below `path`, as a stream with the declared schema of an input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def build_checkpointed_writer(
    stream: DataFrame, lake: Lake, name: str, mode: str = "append"
) -> DataStreamWriter:
    """A writer that keeps its progress and state in the lake under `name`."""
    return stream.writeStream.outputMode(mode).option(
        "checkpointLocation", (lake.root / "checkpoints" / name).path
    )


def run_incremental(
    lake: Lake,
    job: StreamingJob,
    data_dir: str,
    table: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **options: object,
) -> None:
    """Run a streaming job, with its `options`, over the rows of an input table that it has not seen yet, and stop.

    A table that is a folder is streamed where it lies, and the next run picks up the files added since. Spark can
    neither divide one file among batches nor follow one that is replaced. So whenever a single file or an imported
    table has changed, the rows that it has gained are copied to an inbox in the lake. Rows pass through `prepare`
    first, so that the copy holds only what the job needs and may keep.
    """
    rows = read_table(lake.spark, data_dir, table)
    stream = lake.spark.readStream
    source = Folder(lake.spark, table_path(data_dir, table))
    if stamp := _get_table_version(lake.spark, data_dir, table):
        source = lake.root / "inbox" / job.__name__
        stream = stream.option("recursiveFileLookup", True)
        rows = _append_new_rows_to_inbox(lake, prepare(rows), source, stamp)
    if not (files := rows.inputFiles()):
        raise NoDataError(f"{source.path} holds no files")
    files_per_batch = min(ceil(len(files) / MIN_BATCHES), MAX_FILES_PER_BATCH)
    stream = (
        stream.schema(rows.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source.path)
    )
    _run_available_now(job(stream if stamp else prepare(stream), lake, **options))


def replay_in_order(
    lake: Lake, job: StreamingJob, data_dir: str, table: str, moment: str
) -> None:
    """Feed an input table to a streaming job that needs each distinct row once, in the order of timestamp `moment`.

    A table's files are in no such order, so the rows that are new since the last run are copied, as deliveries that
    each cover one period. They are moved into an inbox one by one, and a replay that is interrupted carries on with
    those still waiting.
    """
    copy = lake.appending(
        f"backfill/{job.__name__}", partition_by=["delivery"], rebalance=False
    )
    inbox = lake.root / "inbox" / job.__name__
    rows = read_table(lake.spark, data_dir, table)
    reader = lake.spark.read.schema(SCHEMAS[table])
    inbox.create()
    writer = job(read_inbox(lake.spark, inbox.path, table), lake)

    def hand_over() -> None:
        for part in copy.parts()[-1:]:
            for name in (copy.folder / part).names("delivery="):
                (copy.folder / part / name).move_to(inbox / part / name)
                _run_available_now(writer)

    if copy.exists():
        _run_available_now(writer)
        hand_over()
    stamp = _get_table_version(lake.spark, data_dir, table)
    sources = [stamp] if stamp else sorted(rows.inputFiles())
    if unseen := set(sources) - set(
        json.loads(copy.last_commit().get("sources", "[]"))
    ):
        if copy.exists():
            if not stamp:
                rows = reader.option("basePath", table_path(data_dir, table)).parquet(
                    *map(unquote, unseen)
                )
            earliest = rows.agg(F.min(F.unix_micros(moment))).first()[0]
            rows = rows.subtract(
                _held(inbox, rows).filter(
                    F.col(moment) >= F.timestamp_micros(F.lit(earliest))
                )
            )
        copy.append(
            rows.withColumn("delivery", _time_bucket(rows, moment)),
            sources=F.lit(json.dumps(sources)),
        )
        hand_over()
    if not inbox.names():
        # An empty delivery still lets the job create its tables.
        rows.limit(0).write.parquet((inbox / "empty").path)
        _run_available_now(writer)


def _get_table_version(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """What changes whenever a table is replaced as a whole; None for a folder, to which files are only added."""
    source = Folder(spark, table_path(data_dir, table))
    if has_imports(spark, data_dir, table):
        state = [
            imported_table(spark, data_dir, table).index.parts(),
            read_table(spark, data_dir, table).inputFiles(),
        ]
        return sha256(json.dumps(list(map(sorted, state))).encode()).hexdigest()
    return source.stamp() if source.is_file() else None


def _append_new_rows_to_inbox(
    lake: Lake, rows: DataFrame, inbox: Folder, stamp: str
) -> DataFrame:
    """Move the rows that the inbox lacks into it, in one step and once for each stamp, and return all that it holds."""
    if not (inbox / stamp).exists():
        gains = rows.exceptAll(_held(inbox, rows)) if inbox.names() else rows
        draft = (lake.root / "inbox/_drafts").scratch() / stamp
        gains.repartition(MIN_BATCHES).write.options(**NO_SUCCESS_MARKER).parquet(
            draft.path
        )
        draft.move_to(inbox / stamp)
    return _held(inbox, rows)


def _held(inbox: Folder, like: DataFrame) -> DataFrame:
    return (
        inbox.spark.read.schema(like.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox.path)
    )


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def _time_bucket(rows: DataFrame, moment: str) -> Column:
    """A number, as padded text, that rises with `moment` and divides the rows into parts of about equal size."""
    shares = [part / MIN_BATCHES for part in range(1, MIN_BATCHES)]
    ends = rows.agg(F.percentile_approx(F.unix_micros(moment), shares)).first()[0] or []
    return F.lpad(
        sum(((F.unix_micros(moment) > end).cast("int") for end in ends), F.lit(0)),
        6,
        "0",
    )
