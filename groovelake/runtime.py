"""Spark session setup and execution helpers for checkpointing, caching and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from groovelake.folders import Folder

# JSON allows duplicate keys, with the last value winning. Without this option Spark treats such input as malformed.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# The other options do not affect results; they are only for performance and housekeeping.
SESSION_OPTIONS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# For local mode on a local disk, where small files are cheap to open and checksum files are unnecessary.
LOCAL_MODE_OPTIONS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}
# Nothing here depends on Hadoop's _SUCCESS marker, so writes skip it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("groovelake").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="groovelake-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the checkpoint directory and read it back, so the result survives executor loss.

    The data is kept as Parquet until the application ends, which gives downstream steps accurate size
    statistics and column pruning.
    """
    spark = frame.sparkSession
    path = Folder(spark, get_checkpoint_dir(spark)).scratch().path
    frame.write.mode("append").options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_partitions(
    frame: DataFrame, partition_col: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize `frame` in one pass into a DataFrame per partition value. `values` must not need path escaping."""
    spark = frame.sparkSession
    schema = frame.drop(partition_col).schema
    folder = Folder(spark, get_checkpoint_dir(spark)).scratch()
    frame.write.mode("append").options(**NO_SUCCESS_MARKER).partitionBy(
        partition_col
    ).parquet(folder.path)
    partitions = {value: folder / f"{partition_col}={value}" for value in values}
    for partition in partitions.values():
        partition.create()
    return {
        value: spark.read.schema(schema).parquet(partition.path)
        for value, partition in partitions.items()
    }


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
