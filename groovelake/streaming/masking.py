"""Mask log lines during streaming ingestion so that secrets never reach the curated zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.functions.dates import utc_day
from groovelake.operations.logs import LOG_LINE_KEY, mask_lines
from groovelake.operators.joins import anti_join
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import AppendTable
from groovelake.streaming.inbox import run_incremental, build_checkpointed_writer


def masked_lines(lake: Lake) -> AppendTable:
    """Return the target table of `mask_shipped_logs`, partitioned by log date."""
    return lake.appending("curated/masked_log_stream", partition_by=["logged_on"])


def masked(lines: DataFrame) -> DataFrame:
    """Mask log lines and add the `logged_on` partition column."""
    return mask_lines(
        lines.select(*LOG_LINE_KEY, "message", utc_day("logged_at").alias("logged_on"))
    )


def store_masked_lines(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that appends each `masked` line exactly once, including late or redelivered lines.

    Each micro-batch is anti-joined against the existing rows for its dates, so replays are idempotent. Spark's
    streaming deduplication would need a watermark that drops late lines, and would shuffle all duplicates of a
    line to one task.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table = masked_lines(lake)
        epoch_day = F.unix_date("logged_on")
        if (existing := table.read()) is not None:
            existing = existing.filter(
                epoch_day.isin(
                    [row[0] for row in batch_df.select(epoch_day).distinct().collect()]
                )
            )
        table.append(anti_join(batch_df.distinct(), existing, LOG_LINE_KEY))

    return build_checkpointed_writer(lines, lake, "masked_log_stream").foreachBatch(
        process_batch
    )


def mask_shipped_logs(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that masks, deduplicates and appends a stream of log lines."""
    return store_masked_lines(masked(lines), lake)


def stream_log_masking(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream log lines into a masked, deduplicated table and return it. Lines are masked before entering the lake."""
    lake = Lake(spark, root)
    run_incremental(lake, store_masked_lines, data_dir, "log_lines", prepare=masked)
    return masked_lines(lake).read().drop("logged_on")
