"""Jobs that process the shipped job logs. Lines may be delivered more than once, so they are deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.redaction import redact
from groovelake.operators.dedup import top_n_per_key
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

LOG_FILE_KEY = ["account_id", "log_file"]
LOG_LINE_KEY = [*LOG_FILE_KEY, "line_no"]


def log_error_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURED_AT,
    max_samples: int = 3,
) -> DataFrame:
    """Count errors and warnings per log file updated in the last day, with the first `max_samples` messages of each.

    All lines of those files are counted, regardless of age. A line with both ERROR and WARNING counts as an error.
    """
    lines = read_table(spark, data_dir, "log_lines")
    recent_files = (
        lines.filter(F.col("logged_at") > as_of - timedelta(days=1))
        .select(*LOG_FILE_KEY)
        .distinct()
    )
    is_error = F.col("message").contains("ERROR")
    is_warning = F.col("message").contains("WARNING")
    # Few log files are recent. Materializing the list gives Spark its size, so the rest can be dropped during the scan.
    flagged_lines = (
        join_dimension(
            lines.filter(is_error | is_warning),
            materialize(recent_files),
            LOG_FILE_KEY,
            spread_by="line_no",
            how="inner",
        )
        .select(
            *LOG_LINE_KEY, F.trim("message").alias("message"), is_error.alias("error")
        )
        .distinct()
    )

    def collect_messages(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("line_no", "message")))
        ).message

    error_flag = F.col("error")
    counts = flagged_lines.groupBy(*LOG_FILE_KEY).agg(
        F.count_if(error_flag).alias("error_count"),
        F.count_if(~error_flag).alias("warning_count"),
    )
    samples = (
        top_n_per_key(
            flagged_lines,
            [*LOG_FILE_KEY, "error"],
            ["line_no"],
            max_samples,
            "sample_no",
        )
        .groupBy(*LOG_FILE_KEY)
        .agg(
            collect_messages(error_flag).alias("sample_errors"),
            collect_messages(~error_flag).alias("sample_warnings"),
        )
    )
    return counts.join(samples, LOG_FILE_KEY)


def mask_lines(lines: DataFrame) -> DataFrame:
    """Redact each line's `message` and add a `changed` flag that marks the modified lines."""
    is_changed = ~F.col("masked").eqNullSafe(F.col("message"))
    masked_df = lines.withColumn("masked", redact("message")).withColumn(
        "changed", is_changed
    )
    return masked_df.withColumn("message", F.col("masked")).drop("masked")


def log_redaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all log lines with credentials and personal data masked.

    Passwords, keys, tokens, secrets and cookies are detected by the preceding keyword; e-mail addresses, social
    security numbers and card numbers by pattern. All other text is left unchanged.
    """
    lines = (
        read_table(spark, data_dir, "log_lines")
        .select(*LOG_LINE_KEY, "message")
        .distinct()
    )
    return Lake(spark, root).snapshot("curated/masked_logs").publish(mask_lines(lines))
