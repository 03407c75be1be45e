"""File format options and the shared writer used by all tables and reports."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from groovelake.folders import Folder
from groovelake.runtime import NO_SUCCESS_MARKER

_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# These options let values round-trip unchanged, including surrounding whitespace, quotes and line breaks.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"timestampFormat": _MICROSECONDS, "ignoreNullFields": "false"},
    "csv": {
        "timestampFormat": _MICROSECONDS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "text": {},
}


def write_measured(
    df: DataFrame,
    target: Folder,
    file_format: str,
    partition_by: Sequence[str],
    metrics: Mapping[str, Column],
) -> dict[str, Any]:
    """Write `df` to a new directory and return its row count (`rows`) and the aggregates in `metrics`.

    Metrics are observed in the final stage of the write, which avoids a second pass and counts a retried task once.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    writer = df.observe(observation, *metric_exprs).write.partitionBy(*partition_by)
    writer.format(file_format).options(
        **FORMAT_OPTIONS[file_format], **NO_SUCCESS_MARKER
    ).save(target.path)
    return observation.get
