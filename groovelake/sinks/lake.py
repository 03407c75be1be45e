"""Lake output storage: a root directory containing the zones, an archive and reports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from groovelake.folders import Folder
from groovelake.runtime import get_checkpoint_dir
from groovelake.sinks.commits import CommitLog, DeferredCommitLog
from groovelake.sinks.formats import write_measured
from groovelake.sinks.tables import (
    AppendTable,
    ChangeLogTable,
    PartitionedTable,
    SnapshotTable,
)

log = logging.getLogger(__name__)


class Lake:
    """Provides access to the tables under `root` by name, such as "curated/video_daily".

    Without a root, the lake uses a new directory in `spark.checkpoint.dir` that lasts until the application ends,
    which suits one-off runs. Reuse the same root to resume from the state of earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        commit_log: CommitLog | None = None,
    ):
        self.spark = spark
        self.root = (
            Folder(spark, root)
            if root
            else Folder(spark, get_checkpoint_dir(spark)).scratch()
        )
        self._commits = commit_log or CommitLog(self.root)

    def snapshot(self, name: str, file_format: str = "parquet") -> SnapshotTable:
        """Return a table that is fully replaced on each write."""
        return SnapshotTable(*self._places(name), file_format=file_format)

    def appending(
        self, name: str, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(*self._places(name), partition_by, rebalance)

    def change_log(
        self, name: str, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> ChangeLogTable:
        """Return a change log table that exposes the latest row per key."""
        return ChangeLogTable(*self._places(name), keys=keys, order=order_by)

    def sliced(self, name: str, by: str, rebalance: bool = True) -> PartitionedTable:
        """Return a table that is overwritten by partition. `by` must be a low-cardinality column, such as month."""
        return PartitionedTable(*self._places(name), [by], rebalance)

    @contextmanager
    def all_or_nothing(self) -> Iterator["Lake"]:
        """Yield a transactional view of the lake. Its writes commit atomically on exit, unless the block raises."""
        deferred_log = DeferredCommitLog(self._commits)
        yield Lake(self.spark, self.root.path, deferred_log)
        deferred_log.release()

    def report(self, name: str, rows: DataFrame, **metrics: Column) -> None:
        """Write a run's rejected rows, alerts or statistics as JSON Lines under `reports/<name>`.

        `metrics` are aggregates over the rows, which are logged and saved as the `<name>_totals` report.
        """
        observed_metrics = write_measured(
            rows, self._report_folder(name), "json", (), metrics
        )
        if metrics:
            self.note(f"{name}_totals", **observed_metrics)

    def note(self, name: str, **metrics: object) -> None:
        """Log run metrics and save them as a single-line report."""
        log.info("%s: %s", name, metrics)
        self._report_folder(name).write_record("figures.json", metrics)

    def read_report(self, name: str) -> DataFrame:
        """Read the `name` report for all runs. The `reported` column identifies each run and sorts chronologically."""
        return self.spark.read.json((self.root / "reports" / name).path)

    def _places(self, name: str) -> tuple[Folder, Folder, CommitLog]:
        return self.root / name, self.root / "archive" / name, self._commits

    def _report_folder(self, name: str) -> Folder:
        return (
            self.root
            / "reports"
            / name
            / f"reported={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        )
