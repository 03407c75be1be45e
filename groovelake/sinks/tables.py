"""Versioned tables with atomic writes on plain directories.

Every write goes to a new, timestamped version directory and becomes visible only once a commit record lists it in
the table's `parts`. A job that fails midway therefore leaves the table unchanged. No files are overwritten or
deleted: superseded data is archived after the commit. A table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groovelake.errors import NoDataError
from groovelake.folders import Folder
from groovelake.functions.hashing import fingerprint
from groovelake.operators.dedup import keep_last
from groovelake.sinks.commits import COMMITS_DIR, VERSION_PREFIX, Commit, CommitLog
from groovelake.sinks.formats import FORMAT_OPTIONS, write_measured


@dataclass
class VersionedTable:
    """Base class that manages a table's version directories and commit records.

    With `rebalance`, rows are shuffled by partition before writing. This produces few files per partition while still
    splitting a skewed one across tasks. The shuffle is not worthwhile when there are only a few partitions.
    """

    folder: Folder
    archive: Folder
    log: CommitLog
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    file_format: str = "parquet"

    def last_commit(self) -> dict[str, Any]:
        """Return the latest commit record, including its write metrics, or an empty dict before the first write."""
        return next(self.log.records(self.folder), {})

    def figures(self, *names: str) -> dict[str, Any]:
        """Return the named metrics from the latest commit."""
        record = self.last_commit()
        return {name: record[name] for name in names}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.last_commit())

    def next_number(self) -> int:
        """Return the next commit number, starting at 1."""
        return self.last_commit().get("number", 0) + 1

    def parts(self) -> list[str]:
        """Return the current data directories, relative to the table directory."""
        return self.last_commit().get("parts", [])

    def versions(self) -> list[str]:
        """Return all committed versions, including archived ones, oldest first."""
        return sorted(
            record["version"]
            for root in (self.archive, self.folder)
            for record in self.log.records(root)
        )

    def read(self) -> DataFrame | None:
        """Return the table's current rows, or None before the first write."""
        record = self.last_commit()
        return self._load(record, record["parts"]) if record else None

    def require(self) -> DataFrame:
        """Return the table's current rows, or raise `NoDataError` before the first write."""
        if (rows := self.read()) is None:
            raise NoDataError(f"nothing has been stored in {self.folder.path}")
        return rows

    def _data_in(self, part: str) -> Folder:
        return self.folder / part

    def _load(self, record: Mapping[str, Any], parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        reader = self.folder.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        if self.partition_by:
            reader = reader.option("basePath", self.folder.path)
        return (
            reader.schema(schema)
            .load([self._data_in(part).path for part in parts])
            .select(*schema.names)
        )

    def _write(self, rows: DataFrame, metrics: Mapping[str, Column]) -> dict[str, Any]:
        """Write `rows` to a new version directory and return its pending commit record."""
        number = self.next_number()
        version = f"{VERSION_PREFIX}{number:08d}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        if self.partition_by and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        observed_metrics = write_measured(
            rows, self._data_in(version), self.file_format, self.partition_by, metrics
        )
        return {
            **observed_metrics,
            "number": number,
            "version": version,
            "schema": rows.schema.jsonValue(),
        }

    def _commit(self, record: dict[str, Any], parts: list[str]) -> None:
        superseded = []
        if previous := self.last_commit():
            superseded = [
                *sorted(set(previous["parts"]) - set(parts)),
                f"{COMMITS_DIR}/{previous['version']}",
            ]
        self.log.add(
            Commit(self.folder, self.archive, {**record, "parts": parts}, superseded)
        )


class SnapshotTable(VersionedTable):
    """A table that is fully replaced on each write."""

    def publish(
        self,
        rows: DataFrame,
        require_rows: bool = False,
        with_csv: bool = False,
        check: Callable[[dict[str, Any]], None] | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Publish `rows` as the current version, archive the previous one, and return the stored rows.

        `require_rows` raises `NoDataError` instead of publishing an empty table. `with_csv` adds a CSV copy to
        the same version. `metrics` are aggregates to store in the commit record. `check` receives that record
        before the commit and can abort it by raising.
        """
        record = self._write(rows, metrics)
        if require_rows and not record["rows"]:
            raise NoDataError(f"no rows to publish to {self.folder.path}")
        if check:
            check(record)
        version = record["version"]
        written_df = self._load(record, [version])
        if with_csv:
            written_df.write.options(**FORMAT_OPTIONS["csv"]).csv(
                (self.folder / version / "csv").path
            )
        self._commit(record, [version])
        return written_df

    def publish_if_changed(self, rows: DataFrame, with_csv: bool = False) -> DataFrame:
        """Like `publish`, but skip the write if the current version contains the same rows in any order."""
        hash_expr = fingerprint(rows.schema)
        stored_hash = self.last_commit().get("fingerprint")
        stored_df = self.read()
        if (
            stored_hash
            and stored_df.columns == rows.columns
            and rows.agg(hash_expr).first()[0] == stored_hash
        ):
            return stored_df
        return self.publish(rows, with_csv=with_csv, fingerprint=hash_expr)

    def _data_in(self, part: str) -> Folder:
        return self.folder / part / "data"


class AppendTable(VersionedTable):
    """An append-only table. Write cost scales with the appended data, and stored rows are immutable."""

    def append(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append `rows` in one commit and return the row count (`rows`) and the aggregates in `metrics`."""
        record = self._write(rows, metrics)
        existing_parts = self.parts()
        if record["rows"] or not existing_parts:
            self._commit(record, [*existing_parts, record["version"]])
        return {name: record[name] for name in ("rows", *metrics)}

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it was the last one committed, which a restarted stream may replay."""
        if self.last_commit().get("batch_id") != batch_id:
            self.append(rows, batch_id=F.lit(batch_id))

    def read_range(self, values_df: DataFrame) -> DataFrame | None:
        """Return stored rows between the min and max of single-column `values_df`, or None before the first write.

        A load can only duplicate rows within its own range, so the rest of the history need not be scanned.
        """
        if (stored_df := self.read()) is None:
            return None
        ((name, dtype),) = values_df.dtypes
        # Collect the bounds as strings, because PySpark cannot pass a date before the year 1000 back to Spark.
        bounds = values_df.agg(
            F.min(name).cast("string"), F.max(name).cast("string")
        ).first()
        return stored_df.filter(
            F.col(name).between(*[F.lit(bound).cast(dtype) for bound in bounds])
        )

    def compact(self) -> None:
        """Compact the table into one part. Run this periodically on tables with many small appends."""
        if len(self.parts()) > 1:
            self.rewrite(self.read())

    def rewrite(self, rows: DataFrame) -> None:
        """Write `rows` as the table's only part and archive the others, preserving the last commit's metrics."""
        record = self._write(rows, {})
        self._commit(self.last_commit() | record, [record["version"]])


@dataclass
class ChangeLogTable(AppendTable):
    """A merge-on-read table that stores each batch's changed rows and exposes the latest row per key.

    The latest row is chosen by the `order` columns, then by batch ID. Write cost scales with the batch rather than
    the table size. Superseded rows are filtered out on read, and are removed by compaction once the table exceeds
    `max_parts` parts.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    max_parts: int = 50

    def update(self, changes_df: DataFrame, batch_id: int, **metrics: Column) -> None:
        """Append a batch of changed rows. Replays are idempotent because rows are deduplicated on read."""
        self.append(
            changes_df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")),
            **metrics,
        )
        if len(self.parts()) > self.max_parts:
            self.compact()

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None before the first write."""
        return self._current().drop("_batch_id") if self.exists() else None

    def compact(self) -> None:
        """Compact the table into one part, dropping superseded rows."""
        if len(self.parts()) > 1:
            self.rewrite(self._current())

    def _current(self) -> DataFrame:
        return keep_last(super().read(), self.keys, [*self.order, "_batch_id"])


class PartitionedTable(VersionedTable):
    """A table partitioned by one non-null column, with dynamic partition overwrite semantics."""

    def replace(
        self, rows: DataFrame, also_clear: Iterable[object] = (), **metrics: Column
    ) -> list[str]:
        """Overwrite the partitions present in `rows` in one commit and return their values as strings.

        Partitions listed in `also_clear` are replaced even if they have no incoming rows.
        """
        record = self._write(rows, metrics)
        version = record["version"]
        new_parts = [
            f"{version}/{name}"
            for name in (self.folder / version).names(f"{self.partition_by[0]}=")
        ]
        replaced_values = {
            *map(_parse_partition_value, new_parts),
            *map(str, also_clear),
        }
        if replaced_values or not self.exists():
            unchanged_parts = [
                part
                for part in self.parts()
                if _parse_partition_value(part) not in replaced_values
            ]
            self._commit(record, unchanged_parts + new_parts)
        return sorted(replaced_values)

    def slices(self, newer_than: str = "") -> list[str]:
        """Return the partition values as strings, optionally only those written after version `newer_than`."""
        return sorted(
            _parse_partition_value(part)
            for part in self.parts()
            if part.partition("/")[0] > newer_than
        )

    def read_slices(self, partition_values: Sequence[object]) -> DataFrame | None:
        """Read the given partitions without listing files in the others. Return None before the first write."""
        if not (record := self.last_commit()):
            return None
        requested = set(map(str, partition_values))
        return self._load(
            record,
            [
                part
                for part in record["parts"]
                if _parse_partition_value(part) in requested
            ],
        )

    def sharing_slices(self, rows: DataFrame) -> DataFrame | None:
        """Return the stored rows of the partitions present in `rows`, or None before the first write."""
        if not self.exists():
            return None
        return self.read_slices(
            [row[0] for row in rows.select(*self.partition_by).distinct().collect()]
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> list[str]:
        """Upsert `rows`, keeping the latest row per key according to `order_by`. Incoming rows win ties.

        A key must always map to the same partition. Only the partitions present in `rows` are rewritten.
        """
        candidates = rows.withColumn("_incoming", F.lit(True))
        if (stored_df := self.sharing_slices(rows)) is not None:
            candidates = stored_df.withColumn("_incoming", F.lit(False)).unionByName(
                candidates
            )
        return self.replace(
            keep_last(candidates, keys, [*order_by, "_incoming"]).drop("_incoming")
        )


def _parse_partition_value(part: str) -> str:
    return part.rpartition("=")[2]
