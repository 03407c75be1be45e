"""Tables whose rows are replaced by group, for group keys whose cardinality is too high to partition by."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions.hashing import fingerprint
from groovelake.functions.numbers import total
from groovelake.operators.joins import anti_join, semi_join_wide, union_by_name
from groovelake.runtime import materialize, run_concurrently
from groovelake.sinks.lake import Lake

# Metadata columns stored in the index alongside each group's key.
STAMP = "stamp"
ROW_COUNT = "row_count"
PUBLICATION = "publication"
# Compaction rewrites every row, so this limit lets a table with few stale rows skip it for years of nightly runs.
MAX_PARTS = 1000


class GroupedTable:
    """A merge-on-read table: rows are appended with a `publication` number, and an index tracks each group's latest.

    Write cost scales with the changed data rather than the table size. Superseded rows are filtered out on read,
    and are archived by compaction once they outnumber the current ones.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self._lake = lake
        self._layout = (name, partition_by, rebalance)
        self.rows = lake.appending(f"{name}/rows", partition_by, rebalance)
        self.index = lake.snapshot(f"{name}/index")

    def read(self, groups: DataFrame | None = None) -> DataFrame | None:
        """Return the current rows, optionally filtered to `groups`, or None before the first write."""
        if (index := self.index.read()) is None:
            return None
        metrics = self.index.last_commit()
        keys = _get_key_columns(index)
        if groups is not None:
            index = index.join(groups, keys, "left_semi")
        elif metrics["stored_rows"] == metrics["current_rows"]:
            return self.rows.read().drop(PUBLICATION)
        return semi_join_wide(self.rows.read(), index, [*keys, PUBLICATION]).drop(
            PUBLICATION
        )

    def last_written(self) -> DataFrame:
        """Return the stored rows of the groups updated by the last write."""
        return (
            self.rows.read()
            .filter(F.col(PUBLICATION) == self.index.last_commit()["number"])
            .drop(PUBLICATION)
        )

    def changed(
        self, groups: DataFrame, or_empty: DataFrame | None = None
    ) -> DataFrame:
        """Return the `groups` (key columns, `stamp`, `row_count`) that are new or whose stamp differs from the index.

        A stored group whose key is in `or_empty` but not in `groups` is also returned, with a row count of zero.
        """
        index = self.index.read()
        keys = _get_key_columns(groups)
        if index is None:
            return groups
        if or_empty is not None:
            groups = materialize(groups)
            deleted_groups = index.join(or_empty.select(*keys), keys, "left_semi").join(
                groups, keys, "left_anti"
            )
            groups = union_by_name(
                [groups, deleted_groups.select(*keys, F.lit(0).alias(ROW_COUNT))]
            )
        return materialize(anti_join(groups, index, [*keys, STAMP]))

    def rows_of(self, rows: DataFrame, changed_groups: DataFrame) -> DataFrame:
        """Filter the incoming `rows` to those in `changed_groups`. Before the first write, return all of them."""
        return (
            semi_join_wide(rows, changed_groups, _get_key_columns(changed_groups))
            if self.index.exists()
            else rows
        )

    def is_current(self, changed_groups: DataFrame) -> bool:
        """Return whether the table exists and `changed_groups` is empty, meaning there is nothing to write."""
        return self.index.exists() and changed_groups.isEmpty()

    def replace(
        self, changed_groups: DataFrame, rows: DataFrame, **metrics: Column
    ) -> None:
        """Atomically replace the contents of `changed_groups` with `rows`, storing `metrics` in the index commit."""
        if self.is_current(changed_groups):
            return
        with self._lake.all_or_nothing() as lake:
            GroupedTable(lake, *self._layout)._write(changed_groups, rows, metrics)

    def _write(
        self, groups: DataFrame, rows: DataFrame, metrics: dict[str, Column]
    ) -> None:
        commit = self.index.last_commit()
        previous_index = self.index.read()
        version = F.lit(self.index.next_number())
        index, data = groups.withColumn(PUBLICATION, version), rows.withColumn(
            PUBLICATION, version
        )
        current_rows = stored_rows = total(ROW_COUNT)
        write_rows = self.rows.append
        if commit:
            unchanged = anti_join(previous_index, groups, _get_key_columns(groups))
            index = union_by_name([unchanged, index])
            if (
                commit["stored_rows"] > 2 * commit["current_rows"]
                or len(self.rows.parts()) >= MAX_PARTS
            ):
                data = union_by_name(
                    [
                        semi_join_wide(
                            self.rows.read(),
                            unchanged,
                            [*_get_key_columns(unchanged), PUBLICATION],
                        ),
                        data,
                    ]
                )
                write_rows = self.rows.rewrite
            else:
                stored_rows = (
                    total(F.when(F.col(PUBLICATION) == version, F.col(ROW_COUNT)))
                    + commit["stored_rows"]
                )
        run_concurrently(
            self._lake.spark,
            lambda: write_rows(data),
            lambda: self.index.publish(
                index, current_rows=current_rows, stored_rows=stored_rows, **metrics
            ),
        )


def compute_group_fingerprints(
    rows: DataFrame, keys: Sequence[str], is_data: Column | bool = True
) -> DataFrame:
    """Compute the content fingerprint (`stamp`) and row count of each group in `rows`. Keys must not be null.

    To clear a group, pass a placeholder row for which `is_data` is false.
    """
    return rows.groupBy(*keys).agg(
        fingerprint(rows.schema).alias(STAMP),
        F.count_if(F.lit(is_data)).alias(ROW_COUNT),
    )


def _get_key_columns(groups: DataFrame) -> list[str]:
    return [
        name for name in groups.columns if name not in (STAMP, ROW_COUNT, PUBLICATION)
    ]
