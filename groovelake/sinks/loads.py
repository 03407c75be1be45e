"""Incremental load planning: number a table's loads across runs and backfill only the missing history."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.operators.conform import split_by_cutoffs
from groovelake.sinks.tables import VersionedTable


class IncrementalLoad(NamedTuple):
    """A load's number, end cutoff (None for the last load), batch of rows, and cumulative rows up to the cutoff."""

    number: int
    until: date | None
    rows: DataFrame
    so_far: DataFrame

    @property
    def figures(self) -> dict[str, Column]:
        """The load number and watermark to store in the commit record, so the next run resumes after this load."""
        watermark = self.until and self.until.isoformat()
        return {
            "last_load": F.lit(self.number),
            "loaded_until": F.lit(watermark).cast("string"),
        }


def get_pending_loads(
    table: VersionedTable, df: DataFrame, time_col: str, cutoffs: Sequence[date] = ()
) -> list[IncrementalLoad]:
    """Split `df` into loads by `time_col` at the `cutoffs` (in ascending order) after the table's watermark.

    Once a table has caught up, no cutoffs remain, so every later run is a single load with the next number.
    """
    if record := table.last_commit():
        watermark = record.get("loaded_until")
        cutoffs = [
            cutoff
            for cutoff in cutoffs
            if watermark and cutoff > type(cutoff).fromisoformat(watermark)
        ]
    batches = zip([*cutoffs, None], split_by_cutoffs(df, time_col, cutoffs))
    return [
        IncrementalLoad(
            number,
            cutoff,
            batch_df,
            df.filter(F.col(time_col) < F.lit(cutoff)) if cutoff else df,
        )
        for number, (cutoff, batch_df) in enumerate(
            batches, record.get("last_load", record.get("number", 0)) + 1
        )
    ]
