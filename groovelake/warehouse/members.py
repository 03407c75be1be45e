"""Upsert members into a dimension table while preserving all previously assigned surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.operators.joins import anti_join, apply_join_hint
from groovelake.operators.ranking import with_global_row_number
from groovelake.runtime import materialize
from groovelake.sinks.tables import SnapshotTable


def merge_members(
    table: SnapshotTable,
    source_df: DataFrame,
    natural_key: Sequence[str],
    key: str,
    fill: Sequence[str] = (),
    refresh: Sequence[str] = (),
    **metrics: Column,
) -> DataFrame:
    """Upsert `source_df` (one row per natural key, with a `load_run`) into `table` in a single commit.

    New members get surrogate keys in column `key`, after all existing keys and ordered by load run, then natural key.
    For existing members, non-null source values replace nulls in the `fill` columns (recording the run in
    `filled_run`) and overwrite the `refresh` columns. The write is skipped if nothing would change.
    `metrics` are stored with the commit. Returns the full dimension.
    """
    target_df = table.read()
    if target_df is not None:
        source_df = materialize(source_df)
        if _filter_new_or_changed(
            source_df, target_df, natural_key, fill, refresh
        ).isEmpty():
            return target_df
    last_key = table.last_commit().get("last_key") or 0
    members = with_global_row_number(
        anti_join(source_df, target_df, natural_key),
        ["load_run", *natural_key],
        key,
        last_key,
    )
    members = members.select(
        key, *source_df.columns, F.lit(None).cast("int").alias("filled_run")
    )
    if target_df is not None:
        source_values = source_df.select(
            *natural_key, F.struct("load_run", *fill, *refresh).alias("offer")
        )
        fill_runs = [
            F.when(
                F.isnull(name) & F.isnotnull(f"offer.{name}"), F.col("offer.load_run")
            )
            for name in fill
        ]
        updates = {
            **{name: F.coalesce(name, f"offer.{name}") for name in fill},
            **{name: F.coalesce(f"offer.{name}", name) for name in refresh},
            "filled_run": F.coalesce(*fill_runs, "filled_run"),
        }
        updated = target_df.join(
            apply_join_hint(source_values, target_df), list(natural_key), "left"
        ).withColumns(updates)
        members = members.unionByName(updated.drop("offer"))
    return table.publish(members, last_key=F.max(key), **metrics)


def _filter_new_or_changed(
    source_df: DataFrame,
    target_df: DataFrame,
    natural_key: Sequence[str],
    fill: Sequence[str],
    refresh: Sequence[str],
) -> DataFrame:
    """Return the source rows that would insert or update a member."""
    existing = target_df.select(F.struct("*").alias("known"))
    unchanged_conditions = [
        F.col(name).eqNullSafe(F.col(f"known.{name}")) for name in natural_key
    ]
    unchanged_conditions += [
        F.isnull(name) | F.isnotnull(f"known.{name}") for name in fill
    ]
    unchanged_conditions += [
        F.isnull(name) | (F.col(name) == F.col(f"known.{name}")) for name in refresh
    ]
    return source_df.join(
        apply_join_hint(existing, source_df), unchanged_conditions, "left_anti"
    )
