"""Sales rollup tables, refreshed incrementally from new statement lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.analytics.sales import REVENUE_TYPE, sales_totals
from groovelake.functions.text import trim_to_null
from groovelake.operators.joins import anti_join_wide, union_by_name
from groovelake.operators.roster import with_roster_entry
from groovelake.runtime import materialize, run_concurrently
from groovelake.settings import SALES_ROLLUP_LOAD_CUTOFFS
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import IncrementalLoad, get_pending_loads
from groovelake.sinks.tables import AppendTable, ChangeLogTable
from groovelake.sources.tables import read_tables

SUMMARY_KEY = ["grain", "period_start", "dimension", "member"]
ROLLUP_GRAINS = ("week", "month", "quarter")


def sales_summary_table(lake: Lake) -> ChangeLogTable:
    """Return the sales summary table, which has one row per `SUMMARY_KEY`."""
    return lake.change_log("curated/sales_rollup", SUMMARY_KEY)


def processed_lines_table(lake: Lake) -> AppendTable:
    """Return the state table that tracks every `line_id` already included in the summary."""
    return lake.appending("state/sales_rollup_lines")


def aggregate_daily_sales(lines_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Aggregate daily sales by store, country and artist name variant in a single pass with one shuffle."""
    dimensions = {
        "total": F.lit(None),
        "store": F.col("store"),
        "country": F.col("country"),
        "artist": trim_to_null("artist"),
    }
    daily_df = (
        lines_df.select(
            "sale_date",
            "quantity",
            "earnings_usd",
            _unpivot(dimensions, "dimension", "member"),
        )
        .groupBy("sale_date", "dimension", "member")
        .agg(F.count("*").alias("line_count"), *sales_totals())
        .withColumn("artist", F.coalesce("member", F.lit("")))
    )
    roster_name = F.when(
        F.isnotnull("member") & (F.col("dimension") == "artist"), F.col("artist_name")
    )
    return (
        with_roster_entry(daily_df, roster_df)
        .withColumn("member", F.coalesce(roster_name, "member"))
        .select(*daily_df.columns[:-1])
    )


def refresh_summary(lake: Lake, load: IncrementalLoad, roster_df: DataFrame) -> None:
    """Merge a load's unprocessed lines that have a sale date into the summary, upserting only the affected rows."""
    dated_df = load.rows.dropna(subset="sale_date")
    new_lines_df = anti_join_wide(
        dated_df,
        processed_lines_table(lake).read_range(dated_df.select("line_id")),
        ["line_id"],
    )
    daily_df = materialize(aggregate_daily_sales(new_lines_df, roster_df))
    existing_df = sales_summary_table(lake).read()
    if existing_df is not None and daily_df.isEmpty():
        return
    period_starts = {
        "day": F.col("sale_date"),
        **{grain: F.trunc("sale_date", grain) for grain in ROLLUP_GRAINS},
    }
    periods_df = daily_df.select(
        "*",
        _unpivot(period_starts, "grain", "period_start"),
        F.lit(load.number).alias("last_run"),
    )
    if existing_df is not None:
        min_epoch_day = periods_df.agg(F.min(F.unix_date("period_start"))).first()[0]
        periods_df = union_by_name(
            [
                periods_df,
                existing_df.filter(
                    F.col("period_start") >= F.date_from_unix_date(F.lit(min_epoch_day))
                ),
            ]
        )
    merged_df = periods_df.groupBy(*SUMMARY_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("streams").alias("streams"),
        F.sum("revenue_usd").cast(REVENUE_TYPE).alias("revenue_usd"),
        F.max("last_run").alias("last_run"),
    )
    updates_df = merged_df.filter(F.col("last_run") == load.number)
    with lake.all_or_nothing() as transaction:
        run_concurrently(
            lake.spark,
            lambda: sales_summary_table(transaction).update(
                updates_df, load.number, **load.figures
            ),
            lambda: processed_lines_table(transaction).append(
                new_lines_df.select("line_id")
            ),
        )


def sales_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[date] = SALES_ROLLUP_LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh daily, weekly, monthly and quarterly sales by store, country and artist.

    Periods are based on the sale date, including for late-arriving sales, and weeks start on Monday.
    The refresh is idempotent: a redelivered line is never counted twice. `last_run` is the latest run
    that added a line to the row; `cutoffs` split the lines into runs by reporting date.
    """
    lines_df, roster_df = read_tables(spark, data_dir, "royalty_lines", "artist_roster")
    lake = Lake(spark, root)
    for load in get_pending_loads(
        sales_summary_table(lake), lines_df, "reporting_date", cutoffs
    ):
        refresh_summary(lake, load, roster_df)
    return sales_summary_table(lake).read()


def _unpivot(columns: dict[str, Column], label_col: str, value_col: str) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias(label_col), expr.alias(value_col))
                for name, expr in columns.items()
            ]
        )
    )
