"""Load financial facts from curated earnings statements, overwriting each account's facts instead of appending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start
from groovelake.operators.joins import anti_join, union_by_name
from groovelake.providers.distro_a import SERVICE
from groovelake.runtime import run_concurrently
from groovelake.sinks.groups import STAMP, GroupedTable, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import IncrementalLoad
from groovelake.sinks.tables import SnapshotTable
from groovelake.warehouse import dimensions, facts

COLUMNS = [
    "account_id",
    "row_no",
    "source_file",
    "load_run",
    "transaction_date",
    "description",
    "amount",
    "country",
    "artist_name",
    "artist_id",
    "track_id",
]


def statement_facts(lake: Lake) -> GroupedTable:
    """Return the fact table with one transaction per statement line, overwritten per account."""
    return GroupedTable(
        lake, "warehouse/statement_transactions", partition_by=["month"]
    )


def profit_report(lake: Lake) -> SnapshotTable:
    """Return the per-account summary table of `statement_facts`: transaction count, revenue, expenses and net profit."""
    return lake.snapshot("warehouse/account_profit")


def load_statements(
    lake: Lake,
    statements: DataFrame,
    file_metadata: DataFrame,
    roster: DataFrame,
    load: IncrementalLoad,
) -> None:
    """Sync the facts and the profit report with the curated `statements`, writing only changed accounts.

    `file_metadata` holds each statement file's account and modification time. An account has changed if its lines
    differ or its file is newer. An empty statement deletes the account's facts; accounts with no file are untouched.
    Artists (on the roster or not) and tracks are upserted into the dimensions first, and all writes commit atomically.
    """
    latest_file_times = file_metadata.groupBy("account_id").agg(
        F.max(F.unix_micros("modified_at")).alias("sent")
    )
    fingerprints = compute_group_fingerprints(statements, ["account_id"]).join(
        latest_file_times, "account_id"
    )
    fingerprints = fingerprints.withColumn(STAMP, F.concat_ws("@", STAMP, "sent")).drop(
        "sent"
    )
    changed_accounts = statement_facts(lake).changed(
        fingerprints, or_empty=latest_file_times
    )
    if statement_facts(lake).is_current(changed_accounts):
        return
    lines = (
        statement_facts(lake)
        .rows_of(statements, changed_accounts)
        .withColumns({"distributor": F.lit(SERVICE), "line_id": F.col("row_no")})
    )
    variants = dimensions.get_line_variants(lines)
    with lake.all_or_nothing() as txn:
        mentions, *_ = run_concurrently(
            lake.spark,
            lambda: dimensions.extract_track_mentions(roster, variants),
            lambda: dimensions.load_artists(txn, roster, variants),
            lambda: dimensions.load_platforms(txn, variants),
        )
        dimensions.load_tracks(txn, mentions, per_artist=True)
        earnings = facts.earnings(lines, "row_no", "source_file")
        with_keys = facts.with_line_keys(
            txn, earnings, variants, roster, per_artist=True, listed_only=False
        )
        fact_df = with_keys.withColumns(
            {"load_run": F.lit(load.number), "month": month_start("transaction_date")}
        )
        statement_facts(txn).replace(
            changed_accounts,
            fact_df.select(*COLUMNS, "platform_id", "month"),
            **load.figures,
        )
        _refresh_profit(txn, changed_accounts)


def _refresh_profit(lake: Lake, accounts: DataFrame) -> None:
    metrics = {
        "transactions": F.count("*"),
        **facts.revenue_and_expense_aggs(),
        "net": F.sum("amount"),
    }
    by_account = statement_facts(lake).last_written().groupBy("account_id")
    profit = by_account.agg(*[metric.alias(name) for name, metric in metrics.items()])
    if (existing := profit_report(lake).read()) is not None:
        profit = union_by_name([anti_join(existing, accounts, ["account_id"]), profit])
    profit_report(lake).publish(profit)
