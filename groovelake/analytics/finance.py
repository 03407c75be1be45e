"""Revenue, expense and payout reports per account. Amounts are summed as decimals, so totals are exact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.dates import month_start
from groovelake.functions.numbers import zero_if_null, relative_change, total
from groovelake.operators.joins import as_of_join, union_by_name
from groovelake.operators.series import lag_months
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table, read_tables
from groovelake.warehouse.facts import (
    BANK_DEFAULTS,
    revenue_and_expense_aggs,
    transactions,
)

PAYOUT_CATEGORY = "Royalty Payout"


def aggregate_monthly_revenue(royalties: DataFrame, group_col: str) -> DataFrame:
    """Aggregate gross `revenue_usd` by `group_col` and sale month."""
    dated_sales = royalties.dropna(subset="sale_date")
    return dated_sales.groupBy(
        group_col, month_start("sale_date").alias("month_start")
    ).agg(total("earnings_usd").alias("revenue_usd"))


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, expenses and net income per account and currency, without currency conversion.

    Positive statement lines and bank entries are revenue; negative ones are expenses. A royalty is therefore
    counted twice, when earned and when paid out; `payout_reconciliation` reconciles the two.
    """
    ledger = transactions(
        *read_tables(spark, data_dir, "royalty_lines", "bank_entries")
    )
    return ledger.groupBy("account_id", "currency").agg(
        F.count("*").alias("transactions"),
        *[expr.alias(name) for name, expr in revenue_and_expense_aggs().items()],
        F.sum("amount").alias("net"),
    )


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile statement earnings with bank payouts per account and month, with a running balance.

    Earnings are net of fees and grouped by statement month. Only posted USD payouts are included.
    A negative balance means that cumulative payouts exceed cumulative earnings.
    """
    royalties, bank_entries = read_tables(
        spark, data_dir, "royalty_lines", "bank_entries"
    )
    earnings = royalties.select(
        "account_id",
        month_start("reporting_date").alias("month_start"),
        (zero_if_null("earnings_usd") - zero_if_null("fee_usd")).alias("earned_usd"),
    )
    payouts = (
        bank_entries.fillna(BANK_DEFAULTS)
        .filter(
            (F.col("category") == PAYOUT_CATEGORY)
            & (F.col("currency") == "USD")
            & (F.col("status") == "Posted")
        )
        .select(
            "account_id",
            month_start("entry_date").alias("month_start"),
            F.col("amount").alias("paid_usd"),
        )
    )
    money_type = "decimal(30,6)"
    balance = F.sum(F.col("earned_usd") - F.col("paid_usd"))
    return (
        union_by_name([earnings, payouts])
        .dropna(subset="month_start")
        .groupBy("account_id", "month_start")
        .agg(
            *[
                total(name).cast(money_type).alias(name)
                for name in ("earned_usd", "paid_usd")
            ]
        )
        .withColumn(
            "balance_usd",
            balance.over(Window.partitionBy("account_id").orderBy("month_start")).cast(
                money_type
            ),
        )
        .withColumn("overpaid", F.col("balance_usd") < 0)
    )


def convert_to_usd(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `amount_usd`, the exchange rate as of each entry's date, and the conversion `outcome`."""
    valid_rates = rates.dropna(subset="usd_rate").filter(F.col("currency") != "USD")
    entries_with_rates = as_of_join(
        entries,
        valid_rates,
        "currency",
        "entry_date",
        "rate_date",
        spread_by="entry_id",
    )
    outcome = (
        F.when(F.isnull("amount") | F.isnull("currency"), "incomplete")
        .when(F.col("currency") == "USD", "usd")
        .when(F.isnull("usd_rate"), "no_rate")
        .otherwise("converted")
    )
    amount_usd = F.when(F.col("currency") == "USD", F.col("amount")).otherwise(
        F.col("amount") * F.col("usd_rate")
    )
    rate_columns = {
        name: F.when(F.isnotnull("amount"), F.col(name))
        for name in ("rate_date", "usd_rate")
    }
    return entries_with_rates.withColumns(
        {"outcome": outcome, **rate_columns, "amount_usd": amount_usd}
    )


def bank_currency_conversion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert bank entries to USD and write those with no exchange rate to a reject table.

    Each entry uses the latest rate on or before its date, so weekends use Friday's rate. Undated entries use the
    latest available rate. All entries are returned, with the conversion status in `outcome`.
    """
    entries = convert_to_usd(*read_tables(spark, data_dir, "bank_entries", "fx_rates"))
    lake = Lake(spark, root)
    converted = lake.snapshot("curated/bank_entries_usd").publish(entries)
    lake.report(
        "bank_entries_without_rate", converted.filter(F.col("outcome") == "no_rate")
    )
    return converted.select(
        "entry_id",
        "amount",
        "currency",
        "outcome",
        "rate_date",
        "usd_rate",
        "amount_usd",
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per account.

    A comparison month without sales is treated as 0 after the account's first sale and as null before it.
    """

    def lag_revenue(months: int) -> Column:
        first_month = F.min("month_start").over(Window.partitionBy("account_id"))
        revenue = zero_if_null(
            lag_months("revenue_usd", ["account_id"], "month_start", months)
        )
        return F.when(F.add_months("month_start", -months) >= first_month, revenue)

    return (
        aggregate_monthly_revenue(
            read_table(spark, data_dir, "royalty_lines"), "account_id"
        )
        .withColumns(
            {"previous_month_usd": lag_revenue(1), "previous_year_usd": lag_revenue(12)}
        )
        .withColumn("mom_growth", relative_change("revenue_usd", "previous_month_usd"))
        .withColumn("yoy_growth", relative_change("revenue_usd", "previous_year_usd"))
    )
