"""Data quality scores for accounts, ad campaigns and earnings statements."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.ads import PURCHASE_ACTION, sum_action_values
from groovelake.functions.hashing import row_hash
from groovelake.functions.numbers import count_true, zero_if_null, safe_divide, total
from groovelake.operators.joins import union_by_name
from groovelake.providers.ads_daily import get_latest_adset_days
from groovelake.quality.rules import is_plausible_payout
from groovelake.sources.tables import read_table

REQUIRED_COLUMNS = {
    "royalty_lines": (
        "sale_date",
        "store",
        "artist",
        "title",
        "isrc",
        "country",
        "quantity",
        "earnings_usd",
    ),
    "bank_entries": ("entry_date", "description", "amount"),
    "ad_days": ("stat_date", "campaign_name", "impressions", "clicks", "spend_usd"),
}
MIN_COMPLETENESS = Decimal("0.95")
MAX_DEVIATION = 0.05
MAX_REPORTING_DELAY_DAYS = 90
QUALITY_WEIGHTS = {
    "completeness": 0.25,
    "accuracy": 0.30,
    "consistency": 0.20,
    "timeliness": 0.15,
    "validity": 0.10,
}


def completeness(df: DataFrame, key: str, required_cols: Sequence[str]) -> DataFrame:
    """Compute the non-null rate of each required column per key, in a single aggregation."""

    def get_status(null_count: Column) -> Column:
        non_null_count = F.col("row_count") - null_count
        return F.when(
            non_null_count >= F.col("row_count") * MIN_COMPLETENESS, "PASS"
        ).otherwise("FAIL")

    return (
        df.groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(F.isnull(name)).alias(name) for name in required_cols]
        )
        .withColumn("most_nulls", F.array_max(F.array(*required_cols)))
        .unpivot(
            [key, "row_count", "most_nulls"],
            list(required_cols),
            "column_name",
            "null_count",
        )
        .select(
            key,
            "column_name",
            "row_count",
            "null_count",
            (1 - safe_divide("null_count", "row_count")).alias("completeness_rate"),
            get_status(F.col("null_count")).alias("status"),
            get_status(F.col("most_nulls")).alias("overall_status"),
        )
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-account completeness of the required columns in statements, bank entries and ad rows.

    A column passes if at least 95 percent of its values are not null, and an account's table passes if all of its
    required columns do. Blank strings count as populated.
    """
    return union_by_name(
        completeness(
            read_table(spark, data_dir, table_name), "account_id", required_cols
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, required_cols in REQUIRED_COLUMNS.items()
    )


def ad_metric_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign on whether its reported rates and purchases are consistent with its raw counts.

    The score is the fraction of three checks passed: reported cost per click and click-through rate are each within
    5 percent, on average, of the recomputed values, and no row has more purchases than clicks.
    """

    def avg_deviation(dividend: Column, divisor: str, reported_col: str) -> Column:
        rate = F.col(reported_col).cast("double")
        return F.avg(
            F.when(
                (F.col(divisor) > 0) & (rate > 0),
                F.abs(safe_divide(dividend, divisor) - rate) / rate,
            )
        )

    ad_days = read_table(spark, data_dir, "ad_days").withColumn(
        "purchases", sum_action_values(PURCHASE_ACTION)
    )
    checks = [
        F.col("cpc_deviation") < MAX_DEVIATION,
        F.col("ctr_deviation") < MAX_DEVIATION,
        F.col("excess_rows") == 0,
    ]
    return (
        get_latest_adset_days(ad_days)
        .groupBy("campaign_id")
        .agg(
            avg_deviation(F.col("spend_usd"), "clicks", "cpc").alias("cpc_deviation"),
            avg_deviation(100.0 * F.col("clicks"), "impressions", "ctr").alias(
                "ctr_deviation"
            ),
            F.count_if(F.col("purchases") > zero_if_null("clicks")).alias(
                "excess_rows"
            ),
        )
        .withColumn("score", count_true(checks) / len(checks))
    )


def statement_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five quality scores between 0 and 1, and their weighted sum, for each earnings statement.

    The scores are the fractions of lines that are complete, have a plausible payout per stream (accuracy), are not
    duplicates (consistency), were reported within 90 days (timeliness), and have no negative values (validity).
    """
    lines = read_table(spark, data_dir, "royalty_lines")
    statement_keys = ["account_id", "distributor", "reporting_date"]
    # Detect duplicate lines by a 128-bit hash to avoid shuffling the full rows.
    row_hashes = [
        row_hash(lines.drop("line_id", *statement_keys).schema, seed) for seed in (0, 1)
    ]
    checks = {
        "complete": F.isnotnull("sale_date")
        & F.isnotnull("store")
        & F.isnotnull("quantity"),
        "plausible": is_plausible_payout("quantity", "earnings_usd"),
        "timely": F.datediff("reporting_date", "sale_date").between(
            0, MAX_REPORTING_DELAY_DAYS
        ),
        "valid": (zero_if_null("quantity") >= 0) & (zero_if_null("earnings_usd") >= 0),
    }
    count = F.col("count")

    def pass_rate(check_name: str, eligible_count: Column = count) -> Column:
        return safe_divide(
            total(F.when(F.col(check_name), count)), F.sum(eligible_count)
        )

    return (
        lines.withColumns(checks)
        .groupBy(*statement_keys, *row_hashes, *checks)
        .count()
        .groupBy(*statement_keys)
        .agg(
            F.sum(count).alias("line_count"),
            pass_rate("complete").alias("completeness"),
            F.coalesce(
                pass_rate("plausible", F.when(F.isnotnull("plausible"), count)),
                F.lit(1.0),
            ).alias("accuracy"),
            (F.count("*") / F.sum(count)).alias("consistency"),
            pass_rate("timely").alias("timeliness"),
            pass_rate("valid").alias("validity"),
        )
        .withColumn(
            "quality_score",
            sum(weight * F.col(name) for name, weight in QUALITY_WEIGHTS.items()),
        )
    )
