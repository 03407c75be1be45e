"""Metrics for provider login refresh attempts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import hours_between, utc_day
from groovelake.functions.numbers import finite_or_null, zero_if_null
from groovelake.functions.text import translate
from groovelake.operators.dedup import top_n_per_key
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

LOGIN_KEY = ["account_id", "service"]
RUN_ORDER = ["run_at", "run_id"]
# Exported metric name -> (source column in `login_status`, metric type, help text).
METRICS = {
    "login_attempts_total": ("attempts", "counter", "Attempts to renew a login."),
    "login_successes_total": ("successes", "counter", "Attempts that succeeded."),
    "login_failures_total": ("failures", "counter", "Attempts that failed."),
    "login_success_rate": (
        "recent_success_rate",
        "gauge",
        "Share of the recent attempts that succeeded.",
    ),
    "login_duration_seconds": (
        "recent_duration_seconds",
        "gauge",
        "Mean duration of the recent successes.",
    ),
    "login_cookie_age_days": (
        "cookie_age_days",
        "gauge",
        "Age of the cookie at the latest attempt that gave one.",
    ),
    "login_consecutive_failures": (
        "consecutive_failures",
        "gauge",
        "Failures since the last success.",
    ),
    "login_hours_since_success": (
        "hours_since_success",
        "gauge",
        "Hours since the last success.",
    ),
}


def success_aggregates() -> list[Column]:
    """Return aggregate expressions over runs for `attempts`, `successes` and `success_rate`."""
    attempts = F.count("*")
    successes = F.count_if("success")
    return [
        attempts.alias("attempts"),
        successes.alias("successes"),
        (successes / attempts).alias("success_rate"),
    ]


def success_duration() -> Column:
    """Return the duration of a successful run, or null for a failed run, whose duration is not meaningful."""
    return F.when(F.col("success"), finite_or_null("duration_seconds"))


def count_consecutive_failures(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `consecutive_failures` since the last success for each key that is currently failing.

    Comparing each failure with the aggregated last success avoids sorting all runs of a skewed key in a single task.
    """
    sort_key = F.struct(*RUN_ORDER)
    last_success_df = (
        runs_df.filter("success")
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("last_success"))
    )
    return (
        join_dimension(
            runs_df.filter(~F.col("success")), last_success_df, keys, spread_by="run_id"
        )
        .filter(F.isnull("last_success") | (sort_key > F.col("last_success")))
        .groupBy(*keys)
        .agg(F.count("*").alias("consecutive_failures"))
    )


def login_status(
    runs_df: DataFrame, keys: Sequence[str], as_of: datetime, recent_days: int
) -> DataFrame:
    """Aggregate runs per key: totals, consecutive failures, last success, and metrics for the last `recent_days`."""
    is_recent = F.col("run_at") > as_of - timedelta(days=recent_days)
    last_success_at = F.max(F.when(F.col("success"), F.col("run_at")))
    cookie_age = finite_or_null("cookie_age_days")
    history_aggs = {
        "attempts": F.count("*"),
        "successes": F.count_if("success"),
        "failures": F.count_if(~F.col("success")),
        "last_run_at": F.max("run_at"),
        "last_success_at": last_success_at,
    }
    gauge_aggs = {
        "hours_since_success": hours_between(last_success_at, as_of),
        "avg_duration_seconds": F.avg(success_duration()),
        "cookie_age_days": F.max_by(
            cookie_age, F.when(cookie_age.isNotNull(), F.struct(*RUN_ORDER))
        ),
        "recent_success_rate": F.avg(F.when(is_recent, F.col("success").cast("int"))),
        "recent_duration_seconds": F.avg(F.when(is_recent, success_duration())),
    }
    return (
        runs_df.groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in (history_aggs | gauge_aggs).items()])
        .join(count_consecutive_failures(runs_df, keys), list(keys), "left")
        .select(
            *keys,
            *history_aggs,
            zero_if_null("consecutive_failures").alias("consecutive_failures"),
            *gauge_aggs,
        )
    )


def refresh_service_status(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    recent_days: int = 7,
) -> DataFrame:
    """Publish login status per account and service: totals, consecutive failures, last success and recent metrics."""
    status_df = login_status(
        read_table(spark, data_dir, "refresh_runs"), LOGIN_KEY, as_of, recent_days
    )
    return Lake(spark, root).snapshot("health/logins").publish(status_df)


def refresh_metrics_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    recent_days: int = 7,
) -> DataFrame:
    """Return each service's login metrics across all accounts, and publish them in Prometheus text format.

    Metrics with no underlying data are omitted rather than exported as 0.
    """
    status_df = login_status(
        read_table(spark, data_dir, "refresh_runs"), ["service"], as_of, recent_days
    )
    samples_df = materialize(
        status_df.select(
            "service",
            *[
                F.col(spec[0]).cast("double").alias(name)
                for name, spec in METRICS.items()
            ],
        )
        .unpivot("service", list(METRICS), "metric", "value")
        .dropna(subset="value")
    )
    escaped_label = F.replace(
        F.regexp_replace("service", r'[\\"]', r"\\$0"), F.lit("\n"), F.lit(r"\n")
    )
    sample_line = F.format_string(
        '%s{service="%s"} %s', "metric", escaped_label, "value"
    ).alias("line")
    headers = {
        name: [f"# HELP {name} {help_text}", f"# TYPE {name} {metric_type}"]
        for name, (_, metric_type, help_text) in METRICS.items()
    }
    headers_df = (
        samples_df.select("metric")
        .distinct()
        .withColumn("line", F.explode(translate("metric", headers)))
    )
    text_df = (
        samples_df.select("metric", sample_line)
        .union(headers_df)
        .orderBy("metric", "line")
        .select("line")
    )
    Lake(spark, root).snapshot("health/login_metrics", "text").publish(text_df)
    return samples_df


def refresh_daily_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT, days: int = 30
) -> DataFrame:
    """Return each service's daily login success rate across accounts for the last `days` days."""
    runs_df = read_table(spark, data_dir, "refresh_runs").filter(
        F.col("run_at") > as_of - timedelta(days=days)
    )
    return runs_df.groupBy("service", utc_day("run_at").alias("run_date")).agg(
        *success_aggregates()
    )


def refresh_recent_history(
    spark: SparkSession, data_dir: str, attempts: int = 100
) -> DataFrame:
    """List the latest login attempts for each service, ranked newest first."""
    runs_df = read_table(spark, data_dir, "refresh_runs").drop("strategy")
    latest_df = top_n_per_key(
        runs_df, ["service"], [F.desc(name) for name in RUN_ORDER], attempts, "recency"
    )
    return latest_df.select("service", "recency", *runs_df.drop("service").columns)
