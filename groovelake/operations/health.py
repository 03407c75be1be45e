"""Health scores and remediation actions for each account's services, based on freshness, logins and bottlenecks."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.dates import whole_days_between
from groovelake.functions.numbers import count_true, zero_if_null
from groovelake.functions.text import rank_in, translate
from groovelake.operations.freshness import (
    SERVICE_KEY,
    bottlenecks,
    get_file_arrivals,
    get_latest_arrivals,
    build_account_service_grid,
)
from groovelake.operators.joins import union_by_name
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables


class ServicePolicy(NamedTuple):
    """A service's priority (1 is highest), penalty weight in percent, and login lifetime in days."""

    priority: int
    weight: int
    login_days: int


SERVICE_POLICIES = {
    "distro_b": ServicePolicy(1, 150, 7),
    "audience": ServicePolicy(2, 120, 30),
    "video": ServicePolicy(2, 120, 30),
    "distro_a": ServicePolicy(3, 100, 30),
    "links": ServicePolicy(3, 100, 30),
    "ads": ServicePolicy(4, 80, 90),
}
# Age threshold in days -> points deducted when the latest landing file exceeds it.
AGE_PENALTIES = {14: 40, 7: 30, 3: 15, 1: 5}
LOGIN_PENALTIES = {"missing": 50, "expired": 30, "expiring": 10}
BOTTLENECK_PENALTY = 10
STALE_TOP_PRIORITY_PENALTY = 20
STALE_DAYS, AGEING_DAYS = 7, 3
EXPIRING_DAYS, LONG_EXPIRED_DAYS = 3, 7
HEALTHY_SCORE = 80
WARNING_SCORE = 60
CRITICAL_SCORE = 30
REMEDIATION_ACTIONS = (
    "cookie_refresh",
    "run_extractor",
    "fix_directory_mismatch",
    "run_cleaners",
)
URGENCY_LEVELS = ("critical", "high", "medium", "low")


def get_policy_setting(setting: str) -> Column:
    """Look up a `ServicePolicy` field for each row's service."""
    return translate(
        "service",
        {
            service: getattr(policy, setting)
            for service, policy in SERVICE_POLICIES.items()
        },
    )


def get_file_and_login_arrivals(files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Union the output of `get_file_arrivals` with successful logins, which populate `login_at`."""
    logins_df = runs_df.filter("success").select(
        *SERVICE_KEY, F.col("run_at").alias("arrived_at")
    )
    return union_by_name(
        [
            get_file_arrivals(files_df),
            logins_df.withColumn("login_at", F.col("arrived_at")),
        ]
    )


def get_service_states(files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the latest file arrival per location and the latest login for every account and service."""
    return build_account_service_grid(files_df).join(
        get_latest_arrivals(get_file_and_login_arrivals(files_df, runs_df)),
        SERVICE_KEY,
        "left",
    )


def score_service_health(states_df: DataFrame) -> DataFrame:
    """Compute the health score of each service state as of its `checked_at`.

    Adds one column per action in `REMEDIATION_ACTIONS`, holding its urgency or null if it is not needed.
    """
    landing_days = F.col("landing_days")
    days_left = F.col("login_days_left")
    bottleneck_kinds = [
        bottleneck.kind for bottleneck in bottlenecks(F.col("checked_at"))
    ]

    def apply_weight(points: Column) -> Column:
        return F.floor(zero_if_null(points) * get_policy_setting("weight") / 100)

    penalties = (
        apply_weight(
            F.coalesce(
                *[
                    F.when(landing_days > days, points)
                    for days, points in AGE_PENALTIES.items()
                ]
            )
        )
        + apply_weight(translate("login_status", LOGIN_PENALTIES))
        + apply_weight(BOTTLENECK_PENALTY * F.col("bottlenecks"))
        + zero_if_null(
            F.when(
                (F.col("priority") == 1) & (landing_days > STALE_DAYS),
                STALE_TOP_PRIORITY_PENALTY,
            )
        )
    )
    metrics_df = states_df.select(
        *SERVICE_KEY,
        "checked_at",
        get_policy_setting("priority").alias("priority"),
        whole_days_between("landing_at", "checked_at").alias("landing_days"),
        (
            get_policy_setting("login_days")
            - whole_days_between("login_at", "checked_at")
        ).alias("login_days_left"),
        F.array(*bottleneck_kinds).alias("blocked"),
        count_true(kind.isNotNull() for kind in bottleneck_kinds).alias("bottlenecks"),
    )
    login_status = (
        F.when(days_left.isNull(), "missing")
        .when(days_left < 0, "expired")
        .when(days_left <= EXPIRING_DAYS, "expiring")
        .otherwise("valid")
    )
    return metrics_df.withColumn("login_status", login_status).withColumns(
        {
            "health_score": F.greatest(100 - penalties, F.lit(0)).cast("int"),
            **_action_urgencies(),
        }
    )


def score_current_health(
    files_df: DataFrame, runs_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Score every account's services at a single check time, `as_of`."""
    return score_service_health(
        get_service_states(files_df, runs_df).withColumn("checked_at", F.lit(as_of))
    )


def score_health_history(
    files_df: DataFrame,
    runs_df: DataFrame,
    as_of: datetime,
    interval: timedelta,
    num_checks: int,
) -> DataFrame:
    """Score every service at each of the last `num_checks` check times, using only the data available at that time.

    Each arrival is bucketed into the earliest check that includes it and forward-filled with a running maximum, so
    files and logins are scanned once rather than once per check.
    """
    interval_micros = F.lit(interval // timedelta(microseconds=1)).cast("bigint")
    as_of_micros = F.unix_micros(F.lit(as_of))
    checks_ago = F.least(
        F.floor((as_of_micros - F.unix_micros("arrived_at")) / interval_micros),
        F.lit(num_checks - 1),
    )
    arrivals_df = (
        get_file_and_login_arrivals(files_df, runs_df)
        .filter(F.col("arrived_at") <= as_of)
        .withColumn("checks_ago", checks_ago)
    )
    keys = [*SERVICE_KEY, "checks_ago"]
    grid_df = build_account_service_grid(files_df).withColumn(
        "checks_ago", F.explode(F.sequence(F.lit(0), F.lit(num_checks - 1)))
    )
    running_window = Window.partitionBy(*SERVICE_KEY).orderBy(F.desc("checks_ago"))
    states_df = grid_df.join(
        get_latest_arrivals(arrivals_df, keys), keys, "left"
    ).select(
        *SERVICE_KEY,
        F.timestamp_micros(as_of_micros - F.col("checks_ago") * interval_micros).alias(
            "checked_at"
        ),
        *[
            F.max(name).over(running_window).alias(name)
            for name in arrivals_df.columns
            if name not in keys
        ],
    )
    return score_service_health(states_df)


def aggregate_account_health(scored_df: DataFrame) -> DataFrame:
    """Derive an overall status per account and check time from the mean score and the number of critical services."""
    avg_score = F.col("avg_health_score")
    critical_count = F.col("critical_services")
    urgent_action_count = count_true(
        F.col(action) != "low" for action in REMEDIATION_ACTIONS
    )
    status = (
        F.when((avg_score >= HEALTHY_SCORE) & (critical_count == 0), "HEALTHY")
        .when((avg_score >= WARNING_SCORE) | (critical_count <= 1), "WARNING")
        .when((avg_score >= CRITICAL_SCORE) | (critical_count <= 2), "CRITICAL")
        .otherwise("FAILED")
    )
    return (
        scored_df.groupBy("account_id", "checked_at")
        .agg(
            F.avg("health_score").alias("avg_health_score"),
            F.count_if(F.col("health_score") < WARNING_SCORE).alias(
                "critical_services"
            ),
            F.sum(urgent_action_count).alias("action_count"),
        )
        .withColumn("status", status)
    )


def service_health_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Score each account's services from 0 to 100 and publish the report as JSON.

    Points are deducted for stale landing data, a missing, expired or expiring login, and each bottleneck. Penalties
    are weighted more heavily for higher-priority services (see `SERVICE_POLICIES`).
    """
    score = F.col("health_score")
    status = (
        F.when(score >= HEALTHY_SCORE, "HEALTHY")
        .when(score >= WARNING_SCORE, "WARNING")
        .when(score >= CRITICAL_SCORE, "CRITICAL")
        .otherwise("FAILED")
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        "priority", score.desc(), "service"
    )
    report_df = score_current_health(
        *read_tables(spark, data_dir, "lake_files", "refresh_runs"), as_of
    ).select(
        *SERVICE_KEY,
        "priority",
        "landing_days",
        "login_status",
        "bottlenecks",
        score,
        status.alias("status"),
        F.row_number().over(rank_window).alias("report_rank"),
    )
    return Lake(spark, root).snapshot("health/services", "json").publish(report_df)


def account_health_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return each account's overall status, mean health score, and counts of critical services and urgent actions."""
    return aggregate_account_health(
        score_current_health(
            *read_tables(spark, data_dir, "lake_files", "refresh_runs"), as_of
        )
    )


def remediation_actions(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """List remediation actions for each account's stale, blocked or logged-out services, ranked by urgency.

    The actions are to refresh the login, run the extractor, run the cleaners, or move misplaced raw files. This job
    does not execute them.
    """
    scored_df = score_current_health(
        *read_tables(spark, data_dir, "lake_files", "refresh_runs"), as_of
    )
    urgency_window = Window.partitionBy("account_id").orderBy(
        rank_in("priority", URGENCY_LEVELS), "service", "action_type"
    )
    actions_df = scored_df.unpivot(
        SERVICE_KEY, list(REMEDIATION_ACTIONS), "action_type", "priority"
    ).dropna(subset="priority")
    return actions_df.withColumn("action_rank", F.row_number().over(urgency_window))


def health_daily_summary(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    every: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Publish the health checks for the 24 hours up to `as_of` and summarise them per account.

    `every` is the interval between checks, and each check uses only the files and logins available at that time. The
    summary counts unhealthy checks and urgent remediation actions, and includes the latest status.
    """
    files_df, runs_df = read_tables(spark, data_dir, "lake_files", "refresh_runs")
    checks_df = aggregate_account_health(
        score_health_history(
            files_df, runs_df, as_of, every, timedelta(days=1) // every
        )
    )
    history_df = Lake(spark, root).snapshot("health/checks").publish(checks_df)
    return history_df.groupBy("account_id").agg(
        F.count("*").alias("total_checks"),
        F.count_if(F.col("status").isin("CRITICAL", "FAILED")).alias(
            "critical_incidents"
        ),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.sum("action_count").alias("remediations"),
        F.max_by("status", "checked_at").alias("latest_status"),
        F.max_by("avg_health_score", "checked_at").alias("avg_health_score"),
    )


def _action_urgencies() -> dict[str, Column]:
    landing_days = F.col("landing_days")
    days_left = F.col("login_days_left")
    return {
        "cookie_refresh": F.when(days_left < -LONG_EXPIRED_DAYS, "critical").otherwise(
            translate(
                "login_status",
                {"missing": "high", "expired": "high", "expiring": "medium"},
            )
        ),
        "run_extractor": F.when(landing_days > STALE_DAYS, "high").when(
            landing_days > AGEING_DAYS, "low"
        ),
        "fix_directory_mismatch": F.when(
            F.array_contains("blocked", "wrong_location"), "critical"
        ),
        "run_cleaners": F.when(F.array_contains("blocked", "no_data"), "medium"),
    }
