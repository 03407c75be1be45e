"""Consolidated report of operational issues across the lake."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import hours_between, whole_days_between
from groovelake.operations.freshness import SERVICE_KEY, freshness_severity
from groovelake.operations.health import get_policy_setting, get_service_states
from groovelake.operations.logs import log_error_report
from groovelake.operators.joins import union_by_name
from groovelake.settings import CAPTURED_AT, ZONES
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_tables

# Services whose data is fetched through a browser session, which should be refreshed well before it expires.
BROWSER_SERVICES = ("video", "audience", "distro_a", "distro_b")
LOGIN_AGE_WARNING_DAYS = 7


def find_service_issues(states_df: DataFrame, as_of: datetime) -> DataFrame:
    """Find stale zones, missing or old logins and split raw folders in the output of `get_service_states`."""

    def build_issue(
        issue_type: str,
        severity: Column,
        subject: str | None = None,
        metric: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(issue_type).alias("issue_type"),
            F.lit(subject).cast("string").alias("subject"),
            severity.alias("severity"),
            F.lit(metric).cast("double").alias("figure"),
        )

    hours_old = {zone: hours_between(f"{zone}_at", as_of) for zone in ZONES}
    login_age_days = whole_days_between("login_at", as_of)
    uses_browser = F.col("service").isin(*BROWSER_SERVICES)
    is_expired = login_age_days > get_policy_setting("login_days")
    is_ageing = login_age_days > LOGIN_AGE_WARNING_DAYS
    login_severity = F.when(uses_browser & is_expired, "critical").when(
        uses_browser & is_ageing, "warning"
    )
    candidates = F.array(
        *[
            build_issue("stale_data", freshness_severity(hours), zone, hours)
            for zone, hours in hours_old.items()
        ],
        build_issue(
            "missing_login", F.when(uses_browser & login_age_days.isNull(), "critical")
        ),
        build_issue("old_login", login_severity, metric=login_age_days),
        build_issue(
            "split_location",
            F.when(F.isnotnull("loose_at") & F.isnotnull("streams_at"), "warning"),
            "raw",
        ),
    )
    return states_df.select(*SERVICE_KEY, F.inline(candidates)).dropna(
        subset="severity"
    )


def lake_issue_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """List every account's stale zones, login problems, split folders and logged errors, each with a severity.

    `figure` is a zone's age in hours, a login's age in days, or a log file's error count. The report is published
    as JSON, and the counts of critical issues and warnings are logged for downstream alerting.
    """
    states_df = get_service_states(
        *read_tables(spark, data_dir, "lake_files", "refresh_runs")
    )
    log_issues_df = (
        log_error_report(spark, data_dir, as_of)
        .filter(F.col("error_count") > 0)
        .select(
            "account_id",
            F.lit("logged_errors").alias("issue_type"),
            F.col("log_file").alias("subject"),
            F.lit("notice").alias("severity"),
            F.col("error_count").cast("double").alias("figure"),
        )
    )
    lake = Lake(spark, root)
    table = lake.snapshot("health/issues", "json")
    severity_counts = {
        severity: F.count_if(F.col("severity") == severity)
        for severity in ("critical", "warning")
    }
    issues_df = table.publish(
        union_by_name([find_service_issues(states_df, as_of), log_issues_df]),
        **severity_counts,
    )
    lake.note("lake_issues", **table.figures(*severity_counts))
    return issues_df
