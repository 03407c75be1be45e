"""Ten generic data quality checks for validating a dataset before promotion to the curated layer."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date
from groovelake.functions.hashing import fingerprint, row_hash
from groovelake.functions.numbers import total
from groovelake.functions.text import folded
from groovelake.operators.conform import missing_columns
from groovelake.operators.joins import union_by_name
from groovelake.operators.series import find_date_island_starts
from groovelake.quality.datasets import (
    AUDIENCE,
    STREAMING,
    TRANSACTIONS,
    VIDEO,
    DatasetContract,
)
from groovelake.quality.rules import (
    KNOWN_STORES,
    engagement_exceeds_views,
    is_plausible_payout,
)
from groovelake.runtime import materialize, run_concurrently
from groovelake.settings import CAPTURED_AT
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.tables import read_table

CHECKS = (
    "row_count",
    "column_completeness",
    "data_types",
    "primary_key",
    "date_continuity",
    "numeric_ranges",
    "references",
    "business_rules",
    "freshness",
    "content_hash",
)
HASH_SAMPLE_SIZE = 5


def validate(
    df: DataFrame,
    contract: DatasetContract,
    as_of: datetime,
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check in `CHECKS` with its `violations`, `warnings` and `detail`. Only violations fail it.

    `lookups` maps a column to a single-column DataFrame of its allowed lower-case values. Row-level checks
    share one scan; keys, dates and references are each reduced to distinct values first. The `content_hash`
    detail is the table's fingerprint and its five smallest row hashes, and is independent of row order.
    """
    result_dfs = [_run_row_checks(df, contract, as_of)]
    invalid_cols = {
        *missing_columns(df, contract.columns),
        *contract.mistyped_columns(df),
    }
    if contract.primary_key and invalid_cols.isdisjoint(contract.primary_key):
        duplicates_df = (
            df.groupBy(*contract.primary_key).count().filter(F.col("count") > 1)
        )
        result_dfs.append(
            duplicates_df.agg(
                _build_check_result("primary_key", violations=total("count"))
            )
        )
    for name in set(contract.of_kind("date")) - invalid_cols:
        islands_df = find_date_island_starts(
            df.select(_as_date(name).alias("day")), "day", contract.max_gap_days
        )
        result_dfs.append(
            islands_df.agg(
                _build_check_result(
                    "date_continuity", warnings=F.greatest(F.count("*") - 1, F.lit(0))
                )
            )
        )
    for name, lookup_df in (lookups or {}).items():
        if name not in invalid_cols:
            value_counts_df = (
                df.groupBy(name)
                .count()
                .dropna()
                .select(folded(name).alias("value"), "count")
            )
            unmatched_df = value_counts_df.join(
                lookup_df.toDF("value"), "value", "left_anti"
            )
            result_dfs.append(
                unmatched_df.agg(
                    _build_check_result("references", warnings=total("count"))
                )
            )
    return (
        union_by_name(result_dfs)
        .groupBy(F.lit(contract.name).alias("dataset"), "finding.check_name")
        .agg(
            (F.sum("finding.violations") == 0).alias("passed"),
            F.sum("finding.violations").alias("violations"),
            F.sum("finding.warnings").alias("warnings"),
            F.max("finding.detail").alias("detail"),
        )
    )


def publish_if_valid(
    lake: Lake,
    df: DataFrame,
    contract: DatasetContract,
    as_of: datetime,
    lookups: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Write the validation report, and publish `df` to `curated/<dataset>` only if every check passed."""
    report_df = lake.snapshot(f"validation/{contract.name}", "json").publish(
        validate(df, contract, as_of, lookups)
    )
    passed = report_df.filter(~F.col("passed")).isEmpty()
    if passed:
        lake.snapshot(f"curated/{contract.name}").publish_if_changed(df)
    return passed


def quarantine_table(lake: Lake, contract: DatasetContract) -> SnapshotTable:
    """Return the table of rows last rejected by `validate_and_quarantine`, each with its `failed_check`."""
    return lake.snapshot(f"quarantine/{contract.name}")


def validate_and_quarantine(
    lake: Lake, df: DataFrame, contract: DatasetContract, as_of: datetime
) -> DataFrame:
    """Return the rows that pass all row-level checks and write the rest to `quarantine_table`.

    The report for all ten checks is written to `validation/<dataset>`. Dataset-level failures, such as
    freshness, are reported there but do not quarantine any rows.
    """
    contract.require_schema(df)
    failed_checks = [
        F.when(cond, check)
        for check, conditions in _row_violation_conditions(df, contract).items()
        for cond in conditions
    ]
    flagged_df = df.withColumn(
        "failed_check", F.coalesce(*failed_checks, F.lit(None).cast("string"))
    )
    report_table = lake.snapshot(f"validation/{contract.name}", "json")
    run_concurrently(
        lake.spark,
        lambda: quarantine_table(lake, contract).publish_if_changed(
            flagged_df.dropna(subset="failed_check")
        ),
        lambda: report_table.publish_if_changed(
            materialize(validate(df, contract, as_of))
        ),
    )
    return flagged_df.filter(F.isnull("failed_check")).drop("failed_check")


def dataset_quality_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Run all ten checks on the uncleaned short-video, audience, statement and bank tables.

    Writes and returns one row per dataset and check. Violations fail a check; date gaps, unknown references and
    implausible payouts are only warnings.
    """
    artists_df = read_table(spark, data_dir, "artist_roster").select("alias")
    stores_df = spark.tvf.explode(F.lit(list(KNOWN_STORES)))
    statement_renames = {
        "sale_date": "date",
        "store": "platform",
        "quantity": "streams",
        "earnings_usd": "revenue",
    }
    datasets = (
        (VIDEO, "video_days", {"stat_date": "date"}, {"artist": artists_df}),
        (
            AUDIENCE,
            "audience_days",
            {"stat_date": "date", "artist": "artist_name"},
            {"artist_name": artists_df},
        ),
        (
            STREAMING,
            "royalty_lines",
            statement_renames,
            {"artist": artists_df, "platform": stores_df},
        ),
        (TRANSACTIONS, "bank_entries", {"entry_date": "date"}, {}),
    )
    report_df = union_by_name(
        validate(
            read_table(spark, data_dir, table).withColumnsRenamed(renames),
            contract,
            as_of,
            lookups,
        )
        for contract, table, renames, lookups in datasets
    )
    return (
        Lake(spark, root).snapshot("validation/input_tables", "json").publish(report_df)
    )


def _row_violation_conditions(
    df: DataFrame, contract: DatasetContract
) -> dict[str, list[Column]]:
    """Return the row-level violation conditions, keyed by check name."""
    missing = missing_columns(df, contract.columns)
    usable_cols = set(df.columns) - set(contract.mistyped_columns(df))
    date_cols = [name for name in contract.of_kind("date") if name in usable_cols]
    ranges = {
        name: bounds for name, bounds in contract.ranges.items() if name in usable_cols
    }
    non_nullable_cols = [
        name for name in contract.columns if name not in (*missing, *contract.nullable)
    ]
    return {
        "column_completeness": list(map(F.isnull, non_nullable_cols)),
        "data_types": [
            F.isnotnull(name) & _as_date(name).isNull() for name in date_cols
        ],
        "numeric_ranges": [
            (F.col(name) < low) | (F.col(name) > high)
            for name, (low, high) in ranges.items()
        ],
        "business_rules": (
            [engagement_exceeds_views()]
            if usable_cols >= {"video_views", "likes", "comments", "shares"}
            else []
        ),
    }


def _run_row_checks(
    df: DataFrame, contract: DatasetContract, as_of: datetime
) -> DataFrame:
    missing = missing_columns(df, contract.columns)
    mistyped = contract.mistyped_columns(df)
    usable_cols = set(df.columns) - set(mistyped)
    date_cols = [name for name in contract.of_kind("date") if name in usable_cols]
    nulls, invalid_dates, out_of_range, rule_violations = _row_violation_conditions(
        df, contract
    ).values()
    payout_warnings = (
        [~is_plausible_payout("streams", "revenue")]
        if usable_cols >= {"streams", "revenue"}
        else []
    )
    min_hashes_df = (
        df.select(row_hash(df.schema).alias("hash"))
        .orderBy("hash")
        .limit(HASH_SAMPLE_SIZE)
    )
    hash_samples = min_hashes_df.agg(
        F.sort_array(F.collect_list(F.lower(F.hex("hash"))))
    ).scalar()
    latest_date = F.array_max(
        F.array(
            F.lit(None).cast("date"), *[F.max(_as_date(name)) for name in date_cols]
        )
    )
    is_stale = (
        F.datediff(F.lit(as_of.date()), latest_date) > contract.max_staleness_days
    )
    results = F.array(
        *map(_build_check_result, CHECKS),
        _build_check_result(
            "row_count", violations=F.count("*") == 0, detail=F.count("*")
        ),
        _build_check_result(
            "column_completeness",
            _count_matches(nulls) + len(missing),
            detail=",".join(missing) or None,
        ),
        _build_check_result(
            "data_types",
            _count_matches(invalid_dates) + len(mistyped),
            detail=",".join(mistyped) or None,
        ),
        _build_check_result("numeric_ranges", _count_matches(out_of_range)),
        _build_check_result(
            "business_rules",
            _count_matches(rule_violations),
            warnings=_count_matches(payout_warnings),
        ),
        _build_check_result("freshness", is_stale.eqNullSafe(True), detail=latest_date),
        _build_check_result(
            "content_hash",
            detail=F.concat_ws(" ", fingerprint(df.schema), hash_samples),
        ),
    )
    return df.agg(results.alias("findings")).select(
        F.explode("findings").alias("finding")
    )


def _build_check_result(
    check: str,
    violations: Column | int = 0,
    warnings: Column | int = 0,
    detail: object = None,
) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(violations).cast("bigint").alias("violations"),
        F.lit(warnings).cast("bigint").alias("warnings"),
        F.lit(detail).cast("string").alias("detail"),
    ).alias("finding")


def _count_matches(conditions: list[Column]) -> Column:
    return reduce(add, map(F.count_if, conditions), F.lit(0))


def _as_date(name: str) -> Column:
    return parse_date(F.col(name).cast("string"))
