"""Post-load validation of the star schema's unique, foreign key and check constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.numbers import sum_columns
from groovelake.operators.joins import union_by_name
from groovelake.plans.warehouse_run import get_or_load_warehouse
from groovelake.sinks.lake import Lake
from groovelake.warehouse.schema import REFERENCED_TABLES, TABLES

RULE_KEY = ["table_name", "rule"]


def value_rules() -> dict[tuple[str, str], Column]:
    """Return the check constraints, keyed by table and rule name. Nulls do not count as violations."""
    return {
        ("campaigns", "ends_after_start"): F.col("end_date") >= F.col("start_date"),
        ("financial_transactions", "in_dollars"): F.col("currency") == "USD",
        ("streaming_performance", "streams_not_negative"): F.col("streams") >= 0,
        ("social_media_performance", "engagement_within_bounds"): F.col(
            "engagement_rate"
        ).between(0, 1),
    }


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violating rows (`violations`) for each rule of each warehouse table."""
    rules = [(name, "unique_key") for name in TABLES] + list(value_rules())
    rules += [
        (name, _foreign_key_rule_name(key))
        for name, table in TABLES.items()
        for key in table.references
    ]
    rules_df = tables["artists"].sparkSession.tvf.inline(
        F.array(*[F.struct(*_rule_label_columns(*rule)) for rule in rules])
    )
    violation_dfs = [
        tables[name]
        .filter(~condition)
        .select(*_rule_label_columns(name, rule), F.lit(1).alias("violations"))
        for (name, rule), condition in value_rules().items()
    ]
    return (
        union_by_name(
            [
                rules_df,
                _count_duplicate_keys(tables),
                _count_orphaned_references(tables),
                *violation_dfs,
            ]
        )
        .groupBy(*RULE_KEY)
        .agg(*sum_columns("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def warehouse_integrity_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check the warehouse for duplicate keys, orphaned foreign keys and business rule violations.

    Loads the warehouse first if it does not exist in the lake yet.
    """
    return check_constraints(get_or_load_warehouse(Lake(spark, root), data_dir))


def _count_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys_df = union_by_name(
        tables[name].select(
            *_rule_label_columns(name, "unique_key"),
            F.to_json(F.struct(*table.key)).alias("key"),
        )
        for name, table in TABLES.items()
    )
    return (
        keys_df.groupBy(*RULE_KEY, "key")
        .agg(F.count("*").alias("violations"))
        .filter(F.col("violations") > 1)
        .drop("key")
    )


def _count_orphaned_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned foreign keys, aggregating before the join so a hot key is looked up once per table."""
    foreign_keys_df = union_by_name(
        tables[name].select(
            *_rule_label_columns(name, _foreign_key_rule_name(key)),
            F.col(key).alias("value"),
        )
        for name, table in TABLES.items()
        for key in table.references
    )
    parent_keys_df = union_by_name(
        tables[name].select(
            F.lit(_foreign_key_rule_name(key)).alias("rule"), F.col(key).alias("value")
        )
        for key, name in REFERENCED_TABLES.items()
    )
    counts_df = (
        foreign_keys_df.dropna(subset="value")
        .groupBy(*RULE_KEY, "value")
        .agg(F.count("*").alias("violations"))
    )
    return counts_df.join(parent_keys_df, ["rule", "value"], "left_anti").drop("value")


def _foreign_key_rule_name(key: str) -> str:
    return f"known_{key}"


def _rule_label_columns(table: str, rule: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule")]
