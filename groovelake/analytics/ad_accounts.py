"""Reports on ad account structure, built from the account dumps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.numbers import total
from groovelake.providers.ads_dumps import read_dump_objects
from groovelake.sources.tables import read_table


def ad_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's campaigns, ad sets and ads by status, and rank statuses by descending count.

    Objects are deduplicated across dumps, keeping the status from the first dump.
    """
    objects = read_dump_objects(
        read_table(spark, data_dir, "lake_files"), "campaign", "adset", "ad"
    )
    rank_window = Window.partitionBy("account_id", "entity_level").orderBy(
        F.desc("entities"), F.asc_nulls_last("status")
    )
    return (
        objects.groupBy("account_id", F.col("kind").alias("entity_level"), "status")
        .agg(F.count("*").alias("entities"))
        .withColumn("status_rank", F.row_number().over(rank_window))
    )


def ad_spend_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, child count and spend of every campaign and ad set.

    Each object is exploded into rows keyed by its related campaign and ad set, then aggregated once.
    This avoids a join, whose fan-out would multiply spend by the number of ads.
    """
    objects = read_dump_objects(
        read_table(spark, data_dir, "lake_files"), "campaign", "adset", "ad", "insight"
    )
    kind = F.col("kind")

    def entity_key(level: str, child: str) -> Column:
        entity_id = F.when(kind == level, F.col("id")).when(
            kind.isin(child, "insight"), F.col(f"{level}_id")
        )
        return F.struct(
            F.lit(level).alias("entity_level"), entity_id.alias("entity_id")
        )

    is_entity = kind == F.col("entity_level")
    is_insight = kind == "insight"
    return (
        objects.select(
            "*",
            F.inline(
                F.array(
                    entity_key("campaign", child="adset"),
                    entity_key("adset", child="ad"),
                )
            ),
        )
        .dropna(subset="entity_id")
        .groupBy("account_id", "entity_level", "entity_id")
        .agg(
            F.bool_or(is_entity | is_insight).alias("exists"),
            F.max(F.when(is_entity, F.col("name"))).alias("entity_name"),
            F.count_if(~is_entity & ~is_insight).alias("children"),
            F.count_if(is_insight).alias("insight_rows"),
            total(F.when(is_insight, F.col("spend"))).alias("total_spend"),
        )
        .filter(F.col("exists"))
        .drop("exists")
    )


def campaign_insight_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's name, objective and daily metrics, or one row with null metrics if it has no insights."""
    files = read_table(spark, data_dir, "lake_files")
    campaigns = read_dump_objects(files, "campaign").select(
        "account_id",
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        "objective",
    )
    daily_insights = (
        read_dump_objects(files, "insight")
        .groupBy("account_id", "campaign_id", "date_start")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("impressions", "clicks", "spend", "reach")
            ]
        )
    )
    return campaigns.join(daily_insights, ["account_id", "campaign_id"], "left")
