"""Data quality monitors that flag suspicious data without blocking loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.dates import parse_date
from groovelake.functions.hashing import row_hash
from groovelake.functions.metrics import engagement_rate, reactions
from groovelake.functions.numbers import zero_if_null, safe_divide, total
from groovelake.operators.dedup import top_n_per_key
from groovelake.operators.joins import union_by_name
from groovelake.operators.roster import with_artist_name
from groovelake.operators.series import date_gaps, trailing_days_window
from groovelake.providers.audience import get_latest_artist_days
from groovelake.providers.daily_feeds import DAY_KEY, get_latest_daily_records
from groovelake.quality.rules import KNOWN_STORES
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table, read_tables

NATURAL_KEYS = {
    "video_days": ("artist", "stat_date"),
    "audience_days": ("artist", "stat_date"),
    "ad_days": ("campaign_id", "adset_id", "stat_date"),
    "royalty_lines": ("account_id", "sale_date", "store", "artist", "title", "country"),
    "bank_entries": ("account_id", "entry_date", "description"),
}
# Ingestion metadata columns, excluded when comparing row content.
LINEAGE_COLUMNS = (
    "record_id",
    "line_id",
    "entry_id",
    "processed_at",
    "extracted_at",
    "source_file",
)
SEVERITIES = ["identical", "conflicting"]
KEY_SAMPLE_SIZE = 10


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], extra_group_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return one alert per duplicate key with the key as JSON, its row count, and whether the rows are identical.

    Only a hash of the non-key content is shuffled: rows are identical if the minimum and maximum hashes match.
    Streaming callers pass an event-time window in `extra_group_cols` so Spark can evict state for old keys.
    """
    content_hash = row_hash(df.drop(*key_cols, *LINEAGE_COLUMNS).schema)
    severity = F.when(
        F.min(content_hash) == F.max(content_hash), "identical"
    ).otherwise("conflicting")
    return (
        df.groupBy(*key_cols, *extra_group_cols)
        .agg(severity.alias("severity"), F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"}).alias(
                "natural_key"
            ),
            "severity",
            "row_count",
        )
    )


def duplicate_key_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count duplicate natural keys per table, distinguishing identical rows from conflicting versions.

    Every duplicate key is stored as an alert, and each table's top ten keys by row count are reported as samples.
    """
    lake = Lake(spark, root)
    alerts_df = lake.snapshot("validation/duplicate_keys").publish(
        union_by_name(
            find_duplicate_keys(read_table(spark, data_dir, name), key_cols).withColumn(
                "table_name", F.lit(name)
            )
            for name, key_cols in NATURAL_KEYS.items()
        )
    )
    sort_order = [F.desc("row_count"), "natural_key"]
    lake.report(
        "duplicate_key_samples",
        top_n_per_key(
            alerts_df, ["table_name"], sort_order, KEY_SAMPLE_SIZE, "sample_no"
        ),
    )
    table_severities_df = (
        spark.tvf.explode(F.lit(list(NATURAL_KEYS)))
        .toDF("table_name")
        .withColumn("severity", F.explode(F.lit(SEVERITIES)))
    )
    return (
        union_by_name([table_severities_df, alerts_df])
        .groupBy("table_name", "severity")
        .agg(
            F.count("row_count").alias("alerts"),
            total("row_count").alias("duplicate_rows"),
            zero_if_null(F.max("row_count")).alias("largest_group"),
        )
    )


def date_gap_report(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """List the gaps in each artist's short-video, audience and sales time series.

    A gap means consecutive dates are more than `max_gap_days` days apart, and usually indicates an extractor
    outage. Periods before the first date and after the last date are not counted.
    """
    date_columns = {
        "video_days": parse_date("stat_date"),
        "audience_days": parse_date("stat_date"),
        "royalty_lines": F.col("sale_date"),
    }
    dates_df = union_by_name(
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "artist", date_col.alias("day")
        )
        for name, date_col in date_columns.items()
    )
    artist_dates_df = with_artist_name(
        dates_df.distinct(), read_table(spark, data_dir, "artist_roster")
    )
    series_key = ["table_name", "artist_name"]
    return date_gaps(
        artist_dates_df.select(*series_key, "day").distinct(),
        series_key,
        "day",
        max_gap_days,
    )


def unknown_reference_report(
    spark: SparkSession, data_dir: str, stores: Sequence[str] = KNOWN_STORES
) -> DataFrame:
    """List the artists, stores and campaigns that are missing from reference data, in their original spelling.

    Each value includes its row count, to help prioritize additions to the roster.
    """

    def count_values(table: str, name: str) -> DataFrame:
        counts_df = (
            read_table(spark, data_dir, table).dropna(subset=name).groupBy(name).count()
        )
        return counts_df.select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("unknown_value"),
            F.col("count").alias("row_count"),
        )

    roster_df, ad_days_df = read_tables(spark, data_dir, "artist_roster", "ad_days")
    value = F.col("unknown_value")
    artists_df = union_by_name(
        count_values(table, "artist")
        for table in ("royalty_lines", "video_days", "audience_days", "promo_links")
    )
    campaigns_df = (
        ad_days_df.select("campaign_id")
        .distinct()
        .select(F.col("campaign_id").cast("string").alias("known"))
    )
    return union_by_name(
        [
            artists_df.join(
                roster_df, F.lower(F.trim(value)) == roster_df["alias"], "left_anti"
            ),
            count_values("royalty_lines", "store").filter(
                ~F.lower(value).isin(*stores)
            ),
            count_values("promo_links", "campaign_id").join(
                campaigns_df, value == F.col("known"), "left_anti"
            ),
        ]
    )


def engagement_outliers(
    spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """List daily short-video records with implausibly high engagement, and log the feed's duplicate and null counts.

    Only the latest version of each record is checked for outliers. It is listed if reactions per view exceed
    `threshold`, and flagged `impossible` if views are positive and reactions exceed them.
    """
    daily_df = read_table(spark, data_dir, "video_days")
    views = zero_if_null("video_views")
    engagement_df = get_latest_daily_records(daily_df).select(
        *DAY_KEY,
        "record_id",
        views.alias("video_views"),
        reactions().alias("reactions"),
        engagement_rate().alias("engagement_rate"),
        ((views > 0) & (reactions() > views)).alias("impossible"),
    )
    row_count = F.col("count")
    metrics_df = (
        daily_df.groupBy(*daily_df.columns)
        .count()
        .agg(
            total(row_count - 1).alias("duplicate_rows"),
            *[
                total(F.when(F.isnull(name), row_count)).alias(f"missing_{name}")
                for name in daily_df.columns
            ],
        )
    )
    lake = Lake(spark, root)
    table = lake.snapshot("validation/engagement_outliers")
    outliers_df, metrics = run_concurrently(
        spark,
        lambda: table.publish(
            engagement_df.filter(F.col("engagement_rate") > threshold)
        ),
        metrics_df.first,
    )
    lake.note(
        "video_feed_flaws", outliers=table.last_commit()["rows"], **metrics.asDict()
    )
    return outliers_df


def audience_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    min_days: int = 14,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Detect anomalies in each artist's daily streams using a rolling z-score.

    Each day is compared with the mean and standard deviation of the preceding `baseline_days`, of which at least
    `min_days` must have data. Data for later days never changes an alert.
    """
    daily_df = get_latest_artist_days(
        *read_tables(spark, data_dir, "audience_days", "artist_roster")
    )
    baseline_window = trailing_days_window(
        ["artist_name"], "stat_date", baseline_days, include_today=False
    )
    return (
        daily_df.select(
            "artist_name",
            "stat_date",
            "streams",
            F.count("*").over(baseline_window).alias("baseline_days"),
            F.avg("streams").over(baseline_window).alias("baseline_mean"),
            F.stddev_samp("streams").over(baseline_window).alias("baseline_std"),
        ).withColumn(
            "z_score",
            safe_divide(F.col("streams") - F.col("baseline_mean"), "baseline_std"),
        )
        # Round so floating-point error does not trigger an alert for a score exactly at the threshold.
        .filter(
            (F.col("baseline_days") >= min_days)
            & (F.round(F.abs("z_score"), 12) > max_z_score)
        )
    )
