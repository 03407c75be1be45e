"""Daily campaign metrics from the ads API, which sends revised versions of past days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.ads import (
    STANDARD_EVENTS,
    sum_action_values,
    events,
    events_to_json,
    is_active,
)
from groovelake.functions.dates import parse_date
from groovelake.functions.numbers import (
    zero_if_null,
    parse_double,
    parse_truncated,
    rounded_percent,
    rounded_ratio,
    total,
)
from groovelake.functions.text import translate
from groovelake.functions.variants import is_json_integer, json_object_members
from groovelake.operators.dedup import keep_last
from groovelake.runtime import cached, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.delimited import read_delimited
from groovelake.sources.documents import with_parsed_json
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files
from groovelake.sources.tables import read_table

AMOUNTS = ["reach", "cpc", "spend_usd"]
COUNTS = ["clicks", "impressions"]
EXPORT_SCHEMA = {
    "date_text": Field("date"),
    **{
        name: Field(name)
        for name in (
            "campaign_id",
            "campaign_name",
            "adset_id",
            "pixel_events",
            "is_active",
        )
    },
    **{name: Field(name, parse_double) for name in AMOUNTS},
    **{name: Field(name, parse_truncated) for name in COUNTS},
}
RECORD_ID_COLUMNS = [
    "file_id",
    "row_no",
    "account_id",
    "date_text",
    "campaign_id",
    "campaign_name",
    "adset_id",
]
DATA_SOURCE = "ads_daily_export"
API_VERSION = "v18.0"

ADSET_DAY_KEY = ["campaign_id", "adset_id", "stat_date"]
CAMPAIGN_DAY_KEY = ["campaign_id", "stat_date"]
EXTRACTION_ORDER = ["extracted_at", "record_id"]
MEASURES = {
    "reach": "bigint",
    "impressions": "bigint",
    "clicks": "bigint",
    "spend_usd": "decimal(12,2)",
    "cpc": "decimal(12,4)",
}
LOG_LOOKBACK_DAYS = 28


def raw_table(lake: Lake) -> SnapshotTable:
    """Return the raw table of daily exports, stored as nested JSON Lines records."""
    return lake.snapshot("raw/ads_daily", "json")


def get_latest_adset_days(ad_days: DataFrame) -> DataFrame:
    """Return the latest row per campaign, ad set and date, dropping rows without a date."""
    return keep_last(
        ad_days.dropna(subset="stat_date"), ADSET_DAY_KEY, EXTRACTION_ORDER
    )


def get_latest_campaign_days(ad_days: DataFrame) -> DataFrame:
    """Return the single latest row per campaign and date, regardless of ad set."""
    return keep_last(
        ad_days.dropna(subset="stat_date"), CAMPAIGN_DAY_KEY, EXTRACTION_ORDER
    )


def build_raw_records(export_rows: DataFrame) -> DataFrame:
    """Convert export rows to nested raw records. `pixel_events` is empty unless all its values are integers."""
    event_counts = F.try_variant_get("pixel_events", "$", "map<string,bigint>")
    all_integers = F.forall(
        F.map_values(json_object_members("pixel_events")),
        lambda count: is_json_integer(count),
    )
    return with_parsed_json(
        export_rows.fillna(0, AMOUNTS), "pixel_events", "pixel_events"
    ).select(
        *RECORD_ID_COLUMNS,
        F.struct(*AMOUNTS, *COUNTS).alias("metrics"),
        F.coalesce(F.when(all_integers, event_counts), F.create_map()).alias(
            "pixel_events"
        ),
        F.lower("is_active").eqNullSafe("true").alias("is_active"),
        F.col("file_name").alias("source_file"),
        "modified_at",
        F.now().alias("extracted_at"),
        F.lit(DATA_SOURCE).alias("data_source"),
        F.lit(API_VERSION).alias("api_version"),
    )


def ads_daily_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest daily campaign exports into the raw zone as nested JSON Lines, and return the flattened records.

    Rows whose clicks or impressions cannot be parsed are rejected and reported.
    """
    exports = filter_files(
        read_table(spark, data_dir, "lake_files"),
        "landing",
        "ads",
        "campaign_daily_*.csv",
    )
    has_valid_counts = F.isnotnull("clicks") & F.isnotnull("impressions")
    lake = Lake(spark, root)
    with cached(read_delimited(exports, EXPORT_SCHEMA).drop("header")) as export_rows:
        rejected = export_rows.filter(~has_valid_counts).select(
            "file_id", "file_name", "row_no", *EXPORT_SCHEMA
        )
        raw, _ = run_concurrently(
            spark,
            lambda: raw_table(lake).publish(
                build_raw_records(export_rows.filter(has_valid_counts))
            ),
            lambda: lake.report("ads_rejected_rows", rejected),
        )
    event_total = F.aggregate(
        F.map_values("pixel_events"),
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, x),
    )
    return raw.select(
        *RECORD_ID_COLUMNS,
        "metrics.*",
        "is_active",
        F.size("pixel_events").cast("bigint").alias("event_kinds"),
        event_total.alias("event_total"),
    )


def flatten_raw_records(records: DataFrame) -> DataFrame:
    """Flatten nested raw records to the API row schema, so that exports can share the downstream transformations."""
    action_types = {event: action for action, event in STANDARD_EVENTS.items()}

    def to_action_struct(event: Column) -> Column:
        action_type = F.coalesce(translate(event.key, action_types), event.key)
        return F.struct(
            action_type.alias("action_type"), event.value.cast("string").alias("value")
        )

    status = F.when(F.col("is_active"), "ACTIVE")
    return records.select(
        "campaign_id",
        "campaign_name",
        "adset_id",
        parse_date("date_text").alias("stat_date"),
        *[
            F.col("metrics")[name].try_cast(data_type).alias(name)
            for name, data_type in MEASURES.items()
        ],
        F.transform(F.map_entries("pixel_events"), to_action_struct).alias("actions"),
        status.alias("status"),
        status.alias("effective_status"),
        F.col("modified_at").alias("extracted_at"),
        F.struct("file_id", "row_no").alias("record_id"),
    )


def stage(lake: Lake, ad_days: DataFrame) -> DataFrame:
    """Write the latest row per ad set and date to staging, and report a load summary.

    The table has a column for each standard pixel event and also stores all events as a JSON string.
    """
    latest_rows = get_latest_adset_days(ad_days).withColumn("events", events())
    staging_rows = latest_rows.select(
        *ADSET_DAY_KEY,
        "campaign_name",
        *[zero_if_null(name).alias(name) for name in MEASURES],
        is_active().alias("is_active"),
        *[
            sum_action_values(action).alias(f"pixel_{event.lower()}")
            for action, event in STANDARD_EVENTS.items()
        ],
        events_to_json("events").alias("pixel_events_json"),
    )
    staged = lake.snapshot("staging/ads_daily").publish(staging_rows, require_rows=True)
    summary = staged.agg(
        F.min("stat_date").alias("first_date"),
        F.max("stat_date").alias("last_date"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.sum("spend_usd").alias("spend_usd"),
        F.sum("impressions").alias("impressions"),
        F.count_if("is_active").alias("active_rows"),
    )
    lake.report("ads_staging_summary", summary)
    return staged


def ads_daily_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the latest API row per ad set and date, with an active flag and the ten standard pixel events.

    Null measures default to 0. The stored table also keeps all events, standard or not, as a JSON string. The job
    reports a load summary, and fails if no row has a date.
    """
    return stage(Lake(spark, root), read_table(spark, data_dir, "ad_days")).drop(
        "pixel_events_json"
    )


def publish_campaigns(lake: Lake, ad_days: DataFrame) -> DataFrame:
    """Publish one row of lifetime metrics per campaign ID and name."""

    def fill_undefined_rate(rate: Column, numerator_col: str) -> Column:
        """Default a null rate to 0 if its numerator (spend or clicks) is nonzero; otherwise leave it null."""
        return F.coalesce(rate, F.when(F.col(numerator_col) != 0, 0.0))

    campaign_days = get_latest_campaign_days(ad_days.withColumn("active", is_active()))
    lifetime_metrics = campaign_days.groupBy("campaign_id", "campaign_name").agg(
        F.min("stat_date").alias("first_seen_date"),
        F.max("stat_date").alias("last_seen_date"),
        (F.datediff(F.max("stat_date"), F.min("stat_date")) + 1)
        .cast("bigint")
        .alias("total_days_active"),
        *[
            total(name).alias(f"total_{name}")
            for name in ("spend_usd", "impressions", "clicks")
        ],
        F.max(zero_if_null("reach")).alias("max_daily_reach"),
        F.max_by("active", "stat_date").alias("is_currently_active"),
    )
    rates = {
        "avg_cpc": fill_undefined_rate(
            rounded_ratio("total_spend_usd", "total_clicks", 4), "total_spend_usd"
        ),
        "avg_ctr": fill_undefined_rate(
            rounded_percent("total_clicks", "total_impressions", 3), "total_clicks"
        ),
    }
    return lake.snapshot("curated/ads_campaigns").publish(
        lifetime_metrics.withColumns(rates), require_rows=True
    )


def ads_campaign_lifetime(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish lifetime totals, rates and the current state of every campaign, under each name it has had.

    Only the campaign's latest row for each date is used, regardless of ad set. The job fails rather than
    overwrite the campaign table with an empty one.
    """
    return publish_campaigns(Lake(spark, root), read_table(spark, data_dir, "ad_days"))


def publish_log(
    lake: Lake, ad_days: DataFrame, days_back: int = LOG_LOOKBACK_DAYS
) -> DataFrame:
    """Publish each campaign's recent daily metrics in date order, with pixel events as a JSON string."""
    # Collect the max date first, so that the cutoff is pushed down to the scan as a literal and older data is skipped.
    max_date = ad_days.agg(F.max("stat_date").cast("string")).first()[0]
    cutoff = F.date_sub(F.lit(max_date).cast("date"), days_back)
    performance_log = (
        get_latest_campaign_days(ad_days.filter(F.col("stat_date") >= cutoff))
        .orderBy("stat_date", "campaign_id")
        .withColumn("events", events())
        .select(
            "stat_date",
            "campaign_id",
            "campaign_name",
            zero_if_null("reach").alias("reach"),
            F.bround(zero_if_null("cpc"), 2).cast("decimal(12,2)").alias("cpc"),
            *[
                zero_if_null(name).alias(name)
                for name in ("spend_usd", "impressions", "clicks")
            ],
            sum_action_values().alias("event_total"),
            events_to_json("events").alias("pixel_events_json"),
        )
    )
    return lake.snapshot("curated/ads_performance_log").publish(performance_log)


def ads_performance_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    days_back: int = LOG_LOOKBACK_DAYS,
) -> DataFrame:
    """Publish each campaign's daily metrics for the latest date in the data and the preceding `days_back` days.

    The lookback window is anchored to the data rather than the current date, so a stalled extraction does not empty
    the log. Only the campaign's latest row for each date is used, regardless of ad set.
    """
    return publish_log(
        Lake(spark, root), read_table(spark, data_dir, "ad_days"), days_back
    ).drop("pixel_events_json")
