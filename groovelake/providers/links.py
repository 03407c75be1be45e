"""Link-in-bio analytics pipelines that turn captured API responses into one row per account and day."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions import evaluate_once
from groovelake.functions.numbers import rounded_ratio
from groovelake.functions.variants import (
    as_date,
    as_double,
    as_integer,
    as_rounded,
    as_text,
    as_truncated,
    json_array_elements,
    member,
    json_object_members,
)
from groovelake.operators.dedup import keep_last
from groovelake.runtime import cached, run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import SnapshotTable
from groovelake.sources.documents import (
    explode_with_position,
    read_documents,
    read_json_lines,
    extract_json_fields,
)
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files, decode_utf8_strict
from groovelake.sources.tables import read_table

# JSON path to the daily points in a response, and the count fields of each point.
TIMESERIES_PATH = "data.getAccountAnalytics.overview.timeseries"
COUNT_FIELDS = {
    "total_views": "totalViews",
    "unique_views": "uniqueViews",
    "total_clicks": "totalClicks",
    "unique_clicks": "uniqueClicks",
}
LANDING_POINT_SCHEMA = {
    "date_text": Field("date", as_text),
    **{name: Field(source, as_integer) for name, source in COUNT_FIELDS.items()},
    "click_through_rate": Field("clickThroughRate", as_double),
}
RAW_POINT_SCHEMA = {
    "stat_date": Field("date", as_date),
    **{name: Field(source, as_truncated) for name, source in COUNT_FIELDS.items()},
    "click_through_rate": Field("clickThroughRate", partial(as_rounded, scale=4)),
}
POINT_COLUMNS = ["account_id", *RAW_POINT_SCHEMA]
FALLBACK_COLUMNS = ["query_type", "item_count", "payload"]
RECORD_ORDER = ["source_file", "file_id", "line_no", "record_no"]


def raw_table(lake: Lake) -> SnapshotTable:
    """Return the raw table, stored as JSON Lines."""
    return lake.snapshot("raw/links", "json")


def read_responses(files: DataFrame) -> DataFrame:
    """Parse landing responses into `document`, extracting `points` from those with the expected schema."""
    return read_documents(
        filter_files(files, "landing", "links", "*.json"), points=TIMESERIES_PATH
    )


def find_first_array() -> Column:
    """Return the `name` and `items` of a response's first non-empty array up to two levels below "data", or null."""

    def is_non_empty_array(value: Column) -> Column:
        return F.size(json_array_elements(value)) > 0

    def has_non_empty_array(value: Column) -> Column:
        return is_non_empty_array(value) | F.exists(
            F.map_values(json_object_members(value)), is_non_empty_array
        )

    def find_first_key(
        value: Column, ordered_keys: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        matching_keys = F.map_keys(
            F.map_filter(json_object_members(value), lambda _, child: predicate(child))
        )
        return F.get(F.array_intersect(ordered_keys, matching_keys), 0)

    # The parsed variant does not preserve key order, so read the keys from the JSON text.
    ordered_data = F.from_json(decode_utf8_strict(), "data map<string,string>").data
    data = member("document", "data")
    key = find_first_key(data, F.map_keys(ordered_data), has_non_empty_array)
    value = json_object_members(data)[key]
    child_key = find_first_key(
        value, F.json_object_keys(ordered_data[key]), is_non_empty_array
    )
    items = F.coalesce(
        json_array_elements(value),
        json_array_elements(json_object_members(value)[child_key]),
    )
    return F.when(
        key.isNotNull(),
        F.struct(F.concat_ws(".", key, child_key).alias("name"), items.alias("items")),
    )


def flatten_responses(files: DataFrame) -> DataFrame:
    """Flatten responses into one record per point. An unrecognized schema yields one record with its payload.

    `kind` is "timeseries", "array", "needs_analysis" or, if the file is not a JSON object, "unreadable".
    """
    kind = F.col("kind")
    responses = (
        read_responses(files)
        .withColumn(
            "found", evaluate_once(F.when(F.col("points").isNull(), find_first_array()))
        )
        .withColumn(
            "kind",
            F.when(F.col("points").isNotNull(), "timeseries")
            .when(F.col("found").isNotNull(), "array")
            .when(json_object_members("document").isNotNull(), "needs_analysis")
            .otherwise("unreadable"),
        )
        .select(
            "file_id",
            "account_id",
            "kind",
            "points",
            F.col("found.name").alias("query_type"),
            F.array_size("found.items").cast("bigint").alias("item_count"),
            F.col("file_name").alias("source_file"),
            F.when(kind == "needs_analysis", decode_utf8_strict())
            .otherwise(F.to_json("found.items"))
            .alias("payload"),
        )
    )
    points = F.coalesce("points", F.array(F.lit(None).cast("variant")))
    return (
        explode_with_position(responses, points, "record_no", "point")
        .withColumns(extract_json_fields("point", LANDING_POINT_SCHEMA))
        .select(
            "file_id",
            "record_no",
            "account_id",
            "kind",
            *LANDING_POINT_SCHEMA,
            *FALLBACK_COLUMNS,
            "source_file"
        )
    )


def links_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten API responses into raw JSON Lines, preserving those with an unknown schema for later analysis.

    A response with the expected schema yields one record per daily point. Files that are not JSON objects are
    reported, and the job fails if no records are extracted.
    """
    lake = Lake(spark, root)
    is_unreadable = F.col("kind") == "unreadable"
    with cached(
        flatten_responses(read_table(spark, data_dir, "lake_files"))
    ) as records:
        unreadable_files = records.filter(is_unreadable).select(
            "file_id", "account_id", "source_file"
        )
        raw_records, _ = run_concurrently(
            spark,
            lambda: raw_table(lake).publish(
                records.filter(~is_unreadable), require_rows=True
            ),
            lambda: lake.report("links_unreadable_files", unreadable_files),
        )
    return raw_records.drop("click_through_rate", "payload", "source_file")


def read_raw_points(files: DataFrame) -> DataFrame:
    """Read points from the raw JSON Lines files. Each line contains either one point or a full response."""
    lines = read_json_lines(filter_files(files, "raw", "links", "*.ndjson"))
    is_point = member("document", "date").isNotNull()
    points = F.when(is_point, F.array("document")).otherwise(
        json_array_elements(member("document", TIMESERIES_PATH))
    )
    exploded = explode_with_position(
        lines.withColumnRenamed("file_name", "source_file"),
        points,
        "record_no",
        "point",
    )
    return exploded.withColumns(extract_json_fields("point", RAW_POINT_SCHEMA))


def publish(lake: Lake, points: DataFrame) -> DataFrame:
    """Stage points, dropping null dates and exact duplicates, then publish the last one per account and day.

    Uses the provider's click-through rate when present, and otherwise computes it from the counts.
    """
    deduplicated = keep_last(
        points.dropna(subset="stat_date").select(*POINT_COLUMNS, *RECORD_ORDER),
        POINT_COLUMNS,
        RECORD_ORDER,
    )
    staged = lake.snapshot("staging/links").publish(deduplicated, require_rows=True)
    rate = F.coalesce(
        F.bround("click_through_rate", 4),
        rounded_ratio("total_clicks", "total_views", 4),
    )
    daily_records = keep_last(staged, ["account_id", "stat_date"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )
    return lake.snapshot("curated/links_daily").publish(
        daily_records.withColumn("click_through_rate", rate)
    )


def links_raw_to_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate raw link analytics to one row per account and day, filling missing click-through rates.

    Responses cover overlapping dates, so the last point by file name and position is kept, without merging fields.
    Malformed lines and points without a date are skipped, and the job fails if no points remain.
    """
    return publish(
        Lake(spark, root), read_raw_points(read_table(spark, data_dir, "lake_files"))
    )
