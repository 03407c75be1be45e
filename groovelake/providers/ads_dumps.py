"""Ad account dumps: folders of four related JSON array files that must be processed as a unit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import NoDataError
from groovelake.functions.dates import month_start, parse_date
from groovelake.functions.numbers import parse_double, parse_integer
from groovelake.functions.text import translate
from groovelake.functions.variants import as_double, as_integer, as_string, is_object
from groovelake.operators.dedup import keep_first
from groovelake.operators.joins import anti_join, join_dimension
from groovelake.providers.promotion import (
    copy_to_raw,
    outcome,
    get_raw_digests,
    version_suffix,
    with_digests,
)
from groovelake.runtime import materialize, materialize_partitions
from groovelake.sinks.lake import Lake
from groovelake.sources.delimited import read_delimited
from groovelake.sources.documents import (
    ROOT_PATH,
    explode_with_position,
    read_documents,
    extract_json_fields,
)
from groovelake.sources.fields import Field
from groovelake.sources.files import filter_files, get_latest_files
from groovelake.sources.tables import read_table

SERVICE = "ads"
# Maps each file required in a dump to the kind of object it contains.
DUMP_FILES = {
    "ads.json": "ad",
    "adsets.json": "adset",
    "campaigns.json": "campaign",
    "insights.json": "insight",
}
DUMP_KEY = ["account_id", "folder"]
INSIGHT_KEY = ["date_start", "campaign_id", "adset_id", "ad_id"]
HISTORY_KEY = ["account_id", "date_start", "ad_id"]
# Combined schema of all four object kinds. IDs stay strings because they would lose precision as doubles.
OBJECT_SCHEMA = {
    **{
        name: Field(name, as_string)
        for name in ("id", "name", "status", "objective", "daily_budget", *INSIGHT_KEY)
    },
    **{
        name: Field(name, as_string)
        for name in ("effective_status", "created_time", "lifetime_budget", "date_stop")
    },
    "creative_id": Field("creative.id", as_string),
    "tracking_specs": Field("tracking_specs", as_string),
    "spend": Field("spend", as_double),
    **{name: Field(name, as_integer) for name in ("impressions", "clicks", "reach")},
}
# Columns stored in the staging table but omitted from the DataFrame that the staging job returns.
DETAIL_COLUMNS = [
    "date_stop",
    "reach",
    "adset_lifetime_budget",
    "ad_effective_status",
    "ad_created_time",
    "tracking_specs",
]
HISTORY_SCHEMA = {
    "date_start": Field("date_start", parse_date),
    **{name: Field(name) for name in ("ad_id", "campaign_id", "adset_id")},
    "spend": Field("spend", parse_double),
    **{name: Field(name, parse_integer) for name in ("impressions", "clicks")},
}


def validate_dumps(landing_files: DataFrame, raw_digests: DataFrame) -> DataFrame:
    """Return each landing dump's missing or malformed files, fingerprint, and outcome compared with `raw_digests`."""
    is_json = F.col("file_name").endswith(".json")
    # Aggregate only each file's name and 16-byte MD5 digest, never its content.
    digests = F.sort_array(
        F.collect_list(F.when(is_json, F.struct("file_name", "content_md5")))
    )
    fingerprint = F.md5(F.unhex(F.array_join(digests.content_md5, "")))
    is_valid = F.col("file_name").isin(*DUMP_FILES) & F.col("well_formed")
    problem_files = F.array_except(
        F.lit(list(DUMP_FILES)), F.collect_set(F.when(is_valid, F.col("file_name")))
    )

    in_dump = F.col("folder") != ""
    raw_dumps = (
        raw_digests.filter(in_dump)
        .groupBy(*DUMP_KEY)
        .agg(fingerprint.alias("raw_fingerprint"))
    )
    landing_dumps = (
        read_documents(with_digests(landing_files.filter(in_dump)), items=ROOT_PATH)
        .groupBy(*DUMP_KEY)
        .agg(
            F.array_join(problem_files, ",").alias("problem_files"),
            fingerprint.alias("fingerprint"),
            F.count_if(is_json).alias("json_files"),
        )
    )
    dump_outcome = outcome(
        F.col("problem_files") == "", "fingerprint", "raw_fingerprint"
    )
    return landing_dumps.join(raw_dumps, DUMP_KEY, "left").select(
        *DUMP_KEY,
        dump_outcome.alias("outcome"),
        "problem_files",
        "fingerprint",
        "json_files",
    )


def ads_dump_landing_to_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Promote complete, well-formed dumps that are not yet in the raw zone, writing all their files in one commit.

    Dumps are compared by a fingerprint of their JSON files. A dump that differs from the raw dump of the same name
    is stored alongside it in a versioned folder. Returns the validation result for each landing dump.
    """
    files = read_table(spark, data_dir, "lake_files")
    lake = Lake(spark, root)
    landing_files = filter_files(files, "landing", SERVICE)
    raw_digests = get_raw_digests(lake, files, SERVICE)
    validation_results = lake.snapshot(f"raw/{SERVICE}_verdicts").publish(
        validate_dumps(landing_files, raw_digests)
    )
    to_promote = validation_results.filter(
        F.col("outcome").isin("new", "changed")
    ).select(*DUMP_KEY, version_suffix("fingerprint").alias("tag"))
    manifest = join_dimension(
        landing_files.drop("content"),
        to_promote,
        DUMP_KEY,
        spread_by="file_id",
        how="inner",
    )
    copy_to_raw(
        lake,
        SERVICE,
        landing_files,
        anti_join(
            manifest.withColumn("folder", F.concat("folder", "tag")),
            raw_digests,
            DUMP_KEY,
        ),
    )
    return validation_results


def read_dump_objects(files: DataFrame, *kinds: str) -> DataFrame:
    """Read objects of the given kinds from all raw dumps into one DataFrame. Fields that a kind lacks are null.

    Each dump repeats the contents of earlier ones, so objects are deduplicated, keeping the first occurrence.
    """
    file_names = [name for name, kind in DUMP_FILES.items() if kind in kinds]
    documents = read_documents(
        filter_files(files, "raw", SERVICE).filter(F.col("file_name").isin(file_names)),
        items=ROOT_PATH,
    )
    exploded = explode_with_position(documents, F.col("items"), "position", "item")
    objects = (
        exploded.filter(is_object("item"))
        .withColumns(
            {
                "kind": translate("file_name", DUMP_FILES),
                **extract_json_fields("item", OBJECT_SCHEMA),
            }
        )
        .drop("content", "document", "items", "item")
    )
    is_insight = F.col("kind") == "insight"
    keyed_objects = objects.filter(is_insight | F.col("id").isNotNull()).withColumn(
        "identity", F.when(is_insight, F.array(*INSIGHT_KEY)).otherwise(F.array("id"))
    )
    deduplicated = keep_first(
        keyed_objects,
        ["account_id", "kind", "identity"],
        ["folder", "file_id", "position"],
    )
    return deduplicated.select("account_id", "kind", *OBJECT_SCHEMA)


def materialize_objects_by_kind(files: DataFrame) -> dict[str, DataFrame]:
    """Materialize each kind of dump object separately, so that insights do not inflate the others' size estimates."""
    if filter_files(files, "raw", SERVICE).filter(F.col("folder") != "").isEmpty():
        raise NoDataError("the raw zone holds no ads dump")
    return materialize_partitions(
        read_dump_objects(files, *DUMP_FILES.values()), "kind", DUMP_FILES.values()
    )


def tidy_ads(objects_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Join each insight to its campaign and ad set, fanning out to one row per ad in that ad set."""

    def select_dimension(
        kind: str, *prefixed: str, unprefixed: tuple[str, ...] = ()
    ) -> DataFrame:
        return objects_by_kind[kind].select(
            "account_id",
            *[F.col(name).alias(f"{kind}_{name}") for name in prefixed],
            *unprefixed,
        )

    parent_keys = ("campaign_id", "adset_id")
    common_cols = ("id", "name", "status")
    key_cols = ["account_id", "date_start", *parent_keys]
    joined = insights = objects_by_kind["insight"].select(
        *key_cols,
        F.col("ad_id").alias("insight_ad_id"),
        "spend",
        "impressions",
        "clicks",
        "reach",
        "date_stop",
    )
    unprefixed_cols = (*parent_keys, "creative_id", "tracking_specs")
    ads = select_dimension(
        "ad",
        *common_cols,
        "effective_status",
        "created_time",
        unprefixed=unprefixed_cols,
    )
    for dimension, join_keys in (
        (select_dimension("campaign", *common_cols, "objective"), ["campaign_id"]),
        (
            select_dimension("adset", *common_cols, "daily_budget", "lifetime_budget"),
            ["adset_id"],
        ),
        (ads, parent_keys),
    ):
        joined = join_dimension(
            joined,
            dimension,
            ["account_id", *join_keys],
            spread_by="date_start",
            counted=insights,
        )
    leading_cols = [*key_cols, "insight_ad_id", "ad_id"]
    return joined.select(*leading_cols, *joined.drop(*leading_cols).columns)


def stage(lake: Lake, objects_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the dump objects with `tidy_ads` and write the result to staging."""
    return lake.snapshot("staging/tidy_ads").publish(tidy_ads(objects_by_kind))


def ads_dump_raw_to_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Combine all raw dumps into one denormalized staging table of insights, campaigns, ad sets and ads.

    The first occurrence of each object is kept. An insight is repeated for every ad in its ad set, so do not sum
    spend over this table; use `ad_spend_breakdown` to avoid double counting.
    """
    return stage(
        Lake(spark, root),
        materialize_objects_by_kind(read_table(spark, data_dir, "lake_files")),
    ).drop(*DETAIL_COLUMNS)


def read_ad_days(files: DataFrame, zone: str, file_name: str) -> DataFrame:
    """Read each account's latest file named `file_name`, keeping the first row per date and ad."""
    latest_files = get_latest_files(
        filter_files(files, zone, SERVICE).filter(F.col("file_name") == file_name),
        ["account_id"],
    )
    rows = read_delimited(latest_files, HISTORY_SCHEMA).dropna(subset="date_start")
    return keep_first(rows, HISTORY_KEY, ["row_no"]).select(
        "account_id", *HISTORY_SCHEMA
    )


def aggregate_daily_insights(insights: DataFrame) -> DataFrame:
    """Aggregate insights with a valid date to the history schema, counting each once under its own ad ID.

    Insights with the same date and ad ID (including null) are summed. Campaign and ad set IDs are kept only if
    they are the same across the group.
    """

    def get_unique_or_null(name: str) -> Column:
        return F.when(
            (F.min(name) == F.max(name)) & (F.count(name) == F.count("*")), F.min(name)
        ).alias(name)

    valid_insights = insights.withColumn("date_start", parse_date("date_start")).dropna(
        subset="date_start"
    )
    sums = [F.try_sum(name).alias(name) for name in ("spend", "impressions", "clicks")]
    return valid_insights.groupBy(*HISTORY_KEY).agg(
        get_unique_or_null("campaign_id"), get_unique_or_null("adset_id"), *sums
    )


def merge_into_history(lake: Lake, files: DataFrame, incoming: DataFrame) -> DataFrame:
    """Run an insert-only merge into the history on `HISTORY_KEY`, first from the curated files, then from `incoming`.

    Only month partitions with new rows are rewritten, and their previous versions are archived.
    """
    history = lake.sliced("curated/ads_history", by="month")
    for rows, is_appended in (
        (read_ad_days(files, "curated", "ads_history.csv"), False),
        (incoming, True),
    ):
        source_rows = rows.withColumns(
            {"appended": F.lit(is_appended), "month": month_start("date_start")}
        )
        if not history.exists():
            history.replace(source_rows)
        elif not (
            new_rows := materialize(anti_join(source_rows, history.read(), HISTORY_KEY))
        ).isEmpty():
            history.replace(history.sharing_slices(new_rows).unionByName(new_rows))
    return history.read().drop("month")


def ads_dump_staging_to_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert staged rows with a new date and ad key into the curated ads history. Existing rows are never updated.

    Only each account's latest staging file is read. Returns the full history, with `appended` marking the rows that
    came from staging.
    """
    files = read_table(spark, data_dir, "lake_files")
    return merge_into_history(
        Lake(spark, root), files, read_ad_days(files, "staging", "tidy_ads.csv")
    )
