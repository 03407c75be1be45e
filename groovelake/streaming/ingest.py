"""Streaming jobs that update zone tables as new data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.functions.dates import parse_date
from groovelake.operators.dedup import keep_last
from groovelake.providers import audience, links
from groovelake.providers.daily_feeds import DAY_KEY, DELIVERY_ORDER, with_clean_keys
from groovelake.runtime import run_concurrently
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import AppendTable, ChangeLogTable
from groovelake.sources.documents import explode_with_position, extract_json_fields
from groovelake.sources.files import filter_files
from groovelake.streaming.inbox import run_incremental, build_checkpointed_writer


def link_points(lake: Lake) -> AppendTable:
    """Return the raw table that `ingest_link_replies` appends to."""
    return lake.appending("raw/link_points")


def ingest_link_replies(files: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append dated data points from link-page responses exactly once; quarantine responses with no points array."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        responses = links.read_responses(batch)
        points = (
            explode_with_position(responses, F.col("points"), "record_no", "point")
            .withColumns(extract_json_fields("point", links.LANDING_POINT_SCHEMA))
            .withColumns(
                {
                    "source_file": F.col("file_name"),
                    "stat_date": parse_date("date_text"),
                }
            )
            .select(
                "file_id",
                "record_no",
                "account_id",
                "source_file",
                "stat_date",
                "total_views",
                "total_clicks",
            )
        )
        quarantined_responses = responses.filter(F.isnull("points")).select(
            *batch.columns
        )
        run_concurrently(
            lake.spark,
            lambda: link_points(lake).append_batch(
                points.dropna(subset="stat_date"), batch_id
            ),
            lambda: lake.appending("raw/link_replies_set_aside").append_batch(
                quarantined_responses, batch_id
            ),
        )

    return build_checkpointed_writer(
        _filter_link_responses(files), lake, "link_points"
    ).foreachBatch(process_batch)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream link-page responses from the landing zone into the raw zone and return the data points.

    Each file is ingested once, but dates reported by multiple responses are not deduplicated.
    """
    lake = Lake(spark, root)
    run_incremental(
        lake,
        ingest_link_replies,
        data_dir,
        "lake_files",
        prepare=_filter_link_responses,
    )
    return link_points(lake).read()


def current_audience(lake: Lake) -> ChangeLogTable:
    """Return the curated table maintained by `upsert_audience`."""
    return lake.change_log("curated/audience_current", DAY_KEY, DELIVERY_ORDER)


def upsert_audience(days: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert the latest row per artist and date, regardless of arrival order.

    Each micro-batch appends its latest row per key without reading the target; versions are merged on read and during
    compaction. Late rows are therefore always accepted, and reprocessing a batch is idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned_rows = with_clean_keys(batch)
        valid_rows = cleaned_rows.dropna(subset=DAY_KEY).select(
            *DAY_KEY, "record_id", "processed_at", *audience.COUNT_COLUMNS
        )
        latest_rows = keep_last(valid_rows, DAY_KEY, DELIVERY_ORDER).fillna(
            0, audience.COUNT_COLUMNS
        )
        dropped_count, _ = run_concurrently(
            lake.spark,
            cleaned_rows.filter(F.isnull("artist") | F.isnull("stat_date")).count,
            lambda: current_audience(lake).update(latest_rows, batch_id),
        )
        lake.note(
            "audience_stream_batches", batch_id=batch_id, dropped_rows=dropped_count
        )

    return build_checkpointed_writer(days, lake, "audience_current").foreachBatch(
        process_batch
    )


def stream_audience_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the audience rows into a table with the latest row per artist and date, and return it.

    Rows without an artist or a valid date are dropped and counted per micro-batch.
    """
    lake = Lake(spark, root)
    run_incremental(lake, upsert_audience, data_dir, "audience_days")
    return current_audience(lake).read()


def _filter_link_responses(files: DataFrame) -> DataFrame:
    return filter_files(files, "landing", "links")
