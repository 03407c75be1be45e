"""Tests for streaming failure recovery and processing of manually supplied micro-batches."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from groovelake.cli import find_jobs
from groovelake.sources.tables import SCHEMAS
from groovelake.streaming import (
    duplicates,
    inactivity,
    ingest,
    late_rows,
    masking,
    rollups,
)
from groovelake.streaming.inbox import read_inbox
from tests.support.compare import assert_same_rows, rows_of
from tests.support.concurrent import side_by_side
from tests.support.tables import make_file_row, parse_utc


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a helper that writes rows to the inbox and runs a streaming job on all available input."""
    batch_ids = count()

    def write_and_process(job, table, *rows, **options):
        spark.createDataFrame(list(rows), SCHEMAS[table]).write.parquet(
            f"{tmp_path}/inbox/{next(batch_ids)}"
        )
        writer = job(read_inbox(spark, f"{tmp_path}/inbox", table), lake, **options)
        writer.trigger(availableNow=True).start().awaitTermination()

    return write_and_process


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.stream_file_ingest, "link_replies_set_aside"),
        (ingest.stream_audience_upsert, "audience_current"),
        (rollups.stream_video_daily_rollup, "video_reading_totals"),
        (rollups.stream_refresh_success_rate, "login_windows"),
        (inactivity.stream_campaign_inactivity, "state/campaign_days"),
        (duplicates.stream_duplicate_alerts, "ad_duplicate_alerts"),
        (late_rows.stream_late_video_rows, "video_marks"),
    ],
)
def test_restart_after_second_batch_failure_matches_uninterrupted_run(
    spark, odd_dir, root, failing_write, job, table
):
    with failing_write(f"{table}/version=00000002"), pytest.raises(
        StreamingQueryException
    ):
        job(spark, odd_dir, root)
    expected = rows_of(job(spark, odd_dir))
    for _ in range(2):
        assert_same_rows(rows_of(job(spark, odd_dir, root)), expected)


def test_directory_table_streams_in_place_and_picks_up_new_files(
    spark, lake, root, tmp_path
):
    def append_and_ingest(day):
        payload = {
            "data": {
                "getAccountAnalytics": {
                    "overview": {"timeseries": [{"date": f"2025-06-0{day}"}]}
                }
            }
        }
        files = [
            make_file_row(f"landing/{service}/{day}.json", json.dumps(payload))
            for service in ("links", "ads")
        ]
        writer = spark.createDataFrame(files, SCHEMAS["lake_files"]).write.partitionBy(
            "lake_zone", "service"
        )
        writer.mode("append").parquet(f"{tmp_path}/lake_files.parquet")
        return [
            row[0].day
            for row in rows_of(
                ingest.stream_file_ingest(spark, str(tmp_path), root), "stat_date"
            )
        ]

    assert append_and_ingest(1) == [1]
    assert append_and_ingest(2) == [1, 2]
    assert "inbox" not in lake.root.names()


@pytest.mark.parametrize(
    "job", [job for name, job in find_jobs().items() if name.startswith("stream_")]
)
@side_by_side
def test_empty_input_returns_empty_result(spark, tables, job):
    assert job(spark, tables()).isEmpty()


def test_responses_with_unexpected_schema_are_quarantined(lake, deliver):
    deliver(
        ingest.ingest_link_replies,
        "lake_files",
        make_file_row("landing/links/odd.json", '{"errors": []}'),
    )
    assert ingest.link_points(lake).read().isEmpty()
    assert rows_of(lake.appending("raw/link_replies_set_aside").read(), "content") == [
        (b'{"errors": []}',)
    ]


def test_stale_audience_row_does_not_overwrite_newer_row(lake, deliver):
    base_row = {"artist": "ada", "stat_date": "2025-06-01", "record_id": 1}
    deliver(
        ingest.upsert_audience,
        "audience_days",
        base_row | {"streams": 2, "processed_at": parse_utc("2025-06-09")},
    )
    deliver(
        ingest.upsert_audience,
        "audience_days",
        base_row | {"streams": 1, "processed_at": parse_utc("2025-06-02")},
        {},
    )
    assert rows_of(ingest.current_audience(lake).read(), "streams") == [(2,)]
    assert rows_of(
        lake.read_report("audience_stream_batches"), "batch_id", "dropped_rows"
    ) == [(0, 0), (1, 1)]


def test_late_ad_rows_split_and_retract_inactive_periods(lake, deliver):
    def ingest_and_get_periods(*days):
        rows = [{"campaign_id": 1, "stat_date": date(2025, 6, day)} for day in days]
        deliver(inactivity.track_campaign_days, "ad_days", *rows)
        periods_df = inactivity.find_inactive_periods(
            inactivity.campaign_calendars(lake).read(), date(2025, 6, 21), patience=7
        )
        return [
            (day.day, idle_days)
            for day, idle_days in rows_of(periods_df, "last_data_day", "idle_days")
        ]

    assert ingest_and_get_periods(1) == [(1, 19)]
    assert ingest_and_get_periods(9) == [(1, 7), (9, 11)]
    assert ingest_and_get_periods(2, 14) == []


@pytest.mark.parametrize(("lateness", "videos"), [(None, 2), ("7 days", 1)])
def test_late_reading_is_dropped_only_when_watermark_is_set(
    lake, deliver, lateness, videos
):
    for video_id, day in enumerate(
        ["2025-01-01", "2025-06-01", "2025-06-02", "2025-01-01"]
    ):
        reading = {"video_id": video_id, "artist": "ada", "observed_at": parse_utc(day)}
        deliver(
            rollups.roll_up_video_readings, "video_posts", reading, lateness=lateness
        )
    assert rows_of(rollups.video_totals(lake).read(), "stat_date", "videos")[0] == (
        date(2025, 1, 1),
        videos,
    )


def test_duplicate_alert_updates_until_watermark_expires_key(lake, deliver):
    def ingest_and_get_alerts(*versions):
        rows = [
            {"campaign_id": 1, "stat_date": date(2025, month, 1), "clicks": clicks}
            for month, clicks in versions
        ]
        deliver(duplicates.watch_ad_duplicates, "ad_days", *rows, lateness="30 days")
        return rows_of(
            duplicates.duplicate_alerts(lake).read(), "severity", "row_count"
        )

    assert ingest_and_get_alerts((1, 5), (1, 5)) == [("identical", 2)]
    assert ingest_and_get_alerts((1, 6), (6, 1)) == [("conflicting", 3)]
    assert ingest_and_get_alerts((1, 7), (1, 7)) == [("conflicting", 3)]


def test_log_masking_deduplicates_replayed_lines_and_keeps_late_lines(lake, deliver):
    # The password is a dummy value.
    line = {
        "account_id": 1,
        "log_file": "a.log",
        "line_no": 1,
        "logged_at": parse_utc("2025-06-01"),
        "message": "pwd=dummy",
    }
    late_line = line | {"line_no": 0, "logged_at": parse_utc("2020-01-01")}
    for batch in ([line, line], [line], [late_line, line]):
        deliver(masking.mask_shipped_logs, "log_lines", *batch)
    stored_rows = rows_of(masking.masked_lines(lake).read(), "line_no", "message")
    assert stored_rows == [(0, "***REDACTED***"), (1, "***REDACTED***")]


def test_lake_files_contain_no_unmasked_secrets(spark, tables, root):
    # The password is a dummy value.
    line = {
        "account_id": 1,
        "log_file": "a.log",
        "line_no": 1,
        "logged_at": parse_utc("2025-06-01"),
        "message": "pwd=dummy",
    }
    assert rows_of(
        masking.stream_log_masking(spark, tables(log_lines=[line]), root), "changed"
    ) == [(True,)]
    paths = [path for path in Path(root).rglob("*") if path.is_file()]
    contents = [
        (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in paths
    ]
    assert "REDACTED" in str(contents) and "dummy" not in str(contents)


def test_late_log_line_does_not_scan_intermediate_partitions(lake, root, deliver):
    def make_log_lines(*days):
        return [
            {"line_no": day, "logged_at": parse_utc(f"2025-06-0{day}")} for day in days
        ]

    deliver(masking.mask_shipped_logs, "log_lines", *make_log_lines(1, 2, 3))
    # Corrupt an intermediate date partition so that scanning it would fail.
    for path in Path(root).glob(
        "curated/masked_log_stream/*/logged_on=2025-06-02/*.parquet"
    ):
        path.write_bytes(b"damaged")
    deliver(masking.mask_shipped_logs, "log_lines", *make_log_lines(1, 4))
    assert masking.masked_lines(lake).last_commit()["rows"] == 1


def test_audience_upsert_writes_only_updated_row(lake, deliver):
    base_row = {"artist": "ada", "processed_at": parse_utc("2025-07-01")}
    rows = [base_row | {"stat_date": f"2025-06-{day:02}"} for day in range(1, 31)]
    deliver(ingest.upsert_audience, "audience_days", *rows)
    deliver(
        ingest.upsert_audience,
        "audience_days",
        rows[0] | {"streams": 5, "processed_at": parse_utc("2025-07-02")},
    )
    table = ingest.current_audience(lake)
    assert table.last_commit()["rows"] == 1 and rows_of(table.read(), "streams") == [
        (0,)
    ] * 29 + [(5,)]


def test_files_appended_to_directory_table_are_processed_as_new_batches(
    spark, root, tmp_path
):
    def append_and_summarize(*days, processed_at):
        rows = [
            {
                "artist": "ada",
                "stat_date": f"2025-06-0{day}",
                "processed_at": parse_utc(processed_at),
            }
            for day in days
        ]
        writer = spark.createDataFrame(rows, SCHEMAS["video_days"]).write
        writer.mode("append").parquet(f"{tmp_path}/a b/video_days.parquet")
        return rows_of(late_rows.stream_late_video_rows(spark, f"{tmp_path}/a b", root))

    assert append_and_summarize(2, processed_at="2025-06-03") == [
        ("ada", 1, 0, 0, 0, date(2025, 6, 2))
    ]
    for _ in range(2):
        assert append_and_summarize(1, 5, processed_at="2025-06-06") == [
            ("ada", 2, 1, 0, 1, date(2025, 6, 5))
        ]


def test_registered_streaming_job_accepts_watermark_delay(spark, tables, root):
    readings = []
    for day in ("2025-01-01", "2025-06-01", "2025-06-02", "2025-01-01"):
        readings.append(
            {"video_id": len(readings), "artist": "ada", "observed_at": parse_utc(day)}
        )
        totals_df = rollups.stream_video_daily_rollup(
            spark, tables(video_posts=readings), root, lateness="7 days"
        )
    assert rows_of(totals_df, "videos") == [(1,)] * 3
