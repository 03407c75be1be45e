"""Check that stateful jobs incrementally load new accounts and dates, and that reruns are idempotent."""

import json
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from groovelake.cli import find_jobs
from tests.support.compare import assert_same_rows, rows_of
from tests.support.concurrent import side_by_side
from tests.support.odd_rows import ROSTER
from tests.support.tables import make_file_row, read_lake_files, parse_utc, write_tables

STATEFUL_JOBS = """
    video_raw_to_staging daily_streams_publish ads_dump_staging_to_curated publish_changed_slices
    track_dimension_load track_dimension_upsert financial_fact_load streaming_fact_load social_fact_load
    advertising_fact_load statements_to_warehouse ad_exports_to_warehouse daily_streams_to_warehouse
    artist_merge_cascade sales_rollup_refresh stream_file_ingest stream_audience_upsert stream_video_daily_rollup
    stream_refresh_success_rate stream_campaign_inactivity stream_late_video_rows stream_duplicate_alerts
    stream_log_masking
""".split()
# These columns record load time or order, so their values depend on how the input was batched across runs.
HISTORY_COLUMNS = "load_run last_run outcome old_rows old_fingerprint artist_id track_id ad_performance_id".split()
# Zones that every run from landing files overwrites with a new processing timestamp.
OVERWRITTEN_PATHS = ("raw/ads_daily", "_verdicts", "staging/distro_")


def make_daily_inputs(account_id, artist, day):
    """Build synthetic rows for each input table and one file of each type for the given account and day."""
    record_id = account_id * 100 + day
    date_str = f"2025-06-{day:02}"
    event_date = date.fromisoformat(date_str)
    ts = parse_utc(f"{date_str} 12:00")
    base = {"account_id": account_id, "artist": artist}
    feed = base | {
        "record_id": record_id,
        "stat_date": date_str,
        "processed_at": ts,
        "streams": day,
        "video_views": day,
    }
    sale = {
        "distributor": "distro_a",
        "title": date_str,
        "sale_date": event_date,
        "earnings_usd": Decimal(day),
    }
    ad = {
        "campaign_id": account_id,
        "stat_date": event_date,
        "extracted_at": ts,
        "record_id": record_id,
        "clicks": day,
    }
    response = {
        "data": {
            "getAccountAnalytics": {"overview": {"timeseries": [{"date": date_str}]}}
        }
    }
    files = {
        f"landing/links/{day}.json": json.dumps(response),
        f"landing/distro_a/bank_details_{day}.tsv": f"Reporting Date\tArtist\tEarnings (USD)\n{date_str}\t{artist}\t{day}",
        f"landing/ads/campaign_daily_{day}.csv": f"date,campaign_id,clicks,impressions\n{date_str},c,{day},{day}\n",
        f"staging/distro_a/{day}/daily_streams.csv": f"date,main_streams\n{date_str},{day}\n",
        f"staging/ads/{day}/tidy_ads.csv": "date_start\n"
        + "".join(f"2025-06-{n:02}\n" for n in range(1, day + 1)),
        f"curated/distro_a/{day}/tidy_daily_streams.csv": "date,main_streams,source\n2024-01-01,1,other\n",
        f"curated/ads/{day}/ads_history.csv": "date_start\n2024-01-01\n",
    }
    return {
        "video_days": [feed],
        "audience_days": [feed],
        "royalty_lines": [
            base | sale | {"line_id": record_id, "reporting_date": event_date}
        ],
        "ad_days": [ad, ad],
        "video_posts": [base | {"video_id": record_id, "observed_at": ts}],
        "refresh_runs": [
            base
            | {"run_id": record_id, "service": "ads", "run_at": ts, "success": True}
        ],
        "log_lines": [
            base
            | {"log_file": "a.log", "line_no": day, "logged_at": ts, "message": "done"}
        ],
        "lake_files": [
            make_file_row(path, content, date_str, account_id)
            for path, content in files.items()
        ],
    }


@pytest.mark.parametrize("name", STATEFUL_JOBS)
@side_by_side
def test_incremental_run_loads_new_data_and_rerun_is_idempotent(
    spark, tmp_path_factory, name
):
    data_dir = tmp_path_factory.mktemp(name)
    root = f"{data_dir}/lake"
    job = find_jobs()[name]
    tables = defaultdict(list, artist_roster=ROSTER)

    def append_inputs(*batches):
        for batch in batches:
            for table, rows in make_daily_inputs(*batch).items():
                tables[table] += rows
        write_tables(data_dir, **tables)

    def run(lake_root):
        return rows_of(job(spark, str(data_dir), lake_root).drop(*HISTORY_COLUMNS))

    def list_commits():
        commits = (
            str(path) for path in read_lake_files(root) if "_commits" in path.parts
        )
        return {
            commit
            for commit in commits
            if not any(zone in commit for zone in OVERWRITTEN_PATHS)
        }

    append_inputs((1, "bo", 1))
    first_result = run(root)
    append_inputs((1, "bo", 15), (2, "Ada Vale", 3))
    second_result = run(root)
    commits_before_rerun = list_commits()
    assert second_result != first_result
    assert_same_rows(second_result, run(None))
    assert_same_rows(run(root), second_result)
    assert list_commits() == commits_before_rerun
