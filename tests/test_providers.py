"""Tests for provider cleaning jobs: outputs, reports and rerun behavior. All input files are synthetic."""

import csv
import json
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from groovelake.errors import NoDataError, ReconciliationError
from groovelake.plans.provider_runs import ads_dump_end_to_end
from groovelake.providers import (
    ads_daily,
    ads_dumps,
    audience,
    daily_streams,
    distro_a,
    distro_b,
    links,
    video,
)
from groovelake.providers.ads_activity import campaign_activity_state, campaigns_to_poll
from groovelake.providers.promotion import promoted_files_table
from groovelake.providers.video_migration import video_schema_migration
from groovelake.providers.video_profiles import (
    FOLLOWER_KEY_PATTERN,
    find_first_positive_field,
)
from groovelake.sources.tables import read_tables
from tests.support.compare import rows_of
from tests.support.odd_rows import ROSTER
from tests.support.plans import executed_plans, physical_plan
from tests.support.tables import make_file_row, read_rows, read_lake_lines, parse_utc


@pytest.mark.parametrize(
    "job",
    [
        video.video_landing_to_raw,
        audience.audience_raw_to_staging,
        links.links_landing_to_raw,
        links.links_raw_to_curated,
        ads_dumps.ads_dump_raw_to_staging,
        ads_daily.ads_daily_staging,
        ads_daily.ads_campaign_lifetime,
    ],
)
def test_provider_jobs_raise_on_empty_input(spark, tables, job):
    with pytest.raises(NoDataError):
        job(spark, tables())


def test_computes_engagement_rate_and_follower_gain(spark, tables):
    columns = (
        "artist",
        "stat_date",
        "video_views",
        "likes",
        "comments",
        "shares",
        "followers",
    )
    daily_stats = [
        ("a", "2024-06-01", 1500, 85, 12, 5, 1250),
        ("a", "2024-06-02", 2100, 95, 18, 8, 1285),
        ("a", "2024-06-09", 0, 3, None, 0, 1200),
    ]
    rows = [
        dict(zip(columns, values), record_id=i, processed_at=parse_utc("2024-07-01"))
        for i, values in enumerate(daily_stats)
    ]
    curated_df = video.video_staging_to_curated(spark, tables(video_days=rows))
    metrics = [
        row[1:]
        for row in rows_of(curated_df, "stat_date", "engagement_rate", "new_followers")
    ]
    assert metrics == [(0.068, 0), (0.0576, 35), (3.0, 0)]


def test_rejected_video_exports_are_reported_with_reason(spark, tables, lake, root):
    exports = {
        "good.csv": "Date,Likes\nJune 1,4\n",
        "gaps.csv": "Date,Likes,Shares\nJune 1,,1\nJune 2,2.5,1\n",
        "undated.csv": "Likes\n4\n",
        "empty.csv": "",
        "cut.zip": "PK",
    }
    files = [
        make_file_row(f"landing/video/overview_1_{name}", content)
        for name, content in exports.items()
    ]
    files.append(
        make_file_row(
            "landing/video/overview_0_gaps.csv", exports["good.csv"], "2025-06-01"
        )
    )
    assert rows_of(
        video.video_landing_to_raw(spark, tables(lake_files=files), root), "handle"
    ) == [("good",)]
    assert rows_of(
        lake.read_report("video_rejected_files"),
        "handle",
        "reason",
        "missing_values.likes",
    ) == [
        ("cut", "bad_archive", 0),
        ("empty", "unreadable", 0),
        ("gaps", "bad_count", 2),
        ("undated", "no_date_column", 0),
    ]


def test_video_staging_resumes_and_reruns_without_duplicates(
    spark, odd_dir, lake, root, failing_write
):
    with failing_write("version=00000002"), pytest.raises(ConnectionError):
        video.video_raw_to_staging(spark, odd_dir, root)
    resumed_rows = rows_of(video.video_raw_to_staging(spark, odd_dir, root))
    assert resumed_rows == rows_of(video.video_raw_to_staging(spark, odd_dir))
    assert resumed_rows == rows_of(video.video_raw_to_staging(spark, odd_dir, root))
    runs = rows_of(
        lake.read_report("video_staging_runs"), "reported", "added", "dropped"
    )
    assert sum(added for _, added, _ in runs) == len(resumed_rows)
    assert len(runs) == 4 and runs[-1][2] == len(read_rows(odd_dir, "video_days"))


def test_follower_count_search_is_consistent_across_nesting_depths():
    def search_at_depth(payload, depth):
        return find_first_positive_field(
            '{"a":[' * depth + payload + "]}" * depth, FOLLOWER_KEY_PATTERN
        )

    # Most of these payloads are intentionally malformed JSON.
    malformed = [
        "1,",
        ",1",
        "{,}",
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        "[}",
        "1 2",
        "NaN",
        "01",
        '"a',
        "]",
        '{"a":}',
        "[] []",
    ]
    for payload in (
        ' {"fans": 0, "": [[], {}, null, true], "Fans" : 7.9e1}\n',
        "",
        *malformed,
    ):
        shallow = search_at_depth(payload, 1)
        deep = search_at_depth(payload, 20_000)
        assert (deep["readable"], deep.get("value")) == (
            payload not in malformed,
            shallow.get("value"),
        )
    assert search_at_depth('{"fans": 3}', 20_000) == {
        "readable": True,
        "value": 3,
        "path": b"a." * 20_000 + b"fans",
    }


def test_migration_plans_backs_up_and_rewrites(spark, tables, lake, root):
    legacy_csv = 'note,Artist,date,reach,likes\n"a,b",ada,2024-01-01,5,\n'
    data_dir = tables(
        lake_files=[make_file_row("staging/video/video_1.csv", legacy_csv)]
    )
    video_schema_migration(spark, data_dir, root, dry_run=True)
    plan = lake.read_report("video_migration_plan").first()
    assert {change.old: change.new for change in plan.renamed}["reach"] == "Video Views"
    assert plan.added == [
        "Profile Views",
        "Comments",
        "Shares",
        "Followers",
        "new_followers",
    ]
    assert lake.root.names() == ["reports"]
    for _ in range(2):
        video_schema_migration(spark, data_dir, root)
    header = "artist,date,Video Views,Profile Views,Likes,Comments,Shares,Followers,new_followers,note"
    migrated_csv = f'{header}\nada,2024-01-01,5,,,,,0,0,"a,b"\n'
    assert rows_of(lake.appending("backup/video_files").read(), "content") == [
        (legacy_csv.encode(),)
    ]
    assert rows_of(lake.appending("migrated/video_files").read(), "content") == [
        (migrated_csv.encode(),)
    ]


def test_migration_is_idempotent(spark, odd_dir, tables, lake, root):
    first_run_df = video_schema_migration(spark, odd_dir, root).filter("migrated")
    migrated_files = lake.appending("migrated/video_files").read().toArrow().to_pylist()
    second_run_df = video_schema_migration(spark, tables(lake_files=migrated_files))
    assert rows_of(second_run_df.drop("migrated")) == rows_of(
        first_run_df.drop("migrated")
    )
    assert migrated_files and second_run_df.filter("migrated").isEmpty()


def test_skipped_audience_files_and_quarantined_lines_are_reported(
    spark, tables, lake, root
):
    data_dir = tables(
        lake_files=[
            make_file_row(
                "landing/audience/audience_export_x.csv", "streams,date\n1,2025-06-01\n"
            ),
            make_file_row(
                "raw/audience/a.ndjson",
                '{"date": "2025-06-01"}\n\n{"date": "soon"}\n{cut',
            ),
        ]
    )
    audience.audience_landing_to_raw(spark, data_dir, root)
    assert lake.read_report("audience_skipped_files").first().missing_columns == [
        "listeners",
        "followers",
    ]
    assert rows_of(
        audience.audience_raw_to_staging(spark, data_dir, root), "line_no"
    ) == [(1,)]
    assert rows_of(
        lake.read_report("audience_quarantine"), "line_no", "problem", "line"
    ) == [
        (3, "invalid_date", '{"date": "soon"}'),
        (4, "malformed", "{cut"),
    ]
    assert (
        lake.read_report("audience_quarantine_totals").first().invalid_date_lines == 1
    )


def test_curated_audience_is_preserved_when_all_rows_are_dropped(
    spark, odd_dir, tables, lake, root
):
    original_rows = rows_of(audience.audience_staging_to_curated(spark, odd_dir, root))
    rows = [
        {"artist": "bo", "stat_date": "2025-06-01"},
        {"artist": None},
        {"artist": "Ada Vale", "stat_date": "n/a"},
    ]
    assert audience.audience_staging_to_curated(
        spark, tables(audience_days=rows, artist_roster=ROSTER), root
    ).isEmpty()
    assert rows_of(lake.snapshot("curated/audience_daily").read()) == original_rows
    assert rows_of(
        lake.read_report("audience_dropped_rows"), "reported", "untracked", "undated"
    )[-1][1:] == (2, 1)


def test_link_responses_with_unknown_schema_keep_their_payload(
    spark, tables, lake, root
):
    responses = [
        '{"data": {"z": {"top": [{"id": 1}]}, "a": [2]}}',
        '{"errors": []}',
        "<html>",
    ]
    files = [
        make_file_row(f"landing/links/{i}.json", response)
        for i, response in enumerate(responses)
    ]
    links.links_landing_to_raw(spark, tables(lake_files=files), root)
    assert rows_of(links.raw_table(lake).read(), "kind", "query_type", "payload") == [
        ("array", "z.top", '[{"id":1}]'),
        ("needs_analysis", None, responses[1]),
    ]
    assert rows_of(lake.read_report("links_unreadable_files"), "source_file") == [
        ("2.json",)
    ]


def test_finds_array_in_very_wide_response(spark, tables):
    # A search that reparses the object for each field would take most of an hour on this response.
    wide_object = {f"m{i}": {"a": i} for i in range(30_000)}
    response = json.dumps(
        {"data": wide_object | {"z": wide_object | {"y": [1, 2], "b": [1]}, "a": [3]}}
    )
    raw_df = links.links_landing_to_raw(
        spark, tables(lake_files=[make_file_row("landing/links/wide.json", response)])
    )
    assert rows_of(raw_df, "query_type", "item_count") == [("z.y", 2)]


def test_promotion_copies_new_and_changed_files_once(spark, tables, lake, root):
    old_content = '{"streams": []}'
    new_content = b'\xef\xbb\xbf{"totalStreams": []}\r\n'
    data_dir = tables(
        lake_files=[
            make_file_row("landing/distro_b/new.json", new_content),
            make_file_row("landing/distro_b/changed.json", new_content),
            make_file_row("raw/distro_b/changed.json", old_content),
            make_file_row("landing/distro_b/same.json", old_content),
            make_file_row("raw/distro_b/same.json", old_content, "2025-06-28"),
            make_file_row("landing/distro_b/invalid.json", "{}"),
        ]
    )
    for _ in range(2):
        distro_b.distro_b_landing_to_raw(spark, data_dir, root)
    (versioned_name, *zone_and_content), new_file = rows_of(
        promoted_files_table(lake, "distro_b").read(),
        "file_name",
        "lake_zone",
        "content",
    )
    assert (
        versioned_name.startswith("changed__")
        and versioned_name.endswith(".json")
        and zone_and_content == ["raw", new_content]
    )
    assert new_file == ("new.json", "raw", new_content)
    runs = rows_of(
        lake.read_report("distro_b_promotion"),
        "reported",
        "promoted",
        "skipped",
        "stale",
    )
    assert [run[1:] for run in runs] == [(2, 2, 1), (0, 4, 1)]


def test_ad_dumps_are_promoted_in_full_exactly_once(spark, odd_dir, lake, root):
    results = rows_of(
        ads_dumps.ads_dump_landing_to_raw(spark, odd_dir, root),
        "account_id",
        "folder",
        "outcome",
    )
    ads_dumps.ads_dump_landing_to_raw(spark, odd_dir, root)
    outcomes = {row[:2]: row[2] for row in results}
    expected = [
        (
            file["account_id"],
            file["folder"],
            outcome == "changed",
            file["file_name"],
            file["content"],
        )
        for file in read_rows(odd_dir, "lake_files")
        if (file["lake_zone"], file["service"]) == ("landing", "ads")
        and (outcome := outcomes.get((file["account_id"], file["folder"])))
        in ("new", "changed")
    ]
    promoted = rows_of(
        promoted_files_table(lake, "ads").read(),
        "account_id",
        "folder",
        "file_name",
        "content",
    )
    actual = [
        (account, folder.split("__")[0], "__" in folder, *file)
        for account, folder, *file in promoted
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_distributor_files_without_time_series_are_reported(spark, tables, lake, root):
    series_json = json.dumps({"streams": [{"date": "2025-06-01", "streams": "4"}]})
    data_dir = tables(
        lake_files=[
            make_file_row("raw/distro_a/streams_stats_1.html", "<form>Sign in</form>"),
            make_file_row("raw/distro_b/streams/main_1.json", series_json),
            make_file_row("raw/distro_b/second_1.json", "{", account_id=2),
        ]
    )
    assert distro_a.distro_a_raw_to_staging(spark, data_dir, root).isEmpty()
    assert rows_of(lake.read_report("distro_a_unusable_pages"), "file_name") == [
        ("streams_stats_1.html",)
    ]
    assert rows_of(distro_b.distro_b_raw_to_staging(spark, data_dir, root)) == [
        (1, date(2025, 6, 1), 4, 0, 4)
    ]
    log = rows_of(
        lake.read_report("distro_b_processing_log"),
        "account_id",
        "status",
        "row_count",
        "source_files",
    )
    assert log == [(1, "ok", 1, ["main_1.json"]), (2, "failed", 0, ["second_1.json"])]


def test_merge_that_fails_reconciliation_is_not_committed(
    spark, odd_dir, lake, root, monkeypatch
):
    # Deliberately drop rows in the merge so the stream totals no longer match.
    monkeypatch.setattr(
        distro_b,
        "merge_stores",
        lambda df: daily_streams.merge_stores(df.filter("main")),
    )
    with pytest.raises(ReconciliationError):
        distro_b.distro_b_raw_to_staging(spark, odd_dir, root)
    assert not daily_streams.staging_table(lake, "distro_b").exists()


@pytest.mark.parametrize(
    "job",
    [
        distro_a.distro_a_landing_to_raw,
        distro_b.distro_b_landing_to_raw,
        ads_dumps.ads_dump_landing_to_raw,
    ],
)
def test_promotion_rerun_does_not_scan_raw_file_content(cluster, odd_dir, root, job):
    def run_and_get_raw_scans():
        with executed_plans(cluster) as plans:
            job(cluster, odd_dir, root)
        scans = [
            line
            for plan in plans
            for line in re.findall("FileScan.*content:binary.*", plan)
        ]
        return [scan for scan in scans if "(lake_zone,landing)" not in scan]

    cluster.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert run_and_get_raw_scans()
    assert not run_and_get_raw_scans()


def test_earnings_statement_is_published_only_when_changed(spark, tables, lake, root):
    for earnings in ("0.0000025", "0.000002", "0.0000035"):
        statement = make_file_row(
            "landing/distro_a/bank_details_1.tsv",
            f"UPC\tEarnings (USD)\n007\t{earnings}\n",
        )
        published_df = distro_a.earnings_statement_publish(
            spark, tables(lake_files=[statement]), root
        )
    assert rows_of(published_df, "upc", "earnings_usd") == [
        ("007", Decimal("0.000004"))
    ]
    table = lake.snapshot("curated/earnings_statement")
    assert (
        len(table.versions()) == 2
        and table.archive.names("version=") == table.versions()[:1]
    )


def test_distributor_overwrites_only_its_own_slice(spark, tables, lake, root):
    history_csv = "date,main_streams,source\n2025-06-01,1,other\n2025-06-02,2,distro_b\n2025-06-03,3,distro_a\n"
    data_dir = tables(
        lake_files=[
            make_file_row("curated/distro_a/tidy_daily_streams.csv", history_csv),
            make_file_row(
                "staging/distro_b/daily_streams.csv",
                "date,main_streams\n2025-06-05,5\n2025-06-04,4.5\n",
            ),
        ]
    )
    results = [
        rows_of(daily_streams.daily_streams_publish(spark, data_dir, root))
        for _ in range(2)
    ]
    assert results[0] == results[1]
    table = daily_streams.curated_table(lake)
    assert len(table.index.versions()) == 2 and table.rows.last_commit()["rows"] == 2
    assert rows_of(
        lake.appending(daily_streams.ARCHIVE_TABLE).read(), "source", "main_streams"
    ) == [("distro_b", 2)]
    part_files = sorted(Path(root).glob("curated/daily_streams_export/*/data/*.csv"))
    exported = [
        row["main_streams"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert exported == ["3", "4", "5", "1"]


def test_changed_row_rewrites_only_its_account_slice(cluster, tables, lake, root):
    def publish(last_count):
        contents = [
            f"date,main_streams\n2025-06-01,1\n2025-06-02,{count}\n"
            for count in (2, 2, 2, last_count)
        ]
        files = [
            make_file_row("staging/distro_a/daily_streams.csv", text, account_id=i)
            for i, text in enumerate(contents)
        ]
        return daily_streams.daily_streams_publish(
            cluster, tables(lake_files=files), root, skip_export=True
        )

    publish(2)
    assert sum(streams for (streams,) in rows_of(publish(9), "main_streams")) == 19
    assert daily_streams.curated_table(lake).rows.last_commit()["rows"] == 2
    assert (lake.root / "curated").names() == ["daily_streams"]


def test_ad_dump_preserves_insights_spend_and_stages_all_detail_columns(
    spark, tables, lake, root
):
    parent_ids = {"campaign_id": "c", "adset_id": "s"}
    base_insight = {"date_start": "2025-06-01", "date_stop": "2025-06-02", **parent_ids}
    details = {
        "effective_status": "PAUSED",
        "created_time": "2025-05-01T10:00",
        "tracking_specs": [{"pixel": ["7"]}],
    }
    dump = {
        "campaigns": [{"id": "c"}],
        "adsets": [{"id": "s", "lifetime_budget": "500"}],
        "ads": [{"id": "A", **parent_ids, **details}, {"id": "B", **parent_ids}],
        "insights": [
            base_insight | {"ad_id": "A", "spend": "10", "reach": "4"},
            base_insight | {"spend": 1},
            base_insight | {"adset_id": "t", "spend": 2},
        ],
    }
    files = [
        make_file_row(f"landing/ads/dump_1/{name}.json", json.dumps(records))
        for name, records in dump.items()
    ]
    history_df = ads_dump_end_to_end(spark, tables(lake_files=files), root)
    assert rows_of(history_df, "ad_id", "campaign_id", "adset_id", "spend") == [
        (None, "c", None, 3),
        ("A", "c", "s", 10),
    ]
    staged_df = lake.snapshot("staging/tidy_ads").read().filter("ad_id = insight_ad_id")
    expected = "2025-06-02", 4, "500", "PAUSED", "2025-05-01T10:00", '[{"pixel":["7"]}]'
    assert rows_of(staged_df, *ads_dumps.DETAIL_COLUMNS) == [expected]


def test_ads_staging_keeps_all_events_and_performance_log_is_sorted(
    cluster, tables, lake, root
):
    actions = [
        {"action_type": name, "value": "2"} for name in ("other", "link_click", "other")
    ]
    campaign_days = [(2, 9, actions), (1, 9, None), (3, 1, []), (1, 5, None)]
    base_row = {
        "spend_usd": Decimal("1.5"),
        "impressions": 10,
        "status": "ACTIVE",
        "effective_status": "ACTIVE",
    }
    rows = [
        base_row
        | {"campaign_id": key, "stat_date": date(2025, 6, day), "actions": day_actions}
        for key, day, day_actions in campaign_days
    ]
    for job in (ads_daily.ads_daily_staging, ads_daily.ads_performance_log):
        job(cluster, tables(ad_days=rows), root)
    events = rows_of(lake.snapshot("staging/ads_daily").read(), "pixel_events_json")
    assert events == [('{"LinkClick":2,"other":4}',), *[("{}",)] * 3]
    summary_columns = (
        "first_date",
        "last_date",
        "campaigns",
        "spend_usd",
        "impressions",
        "active_rows",
    )
    assert rows_of(lake.read_report("ads_staging_summary"), *summary_columns) == [
        ("2025-06-01", "2025-06-09", 3, 6, 40, 4)
    ]
    part_files = sorted(Path(root).glob("curated/ads_performance_log/*/data/*.parquet"))
    log = [
        row
        for path in part_files
        for row in pq.read_table(path, partitioning=None).to_pylist()
    ]
    assert [(row["stat_date"].day, row["campaign_id"]) for row in log] == [
        (1, 3),
        (5, 1),
        (9, 1),
        (9, 2),
    ]


def test_ads_history_rerun_with_same_input_writes_nothing(spark, odd_dir, lake, root):
    first_run_rows = rows_of(
        ads_dumps.ads_dump_staging_to_curated(spark, odd_dir, root)
    )
    table = lake.sliced("curated/ads_history", "month")
    folders = table.folder.names()
    assert (
        rows_of(ads_dumps.ads_dump_staging_to_curated(spark, odd_dir, root))
        == first_run_rows
    )
    assert table.folder.names() == folders and table.archive.names()


def test_daily_ad_exports_are_parsed_into_nested_records(spark, tables, lake, root):
    export_csv = 'campaign_id,clicks,impressions,pixel_events\n9,2.7,10,"{""Lead"": 3}"\n9,n/a,10,\n'
    data_dir = tables(
        lake_files=[make_file_row("landing/ads/campaign_daily_1.csv", export_csv)]
    )
    ads_daily.ads_daily_landing_to_raw(spark, data_dir, root)
    (record,) = map(json.loads, read_lake_lines(root, "raw/ads_daily/*/data/*.json"))
    assert (
        record["metrics"]["clicks"],
        record["pixel_events"],
        record["api_version"],
    ) == (2, {"Lead": 3}, "v18.0")
    assert rows_of(
        lake.read_report("ads_rejected_rows"), "row_no", "campaign_id", "clicks"
    ) == [(2, "9", None)]


def test_inactive_campaigns_are_no_longer_polled(spark, tables, lake, root):
    active_days = [(1, day) for day in range(1, 10)] + [(2, 2), (3, 3)]
    rows = [
        {
            "account_id": 1,
            "campaign_id": campaign_id,
            "extracted_at": parse_utc(f"2025-06-0{day}"),
        }
        for campaign_id, day in active_days
    ]
    state_df = campaign_activity_state(spark, tables(ad_days=rows), root)
    assert rows_of(state_df, "campaign_id", "inactive_streak") == [
        (1, 0),
        (2, 7),
        (3, 6),
    ]
    assert rows_of(lake.snapshot("state/campaigns_to_poll").read(), "campaign_id") == [
        (1,),
        (3,),
    ]
    assert (
        campaigns_to_poll(state_df.select("account_id", "campaign_id"), None).count()
        == 3
    )


def test_html_pages_are_parsed_once_for_both_staging_and_report(spark, tables, root):
    chart = '"id": "trend365day", "dataProvider": [{"field": "2025-06-01", "value": 7}]'
    data_dir = tables(
        lake_files=[make_file_row("raw/distro_a/streams_stats_1.html", chart)]
    )
    with executed_plans(spark) as plans:
        staged_df = distro_a.distro_a_raw_to_staging(spark, data_dir, root)
    assert rows_of(staged_df, "stat_date", "combined_streams") == [
        (date(2025, 6, 1), 7)
    ]
    assert sum("dataProvider" in plan for plan in plans) == 1


def test_video_aggregation_and_follower_gains_share_one_shuffle(spark, sample_dir):
    video_df, roster_df = read_tables(spark, sample_dir, "video_days", "artist_roster")
    assert (
        physical_plan(video.build_curated_days(video_df, roster_df)).count(
            "Exchange hashpartitioning(artist_name"
        )
        == 1
    )


def test_audience_lines_are_parsed_once_for_both_staging_and_quarantine(
    spark, tables, lake, root
):
    # The second line is intentionally malformed.
    lines = '{"date": "2025-06-01", "streams": 7}\n{"date": '
    data_dir = tables(lake_files=[make_file_row("raw/audience/a.ndjson", lines)])
    with executed_plans(spark) as plans:
        staged_df = audience.audience_raw_to_staging(spark, data_dir, root)
    assert rows_of(staged_df, "stat_date", "streams") == [(date(2025, 6, 1), 7)]
    assert rows_of(lake.read_report("audience_quarantine"), "line_no", "problem") == [
        (2, "malformed")
    ]
    assert sum("ndjson" in plan for plan in plans) == 1
