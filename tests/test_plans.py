"""Tests for multi-job pipelines: row counts, failure handling and restarts."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import groovelake
from groovelake import cli
from groovelake.analytics.dashboard import warehouse_artist_months
from groovelake.errors import DataError
from groovelake.plans import provider_runs
from groovelake.plans.daily_streams_run import daily_streams_end_to_end
from groovelake.plans.journal import RunJournal
from groovelake.plans.warehouse_run import warehouse_full_load
from groovelake.providers import video
from groovelake.providers.daily_streams import staging_table
from groovelake.quality.integrity import check_constraints, warehouse_integrity_report
from groovelake.sinks.lake import Lake
from groovelake.warehouse.schema import TABLES, read_warehouse, read_warehouse_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, rows_of, run_sql, to_tuples
from tests.support.tables import make_file_row, parse_utc

LOAD_JOB_BY_TABLE = {
    "artists": "artist_dimension_load",
    "tracks": "track_dimension_load",
    "campaigns": "campaign_dimension_load",
    "financial_transactions": "financial_fact_load",
    "streaming_performance": "streaming_fact_load",
    "social_media_performance": "social_fact_load",
    "advertising_performance": "advertising_fact_load",
    "pixel_events": "pixel_event_fact_load",
    "link_analytics": "link_fact_load",
}


def expected_row_count(job_name, data_dir):
    for sql_path in Path(groovelake.__file__).parent.glob(f"*/sql/{job_name}.sql"):
        return run_sql(sql_path.read_text(encoding="utf-8"), data_dir).num_rows
    return (
        len(TABLES)
        if job_name == "warehouse_full_load"
        else len(brute_force.expected_rows(job_name, data_dir))
    )


def summary(lake, run_name, run_number=1):
    return (lake.root / "runs" / run_name / f"run-{run_number:06d}").read_record(
        "summary.json"
    )


def test_journal_resumes_unfinished_run_and_starts_new_run_after_finish(lake):
    calls = []
    for should_finish in (False, True, True):
        journal = RunJournal(lake, "nightly")
        journal.step("only", lambda: calls.append(1))
        if should_finish:
            journal.finish()
    assert len(calls) == 2


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def warehouse(request, spark):
    """Run a full warehouse load and return the input directory, the lake and row counts by table."""
    data_dir = request.getfixturevalue(request.param)
    lake = Lake(spark)
    counts_df = warehouse_full_load(spark, data_dir, lake.root.path)
    return data_dir, lake, dict(rows_of(counts_df, "table_name", "row_count"))


def test_warehouse_has_expected_row_counts_and_no_orphaned_foreign_keys(warehouse):
    data_dir, lake, counts = warehouse
    assert counts == {"platforms": 7} | {
        table: expected_row_count(job, data_dir)
        for table, job in LOAD_JOB_BY_TABLE.items()
    }
    assert summary(lake, "warehouse")["total_records"] == sum(counts.values())
    for table_name in TABLES:
        table_df = read_warehouse_table(lake, table_name)
        for key in {"artist_id", "track_id", "platform_id"} & set(table_df.columns):
            dimension_df = read_warehouse_table(lake, key.replace("_id", "s"))
            referenced_ids = {value for (value,) in rows_of(table_df, key)} - {None}
            assert referenced_ids and referenced_ids <= {
                value for (value,) in rows_of(dimension_df, key)
            }


def test_integrity_report_flags_only_invalid_input_values(spark, warehouse):
    data_dir, lake, _ = warehouse

    def count_invalid(table, column, is_invalid):
        return sum(
            is_invalid(value)
            for (value,) in rows_of(read_warehouse_table(lake, table), column)
        )

    expected = {
        "in_dollars": count_invalid(
            "financial_transactions", "currency", lambda currency: currency != "USD"
        ),
        "streams_not_negative": count_invalid(
            "streaming_performance", "streams", lambda streams: streams < 0
        ),
        "engagement_within_bounds": count_invalid(
            "social_media_performance",
            "engagement_rate",
            lambda rate: not 0 <= rate <= 1,
        ),
    }
    failed_df = warehouse_integrity_report(spark, data_dir, lake.root.path).filter(
        ~F.col("passed")
    )
    assert dict(rows_of(failed_df, "rule", "violations")) == {
        rule: count for rule, count in expected.items() if count
    }


def test_integrity_report_flags_duplicate_and_orphaned_keys(warehouse):
    _, lake, counts = warehouse
    tables = read_warehouse(lake)
    # Deliberately duplicate the platforms and drop one to violate both constraints.
    tables["platforms"] = (
        tables["platforms"].union(tables["platforms"]).filter("platform <> 'ads'")
    )
    failed_df = check_constraints(tables).filter(
        "NOT passed AND table_name IN ('platforms', 'campaigns')"
    )
    assert rows_of(failed_df, "table_name", "rule", "violations") == [
        ("campaigns", "known_platform_id", counts["campaigns"]),
        ("platforms", "unique_key", 2 * (counts["platforms"] - 1)),
    ]


def test_artist_months_match_joined_fact_table_aggregates(spark, warehouse):
    data_dir, lake, _ = warehouse
    query = """
        SELECT artist_id, artist_name, month, coalesce(COLUMNS('^sum_'), 0), engagement
        FROM (SELECT artist_id, month, sum(amount) AS sum_amount FROM financial_transactions GROUP BY ALL)
        FULL JOIN (
            SELECT artist_id, month, sum(spend_usd) AS sum_spend
            FROM advertising_performance JOIN campaigns USING (campaign_id) GROUP BY ALL
        ) USING (artist_id, month)
        FULL JOIN (
            SELECT artist_id, month, sum(listeners) AS sum_listeners, sum(streams) AS sum_streams
            FROM streaming_performance GROUP BY ALL
        ) USING (artist_id, month)
        FULL JOIN (
            SELECT artist_id, month, sum(video_views) AS sum_views, sum(likes) AS sum_likes,
                avg(engagement_rate) AS engagement
            FROM social_media_performance GROUP BY ALL
        ) USING (artist_id, month)
        FULL JOIN (
            SELECT artist_id, month, sum(clicked) AS sum_clicks FROM link_analytics GROUP BY ALL
        ) USING (artist_id, month)
        JOIN artists USING (artist_id)
    """
    with duckdb.connect() as connection:
        for table_name, table_df in read_warehouse(lake).items():
            connection.register(table_name, table_df.toArrow())
        expected = to_tuples(connection.sql(query).to_arrow_table())
    assert expected
    assert_same_rows(
        rows_of(warehouse_artist_months(spark, data_dir, lake.root.path)), expected
    )


def test_failed_stage_commits_nothing_and_does_not_block_other_stages(
    spark, odd_dir, lake, root, failing_write
):
    with failing_write("pixel_events"):
        partial_load = rows_of(warehouse_full_load(spark, odd_dir, root))
    assert [table for table, _, count in partial_load if not count] == [
        "advertising_performance",
        "pixel_events",
    ]
    assert summary(lake, "warehouse")["stages"]["advertising"]["status"] == "failed"
    complete_load = rows_of(warehouse_full_load(spark, odd_dir, root))
    assert all(count for _, _, count in complete_load)
    assert [row for row in complete_load if row[1] != 5] == [
        row for row in partial_load if row[1] != 5
    ]


def test_warehouse_load_requires_master_data_and_one_fact_stage(
    spark, tables, lake, root, failing_write
):
    data_dir = tables()
    with failing_write("warehouse/tracks"), pytest.raises(ConnectionError):
        warehouse_full_load(spark, data_dir, root)
    assert all(read_warehouse_table(lake, table_name) is None for table_name in TABLES)
    with failing_write("_performance/", "_transactions/", "_analytics/"), pytest.raises(
        DataError, match="only 1 of 6"
    ):
        warehouse_full_load(spark, data_dir, root)
    assert summary(lake, "warehouse")["status"] == "failed"


def test_daily_streams_run_resumes_without_reprocessing_completed_zones(
    spark, odd_dir, lake, root, failing_write
):
    expected = brute_force.expected_rows("daily_streams_end_to_end", odd_dir)
    with failing_write("curated/daily_streams"), pytest.raises(ConnectionError):
        daily_streams_end_to_end(spark, odd_dir, root)
    assert_same_rows(rows_of(daily_streams_end_to_end(spark, odd_dir, root)), expected)
    assert len(staging_table(lake, "distro_a").versions()) == 1
    assert_same_rows(rows_of(daily_streams_end_to_end(spark, odd_dir, root)), expected)


@pytest.mark.parametrize(
    "run", [provider_runs.video_end_to_end, provider_runs.ads_dump_end_to_end]
)
def test_incremental_provider_runs_are_idempotent(spark, odd_dir, root, run):
    assert rows_of(run(spark, odd_dir, root)) == rows_of(run(spark, odd_dir, root))


def test_cli_continues_after_failures_and_returns_overall_status(
    tables, lake, root, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: lake.spark)
    path_args = [
        "--data-dir",
        tables(lake_files=[make_file_row("landing/ads/a.csv", "", "2025-01-01")]),
        "--lake-root",
        root,
    ]
    assert cli.main(path_args) == 1
    assert summary(lake, "scheduled")["failed_jobs"] == 5
    assert summary(lake, "scheduled")["jobs"][-1]["status"] == "ok"
    assert cli.main(["zone_freshness", *path_args, "--as-of", "2025-01-04"]) == 0
    assert rows_of(
        lake.snapshot("results/zone_freshness").read().dropna(), "days_old"
    ) == [(3,)]
    assert cli.main(["ads_daily_staging", *path_args]) == 1


def test_job_parameters_are_exposed_as_cli_options():
    def parse(*argv):
        parser = cli.build_parser(cli.find_jobs() | cli.IMPORT_COMMANDS)
        return parser.parse_args([*argv, "--data-dir", "in", "--lake-root", "out"])

    assert parse("file_retention_archive").keep_days == 7
    assert parse("file_retention_archive", "--keep-days", "30").keep_days == 30
    assert parse("video_raw_to_staging", "--cutoffs").cutoffs == []
    assert parse(
        "video_raw_to_staging", "--cutoffs", "2025-01-01T02:00+02:00"
    ).cutoffs == [parse_utc("2025-01-01")]
    assert parse("video_schema_migration", "--dry-run").dry_run
    assert (
        parse("video_raw_to_staging").cutoffs
        == parse("lake_scheduled_run").cutoffs
        == ()
    )
    assert datetime.now(timezone.utc) - parse("zone_freshness").as_of < timedelta(
        minutes=1
    )
    assert parse("stream_duplicate_alerts").lateness is None
    assert (
        parse("stream_duplicate_alerts", "--lateness", "90 days").lateness == "90 days"
    )
    assert parse("import_zone_folders", "--folders", "drops").folders == "drops"
    assert (
        parse(
            "import_export", "--export", "a.csv", "--table", "fx_rates", "--kind", "csv"
        ).kind
        == "csv"
    )
