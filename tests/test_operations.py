from datetime import date

import pytest
from pyspark.sql import functions as F

from groovelake.errors import ReconciliationError
from groovelake.operations.cold_storage import (
    cold_archive_audit,
    cold_history_archive,
    cold_table,
    restore_lines,
)
from groovelake.operations.freshness import zone_freshness
from groovelake.operations.health import health_daily_summary
from groovelake.operations.logins import refresh_metrics_export
from groovelake.operations.retention import (
    file_retention_archive,
    refresh_history_purge,
    retained_files_table,
)
from groovelake.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of, run_sql, to_tuples
from tests.support.tables import (
    make_file_row,
    read_rows,
    read_lake_files,
    read_lake_lines,
    parse_utc,
)


def test_freshness_flags_stale_zones_but_not_missing_zones(spark, tables, lake, root):
    last_modified = {
        "landing": "2025-06-30",
        "raw": "2025-06-29",
        "staging": "2025-06-28 23:59",
    }
    files = [
        make_file_row(f"{zone}/ads/a.csv", "", modified_at)
        for zone, modified_at in last_modified.items()
    ]
    zone_freshness(spark, tables(lake_files=files), root)
    issues = rows_of(lake.read_report("freshness_issues"), "lake_zone", "status")
    assert issues == [("raw", "warning"), ("staging", "critical")]


def test_health_check_includes_file_modified_at_check_time(spark, tables, lake, root):
    health_daily_summary(
        spark,
        tables(lake_files=[make_file_row("landing/ads/a.csv", "", "2025-06-30 12:00")]),
        root,
    )
    action_counts = dict(
        rows_of(lake.snapshot("health/checks").read(), "checked_at", "action_count")
    )
    assert len(action_counts) == 48
    assert (
        action_counts[parse_utc("2025-06-30 11:30")],
        action_counts[parse_utc("2025-06-30 12:00")],
    ) == (6, 7)


def test_file_archival_is_lossless_and_idempotent_after_failed_write(
    spark, odd_dir, lake, root, failing_write
):
    with failing_write("retention"), pytest.raises(ConnectionError):
        file_retention_archive(spark, odd_dir, root)
    moved = dict(
        rows_of(file_retention_archive(spark, odd_dir, root), "file_id", "archive_name")
    )
    files_before_rerun = read_lake_files(root)
    assert moved and file_retention_archive(spark, odd_dir, root).isEmpty()
    assert read_lake_files(root) == files_before_rerun
    expected = [
        (
            file["file_id"],
            moved.get(file["file_id"], file["file_name"]),
            file["content"],
            file["file_id"] not in moved,
        )
        for file in read_rows(odd_dir, "lake_files")
        if file["lake_zone"] in ("landing", "raw")
    ]
    stored = retained_files_table(lake).read()
    assert rows_of(
        stored, "file_id", "file_name", "content", stored.shelf == "live"
    ) == sorted(expected)


def test_incremental_archival_writes_only_moved_or_new_files(
    cluster, tables, lake, root
):
    days = ["01", "25", "26", "30"]
    files = [
        make_file_row(f"raw/ads/a_202506{day}.csv", day, f"2025-06-{day}")
        for day in days
    ]
    files.append(make_file_row("raw/ads/b", "b"))
    file_retention_archive(cluster, tables(lake_files=files[:4]), root)
    moved = file_retention_archive(
        cluster, tables(lake_files=files), root, as_of=parse_utc("2025-07-03")
    )
    assert rows_of(moved, "file_name") == [("a_20250625.csv",)]
    table = retained_files_table(lake)
    assert table.rows.last_commit()["rows"] == 2
    assert rows_of(table.read(), "content", "shelf") == [
        (file["content"], "archived" if file in files[:2] else "live") for file in files
    ]


def test_cold_and_active_tiers_contain_each_line_exactly_once(
    spark, data_dir, lake, root
):
    manifest = rows_of(cold_history_archive(spark, data_dir, root))
    query = """
        SELECT if(sale_date < DATE '2023-07-01', 'archive', 'active'), distributor,
            date_trunc('quarter', sale_date)::DATE, count(*), min(sale_date), max(sale_date),
            coalesce(sum(quantity), 0), coalesce(sum(earnings_usd), 0)
        FROM royalty_lines GROUP BY ALL
    """
    assert_same_rows(
        [row[:-1] for row in manifest], to_tuples(run_sql(query, data_dir))
    )
    assert rows_of(cold_history_archive(spark, data_dir, root)) == manifest
    cold = (
        lake.appending("cold/royalty_lines", ["year", "quarter"])
        .read()
        .drop("year", "quarter")
    )
    all_lines = cold.unionByName(lake.snapshot("active/royalty_lines").read())
    assert rows_of(all_lines) == rows_of(read_table(spark, data_dir, "royalty_lines"))


def test_active_table_is_not_pruned_when_archive_reconciliation_fails(
    spark, tables, lake, root
):
    line = {
        "line_id": 1,
        "account_id": 1,
        "distributor": "distro_a",
        "sale_date": date(2022, 8, 1),
        "title": "One",
    }
    cold_history_archive(spark, tables(royalty_lines=[line]), root)
    with pytest.raises(ReconciliationError):
        cold_history_archive(
            spark, tables(royalty_lines=[line | {"title": "Other"}]), root
        )
    assert len(lake.snapshot("active/royalty_lines").versions()) == 1


def test_audit_detects_changed_missing_and_unlisted_lines(spark, tables, lake, root):
    days = [date(2022, 8, 1), date(2024, 2, 1), date(2025, 2, 1), None]
    lines = [
        {"line_id": i, "distributor": "distro_a", "sale_date": day}
        for i, day in enumerate(days)
    ]
    data_dir = tables(royalty_lines=lines)
    assert (
        rows_of(cold_archive_audit(spark, data_dir, root), "status")
        == [("intact",)] * 4
    )

    # Deliberately corrupt both storage tiers.
    active = lake.snapshot("active/royalty_lines")
    cold = cold_table(lake)
    active.publish(
        active.read()
        .filter("line_id <> 2")
        .withColumn("title", F.when(F.col("line_id") == 1, "Forged"))
    )
    cold.append(cold.read().withColumn("distributor", F.lit("distro_b")))
    assert rows_of(cold_archive_audit(spark, data_dir, root)) == [
        ("active", "distro_a", None, 1, 1, "intact"),
        ("active", "distro_a", date(2024, 1, 1), 1, 1, "changed"),
        ("active", "distro_a", date(2025, 1, 1), 1, None, "missing"),
        ("archive", "distro_a", date(2022, 7, 1), 1, 1, "intact"),
        ("archive", "distro_b", date(2022, 7, 1), None, 1, "unlisted"),
    ]


def test_restored_lines_match_originals(spark, odd_dir, lake, root):
    cold_history_archive(spark, odd_dir, root)
    day = date(2023, 6, 30)
    originals = rows_of(
        read_table(spark, odd_dir, "royalty_lines").filter(F.col("sale_date") == day)
    )
    assert originals and rows_of(restore_lines(lake, day, day)) == originals


def test_login_metrics_are_stored_as_text_with_escaped_labels(
    spark, tables, lake, root
):
    run = {
        "run_id": 1,
        "account_id": 1,
        "service": 'a"b\\\n',
        "run_at": parse_utc("2025-01-01"),
        "success": False,
    }
    refresh_metrics_export(spark, tables(refresh_runs=[run]), root)
    values = {
        "attempts_total": 1.0,
        "consecutive_failures": 1.0,
        "failures_total": 1.0,
        "successes_total": 0.0,
    }
    label = r'{service="a\"b\\\n"}'
    lines = read_lake_lines(root, "health/login_metrics/*/data/*.txt")
    assert lines[2::3] == [
        f"login_{metric}{label} {value}" for metric, value in values.items()
    ]
    assert lines[1::3] == [
        f"# TYPE login_{metric} {'counter' if 'total' in metric else 'gauge'}"
        for metric in values
    ]
    assert [line.split()[:3] for line in lines[::3]] == [
        ["#", "HELP", f"login_{metric}"] for metric in values
    ]


def test_purge_recovers_from_failed_write_and_is_idempotent(
    spark, odd_dir, lake, root, failing_write
):
    with failing_write("version=00000002"), pytest.raises(ConnectionError):
        refresh_history_purge(spark, odd_dir, root)
    table = lake.sliced("state/refresh_runs", "month")
    runs = read_rows(odd_dir, "refresh_runs")
    assert table.read().count() == len(runs)
    first_result = rows_of(refresh_history_purge(spark, odd_dir, root))
    assert rows_of(table.read(), "run_id") == [
        (run["run_id"],) for run in runs if run["run_at"] >= parse_utc("2025-04-02")
    ]
    assert rows_of(refresh_history_purge(spark, odd_dir, root)) == [
        (row[0], 0, *row[2:]) for row in first_result
    ]


def test_incremental_purge_ingests_new_runs_and_deletes_expired_runs(
    spark, tables, root
):
    timestamps = ["2025-05-01", "2025-06-01", "2025-08-01"]
    runs = [
        {"run_id": i, "service": "ads", "run_at": parse_utc(ts)}
        for i, ts in enumerate(timestamps)
    ]
    refresh_history_purge(spark, tables(refresh_runs=runs[:2]), root)
    result = refresh_history_purge(
        spark, tables(refresh_runs=runs), root, as_of=parse_utc("2025-08-02")
    )
    assert rows_of(result) == [("ads", 1, 2, parse_utc("2025-06-01"))]
