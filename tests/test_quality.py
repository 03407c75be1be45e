from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from groovelake.errors import NoDataError, SchemaError
from groovelake.quality import changed_slices
from groovelake.quality.datasets import STREAMING, VIDEO, DatasetContract
from groovelake.quality.deliveries import curated_quality_gate
from groovelake.quality.gate import (
    CHECKS,
    dataset_quality_report,
    publish_if_valid,
    validate,
)
from groovelake.quality.monitors import duplicate_key_monitor, engagement_outliers
from groovelake.settings import CAPTURED_AT
from tests.support.compare import rows_of, run_sql, to_tuples
from tests.support.plain_parsing import parse_iso_date
from tests.support.tables import read_rows, read_lake_files, parse_utc

VIDEO_SCHEMA = "date string, artist string, video_views int, profile_views int, likes int, comments int, shares int"


def findings(report_df):
    """Return (violations, warnings) by check name, omitting checks with neither."""
    return {
        row.check_name: (row.violations, row.warnings)
        for row in report_df.collect()
        if row.violations + row.warnings
    }


def test_each_check_reports_expected_violations_and_warnings(spark):
    rows = [
        ("2025-01-01", "Ada", 10, 0, 9, 1, 1),
        ("2025-06-23", "ada", 10, None, -1, 0, 0),
        ("2025-06-23", "ada", 0, 0, 5, 0, 0),
        ("soon", "stranger", 1, 0, 0, 0, 0),
    ]
    reference_tables = {"artist": spark.createDataFrame([("ada",)], "alias string")}
    report_df = validate(
        spark.createDataFrame(rows, VIDEO_SCHEMA), VIDEO, CAPTURED_AT, reference_tables
    )
    assert sorted(row.check_name for row in report_df.collect()) == sorted(CHECKS)
    assert findings(report_df) == {
        "column_completeness": (1, 0),
        "data_types": (1, 0),
        "primary_key": (2, 0),
        "date_continuity": (0, 1),
        "numeric_ranges": (1, 0),
        "references": (0, 1),
        "business_rules": (1, 0),
        "freshness": (1, 0),
    }


def test_content_hash_and_sample_rows_ignore_row_order(spark):
    def get_hash_detail(numbers):
        df = spark.createDataFrame([(number,) for number in numbers], "number int")
        report_df = validate(df, DatasetContract.inferred("numbers", df), CAPTURED_AT)
        return dict(rows_of(report_df, "check_name", "detail"))["content_hash"].split()

    assert (
        get_hash_detail(range(20))
        == get_hash_detail(reversed(range(20)))
        != get_hash_detail(range(21))
    )
    assert (len(get_hash_detail(range(20))), len(get_hash_detail(range(2)))) == (6, 3)


def test_missing_columns_and_type_mismatches_are_reported_without_raising(spark):
    report_df = validate(
        spark.createDataFrame([], "date date, streams string, revenue double"),
        STREAMING,
        CAPTURED_AT,
    )
    assert findings(report_df) == {
        "row_count": (1, 0),
        "column_completeness": (2, 0),
        "data_types": (1, 0),
    }


def test_inferred_contract_derives_rules_from_column_names(spark):
    schema = "Sale_Date string, totalViews int, balance int"
    df = spark.createDataFrame([("soon", -1, -1), ("2025-06-30", None, None)], schema)
    report_df = validate(df, DatasetContract.inferred("sales", df), CAPTURED_AT)
    assert findings(report_df) == {"data_types": (1, 0), "numeric_ranges": (1, 0)}


def test_violations_block_publishing_but_warnings_do_not(spark, lake):
    def try_publish(streams):
        rows = [(date(2025, 6, 24), "sonavia", None, streams, 5.0)]
        df = spark.createDataFrame(
            rows,
            "date date, platform string, artist string, streams int, revenue double",
        )
        return publish_if_valid(lake, df, STREAMING, CAPTURED_AT)

    assert try_publish(10)
    assert findings(lake.snapshot("validation/streaming", "json").read()) == {
        "business_rules": (0, 1)
    }
    assert not try_publish(-10)
    assert rows_of(lake.snapshot("curated/streaming").read(), "streams") == [(10,)]


def test_quality_report_counts_match_reference_sql(run_job, data_dir):
    report_df = run_job(dataset_quality_report, data_dir).filter(
        "dataset = 'streaming'"
    )
    ((null_count, negative_count, payout_outlier_count),) = to_tuples(
        run_sql(
            """
            SELECT 3 * count(*) - count(sale_date) - count(store) - count(quantity),
                count(*) FILTER (quantity < 0) + count(*) FILTER (earnings_usd < 0),
                count(*) FILTER (
                    quantity > 0 AND earnings_usd > 0 AND earnings_usd NOT BETWEEN 0.001 * quantity AND 0.01 * quantity
                )
            FROM royalty_lines
            """,
            data_dir,
        )
    )
    actual = findings(report_df)
    assert actual["column_completeness"] == (null_count, 0)
    assert actual["numeric_ranges"] == (negative_count, 0)
    assert actual["business_rules"] == (0, payout_outlier_count)


def test_only_passing_deliveries_are_promoted(spark, sample_dir, lake, root):
    passed_df = curated_quality_gate(spark, sample_dir, root).filter("passed")
    promoted_counts_df = (
        lake.snapshot("curated/video_deliveries")
        .read()
        .groupBy("artist", "processed_at")
        .count()
    )
    assert not passed_df.isEmpty()
    assert rows_of(promoted_counts_df) == rows_of(
        passed_df, "artist", "processed_at", "row_count"
    )
    hashes = rows_of(
        lake.snapshot("validation/video_deliveries").read(), "content_hash"
    )
    assert len(set(hashes)) == len(hashes)


def test_quality_gate_raises_on_empty_input_and_type_mismatch(spark, tables):
    data_dir = tables()
    with pytest.raises(NoDataError):
        curated_quality_gate(spark, data_dir)
    video_table = pq.read_table(f"{data_dir}/video_days.parquet").drop_columns("likes")
    pq.write_table(
        video_table.append_column("likes", pa.array([], pa.string())),
        f"{data_dir}/video_days.parquet",
    )
    with pytest.raises(SchemaError, match="likes"):
        curated_quality_gate(spark, data_dir)


def test_monitor_stores_all_duplicate_keys_and_samples_ten_per_table(
    spark, odd_dir, lake, root
):
    alert_count = sum(
        count
        for (count,) in rows_of(duplicate_key_monitor(spark, odd_dir, root), "alerts")
    )
    assert (
        lake.snapshot("validation/duplicate_keys").read().distinct().count()
        == alert_count
    )
    assert (
        rows_of(
            lake.read_report("duplicate_key_samples").groupBy("table_name").count(),
            "count",
        )
        == [(10,)] * 5
    )


def test_outlier_summary_counts_outliers_duplicates_and_nulls(
    spark, odd_dir, lake, root
):
    outlier_count = engagement_outliers(spark, odd_dir, root).count()
    rows = read_rows(odd_dir, "video_days")
    summary = lake.read_report("video_feed_flaws").first()
    assert summary.outliers == outlier_count
    assert summary.duplicate_rows == len(rows) - len({row["record_id"] for row in rows})
    assert summary.missing_likes == sum(row["likes"] is None for row in rows)


def audience_slices(rows):
    slices = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row["processed_at"], row["record_id"])):
        artist = (row["artist"] or "").strip(" ")
        day = parse_iso_date(row["stat_date"])
        if artist and day:
            slices[artist, day.replace(day=1)][day] = (
                row["listeners"],
                row["streams"],
                row["followers"],
            )
    return slices


def test_only_new_and_changed_slices_are_written(spark, data_dir, lake, root):
    rows = read_rows(data_dir, "audience_days")
    old = audience_slices(
        row for row in rows if row["processed_at"] < parse_utc("2025-06-01")
    )
    new = audience_slices(rows)
    outcomes = {
        key: "unchanged" if old[key] == new[key] else "changed" if old[key] else "new"
        for key in new
    }
    result = rows_of(changed_slices.publish_changed_slices(spark, data_dir, root))
    assert [row[:5] for row in result] == sorted(
        (*key, len(old[key]), len(new[key]), outcomes[key]) for key in new
    )
    for *_, outcome, old_hash, new_hash in result:
        assert (old_hash is None, old_hash == new_hash) == (
            outcome == "new",
            outcome == "unchanged",
        )

    published = rows_of(
        changed_slices.read_published(lake),
        "artist",
        "stat_date",
        "listeners",
        "streams",
        "followers",
    )
    assert published == sorted(
        (key[0], day, *counts) for key in new for day, counts in new[key].items()
    )
    written_count = sum(len(new[key]) for key in new if outcomes[key] != "unchanged")
    assert (
        lake.appending(changed_slices.ROWS_TABLE).last_commit()["rows"] == written_count
    )
    archived_count = sum(len(old[key]) for key in new if outcomes[key] == "changed")
    assert lake.appending(changed_slices.ARCHIVE_TABLE).read().count() == archived_count

    files_before_rerun = read_lake_files(root)
    rerun_outcomes = rows_of(
        changed_slices.publish_changed_slices(spark, data_dir, root), "outcome"
    )
    assert (
        rerun_outcomes == [("unchanged",)] * len(new)
        and read_lake_files(root) == files_before_rerun
    )
