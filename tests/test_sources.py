import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groovelake.analytics.ad_accounts import ad_spend_breakdown
from groovelake.errors import SchemaError
from groovelake.operations.freshness import zone_bottlenecks
from groovelake.operations.logins import refresh_daily_stats
from groovelake.plans.provider_runs import video_end_to_end
from groovelake.sources.delimited import read_delimited, read_delimited_in_blocks
from groovelake.sources.documents import ROOT_PATH, read_documents, read_json_lines
from groovelake.sources.exports import CORRUPT_RECORD_COLUMN, import_export
from groovelake.sources.fields import Field
from groovelake.sources.files import get_latest_files
from groovelake.sources.tables import SCHEMAS, read_table
from groovelake.sources.zone_folders import (
    PATH_COLUMNS,
    import_zone_folders,
    list_files,
    expand_folders,
    resolve_filesystem,
    with_content,
)
from tests.support.compare import rows_of
from tests.support.plans import largest_partition_share, physical_plan
from tests.support.tables import make_file_row, read_lake_files


@pytest.fixture
def files(spark):
    def make_files_df(*contents):
        rows = [
            make_file_row(f"landing/ads/{i}", content)
            for i, content in enumerate(contents)
        ]
        return spark.createDataFrame(rows, SCHEMAS["lake_files"])

    return make_files_df


def test_read_delimited_maps_fields_by_header_and_unquotes_values(files):
    content = '\ufeffb,a,a\r\n"x,""y""\r\nz",1,9\r\n\r\n5" disc,\n""\nshort\n"open,2'
    df = read_delimited(
        files(content),
        {"a": Field("a"), "b": Field(("missing", "b")), "c": Field("missing")},
    )
    assert rows_of(df, "row_no", "a", "b", "c") == [
        (1, "1", 'x,"y"\r\nz', None),
        (2, None, '5" disc', None),
        (3, None, None, None),
        (4, None, "short", None),
        (5, None, "open,2", None),
    ]


def test_read_delimited_does_not_truncate_large_fields_or_files(files):
    long_value = 'ab"\n' * 200_000
    content = 'a,b\n"' + long_value.replace('"', '""') + '",1\n' + "x,2\n" * 100_000
    df = read_delimited(files(content), {"a": Field("a"), "b": Field("b")})
    assert df.agg(F.max(F.length("a")), F.count("b"), F.max("row_no")).first() == (
        len(long_value),
        100_001,
        100_001,
    )


def test_read_documents_returns_null_for_malformed_json(files):
    # These documents are intentionally malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        '{"a": NaN}',
        "{'a': 1}",
        "",
        b'"\xff"',
    ]
    documents_df = read_documents(files('\ufeff{"a": 1, "a": 2}\n', *malformed))
    parsed = [
        text for _, text in rows_of(documents_df, "file_id", F.to_json("document"))
    ]
    assert parsed == ['{"a":2}', *[None] * len(malformed)]


def test_malformed_json_line_does_not_affect_other_lines(files):
    lines_df = read_json_lines(
        files(b'{"a": "\xc3\xa9"}\r\n\n{"a": "\xff"}\n{"a":\n[2]')
    )
    assert rows_of(lines_df, "line_no", F.to_json("document")) == [
        (1, '{"a":"é"}'),
        (3, None),
        (4, None),
        (5, "[2]"),
    ]


def test_document_exceeding_variant_size_limit_yields_all_rows(spark, tables):
    insights = [
        {"campaign_id": "c", "ad_id": str(ad_id), "spend": "1", "note": "x" * 50_000}
        for ad_id in range(3000)
    ]
    file_row = make_file_row("raw/ads/dump_1/insights.json", json.dumps(insights))
    assert file_row["size_bytes"] > 150_000_000
    breakdown_df = ad_spend_breakdown(spark, tables(lake_files=[file_row]))
    assert rows_of(breakdown_df, "insight_rows", "total_spend") == [(3000, 3000)]


def test_oversized_documents_are_strictly_parsed_by_element_or_raise(
    files, monkeypatch
):
    def parse_with_size_limit(text, parse=F.try_parse_json):
        return F.when(F.octet_length(text) <= 30, parse(text))

    # Simulate a smaller VARIANT size limit. The invalid documents are intentionally malformed.
    monkeypatch.setattr(F, "try_parse_json", parse_with_size_limit)
    monkeypatch.setattr("groovelake.sources.documents.ALWAYS_FITS_BYTES", 10)
    valid = '{"z": 0, "a": {"b": [{"c": 1}, 2, null]}}'
    df = read_documents(
        files(valid, valid + "]", valid[:-1], valid.replace('"z"', "'z'")),
        found="a.b",
        absent="x",
    )
    assert [
        row[1:]
        for row in rows_of(
            df, "file_id", "well_formed", F.to_json("found"), F.isnull("absent")
        )
    ] == [
        (True, '[{"c":1},2,null]', True),
        *[(False, None, True)] * 3,
    ]
    for text, array_paths in (
        (valid, {}),
        (valid, {"found": "z"}),
        (f"[{valid}]", {"found": ROOT_PATH}),
    ):
        with pytest.raises(Exception, match="too large to parse"):
            read_documents(files(text), **array_paths).select(
                F.to_json(F.struct("document", *array_paths))
            ).collect()


def test_block_reader_parallelizes_large_file_and_matches_whole_file_reader(
    cluster, monkeypatch
):
    monkeypatch.setattr("groovelake.sources.delimited.LARGE_FILE_BYTES", 3)
    monkeypatch.setattr("groovelake.sources.delimited.BLOCK_RECORDS", 7)
    large_csv = (
        "\ufeff\r\nb,a\r\n"
        + "".join(f'"{i}\n""x"",",{i}\r\n\n' for i in range(500))
        + '"open'
    )
    contents = [large_csv, "a\n1", "a,b\n", b"a,b\n\xff,1\n", "a\n" + "1\n" * 6]
    rows = [
        make_file_row(f"landing/ads/{i}", content) for i, content in enumerate(contents)
    ]
    files_df = cluster.createDataFrame(rows, SCHEMAS["lake_files"])
    schema = {"a": Field("a"), "b": Field("b")}
    assert rows_of(read_delimited_in_blocks(files_df, schema)) == rows_of(
        read_delimited(files_df, schema)
    )
    assert largest_partition_share(read_delimited_in_blocks(files_df, schema)) < 0.3


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_zone_folder_import_is_idempotent_and_feeds_downstream_jobs(
    request, lake, root, tmp_path, session
):
    spark = request.getfixturevalue(session)
    source_dir = tmp_path / "drops"
    data_dir = str(tmp_path / "tables")

    def write_and_import(contents_by_path):
        for path, content in contents_by_path.items():
            (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (source_dir / path).write_text(content)
        return rows_of(
            import_zone_folders(spark, data_dir, str(source_dir), root),
            "file_name",
            "size_bytes",
            "load_run",
        )

    export_path = "7/landing/video/overview_1_ada.csv"
    other_files = {
        "7/Raw/ads/dump 1/a/b/_x%41.gz": "[]",
        "7/raw/ads/.empty": "",
        "notes.txt": "stray",
        "07/raw/ads/a": "",
    }
    unchanged_rows = [(".empty", 0, 1), ("_x%41.gz", 2, 1)]
    assert write_and_import({export_path: "Date\n", **other_files}) == [
        *unchanged_rows,
        ("overview_1_ada.csv", 5, 1),
    ]
    assert rows_of(lake.read_report("files_off_layout"), "path") == [
        ("07/raw/ads/a",),
        ("notes.txt",),
    ]

    changed_files = {
        export_path: "Date,Video Views,Likes\nJune 1,1500,102\n",
        "8/raw/ads/new": "x",
    }
    assert write_and_import(changed_files) == [
        *unchanged_rows,
        ("new", 1, 2),
        ("overview_1_ada.csv", 39, 2),
    ]
    files_before_rerun = read_lake_files(data_dir)
    assert (
        len(write_and_import({})) == 4
        and read_lake_files(data_dir) == files_before_rerun
    )

    stored_df = read_table(spark, data_dir, "lake_files").filter("size_bytes = 2")
    assert rows_of(stored_df, *PATH_COLUMNS, "content") == [
        (7, "Raw", "ads", "dump 1/a/b", "_x%41.gz", b"[]")
    ]
    spark.createDataFrame([], SCHEMAS["artist_roster"]).write.parquet(
        f"{data_dir}/artist_roster.parquet"
    )
    assert rows_of(
        video_end_to_end(spark, data_dir), "artist_name", "engagement_rate"
    ) == [("ada", 0.068)]


def test_unreadable_file_returns_error_and_null_content(spark, tmp_path):
    (tmp_path / "there").write_text("x")
    listing_df = spark.createDataFrame(
        [("there", 1), ("gone", 1)], "path string, size bigint"
    )
    rows = rows_of(
        with_content(listing_df, str(tmp_path)), "path", "content", F.isnull("problem")
    )
    assert rows == [("gone", None, False), ("there", b"x", True)]


def test_small_folder_listings_are_batched_and_read_in_path_order(spark, tmp_path):
    paths = sorted(f"{account_id}/file" for account_id in range(300))
    for path in paths:
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text(path)
    folders = pa.record_batch(
        {
            "path": [path.split("/")[0] for path in paths],
            "is_folder": [True] * len(paths),
        }
    )
    batches = [
        batch
        for batch in expand_folders(
            *resolve_filesystem(str(tmp_path)), folders, recursive=False
        )
        if len(batch)
    ]
    assert [batch["path"].to_pylist() for batch in batches] == [paths]

    files_df = with_content(list_files(spark, str(tmp_path)), str(tmp_path))
    partitioned_rows = files_df.select(
        F.spark_partition_id(), "path", F.col("content").cast("string")
    ).collect()
    assert partitioned_rows == sorted(partitioned_rows)
    assert sorted(row[1:] for row in partitioned_rows) == list(zip(paths, paths))


def test_read_table_validates_required_columns_against_file_schema(spark, tmp_path):
    pq.write_table(pa.table({"artist": ["ada"]}), tmp_path / "video_days.parquet")
    assert rows_of(
        read_table(spark, str(tmp_path), "video_days"), "artist", "likes"
    ) == [("ada", None)]
    with pytest.raises(SchemaError, match="stat_date"):
        read_table(spark, str(tmp_path), "video_days", require=["artist", "stat_date"])


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "content" not in physical_plan(zone_bottlenecks(spark, sample_dir))
    assert "GreaterThan(run_at" in physical_plan(refresh_daily_stats(spark, sample_dir))


@pytest.mark.parametrize(
    ("kind", "header", "good", "bad"),
    [
        (
            "csv",
            ["currency,rate_date,usd_rate"],
            '"EUR",2025-06-01,1.1',
            "GBP,soon,1.3",
        ),
        ("tsv", ["currency\trate_date\tusd_rate"], "EUR\t2025-06-01\t1.1", "GBP"),
        (
            "ndjson",
            [],
            '{"usd_rate": 1.1, "currency": "EUR", "rate_date": "2025-06-01"}',
            '{"currency": "GB',
        ),
    ],
)
def test_bulk_import_is_idempotent_and_reports_corrupt_records(
    spark, lake, root, tmp_path, kind, header, good, bad
):
    # The bad rows are intentionally malformed.
    export_path = tmp_path / f"rates.{kind}"
    expected_row = "EUR", date(2025, 6, 1), Decimal("1.1")
    for lines, row_counts in (
        ([bad, "", good], [(1,)]),
        ([bad, "", good], []),
        ([good, good], [(2,)]),
    ):
        export_path.write_text("\n".join([*header, *lines]))
        assert (
            rows_of(
                import_export(
                    spark, str(tmp_path), str(export_path), "fx_rates", kind, root
                ),
                "row_count",
            )
            == row_counts
        )
        assert rows_of(read_table(spark, str(tmp_path), "fx_rates")) == [
            expected_row
        ] * lines.count(good)
    ((source_file, corrupt_record),) = rows_of(
        lake.read_report("fx_rates_unreadable_rows"),
        "export_file",
        CORRUPT_RECORD_COLUMN,
    )
    assert source_file.endswith(str(export_path)) and corrupt_record == bad


def test_get_latest_files_does_not_shuffle_content(spark, odd_dir):
    plan = physical_plan(
        get_latest_files(read_table(spark, odd_dir, "lake_files"), ["account_id"])
    )
    assert "content" not in plan.partition("Exchange")[2] and "content" in plan
