"""Tests for incremental runs, failure recovery and side outputs of provider file loads and artist merges."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from groovelake.errors import ReconciliationError
from groovelake.plans.curated_loads import (
    ad_exports_to_warehouse,
    daily_streams_to_warehouse,
    statements_to_warehouse,
)
from groovelake.warehouse import ad_exports, statements, store_streams
from groovelake.warehouse.dimensions import dimension
from groovelake.warehouse.merges import Catalogue, artist_merge_cascade
from tests.support.compare import rows_of
from tests.support.tables import make_file_row, read_lake_files


def test_newer_statement_replaces_account_facts_atomically(
    spark, tables, lake, root, failing_write
):
    def make_statement(account_id, day, *lines):
        content = "\n".join(
            ["Reporting Date,Artist,Title,ISRC,Earnings (USD)", *lines]
        ).replace(",", "\t")
        return make_file_row(
            f"landing/distro_a/bank_details_{day}.tsv",
            content,
            f"2025-06-{day}",
            account_id,
        )

    initial_files = [
        make_statement(
            1,
            10,
            "2025-06-01,MIA,One,,5",
            "2025-06-01,Mia,one,,-2",
            "2025-06-01,Mia,Two,,0",
        ),
        make_statement(2, 10, "2025-06-01,Zoe,,,7"),
        make_statement(3, 10, "2025-06-01,,One,,1"),
    ]
    updated_dir = tables(
        lake_files=[
            make_statement(1, 28, "2025-06-01,Mia,ONE,ZZ1,3", "soon,Abe,One,,4"),
            make_statement(3, 28),
        ]
    )
    columns = "account_id", "row_no", "load_run", "artist_id", "track_id"
    initial_rows = rows_of(
        statements_to_warehouse(spark, tables(lake_files=initial_files), root), *columns
    )
    assert initial_rows == [
        (1, 1, 1, 1, 1),
        (1, 2, 1, 2, 2),
        (2, 1, 1, 3, None),
        (3, 1, 1, None, None),
    ]
    assert rows_of(statements.profit_report(lake).read())[0] == (1, 2, 5, 2, 3)

    with failing_write("account_profit"), pytest.raises(ConnectionError):
        statements_to_warehouse(spark, updated_dir, root, cutoffs=())
    assert rows_of(statements.statement_facts(lake).read(), *columns) == initial_rows
    assert rows_of(statements_to_warehouse(spark, updated_dir, root), *columns) == [
        (1, 1, 2, 2, 2),
        initial_rows[2],
    ]
    assert rows_of(statements.profit_report(lake).read()) == [
        (1, 1, 3, 0, 3),
        (2, 1, 7, 0, 7),
    ]
    assert rows_of(dimension(lake, "tracks").read(), "track_id", "isrc") == [
        (1, None),
        (2, "ZZ1"),
        (3, None),
    ]
    quarantined_df = lake.snapshot("quarantine/statements").read()
    assert rows_of(quarantined_df, "artist", "failed_check") == [
        ("Abe", "column_completeness")
    ]
    validation_df = lake.snapshot("validation/statements", "json").read()
    assert rows_of(validation_df.filter("NOT passed"), "check_name", "violations") == [
        ("column_completeness", 1)
    ]


def test_revised_ad_set_updates_only_its_daily_facts_and_events(
    spark, tables, lake, root
):
    def load_export(file_name, *rows):
        header = "date,adset_id,spend_usd,clicks,pixel_events,impressions,campaign_id,campaign_name"
        content = "\n".join([header, *(f"{row},10,c,Mia - One" for row in rows)])
        facts_df = ad_exports_to_warehouse(
            spark,
            tables(lake_files=[make_file_row(f"landing/ads/{file_name}", content)]),
            root,
        )
        return rows_of(
            facts_df,
            F.day("stat_date"),
            "spend_usd",
            "adsets",
            "cpc",
            "event_kinds",
            "event_total",
        )

    initial = [
        '2025-06-01,a,1.005,1,"{""Lead"": 2}"',
        "2025-06-01,b,2,2,",
        "2025-06-02,a,4,0,",
        "2025-06-03,a,5,1,",
    ]
    assert load_export("campaign_daily_1.csv", *initial) == [
        (1, 3, 2, 1, 1, 2),
        (2, 4, 1, 0, 0, 0),
        (3, 5, 1, 5, 0, 0),
    ]
    revised = ['2025-06-01,a,8,2,"{""Buy"": 1, ""See"": 4}"', "2025-06-03,a,-0.001,1,"]
    assert load_export("campaign_daily_2.csv", *revised) == [
        (1, 10, 2, 2.5, 2, 5),
        (2, 4, 1, 0, 0, 0),
    ]
    assert ad_exports.export_facts(lake).rows.last_commit()["rows"] == 1
    assert rows_of(ad_exports.export_events(lake).read(), "event_type") == [
        ("Buy",),
        ("See",),
    ]
    assert rows_of(lake.snapshot("quarantine/ad_exports").read(), "stat_date") == [
        (date(2025, 6, 3),)
    ]
    assert rows_of(
        dimension(lake, "account_campaigns").read(),
        "artist_id",
        "track_id",
        "platform_id",
    ) == [(1, 1, 1)]


def test_reloads_only_changed_sources_and_reconciles_totals(spark, tables, lake, root):
    def load_streams(*counts):
        files = [
            make_file_row(
                f"staging/{source}/daily_streams.csv",
                f"date,main_streams\n2025-06-01,{count}\n",
            )
            for source, count in zip(("distro_a", "distro_b"), counts)
        ]
        facts_df = daily_streams_to_warehouse(spark, tables(lake_files=files), root)
        return rows_of(facts_df, "source", "platform", "streams")

    unchanged_rows = [("distro_a", "main", 1), ("distro_a", "second", 0)]
    assert load_streams(1, 2) == [
        *unchanged_rows,
        ("distro_b", "main", 2),
        ("distro_b", "second", 0),
    ]
    assert load_streams(1, -2) == unchanged_rows
    fact_table = store_streams.stream_facts(lake)
    assert len(fact_table.rows.parts()) == 1
    with pytest.raises(ReconciliationError, match="1 streams of distro_a"):
        store_streams.reconcile(
            fact_table.read(),
            fact_table.read().withColumn("combined_streams", F.lit(1)),
        )


def test_merges_preserve_facts_and_audit_trail_across_failures_and_new_rows(
    spark, tables, lake, root, failing_write
):
    def run_merge(*artist_title_pairs):
        lines = [
            {
                "line_id": line_id,
                "artist": artist,
                "title": title,
                "earnings_usd": Decimal(1),
            }
            for line_id, (artist, title) in enumerate(artist_title_pairs)
        ]
        roster = [
            {"alias": alias, "artist_name": name}
            for alias, name in [("m", "Mia"), ("mia", "Zoe"), ("a", "Zoe")]
        ]
        return rows_of(
            artist_merge_cascade(
                spark, tables(royalty_lines=lines, artist_roster=roster), root
            )
        )

    def get_foreign_keys():
        return [
            row[1:]
            for row in rows_of(
                catalogue.facts.read(), "line_id", "artist_id", "track_id"
            )
        ]

    catalogue = Catalogue(lake)
    lines = [
        ("M", "One"),
        ("m", "ONE "),
        ("m", "Two"),
        ("m", None),
        (" ", "One"),
        ("Zoe", "x"),
    ]
    with failing_write("track_merges"), pytest.raises(ConnectionError):
        run_merge(*lines)
    assert get_foreign_keys() == [
        (1, 1),
        (3, 3),
        (3, 4),
        (3, None),
        (None, None),
        (2, 2),
    ]
    assert catalogue.artists.read().count() == 3

    summary = run_merge(*lines)
    written_files = read_lake_files(root)
    assert (
        summary
        == run_merge(*lines)
        == [(1, "Mia", 2, 3, 2, 4, 3, 4), (2, "Zoe", 1, 1, 1, 1, 0, 1)]
    )
    assert read_lake_files(root) == written_files
    assert rows_of(
        catalogue.artist_merges.read(), "old_artist_id", "old_name", "artist_id"
    ) == [(1, "M", 1), (3, "m", 1)]
    assert rows_of(catalogue.track_merges.read()) == [(3, 1)]

    assert run_merge(*lines, ("m", "one"), ("A", "X")) == [
        (1, "Mia", 2, 3, 2, 5, 4, 5),
        (2, "Zoe", 2, 2, 1, 2, 1, 2),
    ]
    assert get_foreign_keys() == [
        (1, 1),
        (1, 1),
        (1, 4),
        (1, None),
        (None, None),
        (2, 2),
        (1, 1),
        (2, 2),
    ]
