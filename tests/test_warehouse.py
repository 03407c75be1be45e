import json
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from groovelake.plans.warehouse_run import warehouse_full_load
from groovelake.sinks.lake import Lake
from groovelake.warehouse import advertising, dimensions, facts
from tests.support.compare import rows_of
from tests.support.concurrent import side_by_side
from tests.support.odd_rows import ROSTER
from tests.support.plans import executed_plans
from tests.support.tables import read_lake_lines, parse_utc


def line(line_id, artist, title, **overrides):
    return {
        "line_id": line_id,
        "account_id": 1,
        "distributor": "distro_a",
        "artist": artist,
        "title": title,
        **overrides,
    }


def make_ad_row(record_id, adset_id, clicks, action_type=None, day=date(2025, 6, 1)):
    return {
        "record_id": record_id,
        "campaign_id": 1,
        "adset_id": adset_id,
        "stat_date": day,
        "clicks": clicks,
        "actions": [{"action_type": action_type, "value": "1"}],
        "extracted_at": parse_utc("2025-06-20"),
    }


@pytest.mark.parametrize(
    "load",
    [
        dimensions.artist_dimension_load,
        dimensions.track_dimension_load,
        dimensions.track_dimension_upsert,
        dimensions.campaign_dimension_load,
        facts.financial_fact_load,
        facts.streaming_fact_load,
        facts.social_fact_load,
        facts.link_fact_load,
        advertising.advertising_fact_load,
        advertising.pixel_event_fact_load,
    ],
)
@side_by_side
def test_load_is_idempotent(spark, odd_dir, load):
    root = Lake(spark).root.path
    assert rows_of(load(spark, odd_dir, root).drop("outcome")) == rows_of(
        load(spark, odd_dir, root).drop("outcome")
    )


@pytest.mark.parametrize("options", [{}, {"cutoffs": ()}])
def test_track_upsert_reports_outcomes_for_current_run(spark, tables, root, options):
    def upsert_and_get_outcomes(*lines):
        tracks_df = dimensions.track_dimension_upsert(
            spark, tables(royalty_lines=list(lines)), root, **options
        )
        return [outcome for _, outcome in rows_of(tracks_df, "track_id", "outcome")]

    initial_lines = [line(1, "Mia", "A"), line(2, "Mia", "B")]
    new_lines = [line(3, "Mia", "B", upc="1"), line(4, "Mia", "C")]
    assert upsert_and_get_outcomes(*initial_lines) == ["inserted", "inserted"]
    assert upsert_and_get_outcomes(*initial_lines, *new_lines) == [
        "unchanged",
        "filled",
        "inserted",
    ]
    assert upsert_and_get_outcomes(*initial_lines, *new_lines) == ["unchanged"] * 3


def test_artists_differing_only_by_case_get_distinct_tracks(spark, tables):
    roster = [
        {"alias": "mia1", "artist_name": "MIA"},
        {"alias": "mia2", "artist_name": "Mia"},
    ]
    spellings = [("mia", "one"), ("mia1", "One"), ("mia2", "One"), ("MIA1", " ONE")]
    lines = [
        line(line_id, *spelling, earnings_usd=Decimal(1))
        for line_id, spelling in enumerate(spellings)
    ]
    fact_df = facts.financial_fact_load(
        spark, tables(royalty_lines=lines, artist_roster=roster)
    )
    assert rows_of(fact_df, "source_id", "artist_id", "track_id") == [
        (0, None, None),
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 1),
    ]


def test_track_load_rejects_unknown_artists_and_sorts_listing(
    cluster, tables, lake, root
):
    ads = [
        {"campaign_id": 1, "campaign_name": name}
        for name in ("THE END - Fade", "The Few - Rise", "Zoe - Up")
    ]
    lines = [line(1, "Mia", "b"), line(2, "Mia", "A"), line(3, "Abe", "z")]
    data_dir = tables(
        royalty_lines=lines, ad_days=ads, video_days=[{"artist": "The Few"}]
    )
    dimensions.track_dimension_load(cluster, data_dir, root)
    assert (
        dimensions.dimension(lake, "tracks")
        .read()
        .filter("artist_id IS NULL")
        .isEmpty()
    )
    assert rows_of(
        lake.read_report("rejected_tracks"), "artist_name", "track_title"
    ) == [("THE END", "Fade")]
    listing = map(json.loads, read_lake_lines(root, "reports/track_listing/*/*.json"))
    assert [track["track_title"] for track in listing] == ["z", "A", "b", "Rise", "Up"]


@pytest.mark.parametrize("session", ["spark", "cluster"])
@pytest.mark.parametrize("load", [facts.financial_fact_load, warehouse_full_load])
def test_load_scans_royalty_lines_exactly_twice(request, odd_dir, session, load):
    spark = request.getfixturevalue(session)
    with executed_plans(spark) as plans:
        load(spark, odd_dir)
    assert sum(bool(re.search(r"FileScan.*royalty_l", plan)) for plan in plans) == 2


def test_new_artist_surrogate_keys_continue_from_existing_max(
    spark, tables, lake, root, failing_write
):
    dimensions.artist_dimension_load(
        spark, tables(royalty_lines=[line(1, "Mia", "x")]), root
    )
    new_data_dir = tables(royalty_lines=[line(1, "Zoe", "x"), line(2, "Abe", "x")])
    with failing_write("artists"), pytest.raises(ConnectionError):
        dimensions.artist_dimension_load(spark, new_data_dir, root)
    assert dimensions.dimension(lake, "artists").read().count() == 1
    artists_df = dimensions.artist_dimension_load(spark, new_data_dir, root)
    assert rows_of(artists_df, "artist_id", "artist_name") == [
        (1, "Mia"),
        (2, "Abe"),
        (3, "Zoe"),
    ]


def test_existing_isrc_is_not_reassigned_or_overwritten(spark, tables, lake, root):
    initial_lines = [line(5, "Mia", "One", isrc="ZZ1"), line(6, "Mia", "Two")]
    new_lines = [
        line(1, "Mia", "Three", isrc="ZZ1"),
        line(2, "MIA", "two", isrc="ZZ2"),
        line(3, "Mia", "One", isrc="ZZ3"),
    ]
    dimensions.track_dimension_load(spark, tables(royalty_lines=initial_lines), root)
    dimensions.track_dimension_load(spark, tables(royalty_lines=new_lines), root)
    stored_rows = rows_of(
        dimensions.dimension(lake, "tracks").read(),
        "track_id",
        "artist_id",
        "track_title",
        "isrc",
    )
    assert stored_rows == [
        (1, 1, "One", "ZZ1"),
        (2, 1, "Two", "ZZ2"),
        (3, 1, "Three", None),
    ]


def test_financial_load_reports_totals_for_inserted_rows(spark, tables, lake, root):
    data_dir = tables(
        royalty_lines=[
            line(
                1,
                "Nobody",
                "One",
                earnings_usd=Decimal("2.5"),
                reporting_date=date(2025, 6, 15),
            )
        ],
        bank_entries=[{"entry_id": 1, "account_id": 1, "amount": Decimal(-4)}],
    )
    for _ in range(2):
        facts.financial_fact_load(spark, data_dir, root)
    report_rows = rows_of(
        lake.read_report("financial_loads"),
        "reported",
        "transactions",
        "revenue",
        "expenses",
    )
    assert [tuple(map(float, row[1:])) for row in report_rows] == [
        (2, 2.5, 4),
        (0, 0, 0),
    ]
    table = facts.fact_table(lake, "financial_transactions")
    assert (table.folder / table.versions()[0]).names("month=") == [
        "month=2024-01-01",
        "month=2025-06-01",
    ]


def test_social_load_counts_rejected_rows_per_artist(spark, tables, lake, root):
    artist_days = [
        ("Nobody", "2025-06-01"),
        (" Nobody", None),
        ("bo", "n/a"),
        ("bo", "2025-06-01"),
    ]
    rows = [
        {"artist": artist, "stat_date": day, "processed_at": parse_utc("2025-06-02")}
        for artist, day in artist_days
    ]
    assert (
        facts.social_fact_load(
            spark, tables(video_days=rows, artist_roster=ROSTER), root
        ).count()
        == 1
    )
    rejects = rows_of(
        lake.read_report("social_fact_rejects"), "artist", "reason", "row_count"
    )
    assert rejects == [("Nobody", "unknown_artist", 2), ("bo", "invalid_date", 1)]


def test_streaming_and_link_loads_count_rejected_rows_per_artist(
    spark, tables, lake, root
):
    artist_days = [
        ("Nobody", date(2025, 6, 1)),
        ("Nobody", None),
        ("bo", None),
        ("bo", date(2025, 6, 1)),
    ]
    data_dir = tables(
        audience_days=[
            {"artist": artist, "stat_date": str(day)} for artist, day in artist_days
        ],
        promo_links=[
            {"artist": artist, "stat_date": day} for artist, day in artist_days
        ],
        artist_roster=ROSTER,
    )
    for load in (facts.streaming_fact_load, facts.link_fact_load):
        report_name = load.__name__.replace("load", "rejects")
        assert load(spark, data_dir, root).count() == 1
        rejects = rows_of(
            lake.read_report(report_name), "artist", "reason", "row_count"
        )
        assert rejects == [("Nobody", "unknown_artist", 2), ("bo", "invalid_date", 1)]


def test_boundary_dates_are_loaded_without_duplicates(spark, tables):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    rows = [
        {"artist": "bo", "stat_date": day, "processed_at": parse_utc(processed_at)}
        for day in days
        for processed_at in ("2025-05-01", "2025-06-02")
    ]
    fact_df = facts.streaming_fact_load(
        spark, tables(audience_days=rows, artist_roster=ROSTER)
    )
    assert rows_of(fact_df, "stat_date", "load_run") == [
        (date.fromisoformat(day), 1) for day in days
    ]


def test_ad_set_update_preserves_surrogate_key_and_other_ad_sets(
    spark, tables, lake, root
):
    may_first = date(2025, 5, 1)
    initial_rows = [
        make_ad_row(1, 1, 10, "link_click"),
        make_ad_row(2, 2, 20),
        make_ad_row(3, 1, 5, "video_view", may_first),
    ]
    advertising.pixel_event_fact_load(spark, tables(ad_days=initial_rows), root)
    updated_rows = [make_ad_row(4, 1, 11), make_ad_row(5, 1, 7, day=date(2025, 4, 1))]
    events_df = advertising.pixel_event_fact_load(
        spark, tables(ad_days=updated_rows), root
    )
    assert rows_of(events_df) == [(1, may_first, "video_view", 1)]
    stored_df = advertising.monthly_table(lake, "advertising_performance").read()
    assert rows_of(stored_df, "ad_performance_id", F.month("stat_date"), "clicks") == [
        (1, 5, 5),
        (2, 6, 31),
        (3, 4, 7),
    ]
    assert rows_of(
        advertising.monthly_table(lake, "pixel_events").read(), "ad_performance_id"
    ) == [(1,)]
