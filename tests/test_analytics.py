"""Tests for analytics reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from groovelake.analytics.ad_return import track_ad_return
from groovelake.analytics.finance import bank_currency_conversion
from groovelake.analytics.impact import campaign_lift
from groovelake.analytics.rollups import sales_rollup_refresh, sales_summary_table
from tests.support.compare import rows_of


def test_constant_series_has_no_lift_regardless_of_baseline_length(spark, tables):
    links = [
        {"artist": "Mia", "stat_date": date(2025, 6, day), "clicked": 10}
        for day in range(1, 21)
    ]
    ads = [
        {
            "campaign_id": start_day,
            "campaign_name": "Mia - One",
            "stat_date": date(2025, 6, day),
            "record_id": day,
        }
        for start_day in (4, 8)
        for day in (start_day, 30)
    ]
    lift_df = campaign_lift(spark, tables(promo_links=links, ad_days=ads))
    metrics = "link_clicks_days_before link_clicks_days_during link_clicks_lift streams_days_before streams_lift"
    assert rows_of(lift_df, "campaign_id", *metrics.split()) == [
        (4, 3, 17, None, 0, None),
        (8, 7, 13, 0, 0, None),
    ]


def test_reports_entries_without_fx_rate(spark, tables, lake, root):
    entry = {"amount": Decimal(5), "entry_date": date(2025, 1, 2)}
    entries = [
        entry | {"entry_id": i, "currency": currency}
        for i, currency in enumerate(["USD", "EUR", "GBP", None])
    ]
    rates = [
        {"currency": currency, "rate_date": date(2025, 1, day), "usd_rate": Decimal(2)}
        for currency, day in (("EUR", 2), ("GBP", 3))
    ]
    bank_currency_conversion(spark, tables(bank_entries=entries, fx_rates=rates), root)
    assert rows_of(
        lake.read_report("bank_entries_without_rate"), "entry_id", "currency"
    ) == [(2, "GBP")]


def test_track_ad_return_counts_net_earnings_from_first_ad_date(
    spark, tables, lake, root
):
    campaign_names = ["MIA - One - Broad", "Mia - one", "Mia - Streaming"]
    ad = {"stat_date": date(2025, 5, 10), "spend_usd": Decimal(5), "record_id": 1}
    sale = {
        "artist": "mia",
        "title": "ONE ",
        "quantity": 3,
        "earnings_usd": Decimal(9),
        "fee_usd": Decimal(1),
    }
    data_dir = tables(
        ad_days=[
            ad | {"campaign_id": i, "campaign_name": name}
            for i, name in enumerate(campaign_names)
        ],
        royalty_lines=[
            sale | {"sale_date": date(2025, *month_day)}
            for month_day in ((5, 9), (5, 10), (7, 1))
        ],
    )
    assert rows_of(track_ad_return(spark, data_dir, root)) == [
        ("mia", "one", date(2025, 5, 1), 10, 3, 8, -2, -0.2),
        ("mia", "one", date(2025, 7, 1), 0, 3, 8, 6, 0.6),
    ]
    assert rows_of(
        lake.read_report("unassigned_ad_spend"), "campaign_name", "spend_usd"
    ) == [(campaign_names[2], 5)]


def test_late_arriving_sale_rewrites_only_affected_summary_rows(
    spark, tables, lake, root
):
    lines = [
        {"line_id": month, "sale_date": date(2025, month, 15), "quantity": 1}
        for month in range(2, 13)
    ]
    sales_rollup_refresh(spark, tables(royalty_lines=lines), root, cutoffs=())
    summary_df = sales_rollup_refresh(
        spark, tables(royalty_lines=[*lines, lines[0] | {"line_id": 1}]), root
    )
    assert sales_summary_table(lake).last_commit()["rows"] == 4 * 4
    quarterly_df = summary_df.filter("grain = 'quarter' AND dimension = 'total'")
    assert [
        row[1:] for row in rows_of(quarterly_df, "period_start", "streams", "last_run")
    ] == [(3, 2), *[(3, 1)] * 3]
