"""Small tables crowded with nulls, ties, repeats and boundary values. Everything here is made up for the tests."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from groovelake.functions.ads import STANDARD_EVENTS
from groovelake.settings import CAPTURED_AT, SERVICES
from tests.support.tables import parse_utc

ROSTER = [
    {"alias": alias, "kind": kind, "artist_name": name, "tracked": tracked}
    for alias, kind, name, tracked in [
        ("ada vale", "name", "Ada Vale", True),
        ("ada.vale", "name", "Ada Vale", True),
        ("id1", "audience_id", "Ada Vale", True),
        ("émile roux", "name", "Émile Roux", True),
        ("bo", "name", "Bo Lind", False),
        ("the owls", "name", "The Owls", True),
        ("bo & ada vale", "name", "Bo & Ada Vale", True),
        ("silent", "name", "Silent Partner", True),
    ]
]
ARTISTS = [
    *["Ada Vale"] * 6,
    " ada vale ",
    "ADA.VALE",
    "ada.vale",
    "ÉMILE ROUX",
    "Émile Roux",
    "bo",
    "Bo Lind",
    "zed",
    "Zed",
    "\tZed",
    "dj o'neil-2x  feat. mc kay - Topic",
    "VEVO",
    "歌手 😀",
    "שׁ",
    "",
    "  ",
    None,
    "ADA VALE ft. bo",
    "émile roux,Ada Vale X zed",
    "Ada Vale & ada.vale",
]
TITLES = [
    "First Light",
    "first light ",
    "FIRST LIGHT",
    "Été",
    'Say "hi",\nagain',
    "Nan",
    "",
    " ",
    None,
]
CODES = [
    "ZZ1",
    " ZZ1",
    "ZZ-2",
    "zz1",
    "ZZ3",
    "007",
    "nan",
    " nan ",
    "NaN",
    "",
    None,
    None,
    None,
]
BAD_DATES = [
    "2025-02-30",
    "2025-6-1",
    " 2025-06-01",
    "2025-06-01\n",
    "2025-06-01T00:00",
    "٢٠٢٥-٠٦-٠١",
    "",
    None,
]
CAMPAIGN_NAMES = [
    "ADA VALE - First Light - Broad",
    " ada.vale  -  Second Wind",
    "THE OWLS - Night - Streaming",
    "the end - x",
    "Theo - Hard Trance",
    "New Act - STREAMING - Broad",
    " - No Artist",
    "Zed - ",
    "Zed - - Dash",
    "Plain",
    "",
    None,
]
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2025-03-01 12:00",
        "2025-04-30 23:59:59.999999",
        "2025-05-01",
        "2025-05-20 03:00",
        "2025-06-01",
        "2025-06-14 23:00",
        "2025-06-15",
        "2025-06-24",
        "2025-06-30",
        "2025-06-30 23:30",
        "2025-07-02 01:00",
    )
]
# The secrets, email addresses and numbers in these log messages are fake.
MESSAGES = [
    "  ERROR first  ",
    "WARNING then ERROR",
    "a WARNING\t",
    "error in lower case",
    "",
    None,
    "login PassWord = \"dummy one\" monkey:1 SESSION='x' refresh_token: dummy",
    "secret=",
    "key=pass=dummy",
    "mail a.b@label.invalid,c@d.invalid.e+f@g.invalid -.x@y.invalid éa@b.invalidé",
    "000-00-0000 é000-00-0000_",
    "0000000000000000 00000000000000000 é0000000000000000",
]


def generate_edge_case_rows(seed):
    """Generate random edge-case rows for every input table except lake_files."""
    rng = Random(seed)
    choice = rng.choice

    def random_date(span_days=60):
        return date(2025, 7, 2) - timedelta(
            days=rng.randrange(choice([span_days, span_days, span_days, span_days * 6]))
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_count():
        return choice(
            [None, 0, -3, 1, 5, 160, 800, 3_000_000_000, *rng.choices(range(400), k=12)]
        )

    def random_amount(scale):
        return maybe_null(
            Decimal(
                choice([0, -1250, 125, 1000, 10000, *rng.choices(range(10**6), k=6)])
            ).scaleb(-scale)
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def random_feed_row(record_id):
        stat_date = (
            choice(BAD_DATES) if rng.random() < 0.1 else random_date().isoformat()
        )
        return {
            "record_id": record_id,
            "artist": choice(ARTISTS),
            "stat_date": stat_date,
            "processed_at": choice(TIMESTAMPS),
        }

    def random_counts(*columns):
        return {column: random_count() for column in columns}

    def random_action():
        value = choice(["3", "12", "2.9", "-1.9", "1e3", " 4", "", "9" * 25, None])
        return maybe_null(
            {
                "action_type": choice(
                    [*STANDARD_EVENTS, "LinkClick", "video_view", "", None]
                ),
                "value": value,
            }
        )

    def random_posted_at():
        edge_cases = [
            "2025-02-30T10:00:00Z",
            "2025-03-01 10:00:00",
            "2025-03-01T24:00:00",
            "2025-03-01T10:00:00+25:00",
            None,
        ]
        offset = choice(["", "Z", "+02:00", "-07:30", "+14:00"])
        return (
            choice(edge_cases)
            if rng.random() < 0.1
            else f"{random_date()}T{choice(['00:10', '12:00', '23:50'])}:00{offset}"
        )

    def random_duration():
        return choice(
            [
                None,
                float("nan"),
                float("inf"),
                0.0,
                rng.random() * 50,
                rng.random() * 50,
            ]
        )

    def random_run_time():
        recent = CAPTURED_AT - timedelta(
            minutes=30 * rng.randrange(choice([60, 900, 6000]))
        )
        return choice(
            [recent, recent, recent, choice(TIMESTAMPS), parse_utc("2025-04-02")]
        )

    statement_lines = with_duplicates(
        [
            {
                "account_id": choice([1, 1, 2, 3]),
                "distributor": choice(["distro_a", "distro_a", "distro_b", "audience"]),
                "reporting_date": maybe_null(
                    choice([date(2024, 12, 31), date(2025, 1, 1), date(2025, 6, 15)])
                ),
                "sale_date": maybe_null(
                    choice(
                        [
                            random_date(2),
                            random_date(200),
                            random_date(200),
                            date(2023, 7, 1),
                            date(2023, 6, 30),
                        ]
                    )
                ),
                "store": choice(
                    [
                        "Sonavia",
                        "Sonavia",
                        "SONAVIA",
                        "Klipvo",
                        " Klipvo",
                        "Other",
                        "",
                        None,
                    ]
                ),
                "artist": choice(ARTISTS),
                "title": choice(TITLES),
                "isrc": choice(CODES),
                "upc": choice(CODES),
                "content_type": choice(["Song", "Album", " Album ", "album", None]),
                "country": choice(["US", "NA", "us", "", None]),
                "quantity": random_count(),
                "earnings_usd": random_amount(choice([2, 6])),
                "fee_usd": random_amount(6),
            }
            for _ in range(900)
        ]
    )
    return {
        "artist_roster": ROSTER,
        "royalty_lines": [
            {"line_id": line_id, **line} for line_id, line in enumerate(statement_lines)
        ],
        "video_days": with_duplicates(
            [
                random_feed_row(i)
                | random_counts(
                    "video_views",
                    "profile_views",
                    "likes",
                    "comments",
                    "shares",
                    "followers",
                )
                for i in range(700)
            ]
        ),
        "audience_days": with_duplicates(
            [
                random_feed_row(i)
                | random_counts("listeners", "streams", "followers")
                | {
                    "audience_id": choice(["id1", "id2", "", None]),
                    "source_file": choice(["a.csv", "b.csv"]),
                }
                for i in range(700)
            ]
        ),
        "ad_days": with_duplicates(
            [
                {
                    "record_id": i,
                    "account_id": choice([1, 1, 2]),
                    "campaign_id": choice([1, 1, 1, 2, rng.randrange(40)]),
                    "campaign_name": choice(CAMPAIGN_NAMES),
                    "adset_id": choice([None, 1, 2]),
                    "stat_date": maybe_null(random_date(30)),
                    "platform": choice(["feed", "Feed", None]),
                    "objective": choice(["TRAFFIC", "", None]),
                    "status": choice(
                        ["ACTIVE", "ACTIVE", "active", "paused", "DELETED", None]
                    ),
                    "effective_status": choice(["ACTIVE", "ACTIVE", "PAUSED", None]),
                    **random_counts("reach", "impressions", "clicks"),
                    **{
                        column: random_amount(2)
                        for column in ("spend_usd", "purchase_value_usd")
                    },
                    **{column: random_amount(4) for column in ("cpc", "ctr")},
                    "actions": maybe_null(
                        [random_action() for _ in range(rng.randrange(6))]
                    ),
                    "extracted_at": choice([choice(TIMESTAMPS), random_run_time()]),
                }
                for i in range(500)
            ]
        ),
        "video_posts": [
            {
                "video_id": i,
                "artist": choice(ARTISTS),
                "title": choice(TITLES),
                "content_category": choice(
                    ["duet", "duet", "Duet", "live", "", None, f"rare {i % 9}"]
                ),
                "hashtags": choice(
                    ["#a #A  #b", "#É # plain #", "#a\t#c", "##", "", None]
                ),
                "posted_at": random_posted_at(),
                "observed_at": choice(TIMESTAMPS),
                "completion_rate": maybe_null(Decimal(rng.randrange(10001)).scaleb(-4)),
                **random_counts(
                    "duration_seconds",
                    "followers",
                    "video_views",
                    "likes",
                    "comments",
                    "shares",
                ),
            }
            for i in range(300)
        ],
        "promo_links": with_duplicates(
            [
                {
                    "link_id": choice(["a", "b"]),
                    "stat_date": maybe_null(random_date(3)),
                    "artist": choice(ARTISTS),
                    "track": choice([*TITLES, "Link Only", "LINK ONLY"]),
                    "traffic_source": choice(
                        ["search", " Search", "unknown", "mail", "", None]
                    ),
                    "country": choice(["US", None]),
                    "campaign_id": choice([1, 2, 99, None]),
                    **random_counts("opened", "visitors", "clicked", "conversions"),
                }
                for _ in range(400)
            ]
        ),
        "bank_entries": [
            {
                "entry_id": i,
                "account_id": choice([1, 2, 4]),
                "entry_date": maybe_null(random_date(20)),
                "description": choice(["rent", "", None]),
                "amount": random_amount(2),
                "currency": choice(
                    ["USD", "USD", "EUR", "EUR", "eur", "GBP", "XXX", None]
                ),
                "category": choice(
                    ["Royalty Payout", "Royalty Payout", "Advertising", None]
                ),
                "status": choice(["Posted", "Pending", None]),
            }
            for i in range(300)
        ],
        "fx_rates": [
            {
                "currency": currency,
                "rate_date": date(2025, 6, 25) - timedelta(days=days_ago),
                "usd_rate": random_amount(6),
            }
            for currency, lookback_days in (("EUR", 90), ("GBP", 12), ("USD", 30))
            for days_ago in rng.sample(range(lookback_days), lookback_days // 3)
        ],
        "refresh_runs": [
            {
                "run_id": i,
                "account_id": choice([1, 1, 1, rng.randrange(1, 40)]),
                "service": choice([*SERVICES, "video", "Video"]),
                "run_at": random_run_time(),
                "success": rng.random() < 0.6,
                "duration_seconds": random_duration(),
                "cookie_age_days": random_duration(),
                "error_message": choice(["timeout", None]),
            }
            for i in range(900)
        ],
        "log_lines": with_duplicates(
            [
                {
                    "account_id": choice([1, 2]),
                    "log_file": choice(["busy.log", f"{rng.randrange(30)}.log"]),
                    "line_no": i,
                    "logged_at": choice(TIMESTAMPS),
                    "message": choice(MESSAGES),
                }
                for i in range(300)
            ]
        ),
    }
