"""Synthetic provider files covering all defects seen in practice, plus others. Many are deliberately corrupted."""

import csv
import io
import json
import zipfile
from random import Random

from tests.support.tables import make_file_row

DATES = [
    *(f"2025-06-0{day}" for day in (1, 1, 2, 2, 3, 4, 5)),
    "2025-05-31",
    "2025-02-30",
    "2025-6-1",
    "n/a",
    "",
]
MONTH_DAYS = [
    "December 30",
    "December 31",
    "January 1",
    "February 29",
    "March 01",
    "June 31",
    "june 1",
    "2025-06-01",
]
CELLS = [
    "1",
    "20",
    "300",
    "007",
    "-4",
    "0",
    "2.5",
    "3.5",
    "-2.9",
    "7.0",
    "1e3",
    " 5",
    "+5",
    ".5",
    "9" * 20,
    "n/a",
    "",
]
VALUES = [
    1,
    20,
    160,
    0,
    -4,
    2.5,
    7.0,
    0.12345,
    0.12355,
    1e-05,
    1e22,
    10**20,
    "12",
    "-3",
    "2.9",
    "1e3",
    "",
    None,
    True,
]
TEXTS = [
    "plain",
    "NA",
    "007",
    " padded ",
    'say "hi"',
    "a,b\tc",
    "two\nlines",
    "cr\r\nlf",
    "Été 😀",
    '"',
    "",
]
TIMES = [
    "2025-05-01",
    "2025-06-16",
    "2025-06-23",
    "2025-06-23 00:00:01",
    "2025-06-27",
    "2025-06-29",
    "2025-06-30",
    "2025-06-30 11:10",
    "2025-07-01",
    "2025-07-01 06:00",
]


class RandomFileGenerator:
    """Generate random provider files for a single account."""

    def __init__(self, rng, account_id):
        self.random = rng
        self.pick = rng.choice
        self.account_id = account_id
        self.files = {}

    def chance(self, probability):
        return self.random.random() < probability

    def several(self, factory, max_count=6):
        return [factory() for _ in range(self.random.randrange(max_count + 1))]

    def damaged(self, content):
        content = content.encode() if isinstance(content, str) else content
        middle = len(content) // 2
        corrupted = [
            b"",
            content[:middle],
            content[:middle] + b"\xff" + content[middle:],
            content + b"}",
            b"<html>",
        ]
        return (
            self.pick(corrupted)
            if self.chance(0.12)
            else self.pick([b""] * 5 + [b"\xef\xbb\xbf"]) + content
        )

    def add(self, path, content):
        if self.chance(0.85):
            self.files[path] = make_file_row(
                path, self.damaged(content), self.pick(TIMES), self.account_id
            )

    def deliver(self, path, make_content):
        content = make_content()
        self.add(f"landing/{path}", content)
        if self.chance(0.6):
            self.add(f"raw/{path}", content if self.chance(0.6) else make_content())

    def table(self, columns, delimiter=","):
        header = [name for name in columns if self.chance(0.95)] + self.several(
            lambda: "extra", 1
        )
        if self.chance(0.5):
            self.random.shuffle(header)
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            lineterminator=self.pick(["\n", "\r\n"]),
            quoting=quoting,
        )
        writer.writerow(header)
        for row in self.several(
            lambda: [self.pick(columns.get(name, TEXTS)) for name in header], 9
        ):
            writer.writerow(
                self.pick([[], row[:-1], [*row, "surplus"]])
                if self.chance(0.08)
                else row
            )
        return buffer.getvalue()

    def thing(self, **field_choices):
        names = [name for name in field_choices if self.chance(0.93)]
        record = {name: self.pick(field_choices[name]) for name in names}
        return (
            self.pick([None, 5, [record], json.dumps(record)])
            if self.chance(0.04)
            else record
        )

    def lines(self, make_record):
        malformed = [
            "",
            "  ",
            "{broken",
            "[1]",
            '{"date": "2025-06-01"} tail',
            '{"date": "x", "date": "2025-06-09"}',
        ]
        json_lines = self.several(
            lambda: (
                self.pick(malformed) if self.chance(0.25) else json.dumps(make_record())
            ),
            9,
        )
        return self.pick(["\n", "\r\n"]).join(json_lines)

    def tree(self, depth=4):
        if depth == 0 or self.chance(0.25):
            return self.pick(VALUES)
        if self.chance(0.3):
            return self.several(lambda: self.tree(depth - 1), 2)
        keys = self.random.sample(
            ["zone", "Fans", "a.b", "followerCount", "following", "infant", "items"], 3
        )
        return {key: self.tree(depth - 1) for key in keys}

    def video(self):
        counts = ["1", "20", "-3", "007"] * 25 + ["", "2.5"]
        for index, handle in enumerate(["ada.vale", "ada.vale", "Ada.Vale", "bo.lind"]):
            headers = dict.fromkeys(
                ["Video Views", "Profile Views", "Likes", "Comments", "Shares"], counts
            )
            export = self.table(
                {"Date": self.pick([MONTH_DAYS, MONTH_DAYS, DATES]), **headers}
            )
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
                for name in self.pick(
                    [
                        ["a.csv"],
                        ["in/a.csv", "notes.txt"],
                        ["a.csv", "b.csv"],
                        ["a.CSV"],
                    ]
                ):
                    zip_file.writestr(name, export)
            suffix, content = self.pick([("csv", export), ("zip", archive.getvalue())])
            self.add(
                f"landing/video/overview_2025060{index}_{handle}.{suffix}", content
            )
            self.add(
                f"landing/video/{handle}_followers_{index}.json",
                json.dumps(self.thing(count=VALUES)),
            )
            self.add(f"landing/video/profile_{index}.json", json.dumps(self.tree()))
        current_headers = [
            "Video Views",
            "Profile Views",
            "Likes",
            "Comments",
            "Shares",
            "Followers",
            "new_followers",
        ]
        legacy_headers = [
            "reach",
            "page_views",
            "video_views",
            "profile_views",
            "likes",
            "LIKES",
            "followers",
            "Reach",
        ]
        for zone in ("staging", "curated"):
            headers = self.pick(
                [
                    current_headers,
                    self.random.sample(current_headers + legacy_headers, 7),
                ]
            )
            columns = {
                self.pick(["artist", "Artist"]): TEXTS[-4:],
                "date": DATES,
                **dict.fromkeys(headers, CELLS),
            }
            self.add(f"{zone}/video/video_1.csv", self.table(columns))

    def audience(self):
        metrics = dict.fromkeys(["listeners", "streams", "followers"], CELLS)
        for name in (
            "audience_export_id1_1",
            "audience_export_ID1",
            "audience_export",
            "audience_export__1",
        ):
            self.add(
                f"landing/audience/{name}.csv",
                self.table({"date": DATES + TEXTS, **metrics}),
            )
        artist_fields = {"artist_id": [*TEXTS, 5, None], "artist_name": [*TEXTS, ["a"]]}
        records = self.lines(
            lambda: self.thing(
                date=[*DATES, 5], **dict.fromkeys(metrics, VALUES), **artist_fields
            )
        )
        self.add("raw/audience/audience_1.ndjson", records)
        self.add(
            "curated/audience/audience_1.csv",
            self.table({"Artist Name": TEXTS[-2:], "date": DATES, **metrics}),
        )
        self.add(
            "curated/audience/audience_2.csv",
            "artist_name,date,listeners,followers\nada,2025-06-01,1,2\n",
        )

    def links(self):
        def make_point():
            metrics = dict.fromkeys(
                ["totalViews", "uniqueViews", "totalClicks", "uniqueClicks"], VALUES
            )
            return self.thing(
                date=[*DATES, None, 5], clickThroughRate=VALUES, **metrics
            )

        def make_response():
            valid = {
                "data": {
                    "getAccountAnalytics": {
                        "overview": {"timeseries": self.several(make_point)}
                    }
                }
            }
            return self.pick(
                [
                    valid,
                    valid,
                    {"data": self.tree()},
                    {"data": {"text": '{"a": [1]}'}},
                    self.tree(1),
                ]
            )

        for i in range(3):
            self.add(
                f"landing/links/analytics/analytics_{i}.json",
                json.dumps(make_response()),
            )
            self.add(
                f"raw/links/f{i}/analytics_{i % 2}.ndjson",
                self.lines(self.pick([make_point, make_response])),
            )

    def distributors(self):
        def make_chart():
            date_key = self.pick(["field", "category"])
            count_key = self.pick(["value", "column-1", "amount"])
            points = json.dumps(
                self.several(
                    lambda: self.thing(**{date_key: DATES, count_key: VALUES, "a": [9]})
                )
            )
            return f'"dataProvider"{self.pick([":", " : "])}{points[:-1]}{self.pick(["", ",", ", "])}]'

        def make_main_page():
            return f'<script>draw({{"id":"week",{make_chart()}}}); draw({{"id": "trend365day",\n{make_chart()}}});</script>'

        def make_second_page():
            return f"<script>var  chartData = [{{{make_chart()}}}, {{{make_chart()}}}, {{{make_chart()}}}]; \n</script>"

        def make_series(key):
            counts = self.pick([VALUES, [1, 20, 300], ["1", "020"]])
            return json.dumps(
                {
                    key: self.several(
                        lambda: self.thing(date=DATES[:9], streams=counts), 3
                    )
                }
            )

        statement = {
            "Reporting Date": DATES,
            "Quantity": CELLS,
            "Earnings (USD)": [*CELLS, "0.0000025", "0.00000251"],
        }
        statement |= dict.fromkeys(
            [
                "Store",
                "Artist",
                "Title",
                "ISRC",
                "UPC",
                "Song/Album",
                "Country of Sale",
            ],
            TEXTS,
        )
        for stamp, folder in (
            ("20250601", "streams/"),
            ("20250602", self.pick(["", "", "streams/", "other/"])),
        ):
            self.deliver(f"distro_a/streams/streams_stats_{stamp}.html", make_main_page)
            self.deliver(
                f"distro_a/streams/second_stats_{stamp}.html", make_second_page
            )
            self.deliver(
                f"distro_a/streams/bank_details_{stamp}.tsv",
                lambda: self.table(statement, "\t"),
            )
            self.deliver(
                f"distro_b/{folder}main_{stamp}.json",
                lambda: make_series(self.pick(["streams"] * 5 + ["x"])),
            )
            self.deliver(
                f"distro_b/{folder}second_{stamp}.json",
                lambda: make_series("totalStreams"),
            )
        stream_columns = {"date": DATES, "main_streams": CELLS, "second_streams": CELLS}
        for service in ("distro_a", "distro_b"):
            self.add(f"staging/{service}/daily_streams.csv", self.table(stream_columns))
        sources = ["distro_a", "distro_b", "Distro_A", "legacy/one", ""]
        self.add(
            "curated/distro_a/tidy_daily_streams.csv",
            self.table({**stream_columns, "source": sources}),
        )

    def ads(self):
        ids = ["1", "1", "2", None]
        statuses = ["ACTIVE", "active", "PAUSED", None]
        parent_ids = {"campaign_id": ids, "adset_id": ids}
        metrics = dict.fromkeys(["spend", "impressions", "clicks"], CELLS)
        fields_by_entity = {
            "campaigns": {
                "id": ids,
                "name": TEXTS,
                "status": statuses,
                "objective": TEXTS,
            },
            "adsets": {
                "id": ids,
                "name": TEXTS,
                "status": statuses,
                "campaign_id": ids,
                "daily_budget": CELLS,
            },
            "ads": {
                "id": [*ids, "3"],
                "name": TEXTS,
                "status": statuses,
                "creative": [{"id": "9"}, {}],
                **parent_ids,
            },
            "insights": {
                "date_start": DATES[:4],
                "ad_id": ids,
                **parent_ids,
                **metrics,
            },
        }
        for folder in ("dump_b", "dump_A"):
            for entity, field_choices in fields_by_entity.items():
                content = json.dumps(self.several(lambda: self.thing(**field_choices)))
                for zone in (
                    ("landing", "raw")
                    if folder == "dump_b" or self.account_id % 2
                    else ("landing",)
                ):
                    path = f"{zone}/ads/{folder}/{entity}.json"
                    self.add(path, content)
                    if self.chance(0.7):
                        self.files[path] = make_file_row(
                            path, content, self.pick(TIMES), self.account_id
                        )
        self.add(f"landing/ads/dump_A/{self.pick(['notes.txt', 'Account.json'])}", "{}")
        history = {
            "date_start": DATES,
            **dict.fromkeys(["ad_id", *parent_ids], ["1", "01", ""]),
            **metrics,
        }
        self.add("staging/ads/tidy_ads.csv", self.table(history))
        self.add("curated/ads/ads_history.csv", self.table(history))
        events = [
            '{"Lead": 2, "x": -5}',
            '{"Lead": 2.0}',
            '{"Lead": "2"}',
            '{"Lead": null}',
            "{}",
            "[1]",
            "{",
            "",
        ]
        daily = dict.fromkeys(
            ["reach", "cpc", "spend_usd", "clicks", "impressions", *parent_ids], CELLS
        )
        daily |= {
            "date": DATES,
            "campaign_name": TEXTS,
            "pixel_events": events,
            "is_active": ["TRUE", "true", "1", ""],
        }
        self.add("landing/ads/campaign_daily_1.csv", self.table(daily))

    def strays(self):
        for name in (
            ".keep",
            "README",
            "README.",
            "_20250101.txt",
            "a_1234567_20250101.b.c",
            "a_1234567.x",
        ):
            self.add(f"landing/{self.pick(['video', 'links', 'misc'])}/{name}", "")


def generate_edge_case_files(seed, num_accounts=30):
    """Generate random edge-case rows for the lake_files table."""
    rng, files = Random(seed), []
    for account_id in range(1, num_accounts + 1):
        gen = RandomFileGenerator(rng, account_id)
        for generate_files in (
            gen.video,
            gen.audience,
            gen.links,
            gen.distributors,
            gen.ads,
            gen.strays,
        ):
            if gen.chance(0.9):
                generate_files()
        files += gen.files.values()
    rng.shuffle(files)
    return [{**file, "file_id": file_id} for file_id, file in enumerate(files)]
