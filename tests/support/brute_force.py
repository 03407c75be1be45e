"""Reference implementations of the file jobs. Each takes the file table's rows and processes one file at a time."""

import calendar
import inspect
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

from tests.support.plain_parsing import (
    MALFORMED,
    get_nested,
    document,
    double,
    integer,
    items,
    parse_json_lines,
    get_latest_files,
    number,
    pick,
    table,
    text,
    parse_iso_date,
    whole,
)
from tests.support.tables import read_rows, parse_utc

VIDEO_COUNTS = ("Video Views", "Profile Views", "Likes", "Comments", "Shares")
AUDIENCE_COUNTS = ("listeners", "streams", "followers")
LINK_COUNTS = ("totalViews", "uniqueViews", "totalClicks", "uniqueClicks")
TIMESERIES_PATH = ("data", "getAccountAnalytics", "overview", "timeseries")
DUMP_FILES = ("ads.json", "adsets.json", "campaigns.json", "insights.json")


def expected_rows(job_name, data_dir):
    reference_fn = globals()[job_name]
    inputs = {"files": "lake_files", "roster": "artist_roster"}
    params = inspect.signature(reference_fn).parameters
    return list(
        reference_fn(
            *[
                read_rows(data_dir, table)
                for name, table in inputs.items()
                if name in params
            ]
        )
    )


def video_landing_to_raw(files):
    exports = pick(files, "landing", "video", "*.csv", "*.zip")
    for channel, file in get_latest_files(exports, _channel_key).items():
        header, rows = table(
            _unzip_csv(file["content"])
            if file["file_name"].endswith("zip")
            else file["content"]
        )
        counts = [
            [integer(row.get(name)) if name in header else 0 for name in VIDEO_COUNTS]
            for row in rows
        ]
        if "Date" not in header or any(None in row for row in counts):
            continue
        snapshot = get_latest_files(
            pick(files, "landing", "video", f"{channel[1]}_followers_*.json")
        ).get(channel[0])
        followers = snapshot and integer(
            get_nested(document(snapshot["content"]), "count")
        )
        year, prev_month_day = 2024, (0, 0)
        for row_no, (row, values) in enumerate(zip(rows, counts), 1):
            day = parse_iso_date(row.get("Date"))
            if month_day := _parse_month_day(row.get("Date", "")):
                year = year + (month_day <= prev_month_day)
                prev_month_day = month_day
                day = parse_iso_date("{}-{:02}-{:02}".format(year, *month_day))
            if day:
                yield *channel, row_no, day, *values, followers or 0


def video_end_to_end(files, roster):
    artist_by_alias = {entry["alias"]: entry["artist_name"] for entry in roster}
    exports = get_latest_files(
        pick(files, "landing", "video", "*.csv", "*.zip"), _channel_key
    )
    channel_days, artist_days = {}, defaultdict(list)
    for row in sorted(
        video_landing_to_raw(files),
        key=lambda row: (*_recency_key(exports[row[:2]]), row[2]),
    ):
        channel_days[row[1], row[3]] = _recency_key(exports[row[:2]]), row[4:9], row[9]
    for (handle, day), values in channel_days.items():
        artist_days[artist_by_alias.get(handle.lower(), handle), day].append(values)
    prev_followers = {}
    for (name, day), channels in sorted(artist_days.items()):
        counts = [sum(column) for column in zip(*[channel[1] for channel in channels])]
        followers = max(channels)[2]
        rate = float(round(Fraction(sum(counts[2:]), counts[0] or 1), 4))
        yield name, day, *counts, day.year, rate, followers, max(
            followers - prev_followers.get(name, followers), 0
        )
        prev_followers[name] = followers


def video_schema_migration(files):
    column_aliases = [["artist"], ["date"], ["video views", "video_views", "reach"]]
    column_aliases += [
        ["profile views", "profile_views", "page_views"],
        ["likes"],
        ["comments"],
        ["shares"],
    ]
    for file in pick(files, "staging", "video", "*.csv") + pick(
        files, "curated", "video", "*.csv"
    ):
        original_columns = set(table(file["content"])[0])
        legacy_columns = original_columns & {
            "reach",
            "page_views",
            "video_views",
            "profile_views",
        }
        migrated = bool(
            legacy_columns or {"Followers", "new_followers"} - original_columns
        )
        header, rows = table(file["content"], heading=str.lower)
        source_columns = [
            next((name for name in aliases if name in header), None)
            for aliases in column_aliases
        ]
        for row_no, row in enumerate(rows, 1):
            followers = [
                row.get(name) if name in header else "0"
                for name in ("followers", "new_followers")
            ]
            yield file["file_id"], row_no, *map(
                row.get, source_columns
            ), *followers, migrated


def follower_count_discovery(files):
    def find_counts(value, path):
        for item in items(value):
            yield from find_counts(item, path)
        for name, item in value.items() if isinstance(value, dict) else ():
            if (
                re.search("follower|fan", name.lower())
                and not text(item)
                and whole(item) is not None
                and item > 0
            ):
                yield int(item), ".".join([*path, name])
            yield from find_counts(item, [*path, name])

    for file in pick(files, "landing", "video", "profile_*.json"):
        payload = document(file["content"])
        yield file["file_id"], file["account_id"], payload is not MALFORMED, *next(
            find_counts(payload, []), (None, None)
        )


def audience_landing_to_raw(files, roster):
    artist_by_alias = {entry["alias"]: entry["artist_name"] for entry in roster}
    for file in pick(files, "landing", "audience", "*.csv"):
        header, rows = table(file["content"])
        audience_id = [*file["file_name"][:-4].split("_"), "unknown", "unknown"][2]
        artist = audience_id, artist_by_alias.get(audience_id, f"artist_{audience_id}")
        for row_no, row in enumerate(
            rows if set(header) >= set(AUDIENCE_COUNTS) else [], 1
        ):
            if "date" in row:
                counts = [whole(row.get(name)) or 0 for name in AUDIENCE_COUNTS]
                yield file["file_id"], row_no, file["account_id"], *artist, row[
                    "date"
                ], *counts, file["file_name"]


def audience_end_to_end(files, roster):
    tracked = {
        entry["alias"]: entry["artist_name"] for entry in roster if entry["tracked"]
    }
    recency = {file["file_id"]: _recency_key(file) for file in files}
    latest = {}
    records = sorted(
        audience_landing_to_raw(files, roster),
        key=lambda row: (recency[row[0]], row[1]),
    )
    for file_id, _, _, audience_id, _, day, *counts, source_file in records:
        if parse_iso_date(day) and audience_id.lower() in tracked:
            latest[tracked[audience_id.lower()], parse_iso_date(day)] = (
                *counts,
                audience_id,
                source_file,
                recency[file_id][0],
            )
    return [key + values for key, values in latest.items()]


def audience_raw_to_staging(files):
    for file in pick(files, "raw", "audience", "*.ndjson"):
        for line_no, record in parse_json_lines(file["content"]):
            if day := parse_iso_date(get_nested(record, "date")):
                artist = [
                    text(record.get(name)) for name in ("artist_id", "artist_name")
                ]
                artist = ["unknown" if value is None else value for value in artist]
                counts = [whole(record.get(name)) or 0 for name in AUDIENCE_COUNTS]
                yield file["file_id"], line_no, file[
                    "account_id"
                ], *artist, day, *counts, file["file_name"]


def links_landing_to_raw(files):
    def iter_fields(data):
        for name, value in data.items() if isinstance(data, dict) else ():
            yield name, value
            for child_name, child_value in (
                value.items() if isinstance(value, dict) else ()
            ):
                yield f"{name}.{child_name}", child_value

    for file in pick(files, "landing", "links", "*.json"):
        response = document(file["content"])
        if isinstance(get_nested(response, *TIMESERIES_PATH), list):
            for record_no, point in enumerate(
                get_nested(response, *TIMESERIES_PATH), 1
            ):
                values = text(get_nested(point, "date")), *[
                    integer(get_nested(point, name)) for name in LINK_COUNTS
                ]
                yield file["file_id"], record_no, file[
                    "account_id"
                ], "timeseries", *values, None, None
        elif isinstance(response, dict):
            arrays = [
                (name, len(value))
                for name, value in iter_fields(response.get("data"))
                if items(value)
            ]
            record_type, array_info = (
                ("array", arrays[0]) if arrays else ("needs_analysis", (None, None))
            )
            yield file["file_id"], 1, file["account_id"], record_type, *[
                None
            ] * 5, *array_info


def stream_file_ingest(files):
    file_names = {file["file_id"]: file["file_name"] for file in files}
    for (
        file_id,
        record_no,
        account_id,
        _,
        day,
        views,
        _,
        clicks,
        *_,
    ) in links_landing_to_raw(files):
        if parse_iso_date(day):
            yield file_id, record_no, account_id, file_names[file_id], parse_iso_date(
                day
            ), views, clicks


def links_raw_to_curated(files):
    def parse_points(content):
        for _, line in parse_json_lines(content):
            yield from (
                [line]
                if isinstance(line, dict) and "date" in line
                else items(get_nested(line, *TIMESERIES_PATH))
            )

    return _build_link_days(
        pick(files, "raw", "links", "*.ndjson"), parse_points, whole
    )


def links_end_to_end(files):
    responses = pick(files, "landing", "links", "*.json")
    return _build_link_days(
        responses,
        lambda content: items(get_nested(document(content), *TIMESERIES_PATH)),
        integer,
    )


def distro_a_landing_to_raw(files):
    for file in pick(
        files,
        "landing",
        "distro_a",
        "streams_stats_*.html",
        "second_stats_*.html",
        "bank_details_*.tsv",
    ):
        patterns = {
            "streams": r'"trend365day".*"dataProvider"\s*:\s*\[.*\]',
            "second": r"var\s+chartData\s*=.+;\s*\n",
        }
        pattern = patterns.get(file["file_name"].split("_")[0])
        valid = (
            re.search(pattern, file["content"].decode(errors="ignore"), re.S)
            if pattern
            else file["content"]
        )
        outcome = _classify_outcome(
            valid, file["content"], get_nested(_find_raw_copy(files, file), "content")
        )
        yield file["file_id"], file["account_id"], file["file_name"], outcome, md5(
            file["content"]
        ).hexdigest()


def distro_a_raw_to_staging(files):
    def extract_charts(page):
        starts = [
            match.end() for match in re.finditer(r'"dataProvider"\s*:\s*(?=\[)', page)
        ]
        return [
            document(re.sub(r",\s*\]", "]", page[start : page.find("]", start) + 1]))
            for start in starts
        ]

    def parse_main_store(content):
        after_id = re.split(
            r'"id"\s*:\s*"trend365day"', content.decode(errors="ignore"), maxsplit=1
        )[1:]
        return iter_points([*extract_charts("".join(after_id)), None][0])

    def parse_second_store(content):
        return iter_points(
            max(
                map(items, extract_charts(content.decode(errors="ignore"))),
                key=len,
                default=None,
            )
        )

    def iter_points(chart):
        for point in items(chart):
            if isinstance(point, dict):
                fallback = [*point.values(), None, None][1]
                yield point.get("field", point.get("category")), point.get(
                    "value", point.get("column-1", fallback)
                )

    main_files, second_files = (
        pick(files, "raw", "distro_a", f"{store}_stats_*.html")
        for store in ("streams", "second")
    )
    return _merge_store_counts(
        (main_files, parse_main_store), (second_files, parse_second_store)
    )


def earnings_statement_publish(files):
    statements = [
        file
        for file in pick(files, "landing", "distro_a", "bank_details_*.tsv")
        if file["content"]
    ]
    for account_id, file in get_latest_files(statements).items():
        for row_no, row in enumerate(table(file["content"], "\t")[1], 1):
            text_fields = map(
                row.get,
                [
                    "Store",
                    "Artist",
                    "Title",
                    "ISRC",
                    "UPC",
                    "Song/Album",
                    "Country of Sale",
                ],
            )
            earnings = number(row.get("Earnings (USD)"))
            earnings = (
                round(earnings, 6)
                if earnings is not None and abs(earnings) < 10**12
                else None
            )
            day = parse_iso_date(row.get("Reporting Date"))
            yield account_id, row_no, file["file_name"], day, *text_fields, integer(
                row.get("Quantity")
            ), earnings


def statements_to_warehouse(files, roster):
    artist_by_alias = {entry["alias"]: entry["artist_name"] for entry in roster}
    artist_keys, track_keys = _assign_surrogate_keys({}, artist_by_alias.values()), {}

    def get_artist(line):
        raw_name = (line[5] or "").strip(" ")
        return artist_by_alias.get(raw_name.lower(), raw_name) or None

    def get_track(line):
        title = (line[6] or "").strip(" ").lower()
        return (
            (get_artist(line).lower(), artist_keys[get_artist(line)], title)
            if get_artist(line) and title
            else None
        )

    for cutoff in (parse_utc("2025-06-25"), parse_utc("9999-12-31")):
        lines_by_account = defaultdict(list)
        for line in earnings_statement_publish(
            [file for file in files if file["modified_at"] < cutoff]
        ):
            if line[3] and line[12] is not None:
                lines_by_account[line[0]].append(line)
        lines = [
            line
            for account_lines in lines_by_account.values()
            for line in account_lines
        ]
        artist_keys = _assign_surrogate_keys(artist_keys, map(get_artist, lines))
        track_keys = _assign_surrogate_keys(track_keys, map(get_track, lines))
    latest_files = get_latest_files(
        [
            file
            for file in pick(files, "landing", "distro_a", "bank_details_*.tsv")
            if file["content"]
        ]
    )
    for account_id, lines in lines_by_account.items():
        load_run = 1 + (
            latest_files[account_id]["modified_at"] >= parse_utc("2025-06-25")
        )
        for line in (line for line in lines if line[12]):
            transaction = (
                line[3],
                f"distro_a earnings for {line[6] or 'Unknown Track'}",
                line[12],
                line[10] or "Unknown",
            )
            yield *line[:3], load_run, *transaction, get_artist(line), artist_keys.get(
                get_artist(line)
            ), track_keys.get(get_track(line))


def distro_b_landing_to_raw(files):
    def is_valid(record, is_main):
        count = get_nested(record, "streams")
        count_is_valid = (
            type(count) in (int, str) and re.fullmatch("[0-9]+", str(count))
            if is_main
            else type(count) is int
        )
        return count_is_valid and re.fullmatch(
            "[0-9]{4}-[0-9]{2}-[0-9]{2}", text(get_nested(record, "date")) or ""
        )

    for file in pick(files, "landing", "distro_b", "*.json"):
        payload = document(file["content"])
        raw_copy = _find_raw_copy(files, file)
        is_main = isinstance(payload, dict) and "streams" in payload
        records = get_nested(payload, "streams" if is_main else "totalStreams")
        bad_record_no = next(
            (
                i
                for i, record in enumerate(items(records), 1)
                if not is_valid(record, is_main)
            ),
            None,
        )
        reason = "bad_record" if bad_record_no else None
        if not isinstance(records, list):
            reason = "not_json" if payload is MALFORMED else "unknown_schema"
        outcome = _classify_outcome(
            not reason, file["content"], get_nested(raw_copy, "content")
        )
        is_stale = outcome == "unchanged" and file["modified_at"] - raw_copy[
            "modified_at"
        ] >= timedelta(hours=48)
        yield file["file_id"], file["account_id"], file[
            "file_name"
        ], outcome, reason, bad_record_no, is_stale


def distro_b_raw_to_staging(files):
    def build_source(pattern, field):
        def parse_points(content):
            return [
                (get_nested(point, "date"), get_nested(point, "streams"))
                for point in items(get_nested(document(content), field))
            ]

        return [
            file
            for file in pick(files, "raw", "distro_b", pattern)
            if file["folder"] in ("", "streams")
        ], parse_points

    return _merge_store_counts(
        build_source("main_*.json", "streams"),
        build_source("second_*.json", "totalStreams"),
    )


def daily_streams_publish(files, restaged=None):
    def read_partitions(file, source=None):
        partitions = defaultdict(
            dict, {(file["account_id"], source): {}} if source else {}
        )
        for row in table(file["content"])[1]:
            if (day := parse_iso_date(row.get("date"))) and (
                source or row.get("source")
            ):
                counts = [
                    whole(row.get(name), round) or 0
                    for name in ("main_streams", "second_streams")
                ]
                partitions[file["account_id"], source or row["source"]][day] = counts
        return partitions

    history, staged = {}, {}
    for file in get_latest_files(
        pick(files, "curated", "distro_a", "tidy_daily_streams.csv")
    ).values():
        history |= read_partitions(file)
    for source in ("distro_a", "distro_b"):
        for file in get_latest_files(
            pick(files, "staging", source, "daily_streams.csv")
        ).values():
            staged |= read_partitions(file, source)
    for key, days in (history | staged | (restaged or {})).items():
        for day, counts in days.items():
            yield *key, day, *counts, sum(counts), key in staged, {
                "distro_a": 1,
                "distro_b": 2,
            }.get(key[1], 3)


def daily_streams_end_to_end(files):
    validation_results = [
        *distro_a_landing_to_raw(files),
        *distro_b_landing_to_raw(files),
    ]
    promoted_ids = {
        result[0] for result in validation_results if result[3] in ("new", "changed")
    }
    updated_files = files + [
        {**file, "lake_zone": "raw"}
        for file in files
        if file["file_id"] in promoted_ids
    ]
    restaged = defaultdict(dict)
    for source, stage_fn in (
        ("distro_a", distro_a_raw_to_staging),
        ("distro_b", distro_b_raw_to_staging),
    ):
        for account_id, day, main_streams, second_streams, _ in stage_fn(updated_files):
            restaged[account_id, source][day] = [main_streams, second_streams]
    return [row[:6] for row in daily_streams_publish(files, restaged)]


def daily_streams_to_warehouse(files):
    platform_keys = _assign_surrogate_keys(
        {}, ["bank", "audience", "video", "ads", "links", "main", "second"]
    )
    for account_id, source, day, main, second, _ in daily_streams_end_to_end(files):
        for platform, streams in (
            (("main", main), ("second", second)) if min(main, second) >= 0 else ()
        ):
            yield account_id, source, platform, day, platform_keys[platform], streams


def ads_dump_landing_to_raw(files):
    def collect_dumps(zone):
        dumps = defaultdict(dict)
        for file in pick(files, zone, "ads", "*"):
            if file["folder"]:
                dumps[file["account_id"], file["folder"]][file["file_name"]] = file[
                    "content"
                ]
        return dumps

    def hash_dump(dump):
        return md5(
            b"".join(
                md5(dump[name]).digest()
                for name in sorted(dump)
                if name.endswith(".json")
            )
        ).hexdigest()

    raw_hashes = {key: hash_dump(dump) for key, dump in collect_dumps("raw").items()}
    for key, dump in collect_dumps("landing").items():
        invalid_files = ",".join(
            name for name in DUMP_FILES if document(dump.get(name, b"")) is MALFORMED
        )
        outcome = _classify_outcome(
            not invalid_files, hash_dump(dump), raw_hashes.get(key)
        )
        yield *key, outcome, invalid_files, hash_dump(dump), sum(
            name.endswith(".json") for name in dump
        )


def ads_dump_raw_to_staging(files):
    ads, adsets, campaigns, insights = (
        _parse_dump_objects(files, name) for name in DUMP_FILES
    )
    for key, insight in insights.items():
        account_id, _, campaign_id, adset_id, _ = key
        metrics = (
            double(insight.get("spend")),
            integer(insight.get("impressions")),
            integer(insight.get("clicks")),
        )
        campaign = [
            get_nested(campaigns, (account_id, campaign_id), name)
            for name in ("name", "status", "objective")
        ]
        adset = [
            get_nested(adsets, (account_id, adset_id), name)
            for name in ("name", "status", "daily_budget")
        ]
        join_key = (account_id, campaign_id, adset_id)
        matched_ads = [
            ad
            for (account, _), ad in ads.items()
            if (account, ad.get("campaign_id"), ad.get("adset_id")) == join_key
        ]
        for ad in matched_ads if matched_ads and None not in join_key else [{}]:
            ad_fields = (
                ad.get("name"),
                ad.get("status"),
                get_nested(ad, "creative", "id"),
            )
            yield *key, ad.get("id"), *metrics, *campaign, *adset, *ad_fields


def ad_status_distribution(files):
    for level in ("campaign", "adset", "ad"):
        counts_by_account = defaultdict(Counter)
        for (account_id, _), entity in _parse_dump_objects(
            files, f"{level}s.json"
        ).items():
            counts_by_account[account_id][entity.get("status")] += 1
        for account_id, counts in counts_by_account.items():
            for rank, status in enumerate(
                sorted(counts, key=lambda s: (-counts[s], s is None, s)), 1
            ):
                yield account_id, level, status, counts[status], rank


def ad_spend_breakdown(files):
    for level, child_level in (("campaign", "adset"), ("adset", "ad")):
        parents = _parse_dump_objects(files, f"{level}s.json")
        children = _parse_dump_objects(files, f"{child_level}s.json")
        child_counts = Counter(
            (key[0], child.get(f"{level}_id")) for key, child in children.items()
        )
        spends = defaultdict(list)
        for key, insight in _parse_dump_objects(files, "insights.json").items():
            spends[key[0], insight.get(f"{level}_id")].append(
                double(insight.get("spend")) or 0
            )
        for key in {*parents, *spends}:
            if key[1] is not None:
                metrics = child_counts[key], len(spends[key]), float(sum(spends[key]))
                yield key[0], level, key[1], get_nested(parents, key, "name"), *metrics


def ads_dump_staging_to_curated(files):
    deduplicated = {}
    for zone, name in (("curated", "ads_history.csv"), ("staging", "tidy_ads.csv")):
        for account_id, file in get_latest_files(
            pick(files, zone, "ads", name)
        ).items():
            for row in table(file["content"])[1]:
                metrics = (
                    double(row.get("spend")),
                    integer(row.get("impressions")),
                    integer(row.get("clicks")),
                )
                values = (
                    row.get("campaign_id"),
                    row.get("adset_id"),
                    *metrics,
                    zone == "staging",
                )
                if day := parse_iso_date(row.get("date_start")):
                    deduplicated.setdefault((account_id, day, row.get("ad_id")), values)
    return [key + values for key, values in deduplicated.items()]


def ads_dump_end_to_end(files):
    promoted_dumps = {
        row[:2]: row
        for row in ads_dump_landing_to_raw(files)
        if row[2] in ("new", "changed")
    }
    updated_files = [file for file in files if file["lake_zone"] != "staging"]
    for file in pick(files, "landing", "ads", "*"):
        if result := promoted_dumps.get((file["account_id"], file["folder"])):
            suffix = f"__{result[4][:16]}" if result[2] == "changed" else ""
            updated_files.append(
                {**file, "lake_zone": "raw", "folder": file["folder"] + suffix}
            )
    history = {row[:3]: row[3:] for row in ads_dump_staging_to_curated(updated_files)}
    daily_insights = defaultdict(list)
    for (account_id, day, _, _, ad_id), insight in _parse_dump_objects(
        updated_files, "insights.json"
    ).items():
        if parse_iso_date(day):
            daily_insights[account_id, parse_iso_date(day), ad_id].append(insight)
    for key, insights in daily_insights.items():
        parent_ids = [
            {insight.get(name) for insight in insights}
            for name in ("campaign_id", "adset_id")
        ]
        parsers = {"spend": double, "impressions": integer, "clicks": integer}
        columns = [
            [parse(insight.get(name)) for insight in insights]
            for name, parse in parsers.items()
        ]
        non_null = [
            [value for value in column if value is not None] for column in columns
        ]
        values = [ids.pop() if len(ids) == 1 else None for ids in parent_ids] + [
            sum(col) if col else None for col in non_null
        ]
        history.setdefault(key, (*values, True))
    return [key + values for key, values in history.items()]


def campaign_insight_overview(files):
    insights_by_campaign = defaultdict(lambda: defaultdict(list))
    for (account_id, day, campaign_id, *_), insight in _parse_dump_objects(
        files, "insights.json"
    ).items():
        insights_by_campaign[account_id, campaign_id][day].append(insight)
    parsers = {
        "impressions": integer,
        "clicks": integer,
        "spend": double,
        "reach": integer,
    }
    for key, campaign in _parse_dump_objects(files, "campaigns.json").items():
        for day, insights in (insights_by_campaign[key] or {None: []}).items():
            columns = [
                [parse(insight.get(name)) for insight in insights]
                for name, parse in parsers.items()
            ]
            non_null = [
                [value for value in column if value is not None] for column in columns
            ]
            yield *key, campaign.get("name"), campaign.get("objective"), day, *[
                sum(col) if col else None for col in non_null
            ]


def ads_daily_landing_to_raw(files):
    for file in pick(files, "landing", "ads", "campaign_daily_*.csv"):
        for row_no, row in enumerate(table(file["content"])[1], 1):
            counts = whole(row.get("clicks")), whole(row.get("impressions"))
            events = document(row.get("pixel_events", ""))
            if not isinstance(events, dict) or any(
                type(count) is not int for count in events.values()
            ):
                events = {}
            if None not in counts:
                text_fields = map(
                    row.get, ["date", "campaign_id", "campaign_name", "adset_id"]
                )
                amounts = [
                    double(row.get(name)) or 0.0
                    for name in ("reach", "cpc", "spend_usd")
                ]
                derived_fields = (
                    row.get("is_active", "").lower() == "true",
                    len(events),
                    sum(events.values()),
                )
                yield file["file_id"], row_no, file[
                    "account_id"
                ], *text_fields, *amounts, *counts, *derived_fields


def ads_daily_end_to_end(files):
    def safe_divide(dividend, divisor, scale):
        return (
            float(round(Fraction(dividend) / divisor, scale))
            if divisor
            else 0.0 if dividend else None
        )

    recency = {file["file_id"]: _recency_key(file) for file in files}
    rows_by_campaign = defaultdict(list)
    records = sorted(
        ads_daily_landing_to_raw(files), key=lambda row: (recency[row[0]], row[1])
    )
    for row in {row[3:5]: row for row in records if parse_iso_date(row[3])}.values():
        spend = round(Decimal(str(row[9])), 2) if abs(row[9]) < 10**10 else 0
        reach = whole(int(row[7])) or 0
        rows_by_campaign[row[4:6]].append(
            (parse_iso_date(row[3]), spend, row[11], row[10], reach, row[12])
        )
    for key, rows in rows_by_campaign.items():
        days, *metrics, reach, active_flags = zip(*sorted(rows))
        spend, impressions, clicks = map(sum, metrics)
        totals = (
            (days[-1] - days[0]).days + 1,
            spend,
            impressions,
            clicks,
            max(reach),
            active_flags[-1],
        )
        yield *key, days[0], days[-1], *totals, safe_divide(
            spend, clicks, 4
        ), safe_divide(100 * clicks, impressions, 3)


def ad_exports_to_warehouse(files, roster):
    artist_by_alias = {entry["alias"]: entry["artist_name"] for entry in roster}
    exports = {
        file["file_id"]: file
        for file in pick(files, "landing", "ads", "campaign_daily_*.csv")
    }
    csv_rows = {file_id: table(file["content"])[1] for file_id, file in exports.items()}
    records = [
        row
        for row in ads_daily_landing_to_raw(files)
        if row[4] and parse_iso_date(row[3])
    ]
    records.sort(key=lambda row: (row[3], exports[row[0]]["file_name"], *row[:2]))
    latest = {(*row[2:5], row[6]): row for row in records}
    campaign_names = {}
    daily_rows = defaultdict(list)
    for row in records:
        if row is latest[*row[2:5], row[6]] and min(row[7], *row[9:12]) >= 0:
            daily_rows[row[2], row[4], parse_iso_date(row[3])].append(row)
            campaign_names[row[2], row[4]] = row[5] or campaign_names.get(
                (row[2], row[4])
            )
    for key, rows in daily_rows.items():
        name = campaign_names[key[:2]]
        artist, title, *_ = (
            [part.strip(" ") for part in name.split(" - ")]
            if " - " in (name or "")
            else ("", "")
        )
        artist = (
            None
            if artist.upper().startswith("THE ")
            else artist_by_alias.get(artist.lower(), artist) or None
        )
        title = (
            None
            if title.lower()
            in ("", "streaming", "broad", "techno", "hard trance", "broad spotify")
            else title
        )
        spend = sum(round(Decimal(str(row[9])), 2) for row in rows)
        reach, clicks, impressions, events = (
            sum(row[i] for row in rows) for i in (7, 10, 11, 14)
        )
        event_types = {
            event
            for row in rows
            if row[13]
            for event in document(csv_rows[row[0]][row[1] - 1]["pixel_events"])
        }
        cpc = float(round(Fraction(spend) / clicks, 4)) if clicks else 0.0
        yield *key, name, artist, title, spend, impressions, clicks, reach, len(
            rows
        ), cpc, len(event_types), events


def curated_file_schema_check(files):
    required_by_service = {
        "video": [
            "date",
            "artist",
            "video_views",
            "profile_views",
            "likes",
            "comments",
            "shares",
        ],
        "audience": ["date", "artist_name", "listeners", "followers"],
    }
    for service, required in required_by_service.items():
        for file in pick(files, "curated", service, "*.csv"):
            header, rows = table(
                file["content"], heading=lambda name: name.lower().replace(" ", "_")
            )
            missing = [name for name in required if name not in header]
            counts = [
                integer(row[name])
                for row in rows
                for name in required[2:]
                if name in row
            ]
            key_counts = Counter(
                tuple(map(row.get, required[:2]))
                for row in rows
                if set(header) >= set(required[:2])
            )
            violation_counts = [
                sum(
                    name in header and name not in row
                    for row in rows
                    for name in required
                ),
                counts.count(None)
                + sum(not parse_iso_date(row["date"]) for row in rows if "date" in row),
                sum(count < 0 for count in counts if count),
                sum(count for count in key_counts.values() if count > 1),
            ]
            passed = bool(rows) and not missing and not any(violation_counts)
            yield file["file_id"], service, len(rows), ",".join(
                missing
            ), *violation_counts, passed


def _assign_surrogate_keys(keys, natural_keys):
    return keys | {
        key: i
        for i, key in enumerate(sorted({*natural_keys} - {None, *keys}), len(keys) + 1)
    }


def _channel_key(export):
    return export["account_id"], export["file_name"][:-4].split("_")[-1]


def _recency_key(file):
    return file["modified_at"], file["file_id"]


def _build_link_days(files, points, parse_count):
    latest = {}
    for file in sorted(files, key=lambda f: (f["file_name"], f["file_id"])):
        for point in points(file["content"]):
            if day := parse_iso_date(get_nested(point, "date")):
                latest[file["account_id"], day] = point
    for key, point in latest.items():
        views, _, clicks, _ = counts = [
            parse_count(point.get(name)) for name in LINK_COUNTS
        ]
        rate = number(point.get("clickThroughRate"))
        if rate is None and views and clicks is not None:
            rate = Fraction(clicks, views)
        yield *key, *counts, None if rate is None else float(round(Fraction(rate), 4))


def _unzip_csv(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (name,) = [name for name in archive.namelist() if name.endswith(".csv")]
            return archive.read(name)
    except (zipfile.BadZipFile, zlib.error, ValueError, NotImplementedError):
        return b""


def _parse_month_day(date_str):
    name, _, day = date_str.partition(" ")
    month = list(calendar.month_name).index(name) if name in calendar.month_name else 0
    return (month, int(day)) if parse_iso_date(f"2024-{month:02}-{day:0>2}") else None


def _find_raw_copy(files, file):
    join_keys = ("account_id", "service", "folder", "file_name")
    return next(
        (
            f
            for f in files
            if f["lake_zone"] == "raw" and all(f[key] == file[key] for key in join_keys)
        ),
        None,
    )


def _classify_outcome(valid, content, raw_content):
    if not valid:
        return "invalid"
    return (
        "new"
        if raw_content is None
        else "unchanged" if raw_content == content else "changed"
    )


def _merge_store_counts(*stores):
    daily_counts = defaultdict(lambda: [0, 0])
    for store_index, (files, parse_points) in enumerate(stores):
        for account_id, file in get_latest_files(files).items():
            for day, count in parse_points(file["content"]):
                if parse_iso_date(day) and integer(count) is not None:
                    daily_counts[account_id, parse_iso_date(day)][store_index] = (
                        integer(count)
                    )
    return [(*key, *counts, sum(counts)) for key, counts in daily_counts.items()]


def _parse_dump_objects(files, name):
    key_fields = (
        ["date_start", "campaign_id", "adset_id", "ad_id"]
        if name == "insights.json"
        else ["id"]
    )
    deduplicated = {}
    for file in sorted(pick(files, "raw", "ads", name), key=lambda f: f["folder"]):
        for record in items(document(file["content"])):
            if isinstance(record, dict) and (
                name == "insights.json" or record.get("id") is not None
            ):
                deduplicated.setdefault(
                    (file["account_id"], *map(record.get, key_fields)), record
                )
    return deduplicated
