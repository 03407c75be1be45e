import re
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from groovelake.functions import ads, dates, numbers, text
from groovelake.functions.hashing import fingerprint
from groovelake.functions.redaction import SECRET_KEYWORDS, redact
from tests.support.tables import parse_utc


@pytest.fixture
def evaluate(spark):
    def apply(function, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return df.select(function("value")).toArrow().column(0).to_pylist()

    return apply


def random_texts(tokens, count, max_tokens):
    rng = Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(max_tokens))) for _ in range(count)
    ]


INVALID_NUMBERS = [
    "",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "1,000",
    "١٢",
    None,
]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.parse_integer,
            {
                "007": 7,
                "-0": 0,
                "1.0": None,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            },
        ),
        (
            numbers.parse_truncated,
            {
                "2.9": 2,
                "-2.9": -2,
                "-0.5": 0,
                f"{2**63 - 1}.9": 2**63 - 1,
                "9" * 20: None,
            },
        ),
        (numbers.parse_double, {"2.50": 2.5, "-3": -3.0, "9" * 400: None}),
        (
            lambda value: numbers.parse_rounded(value, 0),
            {"2.5": 2, "3.5": 4, "-2.5": -2, f"2.5{'0' * 30}1": 3},
        ),
    ],
    ids=["integer", "truncated", "double", "rounded"],
)
def test_number_parsers_accept_only_plain_decimals(evaluate, function, cases):
    cases = cases | dict.fromkeys(INVALID_NUMBERS)
    assert evaluate(function, cases) == list(cases.values())


def test_ratios_round_exact_quotient_half_even(spark):
    pairs = [
        (part, whole) for part in range(-40, 41) for whole in (160, 800, -32, 3, 20000)
    ] + [(2**62, 1)]
    df = spark.createDataFrame([*pairs, (1, 0)], "part bigint, whole bigint")
    rounded = df.select(
        numbers.rounded_ratio("part", "whole", 4),
        numbers.rounded_percent("part", "whole", 1),
    )
    expected = [
        (float(round(Fraction(*pair), 4)), float(round(100 * Fraction(*pair), 1)))
        for pair in pairs
    ]
    assert rounded.collect() == [*expected, (None, None)]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025-06-01 ",
        "2025-06-01\n",
        "2025-06-01T00:00",
        "0000-01-01",
        "2025",
        None,
    ]
    assert evaluate(dates.parse_date, ["2024-02-29", *invalid]) == [
        date(2024, 2, 29),
        *[None] * len(invalid),
    ]


def test_parse_instant_applies_offset_and_defaults_to_utc(evaluate):
    cases = {
        "2025-03-09T02:30:00": parse_utc("2025-03-09 02:30"),
        "2025-01-01T00:30:00+02:00": parse_utc("2024-12-31 22:30"),
        "2025-01-01T00:30:00-00:45": parse_utc("2025-01-01 01:15"),
        **dict.fromkeys(
            [
                "2025-01-01T24:00:00Z",
                "2025-01-01 10:00:00",
                "2025-01-01T10:00:00+0200",
                "3 days ago",
            ]
        ),
    }
    assert evaluate(dates.parse_instant, cases) == list(cases.values())


def test_utc_day_rounds_down_before_and_after_epoch(evaluate):
    timestamps = ["1969-12-31T23:59:59", "2025-07-01T00:00:00"]
    days = evaluate(lambda value: dates.utc_day(dates.parse_instant(value)), timestamps)
    assert days == [date(1969, 12, 31), date(2025, 7, 1)]


def test_title_case_matches_python(evaluate):
    texts = random_texts(
        [*"abZ éÖяЖß", "  ", ".", "'", "2", "-", "歌", "😀", "\t", "$1"], 500, 12
    )
    assert evaluate(text.title_case, texts) == [item.title() for item in texts]


def test_clean_artist_name_strips_platform_artefacts(evaluate):
    cases = {
        " dj kay  FEAT. mc bo - Topic ": "DJ Kay feat. MC Bo",
        "adaVEVO (Official)": "Ada",
        "VEVO\t": None,
    }
    assert evaluate(text.clean_artist_name, cases) == list(cases.values())


def test_globs_match_full_name_case_sensitively(evaluate):
    names = [
        "main_1.json",
        "main_.json",
        "main_a\nb.json",
        "Main_1.json",
        "main_1xjson",
        "main_1.json\n",
    ]
    assert (
        evaluate(lambda name: text.matches_any_glob(name, "main_*.json"), names)
        == [True] * 3 + [False] * 3
    )


def test_extracts_artist_and_track_from_campaign_name(evaluate):
    names = [
        "ADA - Light - Broad",
        "the end - Light",
        "ADA - Hard Trance",
        "ADA",
        " - Light",
    ]
    assert evaluate(ads.campaign_artist, names) == ["ADA", None, "ADA", None, None]
    assert evaluate(ads.campaign_track, names) == [
        "Light",
        "Light",
        None,
        None,
        "Light",
    ]


def test_events_are_renamed_and_summed(spark):
    actions = [
        ("link_click", "2.9"),
        ("other", "x"),
        ("link_click", "3"),
        (None, "9"),
        None,
    ]
    df = spark.createDataFrame(
        [(actions,), (None,)],
        "actions array<struct<action_type: string, value: string>>",
    )
    summed = df.withColumn("events", ads.events()).select(
        ads.events_to_json("events"), ads.sum_action_values()
    )
    assert summed.collect() == [('{"LinkClick":5,"other":0}', 5), ("{}", 0)]


def test_redaction_matches_reference_ascii_regexes(evaluate):
    def redact_in_python(line):
        for keywords in SECRET_KEYWORDS:
            line = re.sub(
                rf"""(?ai)({"|".join(keywords)})["']?\s*[:=]\s*["']?[^\s"']+""",
                "***REDACTED***",
                line,
            )
        line = re.sub(
            r"(?a)\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
            "***EMAIL***",
            line,
        )
        return re.sub(
            r"(?a)\b\d{16}\b",
            "***CARD***",
            re.sub(r"(?a)\b\d{3}-\d\d-\d{4}\b", "***SSN***", line),
        )

    # Synthetic fragments of secrets, email addresses and card numbers.
    tokens = [
        "Key",
        "pass",
        "a",
        "b.cc",
        "@",
        "@d.ee",
        "000-00-0000",
        "0" * 8,
        *"=:'\" .-_|é\n",
    ]
    lines = random_texts(tokens, 5000, 14)
    assert evaluate(redact, lines) == list(map(redact_in_python, lines))


def test_redacts_email_at_end_of_very_long_line(evaluate):
    padding = "a." * 500_000
    # The email address is synthetic.
    assert evaluate(redact, [f"{padding} x@label.invalid"]) == [
        f"{padding} ***EMAIL***"
    ]


def test_fingerprint_ignores_row_order_but_not_nulls_or_duplicates(spark):
    def hash_rows(*rows):
        df = spark.createDataFrame(rows, "a bigint, b bigint, tags array<string>")
        return df.orderBy(F.rand()).agg(fingerprint(df.schema)).first()[0]

    row_a, row_b = (1, None, ["x", None]), (2, 2, [])
    assert hash_rows(row_a, row_b) == hash_rows(row_b, row_a)
    hashes = [
        hash_rows(row_a),
        hash_rows(row_a, row_a),
        hash_rows((None, 1, ["x", None])),
        hash_rows((1, 0, ["x", None])),
        hash_rows((1, None, [None, "x"])),
    ]
    assert len(set(hashes)) == len(hashes)
