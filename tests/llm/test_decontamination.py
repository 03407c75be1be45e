"""All questions in this file are synthetic test data."""

import re

from pyspark.sql import functions as F

from groovelake.llm import decontamination
from groovelake.llm.characters import RUN_LENGTH
from groovelake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from groovelake.llm.jobs import benchmark_contamination
from groovelake.llm.templates import TemplateTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} each morning while {} rests. How far ahead is {} after {} days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 3, "km", "Ann", "Tom", 12)


def test_replaces_numbers_names_and_units_with_typed_placeholders():
    rendered = TemplateTokenizer().render(
        "The shop in Köln sold Émile twelve kg, in 3m, for $1,200.50 or 5%. A mile of CAPS!"
    )
    prefix = "the shop in <NAME> sold <NAME> <NUMBER> <UNIT> in <NUMBER> <UNIT>"
    assert rendered == f"{prefix} for <UNIT> <NUMBER> or <NUMBER> <UNIT> a mile of caps"


def test_detects_only_copies_and_consistent_variants(cluster):
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper(),
        3: ORIGINAL_QUESTION.lower().replace(" ", " |\n"),
        4: QUESTION_TEMPLATE.format("Priya", "7.5", "miles", "Omar", "Priya", "twenty"),
        5: QUESTION_TEMPLATE.format("TOM", 4, "KM", "ANN", "TOM", 4).upper(),
        11: QUESTION_TEMPLATE.format("Priya", 7, "miles", "Omar", "Omar", 20),
        12: QUESTION_TEMPLATE.format("Priya", 7, "miles", "Priya", "Priya", 20),
        13: QUESTION_TEMPLATE.format("Tom", "many", "dogs", "Ann", "he", "some"),
        14: ORIGINAL_QUESTION[:45],
    }
    docs = [
        (doc_id, f"é😀 {generate_text(doc_id, 50)} {text} {generate_text(-doc_id, 50)}")
        for doc_id, text in passages.items()
    ]
    leaks = rows_of(
        find_leaks(
            make_df(cluster, docs),
            make_df(
                cluster, [(8, ORIGINAL_QUESTION), (7, ORIGINAL_QUESTION)], ITEM_SCHEMA
            ),
        )
    )
    assert [leak[:5] for leak in leaks] == [
        (doc_id, 7, 17, 1.0, doc_id > 3) for doc_id in range(1, 6)
    ]
    for doc_id, *_, start, end in leaks:
        assert dict(docs)[doc_id][start:end] == passages[doc_id][:-1]


def test_detects_partial_long_items_short_items_and_numeric_items(spark):
    long_words = generate_text(1, 80).split()
    numbers = "2 3 5 7 11 13 17 19 23"
    items = enumerate(
        [
            " ".join(long_words),
            "what colour is the morning sky",
            "the end",
            numbers,
            None,
            "",
        ]
    )
    docs = [
        " ".join(long_words[20:33]),
        " ".join(long_words[20:32]),
        " ".join([*long_words[:8], "inserted", *long_words[8:16]]),
        "Well: what colour is the morning sky today? The end",
        "what colour is the morning",
        "sky",
        f"primes {numbers}",
        "1 2 3 4 5 6 7 8 9 10",
    ]
    leaks = find_leaks(
        make_df(spark, enumerate(docs), partitions=1),
        make_df(spark, items, ITEM_SCHEMA),
    )
    assert rows_of(leaks, "doc_id", "item_id", "matched_tokens") == [
        (0, 0, 13),
        (2, 0, 16),
        (3, 1, 6),
        (6, 3, 9),
    ]


def test_detects_reparameterised_questions_with_many_placeholders(cluster):
    race = "{} ran {} {} in {} minutes and {} ran {} {} in {} minutes. Who was faster?"
    relay = "{} ran {} km, {} swam {} km, {} rode {} km, {} walked {} km."
    items = [
        race.format("Tom", 3, "km", 20, "Ann", 5, "km", 30),
        relay.format("Tom", 1, "Ann", 2, "Bob", 3, "Sue", 4),
    ]
    items.append(f"{generate_text(1, 6)} 3 {generate_text(2, 6)} 10 11 12 13 14 3")
    docs = [
        race.format("Priya", 7, "miles", 50, "Omar", 4, "miles", 35),
        race.format("Priya", 7, "miles", 50, "Omar", 4, "miles", 35).removesuffix(
            "Who was faster?"
        ),
        relay.format("Priya", 9, "Omar", 8, "Lena", 7, "Ravi", 6),
        f"{generate_text(1, 6)} 3 {generate_text(2, 6)} 10 11 12 13 14 4",
        race.format("Priya", 7, "miles", 50, "Priya", 4, "miles", 35),
        race.format("Priya", 7, "miles", 50, "Omar", 4, "feet", 35),
        relay.format("Priya", 9, "Omar", 8, "Lena", 7, "Ravi", 6).replace(
            "walked", "flew"
        ),
    ]
    leaks = find_leaks(
        make_df(cluster, enumerate(docs)),
        make_df(cluster, enumerate(items), ITEM_SCHEMA),
    )
    actual = rows_of(leaks, "doc_id", "item_id", "matched_tokens", "reparameterised")
    assert actual == [
        (0, 0, 18, True),
        (1, 0, 15, True),
        (2, 1, 16, True),
        (3, 2, 18, False),
    ]


def test_number_sequence_matches_only_when_anchored_by_words(spark):
    def make_numbers(start, count=12):
        return " ".join(map(str, range(start, start + count)))

    prefix = "find the mean of"
    filler = generate_text(2, 20_000)
    items = [(i, f"{prefix} {make_numbers(100 * i)}") for i in range(12)]
    docs = [
        (
            offset or None,
            f"{filler[: RUN_LENGTH - offset]} {prefix} {make_numbers(5000)}",
        )
        for offset in range(0, 90, 10)
    ]
    expected = [(doc_id, item_id, 16) for doc_id, _ in docs for item_id, _ in items]
    docs += [
        (1, make_numbers(5000, 40_000)),
        (2, f"{prefix} {make_numbers(5000, 4)} and {make_numbers(6000, 30)}"),
    ]
    leaks = find_leaks(make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA))
    assert_same_rows(rows_of(leaks, "doc_id", "item_id", "matched_tokens"), expected)


def test_detects_items_across_chunk_boundaries(spark):
    filler = generate_text(2, 60_000)
    docs = [
        (offset, f"{filler[: RUN_LENGTH - offset]} {ORIGINAL_QUESTION} {filler[:99]}")
        for offset in range(0, 100, 3)
    ]
    docs.append((1000, f"{filler} {ORIGINAL_QUESTION}"))
    leaks = find_leaks(
        make_df(spark, docs), make_df(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA)
    )
    assert rows_of(leaks, "doc_id", "item_share", "start") == [
        (doc_id, 1.0, text.index(ORIGINAL_QUESTION)) for doc_id, text in docs
    ]


def test_common_phrase_is_counted_without_join_explosion(cluster, monkeypatch):
    prefix = "which of the following statements is true of the passage"
    long_prefix = generate_text(999, 13)
    items = [(i or None, f"{prefix} {generate_text(i, 20)}") for i in range(100)]
    items += [(i, f"{long_prefix} {generate_text(i, 20)}") for i in range(100, 112)]
    docs = [(i, f"some words {prefix} more words") for i in range(10, 210)]
    docs += [
        (None, " ".join(items[0][1].split()[:13])),
        (1, items[7][1]),
        (2, " ".join(items[8][1].split()[:12])),
    ]
    join_results = []
    original_join = decontamination._join_windows

    def spy_join_windows(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "_join_windows", spy_join_windows)
    leaks = find_leaks(
        make_df(cluster, [*docs, (3, long_prefix)]),
        make_df(cluster, items, ITEM_SCHEMA),
    )
    expected = [(None, None, 13), (1, 7, 30), *((3, i, 13) for i in range(100, 112))]
    assert_same_rows(rows_of(leaks, "doc_id", "item_id", "matched_tokens"), expected)
    assert join_results[0].count() < 2 * len(docs)


def test_returns_one_result_per_edge_case_or_duplicate_row(spark):
    clean = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    contaminated = [
        (50, ORIGINAL_QUESTION),
        (50, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    docs = make_df(spark, clean + contaminated).withColumns(
        dict.fromkeys(["id", "item_id", "contaminated"], F.lit("clash"))
    )
    benchmark = make_df(spark, [(None, ORIGINAL_QUESTION)], ITEM_SCHEMA)
    expected = [(doc_id, False, 0, 0, 0, None) for doc_id, _ in clean]
    expected += [(doc_id, True, 1, 17, 0, None) for doc_id, _ in contaminated]
    assert_same_rows(rows_of(contamination_report(docs, benchmark)), expected)
    assert_same_rows(
        rows_of(drop_contaminated(docs, benchmark)),
        [(*row, *["clash"] * 3) for row in clean],
    )


def test_detects_embedded_questions_in_scripts_without_spaces(spark):
    items = [
        "地球上最高的山峰是哪一座？",
        "日本で一番長い川はどこですか",
        "แม่น้ำสายใดยาวที่สุด",
        "小明有3个苹果",
    ]
    docs = [
        *(f"请问{item}谢谢" for item in items[:3]),
        "已知小明有25个苹果和梨",
        "地球上最深的海沟在太平洋",
    ]
    leaks = find_leaks(
        make_df(spark, enumerate(docs)), make_df(spark, enumerate(items), ITEM_SCHEMA)
    )
    actual = rows_of(leaks, "doc_id", "item_id", "item_share", "reparameterised")
    assert actual == [(i, i, 1.0, i == 3) for i in range(4)]
    assert TemplateTokenizer().render("Tom是A型 한국어") == "<NAME> 是 a 型 한국어"


def test_ignores_short_phrases_with_many_character_tokens(spark):
    prefix = "ข้อใดต่อไปนี้"
    suffix = (
        "เป็นสาเหตุสำคัญที่ทำให้เกิดน้ำท่วมในภาคกลางของประเทศไทยในช่วงฤดูฝนของทุกปี"
    )
    items = enumerate(
        [prefix + suffix, "สวัสดี", f"{generate_text(1, 13)} {suffix[::-1]}"]
    )
    docs = enumerate([f"สวัสดี {prefix}ถูกต้อง", suffix[:40], generate_text(1, 13)])
    leaks = find_leaks(make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA))
    assert rows_of(leaks, "doc_id", "item_id", "matched_tokens") == [
        (1, 0, 40),
        (2, 2, 13),
    ]


def test_logs_and_lists_items_below_minimum_length(spark, caplog):
    benchmark = make_df(
        spark, enumerate([ORIGINAL_QUESTION, "the end", None]), ITEM_SCHEMA
    )
    find_leaks(make_df(spark, []), benchmark)
    assert "2 benchmark items have under 5 words" in caplog.text
    assert rows_of(decontamination.find_skipped_items(benchmark)) == [(1, 2), (2, 0)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_df(spark, [(1, ORIGINAL_QUESTION)]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert contamination_report(
        make_df(spark, []), make_df(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA)
    ).isEmpty()


def test_sample_matches_13_gram_overlap_reference(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(benchmark_ngrams & extract_ngrams(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            rows_of(
                benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )
