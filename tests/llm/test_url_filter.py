from itertools import product
from pathlib import Path
from random import Random

import duckdb
import pytest

from groovelake import cli
from groovelake.llm import jobs
from groovelake.llm.__main__ import JOBS
from groovelake.llm.url_filter import build_trie, find_matching_rules, apply_url_rules
from tests.llm.support import make_df
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import physical_plan

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://x.net",
    "http://x.net?a=/en/",
    "http://xnet/",
    "HTTP://A.Example.NET/en/x#/de/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
    "http://example.net:80/en/",
    "http://É.org/fr/",
    "a://b.org/fr/?u=http://example.com/de/",
    "http://.net/\n",
    "http://example.com//de/",
    "http:///net/",
    "http://net./",
    "http://" + "a." * 50_000 + "org/fr/" + "b/" * 50_000,
]


def test_trie_lookup_matches_linear_scan():
    def enumerate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    hosts = enumerate_strings("a.b", 3)[1:]
    paths = ["", *(f"/{suffix}" for suffix in enumerate_strings("x/", 4))]
    rules = Random(6).sample(list(product(hosts, paths)), 400)
    trie = build_trie([], (host + path for host, path in rules))
    for host, path in product(["", *hosts], paths):
        expected = [
            domain + prefix
            for domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert sorted(
            rule for rule, _ in find_matching_rules(trie, host, path)
        ) == sorted(expected)


def test_precedence_is_longest_rule_then_longest_host_then_block(spark):
    urls = [
        "a.org/docs/1",
        "a.org/do",
        "a.org/x/",
        "b.org/x/",
        "both.com/",
        "other.com/",
    ]
    pages = make_df(
        spark,
        [(f"https://{url}", "clash") for url in urls * 2],
        "url string, verdict string",
    )
    result_df = apply_url_rules(
        pages,
        ["org/docs", "org/x/", "both.com"],
        ["A.org/", "both.com"],
        default="block",
    )
    assert result_df.columns == ["url", "verdict", "host", "path", "rule"]
    expected = [
        ("org/docs", "allow"),
        ("a.org/", "block"),
        ("a.org/", "block"),
        ("org/x/", "allow"),
    ]
    assert_same_rows(
        rows_of(result_df, "rule", "verdict"),
        [*expected, ("both.com", "block"), (None, "block")] * 2,
    )


def test_rejects_lists_too_large_to_broadcast_and_rules_without_host():
    with pytest.raises(ValueError, match="broadcast"):
        build_trie(["a.org/"], ["b.org/"], max_characters=10)
    with pytest.raises(ValueError, match="no host"):
        build_trie(["/en/"], [])


def test_apply_url_rules_avoids_shuffle_and_handles_empty_input(spark):
    result_df = apply_url_rules(spark.createDataFrame([], PAGE_SCHEMA), block=["net/"])
    assert result_df.isEmpty() and "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, odd):
    data_dir, file_pattern = (
        (tmp_path, "pages.parquet/*.parquet") if odd else (sample_dir, "pages.parquet")
    )
    if odd:
        make_df(spark, enumerate(EDGE_CASE_URLS), PAGE_SCHEMA).write.parquet(
            f"{tmp_path}/pages.parquet"
        )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{file_pattern}").create_view("pages")
        expected = conn.sql(
            (Path(jobs.__file__).parent / "sql/url_verdicts.sql").read_text()
        ).fetchall()
    assert_same_rows(rows_of(jobs.url_verdicts(spark, str(data_dir))), expected)


def test_cli_writes_verdicts_to_lake(sample_dir, lake, root, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: lake.spark)
    argv = ["url_verdicts", "--data-dir", sample_dir, "--lake-root", root]
    assert cli.main(argv, {job.__name__: job for job in JOBS}) == 0
    assert set(rows_of(lake.snapshot("results/url_verdicts").read(), "verdict")) == {
        ("allow",),
        ("block",),
    }
