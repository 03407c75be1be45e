import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from groovelake.llm import jobs
from groovelake.llm.byte_bpe import Vocabulary, decode_tokens
from groovelake.llm.secret_scan import MASK
from groovelake.runtime import materialize
from tests.llm.support import make_df
from tests.support.compare import rows_of
from tests.support.plans import find_scalability_risks
from tests.support.tables import read_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def clean_texts(sample_dir):
    """Return long sample texts that are labelled high quality and contain no secrets or benchmark items."""
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"] == 1
    }
    blocklist = [
        "=",
        "AKIA",
        *(item["text"] for item in read_rows(sample_dir, "benchmark")),
    ]
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    texts_by_suffix = {
        text[-50:]: text
        for text in texts
        if len(text) > 3000 and not any(map(text.count, blocklist))
    }
    return list(texts_by_suffix.values())


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert not find_scalability_risks(result)
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.encode
        results[name] = docs = materialize(result)
    return results


def test_each_stage_removes_only_the_content_it_targets(
    cluster, sample_dir, clean_texts
):
    a, b, c, d, e, *_ = clean_texts
    # The password is a dummy value.
    texts = {
        1: a,
        2: b.replace(" ", "### "),
        3: a,
        4: f"{a} more",
        5: f"{c} {read_rows(sample_dir, 'benchmark')[0]['text']}",
        6: f"password=dummy-value {d}",
        None: e,
    }
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in [*texts.items(), (1, a)]
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "fingerprint", "id", "secrets", "token_ids"], F.lit("clash")
    )
    results = run_stages(
        cluster,
        make_df(cluster, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns),
        sample_dir,
    )
    assert [
        [doc_id for (doc_id,) in rows_of(docs, "doc_id")] for docs in results.values()
    ] == [
        [None, 1, 1, 3, 4, 5, 6],
        [None, 1, 5, 6],
        *[[None, 1, 6]] * 3,
    ]
    expected = [(None, e), (1, a), (6, f"{MASK} {d}")]
    assert rows_of(results["secret_scan"], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    decoded = decode_tokens(
        results["byte_bpe"],
        Vocabulary.from_rank_file(jobs.resolve_tokenizer_path(jobs.BPE_RANKS)),
    )
    assert rows_of(decoded, "doc_id", F.col("decoded").cast("string")) == expected


@pytest.mark.parametrize(
    ("stage", "kept"), [(1, [1, 3]), (2, [1, 2, 3]), (3, [1, 2, 3]), (4, [1, 2, 3])]
)
def test_downstream_stages_handle_null_empty_and_very_long_texts(
    spark, sample_dir, clean_texts, stage, kept
):
    docs = make_df(
        spark, [(1, None), (2, ""), (3, clean_texts[0] * 200)], DOCUMENT_SCHEMA
    )
    assert rows_of(
        corpus_pipeline.STAGES[stage][1](spark, docs, sample_dir), "doc_id"
    ) == [(doc_id,) for doc_id in kept]


def test_all_stages_handle_empty_input(spark, sample_dir):
    results = run_stages(spark, make_df(spark, [], DOCUMENT_SCHEMA), sample_dir)
    assert all(docs.isEmpty() for docs in results.values())


def test_pipeline_keeps_most_high_quality_and_drops_most_low_quality_documents(
    spark, sample_dir
):
    round_trips_by_id = dict(
        rows_of(corpus_pipeline.run(spark, sample_dir), "doc_id", "round_trips")
    )
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in round_trips_by_id
    ]
    assert all(round_trips_by_id.values()) and len(set(texts)) == len(texts)
    assert not any(
        item["text"] in text
        for item in read_rows(sample_dir, "benchmark")
        for text in texts
    )
    labels = read_rows(sample_dir, "labels")
    low_quality_retained, high_quality_retained = (
        [
            row["doc_id"] in round_trips_by_id
            for row in labels
            if row["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert sum(low_quality_retained) < 0.1 * len(low_quality_retained) and sum(
        high_quality_retained
    ) > 0.8 * len(high_quality_retained)
