import re
import tracemalloc
import zlib
from collections import Counter
from math import exp, log, log10, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groovelake.llm import jobs
from groovelake.llm.lattice import Lattice, Pieces
from groovelake.llm.lm_scoring import AdaptationConfig, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows

PIECES = Pieces.from_scores(
    {
        "▁": -2,
        "▁a": -3,
        "a": -1,
        "b": -1.5,
        "ab": -2.5,
        "ba": -4,
        "aba": -3,
        "▁abab": -6,
        "é": -5,
        "a▁b": -1,
    }
)
WORDS = [b"a", b"abab", b"babaab", "aéz".encode(), b"\x00"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, text in enumerate(PIECES.texts):
        if data.startswith(text):
            yield from (
                [piece_id, *rest] for rest in enumerate_segmentations(data[len(text) :])
            )


def score_segmentations(word, scores=PIECES.scores):
    return [
        (piece_ids, prod(exp(scores[piece_id]) for piece_id in piece_ids))
        for piece_ids in enumerate_segmentations(b" " + word)
    ]


def reference_piece_counts(word_counts, scores):
    piece_counts = np.zeros(len(scores))
    for word, count in word_counts.items():
        segmentations = score_segmentations(word, scores)
        for piece_ids, weight in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                count * weight / sum(weight for _, weight in segmentations),
            )
    return piece_counts


def lattice(words):
    transitions, node_pieces = PIECES.trie()
    return Lattice(pa.array(words), pd.Index(transitions), node_pieces)


def reference_base_scores(rows):
    """Yield the expected columns through `base_score` for each (doc_id, text, held_out) row."""

    def tokenize(text):
        return [
            *re.findall(
                r"[^\x20\x09-\x0D]+",
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
            ),
            None,
        ]

    counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        log(sum(weight for _, weight in score_segmentations(word))) for word in WORDS
    ]
    assert lattice(WORDS).log_probabilities(PIECES.scores) == pytest.approx(expected)


def test_expected_piece_counts_average_over_all_segmentations():
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = reference_piece_counts(dict(zip(WORDS, word_counts)), PIECES.scores)
    assert lattice(WORDS).expected_uses(PIECES.scores, word_counts) == pytest.approx(
        expected
    )


def test_long_word_does_not_underflow():
    space_score, letter_score = (
        PIECES.scores[PIECES.texts.index(text)] for text in (b" ", b"z")
    )
    assert lattice([b"z" * 70_000]).log_probabilities(PIECES.scores) == pytest.approx(
        [space_score + 70_000 * letter_score]
    )


@pytest.mark.parametrize(("long_word", "stretch"), [(0, 1), (0, 100), (3, 2), (4, 3)])
def test_chunked_traversal_preserves_all_segmentations(monkeypatch, long_word, stretch):
    monkeypatch.setattr("groovelake.llm.lattice.LONG_WORD_BYTES", long_word)
    monkeypatch.setattr("groovelake.llm.lattice.STRETCH_BYTES", stretch)
    word_counts = np.arange(1, len(WORDS) + 1)
    word_lattice = lattice(WORDS)
    expected_log_probs = [
        log(sum(weight for _, weight in score_segmentations(word))) for word in WORDS
    ]
    expected_counts = reference_piece_counts(
        dict(zip(WORDS, word_counts)), PIECES.scores
    )
    assert word_lattice.log_probabilities(PIECES.scores) == pytest.approx(
        expected_log_probs
    )
    assert word_lattice.expected_uses(PIECES.scores, word_counts) == pytest.approx(
        expected_counts
    )


def test_piece_counts_cover_long_word_without_materialising_all_arcs(monkeypatch):
    monkeypatch.setattr("groovelake.llm.lattice.STRETCH_BYTES", 500)
    word = b"ab" * 30_000
    tracemalloc.start()
    piece_counts = lattice([word]).expected_uses(PIECES.scores, np.ones(1))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert piece_counts @ [len(text) for text in PIECES.texts] == pytest.approx(
        len(word) + 1
    )
    assert peak < 30 * len(word)


def test_merge_ranks_convert_to_probabilities_favouring_earlier_merges():
    pieces = Pieces.from_sentencepiece(jobs.resolve_tokenizer_path(jobs.SUBWORD_PIECES))
    scores = dict(zip(pieces.texts, pieces.scores))
    assert np.exp(pieces.scores).sum() == pytest.approx(1)
    assert scores[b" the"] > scores[b" house"] > scores[b"\xff"]


def test_scores_match_reference_after_one_adaptation_round(spark):
    docs = make_df(
        spark, [(1, "ABAB a"), (2, "a babaab a"), (3, "aéz abab"), (4, None)]
    )
    scored_df = score_documents(
        docs,
        PIECES,
        F.col("doc_id") < 3,
        adaptation=AdaptationConfig(1, 10),
        frequent_words=3,
    )
    prior = 10 * np.exp(PIECES.scores)
    piece_counts = prior + reference_piece_counts(
        {b"abab": 1, b"a": 3, b"babaab": 1}, np.log(prior / 11)
    )
    scores = np.log(piece_counts / (piece_counts.sum() + 3))
    eos_prob = 3 / (piece_counts.sum() + 3)

    def score(*words):
        return log10(
            eos_prob
            * prod(
                sum(weight for _, weight in score_segmentations(word, scores))
                for word in words
            )
        )

    a, abab, babaab, aez, _ = WORDS
    expected = [
        (1, score(abab, a)),
        (2, score(a, babaab, a)),
        (3, score(aez, abab)),
        (4, score()),
    ]
    assert_same_rows(rows_of(scored_df, "doc_id", "score"), expected)


def test_edge_case_long_and_duplicate_rows_match_reference(cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 300),
        "ba " * 50_000,
    ]
    rows = [(doc_id, text, doc_id % 3 == 0) for doc_id, text in enumerate(texts)]
    rows += [rows[4], (4, "another text", False), (None, "no id", False)]
    docs = make_df(
        cluster, rows, "doc_id bigint, text string, word boolean"
    ).withColumn("score", F.lit("clash"))
    scored_df = score_documents(docs, PIECES, ~F.col("word"), frequent_words=500)
    assert_same_rows(rows_of(scored_df.drop("score")), reference_base_scores(rows))
    assert all(-np.inf < score < 0 for (score,) in rows_of(scored_df, "score"))


@pytest.mark.parametrize("rows", [[], [(1, "a b", True), (2, None, True)]])
def test_handles_empty_training_set(spark, rows):
    scored_df = score_documents(
        make_df(spark, rows),
        PIECES,
        F.lit(None).cast("boolean"),
        adaptation=AdaptationConfig(1),
    )
    assert_same_rows(rows_of(scored_df.drop("score")), reference_base_scores(rows))


def test_sample_matches_reference_and_adaptation_improves_held_out_scores(
    spark, sample_dir
):
    documents = read_rows(sample_dir, "documents")
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0)
        for row in documents
    ]
    actual = rows_of(jobs.document_likelihoods(spark, sample_dir))
    assert_same_rows([row[:-1] for row in actual], reference_base_scores(rows))

    pieces = Pieces.from_sentencepiece(jobs.resolve_tokenizer_path(jobs.SUBWORD_PIECES))
    words = [
        word
        for _, text, held_out in rows
        if held_out
        for word in text.encode().lower().split()
    ]
    transitions, node_pieces = pieces.trie()
    unadapted_score = Lattice(
        pa.array(words), pd.Index(transitions), node_pieces
    ).log_probabilities(pieces.scores).sum() / log(10)
    assert sum(row[-1] for row in actual if row[1]) > 0.85 * unadapted_score
