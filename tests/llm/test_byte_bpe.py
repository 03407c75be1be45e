import sys
import time
import unicodedata
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
import tiktoken

from groovelake.llm import byte_bpe, jobs
from groovelake.llm.byte_bpe import (
    Encoder,
    Vocabulary,
    build_automaton,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(jobs.resolve_tokenizer_path(jobs.BPE_RANKS))


def make_bpe_encoder(vocabulary):
    encoder = Encoder(
        vocabulary.ranks, vocabulary.pattern, build_automaton(vocabulary.ranks)
    )
    return lambda text: np.frombuffer(encoder.encode(text), "<u4").tolist()


def make_tiktoken_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encoding_matches_tiktoken_for_random_text(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 500)
    rng = Random(8)
    encode = make_bpe_encoder(vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    tokens = [
        token.encode("latin-1").decode(errors="ignore") for token in vocabulary.ranks
    ]
    edge_cases = [
        "'ll",
        "'S",
        "  ",
        "\r\n",
        "\x1c",
        "\x85",
        "\u2028",
        "٣",
        "½",
        "e\u0301",
    ]
    for parts in (tokens, list("aab \n\t's1é"), edge_cases):
        for _ in range(1500):
            text = "".join(rng.choices(parts, k=rng.randrange(30)))
            assert encode(text) == tiktoken_encode(text), text


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(vocabulary):
    # Any byte followed by "a", "1" or "!" is a token, so a different split produces different token IDs.
    pairs = ["".join(pair) for pair in product(map(chr, range(256)), "a1!")]
    small_vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate([*map(chr, range(256)), *pairs])}
    )
    encode = make_bpe_encoder(small_vocabulary)
    tiktoken_encode = make_tiktoken_encoder(small_vocabulary)
    code_points = [
        point
        for point in range(sys.maxunicode)
        if unicodedata.category(chr(point)) not in ("Cn", "Co", "Cs")
    ]
    for start in range(0, len(code_points), 512):
        text = "".join(
            f"{chr(point)}a {chr(point)}1 {chr(point)}! "
            for point in code_points[start : start + 512]
        )
        assert encode(text) == tiktoken_encode(text), hex(code_points[start])


def test_encoding_matches_tiktoken_for_random_ranks_with_unreachable_tokens():
    rng = Random(9)
    words = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("abc", repeat=size)
    ]
    for _ in range(60):
        sampled_tokens = rng.sample(words[:36], 20) + rng.sample(words[36:], 40)
        rng.shuffle(sampled_tokens)
        vocabulary = Vocabulary(
            {
                token: rank
                for rank, token in enumerate([*map(chr, range(256)), *sampled_tokens])
            }
        )
        encode = make_bpe_encoder(vocabulary)
        tiktoken_encode = make_tiktoken_encoder(vocabulary)
        for _ in range(100):
            text = "".join(rng.choices("aabc", k=rng.randrange(1, 25)))
            assert encode(text) == tiktoken_encode(text)


def test_encodes_very_long_word_in_linear_time(vocabulary):
    encode = make_bpe_encoder(vocabulary)
    word = generate_text(3, 60_000).replace(" ", "")
    assert encode(word[:20_000]) == make_tiktoken_encoder(vocabulary)(word[:20_000])
    start_time = time.process_time()
    assert encode(word) and encode("a" * 300_000) and encode(" " * 300_000)
    assert time.process_time() - start_time < 20


def test_round_trips_edge_case_long_and_duplicate_rows(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 400_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = make_df(
        spark,
        [(*row, "clash") for row in rows],
        "doc_id bigint, text string, token_ids string",
    )
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, text, tiktoken_encode(text or ""), True, (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(rows_of(decoded), expected)
    assert encode_texts(docs.limit(0), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate(
        [None, [], [vocabulary.ranks["\xff"]], [0, -1], [10**9], [0, None]]
    )
    decoded = decode_tokens(
        make_df(spark, rows, "id bigint, token_ids array<bigint>"), vocabulary
    )
    assert [text for _, text in rows_of(decoded, "id", "decoded")] == [
        b"",
        b"",
        b"\xff",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({"a": 0})


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, vocabulary):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = np.array(tiktoken_encode(row["text"]), "<u4")
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(ids).hexdigest(),
                sha256(row["text"].encode()).hexdigest(),
            )
        )
    assert_same_rows(rows_of(jobs.token_digests(spark, sample_dir)), expected)
