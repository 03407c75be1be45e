"""Byte-level BPE encoding (longest match with backtracking) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: running BPE on just the
pair's bytes gives the same two tokens. The encoder therefore never runs merges on a full text. It picks the longest
token compatible with the previous one and backtracks from each dead end at most once, so it runs in linear time.
"""

import base64
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import (
    SLICE_BYTES,
    Columns,
    add_columns,
    build_list_array,
    sliced,
    sanitize_text_column,
)

# Standard pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
# Letter and number classes come from the `regex` package, whose Unicode version may be newer than another tokenizer's.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
NO_TOKEN = -1
# Per-task cache limits, about 150 MB in total.
MEMO_ENTRIES = 400_000
MEMO_PIECE_LENGTH = 64
MEMO_PAIRS = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Token ids (also the merge ranks) keyed by token bytes decoded as Latin-1, plus the pre-tokenization pattern."""

    ranks: dict[str, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {
                base64.b64decode(token).decode("latin-1"): int(rank)
                for token, rank in entries
            },
            pattern,
        )


class Encoder(dict):
    """Per-task BPE encoder. The dict itself is a bounded cache from pre-tokenized pieces to their packed ids."""

    def __init__(
        self, ranks: dict[str, int], pattern: str, automaton: ahocorasick.Automaton
    ):
        super().__init__()
        self._ranks = ranks
        self._matches = automaton.iter
        self._pattern = regex.compile(pattern)
        # Lookup tables by token id: its bytes, its longest proper prefix token, and cached successor compatibility.
        vocab_size = max(ranks.values()) + 1
        self._texts = [""] * vocab_size
        self._shorter = [NO_TOKEN] * vocab_size
        self._compatible = [{} for _ in range(vocab_size)]
        self._pairs_known = 0
        for token in automaton.keys():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._texts[ranks[token]] = token
            self._shorter[ranks[token]] = next(
                (ranks[prefix] for prefix in prefixes if prefix in automaton), NO_TOKEN
            )

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids packed into little-endian unsigned 32-bit integers."""
        if len(text) <= SLICE_BYTES and not self._pattern.groups:
            return b"".join(
                map(self.__getitem__, self._pattern.findall(text, concurrent=False))
            )
        packed = bytearray()
        for match in self._pattern.finditer(text, concurrent=False):
            packed += self[match[0]]
        return bytes(packed)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        token_id = self._ranks.get(data)
        tokens = self._backtrack(data) if token_id is None else [token_id]
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        # Frequent pieces tend to appear early, so a full cache stops accepting entries instead of evicting.
        if len(self) < MEMO_ENTRIES and len(piece) <= MEMO_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def _backtrack(self, data: str) -> list[int]:
        size = len(data)
        token_texts = self._texts
        longest_prefix = self._shorter
        compatible = self._compatible
        # Matches are ordered by end index, so the longest match at each start position is written last. Only one
        # compatible token sequence reaches a given position, so a token never needs to be retried there.
        candidates = [NO_TOKEN] * size
        for end_index, (offset, token) in self._matches(data):
            candidates[end_index - offset] = token
        tokens, position = [], 0
        while position < size:
            token = candidates[position]
            if token == NO_TOKEN:
                position -= len(token_texts[tokens.pop()])
                continue
            candidates[position] = longest_prefix[token]
            is_compatible = compatible[tokens[-1]].get(token) if tokens else True
            if is_compatible or (
                is_compatible is None and self._learn(tokens[-1], token)
            ):
                tokens.append(token)
                position += len(token_texts[token])
        return tokens

    def _learn(self, left: int, right: int) -> bool:
        pair = [self._texts[left], self._texts[right]]
        is_compatible = merge_bytes("".join(pair), self._ranks) == pair
        if self._pairs_known < MEMO_PAIRS:
            self._compatible[left][right] = is_compatible
            self._pairs_known += 1
        return is_compatible


class Decoder:
    """Vectorized decoder from Arrow arrays of token id lists to bytes."""

    def __init__(self, ranks: dict[str, int]):
        tokens = {rank: token.encode("latin-1") for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to bytes, or to null if it contains a null or an out-of-vocabulary id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            build_list_array(id_lists.value_lengths().to_numpy(), tokens), b""
        )


def merge_bytes(data: str, ranks: dict[str, int]) -> list[str]:
    """Run naive BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first. Meant for one or two tokens."""
    parts = list(data)
    pair_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) < inf:
        index = pair_ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
        del pair_ranks[index]
        if index:
            pair_ranks[index - 1] = ranks.get(parts[index - 1] + parts[index], inf)
        if index < len(pair_ranks):
            pair_ranks[index] = ranks.get(parts[index] + parts[index + 1], inf)
    return parts


def build_automaton(ranks: dict[str, int]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each token reachable by merges to `(length - 1, token id)`."""
    automaton = ahocorasick.Automaton()
    for token in ranks:
        if merge_bytes(token, ranks) == [token]:
            automaton.add_word(token, (len(token) - 1, ranks[token]))
    automaton.make_automaton()
    return automaton


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` for each full text and a `round_trips` flag for whether they decode to the original bytes.

    Each match of the split pattern is encoded separately, with no special tokens. Null or empty texts produce no ids.
    Rows are encoded independently, without a shuffle. Existing columns with the same names are replaced.
    """
    round_trip = _make_round_trip_encoder(docs, vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            [ids, pc.equal(decoded, texts.cast(pa.binary()))]
            for texts, _, ids, decoded in round_trip(batches)
        )

    return add_columns(
        docs,
        sanitize_text_column(text_col),
        "token_ids array<int>, round_trips boolean",
        encode_batches,
    )


def encode_packed(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Like `encode_texts`, but add `packed_ids` (little-endian unsigned 32-bit integers) and their `decoded` bytes."""
    round_trip = _make_round_trip_encoder(docs, vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return ([packed, decoded] for _, packed, _, decoded in round_trip(batches))

    return add_columns(
        docs,
        sanitize_text_column(text_col),
        "packed_ids binary, decoded binary",
        encode_batches,
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the `decoded` column. A null list decodes to empty bytes; a list with an unknown id, to null."""
    broadcast_ranks = rows.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        decoder = Decoder(broadcast_ranks.value)
        return ([decoder.decode(id_lists)] for id_lists in batches)

    return add_columns(
        rows, F.coalesce(ids_col, F.array()), "decoded binary", decode_batches
    )


def _make_round_trip_encoder(
    docs: DataFrame, vocabulary: Vocabulary
) -> Callable[[Iterator[pa.Array]], Iterator[tuple]]:
    """Return a per-task function that yields `(texts, packed ids, id lists, decoded bytes)` for each batch slice."""
    ranks = vocabulary.ranks
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (ranks, vocabulary.pattern, build_automaton(ranks))
    )

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder = Encoder(*broadcast_vocab.value)
        decoder = Decoder(broadcast_vocab.value[0])
        for texts in sliced(batches):
            packed = [encoder.encode(text) for text in texts.to_pylist()]
            ids = build_list_array(
                [len(row) // ID_BYTES for row in packed],
                np.frombuffer(b"".join(packed), "<i4"),
            )
            yield texts, packed, ids, decoder.decode(ids)

    return round_trip
