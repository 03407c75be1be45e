"""Represent texts as code point arrays for vectorized word splitting and hashing with NumPy."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Code points per chunk. Small enough to fit in the CPU cache, and bounds memory use for texts of any length.
RUN_LENGTH = 1 << 16
UNSEEN, SPACE, OTHER, SIGN, DIGIT, LETTER, CAPITAL = range(7)
# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
MIXER = 0xBF58476D1CE4E5B9


@dataclass
class TextChunk:
    """Concatenated text segments, each padded with a space on both sides."""

    points: np.ndarray
    kinds: np.ndarray
    # Per segment: the position of its leading space, the index of its source text, and its offset in that text.
    starts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the segment containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


class CharacterTable:
    """Per-task lookup tables for classifying, lowercasing and hashing characters. Characters are added lazily."""

    def __init__(self):
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._powers, self._inverses = (
            np.cumprod(np.full(RUN_LENGTH + 2, base, np.uint64))
            for base in (BASE, pow(BASE, -1, 1 << 64))
        )

    def runs(self, texts: Sequence[str]) -> Iterator[TextChunk]:
        """Yield all texts as chunks, in order. Texts longer than a chunk are split, at word boundaries if possible."""
        segments, length = [], 0
        for text_index, text in enumerate(texts):
            for offset, segment in _pieces(text):
                if segments and length + len(segment) > RUN_LENGTH:
                    yield self._run(segments)
                    segments, length = [], 0
                segments.append((f" {segment} ", length, text_index, offset))
                length += len(segment) + 2
        if segments:
            yield self._run(segments)

    def fold(self, points: np.ndarray) -> np.ndarray:
        """Lowercase the code points of a chunk."""
        return self._folded.take(points)

    def hash_spans(
        self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a position-independent 64-bit hash of the characters in each span of a chunk."""
        prefix_sums = np.cumsum(points * self._powers[: len(points)])
        return mix_hashes(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * self._inverses[starts]
        )

    def _run(self, segments: list[tuple[str, int, int, int]]) -> TextChunk:
        texts, *metadata = zip(*segments)
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        kinds = self._kinds.take(points)
        if not kinds.all():
            for point in np.unique(points[kinds == UNSEEN]).tolist():
                self._kinds[point], self._folded[point] = _classify_character(
                    chr(point)
                ), ord(chr(point).lower()[0])
            kinds = self._kinds.take(points)
        return TextChunk(points, kinds, *map(np.array, metadata))


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. The mask must begin and end with a false value."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(MIXER)
    return hashes ^ (hashes >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= np.uint64(BASE)
        combined += hashes[offset : offset + num_windows]
    return mix_hashes(combined)


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while len(text) - start > RUN_LENGTH:
        limit = start + RUN_LENGTH
        end = (
            max(text.rfind(separator, start, limit) for separator in " \n\t") + 1
            or limit
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else LETTER
    if category[0] == "N":
        return DIGIT
    return SIGN if category == "Sc" or character in "%‰°" else OTHER
