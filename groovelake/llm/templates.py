"""Tokenize texts into templates: token sequences in which numbers, names and units are typed slots."""

import sys
from collections.abc import Iterator, Sequence
from math import lcm
from typing import NamedTuple

import numpy as np
import pandas as pd

from groovelake.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    SIGN,
    CharacterTable,
    TextChunk,
    mix_hashes,
    window_hashes,
)

WORD, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = {NUMBER: "<NUMBER>", UNIT: "<UNIT>", NAME: "<NAME>"}

# English lexicons: number words, words treated as units after a number, and words never treated as names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre milliliter gallon cup second sec
    minute min hour hr h day week month year mph kph degree percent cent dollar euro yen usd eur gbp watt volt kb mb gb
""".split()
COMMON_WORDS = """
    a an the this that these those there he she it they we you his her its their our your my how what when where which
    who why if then and but or so as at after before by for from in of on to with each every all is are was were do does
    did can will find calculate compute given suppose let
""".split()
# Unicode blocks of scripts written without spaces, keyed by letters per word: 1 for Han and Yi, 2 for kana and
# Bopomofo, and 3 for Thai, Lao, Myanmar, Khmer and the Tai scripts.
UNSPACED_BLOCKS = {
    1: [(0x3000, 0x303F), (0x3400, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
    2: [(0x3040, 0x312F), (0x31A0, 0x31FF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F)],
    3: [
        (0x0E00, 0x0EFF),
        (0x1000, 0x109F),
        (0x1780, 0x17FF),
        (0x1950, 0x1AAF),
        (0xA9E0, 0xA9FF),
        (0xAA60, 0xAADF),
    ],
}
# Weight of a full word. Using the LCM keeps per-letter weights integral.
WORD_WEIGHT = lcm(*UNSPACED_BLOCKS)


class Tokens(NamedTuple):
    """Parallel arrays of each token's lowercase hash, kind, source text index, span in that text, and weight."""

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weights: np.ndarray


class Windows(NamedTuple):
    """Hashes of all fixed-width sliding windows over a token chunk, with names treated as either slots or words.

    Window `i` starts at token `i` of the chunk, which is token `first + i` across all texts. `keys` holds the template
    hashes, `exact` the hashes of the token values, and `words` the number of non-slot tokens in each window.
    """

    tokens: Tokens
    first: int
    width: int
    keys: np.ndarray
    exact: np.ndarray
    words: np.ndarray

    @property
    def dense(self) -> np.ndarray:
        """Mask of windows with so many slots that the template alone would match unrelated text."""
        return 2 * self.words < self.width

    def within_texts(self, indices: np.ndarray) -> np.ndarray:
        """Filter window indices to those that do not cross a text boundary."""
        return indices[
            self.tokens.owners[indices] == self.tokens.owners[indices + self.width - 1]
        ]

    def slots(
        self, indices: np.ndarray, is_exact: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each selected window's slot count (zero if `is_exact`) and the slots' kinds, values and offsets."""
        positions = indices[:, None] + np.arange(self.width)
        is_slot = (self.tokens.kinds[positions] != WORD) & ~is_exact[:, None]
        slots = positions[is_slot]
        return (
            is_slot.sum(axis=1),
            self.tokens.kinds[slots],
            self.tokens.values[slots],
            np.nonzero(is_slot)[1],
        )


class TemplateTokenizer:
    """Splits texts into tokens and classifies them. Use one instance per task.

    Tokens are runs of letters, numerals such as 1,200.50, and currency, percent and degree signs; case and all other
    characters are ignored. Numerals and `NUMBER_WORDS` are numbers. The signs are units, as are `UNIT_WORDS` and
    their plurals after a number. An uppercase letter followed by a lowercase one starts a name, except in
    `COMMON_WORDS`. In `UNSPACED_BLOCKS` a run of letters is a whole clause, so each letter becomes its own token and
    may count as a fraction of a word.
    """

    def __init__(self):
        self._alphabet = CharacterTable()
        self._letters_per_word = np.zeros(sys.maxunicode + 1, np.int8)
        for letters_per_word, blocks in UNSPACED_BLOCKS.items():
            for first, last in blocks:
                self._letters_per_word[first : last + 1] = letters_per_word
        lexicon = {
            **dict.fromkeys(COMMON_WORDS, WORD),
            **dict.fromkeys([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)], UNIT),
            **dict.fromkeys(NUMBER_WORDS, NUMBER),
        }
        (chunk,) = self._alphabet.runs([" ".join(lexicon)])
        self._listed = pd.Index(
            self._alphabet.hash_spans(
                chunk.points, *_find_token_spans(chunk, self._unspaced(chunk))
            )
        )
        # The last entry is the fallback (index -1): an out-of-vocabulary word may be a name.
        self._listed_kinds = np.array([*lexicon.values(), NAME], np.int8)

    def render(self, text: str) -> str:
        """Return the human-readable template of a text."""
        rendered_tokens = [
            PLACEHOLDERS.get(kind) or text[start:end].lower()
            for tokens in self._stretches([text])
            for kind, start, end in zip(tokens.kinds, tokens.starts, tokens.ends)
        ]
        return " ".join(rendered_tokens)

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        return sum(
            np.bincount(tokens.owners, minlength=len(texts))
            for tokens in self._stretches(texts)
        )

    def count_words(self, texts: Sequence[str]) -> np.ndarray:
        """Return the weighted word count of each text, rounded down."""
        weights = sum(
            np.bincount(tokens.owners, tokens.weights, len(texts))
            for tokens in self._stretches(texts)
        )
        return weights.astype(np.int64) // WORD_WEIGHT

    def windows(self, texts: Sequence[str], widths: Sequence[int]) -> Iterator[Windows]:
        """Yield all sliding windows of the given widths in bounded chunks. Narrower windows may be yielded twice.

        Each window has two variants, with names as slots and as plain words, because names cannot be detected in an
        all-uppercase or all-lowercase copy.
        """
        overlap, offset = None, 0
        for tokens in self._stretches(texts):
            if overlap:
                tokens = Tokens(*map(np.concatenate, zip(overlap, tokens)))
            names_as_words = tokens._replace(
                kinds=tokens.kinds * (tokens.kinds != NAME)
            )
            for width in widths:
                exact_hashes = window_hashes(tokens.values, width)
                yield from (
                    _build_windows(variant, offset, width, exact_hashes)
                    for variant in (tokens, names_as_words)
                )
            consumed = max(len(tokens.values) - max(widths) + 1, 0)
            overlap, offset = (
                Tokens(*(column[consumed:] for column in tokens)),
                offset + consumed,
            )

    def _stretches(self, texts: Sequence[str]) -> Iterator[Tokens]:
        trailing_number_owner = None
        for chunk in self._alphabet.runs(texts):
            tokens = self._tokens(chunk, trailing_number_owner)
            if len(tokens.kinds):
                trailing_number_owner = (
                    tokens.owners[-1] if tokens.kinds[-1] == NUMBER else None
                )
            yield tokens

    def _unspaced(self, chunk: TextChunk) -> np.ndarray:
        """Return the letters-per-word value for each letter in `UNSPACED_BLOCKS`, and zero for other characters."""
        return self._letters_per_word.take(chunk.points) * (chunk.kinds == LETTER)

    def _tokens(self, chunk: TextChunk, trailing_number_owner: int | None) -> Tokens:
        letters_per_word = self._unspaced(chunk)
        starts, ends = _find_token_spans(chunk, letters_per_word)
        hashes = self._alphabet.hash_spans(
            self._alphabet.fold(chunk.points), starts, ends
        )
        initials = chunk.kinds[starts]
        lexicon_kinds = self._listed_kinds[self._listed.get_indexer(hashes)]
        piece_indices = chunk.piece_at(starts)
        is_number = (initials == DIGIT) | (lexicon_kinds == NUMBER)
        owners = chunk.owners[piece_indices]
        follows_number = np.concatenate(
            [
                owners[:1] == trailing_number_owner,
                is_number[:-1] & (owners[1:] == owners[:-1]),
            ]
        )

        kinds = np.full(len(starts), WORD, np.int8)
        kinds[
            (lexicon_kinds != WORD)
            & (initials == CAPITAL)
            & (chunk.kinds[starts + 1] == LETTER)
            & (ends > starts + 1)
        ] = NAME
        kinds[(initials == SIGN) | ((lexicon_kinds == UNIT) & follows_number)] = UNIT
        kinds[is_number] = NUMBER
        shift = (chunk.offsets - chunk.starts - 1)[piece_indices]
        weights = WORD_WEIGHT // np.maximum(letters_per_word[starts], 1)
        return Tokens(hashes, kinds, owners, starts + shift, ends + shift, weights)


def _find_token_spans(
    chunk: TextChunk, letters_per_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    char_classes = np.minimum(chunk.kinds, LETTER) * (chunk.kinds >= SIGN)
    between_digits = (
        np.flatnonzero((char_classes[:-2] == DIGIT) & (char_classes[2:] == DIGIT)) + 1
    )
    char_classes[
        between_digits[np.isin(chunk.points[between_digits], [ord("."), ord(",")])]
    ] = DIGIT
    is_unspaced = letters_per_word > 0
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | is_unspaced[1:] | is_unspaced[:-1]
        )
        + 1
    )
    token_indices = np.flatnonzero(char_classes[boundaries])
    return boundaries[token_indices], boundaries[token_indices + 1]


def _build_windows(
    tokens: Tokens, offset: int, width: int, exact_hashes: np.ndarray
) -> Windows:
    is_slot = tokens.kinds != WORD
    template_hashes = window_hashes(
        np.where(is_slot, mix_hashes(tokens.kinds.astype(np.uint64)), tokens.values),
        width,
    )
    word_cumsum = np.concatenate([[0], np.cumsum(~is_slot)])
    return Windows(
        tokens,
        offset,
        width,
        template_hashes,
        exact_hashes,
        word_cumsum[width:] - word_cumsum[: len(exact_hashes)],
    )
