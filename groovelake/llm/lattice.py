"""Subword lattices for summing over all segmentations of a word in log space (Kudo, 2018)."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise
from math import exp, log1p
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

WORD_START_MARKER = b" "
# Log-probability of an out-of-vocabulary or unscored byte, relative to the least likely piece.
FALLBACK_LOG_PROB = -3.0
# SentencePiece marks unscored pieces with a sentinel value far below this.
UNSCORED_LOG_PROB = -1e8
# Longer words are processed individually, as they are too rare to amortise a vectorised NumPy step per byte.
LONG_WORD_BYTES = 1 << 12
STRETCH_BYTES = 1 << 15

# The source node, target node and piece id of each arc.
Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Pieces:
    """Subword pieces as UTF-8 bytes, with their natural log-probabilities. Word-initial pieces start with a space."""

    texts: list[bytes]
    scores: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "Pieces":
        """Normalise the pieces' log-scores, adding single-byte fallbacks so that every word has a segmentation."""
        encoded = {
            piece.replace("▁", " ").encode(): score for piece, score in scores.items()
        }
        word_pieces = {
            piece: score
            for piece, score in encoded.items()
            if piece and WORD_START_MARKER not in piece[1:]
        }
        fallback_score = min(word_pieces.values(), default=0) + FALLBACK_LOG_PROB
        vocabulary = {
            bytes([byte]): fallback_score for byte in range(256)
        } | word_pieces
        log_scores = np.array(list(vocabulary.values()))
        return cls(list(vocabulary), log_scores - np.logaddexp.reduce(log_scores))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Pieces":
        """Load the scored, non-special pieces of a SentencePiece model. Only the driver needs the file.

        A unigram model's scores are already log-probabilities. A BPE model's scores are negated merge ranks, all
        integers, and are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if model.get_score(i) > UNSCORED_LOG_PROB
            and not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(-scores)
        return cls.from_scores(dict(zip(map(model.id_to_piece, ids), scores)))

    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition key (parent * 256 + byte) and piece id, or -1, of each node except the root, node 0."""
        transitions, node_pieces = {}, {}
        for piece_id, text in enumerate(self.texts):
            node = 0
            for byte in text:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_pieces[node] = piece_id
        return np.array(list(transitions)), np.array(
            [node_pieces.get(node, -1) for node in transitions.values()], np.int32
        )


class Lattice:
    """Lattices for a batch of words, with a node at every byte boundary and an arc for every matching piece."""

    def __init__(
        self, words: pa.BinaryArray, transitions: pd.Index, node_pieces: np.ndarray
    ):
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        self._long = {
            i: LongWordLattice(words[i].as_py(), transitions, node_pieces)
            for i in np.flatnonzero(is_long).tolist()
        }
        self._is_short = ~is_long
        words = words.filter(self._is_short)

        # Each word ends with a sentinel space, which no piece can consume and which represents its final node.
        data = np.frombuffer(
            b"".join(
                WORD_START_MARKER + word + WORD_START_MARKER
                for word in words.to_pylist()
            ),
            np.uint8,
        )
        self.sizes = pc.binary_length(words).to_numpy() + 2
        self.lasts = np.cumsum(self.sizes) - 1
        self.firsts = self.lasts + 1 - self.sizes
        non_final_nodes = np.delete(np.arange(len(data), dtype=np.int32), self.lasts)
        sources, targets, pieces = _find_arcs(
            data, non_final_nodes, transitions, node_pieces
        )

        # Arcs that start at the same depth within their words are independent, so they are processed in one step.
        depths = np.arange(len(data)) - np.repeat(self.firsts, self.sizes)
        depths = depths.astype(np.min_scalar_type(self.sizes.max(initial=0)))
        order = np.argsort(depths[sources], kind="stable")
        self.sources = sources[order]
        self.targets = targets[order]
        self.pieces = pieces[order]
        self._bounds = np.concatenate([[0], np.cumsum(np.bincount(depths[sources]))])

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability over all segmentations."""
        log_probs = np.empty(len(self._is_short))
        log_probs[self._is_short] = self._forward(scores[self.pieces])[self.lasts]
        log_probs[~self._is_short] = [
            lattice.forward(scores)[-1] for lattice in self._long.values()
        ]
        return log_probs

    def expected_uses(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by `word_counts`."""
        weights = scores[self.pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            self.lasts, self.targets, self.sources, weights, self._bounds[::-1]
        )
        forward += np.repeat(
            np.log(word_counts[self._is_short]) - forward[self.lasts], self.sizes
        )
        counts = np.bincount(
            self.pieces,
            np.exp(forward[self.sources] + weights + backward[self.targets]),
            len(scores),
        )
        return counts + sum(
            word_counts[i] * lattice.expected_uses(scores)
            for i, lattice in self._long.items()
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self.firsts, self.sources, self.targets, weights, self._bounds
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths to it from its word's start node."""
        log_probs = np.full(self.sizes.sum(), -np.inf)
        log_probs[start_nodes] = 0
        for level_bounds in pairwise(bounds):
            level = slice(*sorted(level_bounds))
            np.logaddexp.at(
                log_probs, targets[level], log_probs[sources[level]] + weights[level]
            )
        return log_probs


class LongWordLattice:
    """Lattice for a single word of any length. Only one chunk's arcs are held in memory at a time."""

    def __init__(self, word: bytes, transitions: pd.Index, node_pieces: np.ndarray):
        self._data = np.frombuffer(
            WORD_START_MARKER + word + WORD_START_MARKER, np.uint8
        )
        self._trie = (transitions, node_pieces)
        self._starts = range(0, len(self._data) - 1, STRETCH_BYTES)

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the log of the total probability of all segmentations ending at that node."""
        log_probs = np.full(len(self._data), -np.inf)
        log_probs[0] = 0
        for sources, targets, pieces in map(self._stretch, self._starts):
            _propagate_log_probs(log_probs, sources, targets, scores[pieces])
        return log_probs

    def expected_uses(self, scores: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations."""
        forward = self.forward(scores)
        backward = np.full(len(self._data), -np.inf)
        counts = np.zeros(len(scores))
        backward[-1] = -forward[-1]
        for sources, targets, pieces in map(self._stretch, reversed(self._starts)):
            weights = scores[pieces]
            _propagate_log_probs(backward, targets[::-1], sources[::-1], weights[::-1])
            counts += np.bincount(
                pieces,
                np.exp(forward[sources] + weights + backward[targets]),
                len(scores),
            )
        return counts

    def _stretch(self, start: int) -> Arcs:
        nodes = np.arange(start, min(start + STRETCH_BYTES, len(self._data) - 1))
        sources, targets, pieces = _find_arcs(self._data, nodes, *self._trie)
        order = np.argsort(sources, kind="stable")
        return sources[order], targets[order], pieces[order]


def _find_arcs(
    data: np.ndarray,
    sources: np.ndarray,
    transitions: pd.Index,
    node_pieces: np.ndarray,
) -> Arcs:
    """Find the outgoing arcs of all `sources` with a vectorised trie traversal."""
    trie_nodes = np.zeros(len(sources), np.int64)
    arcs = []
    for length in count(1):
        indices = transitions.get_indexer(
            trie_nodes << 8 | data[sources + (length - 1)]
        )
        sources = sources[indices >= 0]
        indices = indices[indices >= 0]
        pieces = node_pieces[indices]
        trie_nodes = indices + 1
        arcs.append(
            (sources[pieces >= 0], sources[pieces >= 0] + length, pieces[pieces >= 0])
        )
        if not len(sources):
            return tuple(map(np.concatenate, zip(*arcs)))


def _propagate_log_probs(
    log_probs: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate each arc's contribution into its target node in place, using log-sum-exp."""
    view = memoryview(log_probs)
    for source, target, weight in zip(
        sources.tolist(), targets.tolist(), weights.tolist()
    ):
        new, old = view[source] + weight, view[target]
        view[target] = (
            new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        )
