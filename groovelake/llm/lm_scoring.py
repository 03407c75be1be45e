"""Document likelihood under a unigram subword model, marginalised over all segmentations.

Subword pieces never cross word boundaries, so a text's marginal probability is the product of its word probabilities.
Each distinct word's lattice is therefore evaluated once, in a distributed word table that grows with the corpus. The
small set of frequent words is broadcast; the remaining words, which are too rare to cause skew, are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import (
    Columns,
    add_columns,
    build_list_array,
    map_batches,
    slices,
    sanitize_text_column,
)
from groovelake.llm.lattice import Lattice, Pieces
from groovelake.runtime import materialize

# A word is frequent if it accounts for at least 1/N of all occurrences, so there are at most N frequent words.
MAX_FREQUENT_WORDS = 1 << 21
MAX_FREQUENT_WORD_BYTES = 32
TEXT_SLICE_BYTES = 1 << 21
LATTICE_SLICE_BYTES = 1 << 17
WORD_COUNT_BATCH_SIZE = 1 << 20
# Per-word metrics that are summed per text. Both the word table and the partial sums have these columns.
MEASURES = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class AdaptationConfig:
    """Settings for fitting the vocabulary scores to the training texts. The set of pieces is fixed.

    Each round is one expectation-maximisation step over all training words. The original scores act as a prior worth
    `prior_pieces` observed pieces. With zero rounds they are used unchanged.
    """

    rounds: int = 2
    prior_pieces: float = 10_000


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    train_filter: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    smoothing: float = 0.1,
    adaptation: AdaptationConfig = AdaptationConfig(),
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score every input row, training on the rows that match `train_filter` and marking the rest `held_out`.

    Texts are lower-cased (A-Z only), split on ASCII whitespace and given one end-of-sequence (EOS) token. `score` is
    the log10 probability summed over all segmentations into `pieces`. `base_score` is a baseline from a whole-word
    unigram model with additive `smoothing`. `n_known` is how many of the `n_tokens` occur among the `train_tokens`.

    A null text is treated as empty and has only the EOS token. Rows where `train_filter` is null are held out.
    Duplicate rows are each counted in training and scored, ids may be null, and other columns are ignored. Without
    training rows, the original vocabulary scores are used.
    """
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        (~is_train).alias("held_out"),
        sanitize_text_column(text_col).alias("text"),
    )
    word_counts = materialize(count_words(texts))
    n_eos = texts.where(~F.col("held_out")).count()
    totals = word_counts.agg(
        F.sum("count"), F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    n_words, n_train_words, vocab_size = (value or 0 for value in totals)
    piece_scores, eos_score = adapt_scores(word_counts, pieces, n_eos, adaptation)

    def compute_base_score(count: Column) -> Column:
        return F.log10(
            (count + smoothing)
            / (n_train_words + n_eos + smoothing * (vocab_size + (n_eos > 0) + 1))
        )

    is_frequent = (F.col("count") >= n_words / frequent_words) & (
        F.length("word") <= MAX_FREQUENT_WORD_BYTES
    )
    word_scores = materialize(
        score_words(word_counts, pieces, piece_scores).select(
            "word",
            is_frequent.alias("frequent"),
            (F.col("trained") > 0).cast("double").alias("n_known"),
            compute_base_score(F.col("trained")).alias("base_score"),
            "score",
        )
    )
    return _sum_over_words(texts, word_scores).select(
        F.col("id").alias(id_col),
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_eos > 0)).cast("bigint").alias("n_known"),
        F.lit(n_train_words + n_eos).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + compute_base_score(F.lit(n_eos))).alias("base_score"),
        (F.col("score") + eos_score / log(10)).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct `word` as bytes, with its total `count` and its count in training texts (`trained`)."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = grouped.aggregate([("count", "sum"), ("trained", "sum")]).select(
            ["word", "count_sum", "trained_sum"]
        )
        return [column.combine_chunks() for column in totals]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in _slice_batches(batches, "text", TEXT_SLICE_BYTES):
            words, word_indices, text_indices = _split_words(chunk["text"])
            train_indices = word_indices[
                ~chunk["held_out"].to_numpy(zero_copy_only=False)[text_indices]
            ]
            counts = [
                np.bincount(indices, minlength=len(words))
                for indices in (word_indices, train_indices)
            ]
            buffer.append(pa.table([words, *counts], ["word", "count", "trained"]))
            if sum(map(len, buffer)) >= WORD_COUNT_BATCH_SIZE:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        texts.drop("id"), "word binary, count bigint, trained bigint", count_partition
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("trained").alias("trained")
    )


def adapt_scores(
    counts: DataFrame, pieces: Pieces, n_eos: int, adaptation: AdaptationConfig
) -> tuple[np.ndarray, float]:
    """Fit the natural log-probabilities of the pieces and the EOS token. The probabilities jointly sum to one."""
    sc = counts.sparkSession.sparkContext
    trie = pieces.trie()
    prior = adaptation.prior_pieces * np.exp(pieces.scores)
    piece_counts = np.append(prior, 1)
    for _ in range(adaptation.rounds):
        model_bc = sc.broadcast((*trie, np.log(piece_counts[:-1] / piece_counts.sum())))

        def e_step(
            batches: Iterator[pa.RecordBatch], model_bc=model_bc
        ) -> Iterator[Columns]:
            edges, piece_ids, scores = model_bc.value
            edges = pd.Index(edges)
            expected = np.zeros(len(scores))
            for chunk in _slice_batches(batches, "word", LATTICE_SLICE_BYTES):
                expected += Lattice(chunk["word"], edges, piece_ids).expected_uses(
                    scores, chunk["trained"].to_numpy()
                )
            yield np.flatnonzero(expected), expected[expected > 0]

        partials = map_batches(
            counts.where("trained > 0").select("word", "trained"),
            "piece int, uses double",
            e_step,
        )
        totals = partials.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = np.append(prior, 1 + n_eos)
        piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    scores = np.log(piece_counts / piece_counts.sum())
    return scores[:-1], float(scores[-1])


def score_words(
    words: DataFrame, pieces: Pieces, piece_scores: np.ndarray
) -> DataFrame:
    """Add `score`, the log10 probability of each `word`, computed with the forward algorithm over its lattice."""
    model_bc = words.sparkSession.sparkContext.broadcast((*pieces.trie(), piece_scores))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        edges, piece_ids, scores = model_bc.value
        edges = pd.Index(edges)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices(batch, LATTICE_SLICE_BYTES)
        ):
            yield [Lattice(chunk, edges, piece_ids).log_probabilities(scores) / log(10)]

    return add_columns(words, F.col("word"), "score double", score_batches)


def _sum_over_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return each text's word count and the sum of each of the `MEASURES` over its words."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        words.where("frequent").select("word", *MEASURES).toArrow()
    )

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lookup = frequent_bc.value
        for chunk in _slice_batches(batches, "text", TEXT_SLICE_BYTES):
            vocab, word_indices, text_indices = _split_words(chunk["text"])
            lookup_indices = pc.index_in(vocab, lookup["word"])
            measures = [
                lookup[name].take(lookup_indices).fill_null(0).to_numpy()
                for name in MEASURES
            ]
            rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[word_indices]
            yield (
                chunk["id"],
                chunk["held_out"],
                np.bincount(text_indices, minlength=len(chunk)),
                build_list_array(
                    np.bincount(text_indices[rare], minlength=len(chunk)),
                    vocab.take(word_indices[rare]),
                ),
                *(
                    np.bincount(text_indices, measure[word_indices], len(chunk))
                    for measure in measures
                ),
            )

    measure_fields = ", ".join(f"{name} double" for name in MEASURES)
    schema = f"id bigint, held_out boolean, n_words bigint, rare array<binary>, {measure_fields}"
    # Ids may not be unique, so add a surrogate key and materialize it to keep it stable.
    partials = materialize(
        map_batches(texts, schema, sum_frequent).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_sums = (
        partials.select("row", F.explode("rare").alias("word"))
        .join(words.where(~F.col("frequent")), "word")
        # A text's rare words are spread across all partitions, so map-side aggregation would not shrink the shuffle.
        .repartition("row")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in MEASURES))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in MEASURES
    }
    return partials.join(rare_sums, "row", "left").withColumns(totals)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in slices(batch[column], slice_bytes)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct words, plus the word index and text index of each token."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(non_empty)
    return (
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
    )
