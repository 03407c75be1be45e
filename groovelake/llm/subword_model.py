"""A text classifier on averaged embeddings of hashed words and character n-grams (Joulin et al., 2017).

Spark takes a bounded sample of the labelled texts and converts it to bags of features. NumPy fits the embeddings and a
linear softmax layer to those bags by stochastic gradient descent. The fixed-size model is then broadcast to score any
number of texts without truncation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import (
    Columns,
    add_columns,
    build_list_array,
    sliced,
    sanitize_text_column,
)
from groovelake.llm.characters import (
    SPACE,
    CharacterTable,
    TextChunk,
    find_true_spans,
    window_hashes,
)
from groovelake.runtime import materialize

NO_FEATURE, REPEATED = 0, 1
# The 32-bit FNV prime and the Fibonacci hashing multiplier.
STEP = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
MAX_CLASSES = 4096
SAMPLE_TASKS = 8
# The output layer is shared by all examples, so it uses a lower learning rate than the embeddings.
OUTPUT_LEARNING_RATE = 0.02

# A text's distinct feature buckets and their counts.
FeatureBag = tuple[np.ndarray, np.ndarray]


class CarryoverState:
    """State carried between chunks of a split text: its last few words and an 8-byte hash per distinct phrase."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        """Reset the state for a new text."""
        self.words, self._phrases = np.zeros(0, np.uint64), []

    def has(self, phrases: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the phrase hashes that have already been added."""
        seen = np.zeros(len(phrases), bool)
        for sorted_hashes in self._phrases:
            seen |= (
                sorted_hashes.take(sorted_hashes.searchsorted(phrases), mode="clip")
                == phrases
            )
        return seen

    def add(self, phrases: np.ndarray) -> None:
        """Add phrase hashes, merging sorted arrays of similar size to keep the array count low for long texts."""
        if len(phrases):
            while self._phrases and len(self._phrases[-1]) <= 2 * len(phrases):
                phrases = np.concatenate([self._phrases.pop(), phrases])
            self._phrases.append(np.sort(phrases))


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings for words, their character n-grams (with word boundaries) and optional word bigrams.

    If `repeat_words` is set, any bigram that ends a phrase of that many words seen earlier in the text maps to the
    shared `REPEATED` bucket. Averaged embeddings could not otherwise capture repetition.
    """

    char_ngrams: tuple[int, ...]
    fold_case: bool = False
    word_pairs: bool = False
    repeat_words: int = 0
    bucket_bits: int = 18

    def buckets(
        self, texts: Sequence[str], char_table: CharacterTable
    ) -> Iterator[tuple[TextChunk, np.ndarray]]:
        """Yield each text chunk with its feature bucket matrix: one column per position, padded with `NO_FEATURE`."""
        state = CarryoverState()
        for chunk in char_table.runs(texts):
            if not chunk.offsets[0]:
                state.forget()
            yield chunk, self._run_buckets(chunk, char_table, state)

    def _run_buckets(
        self, chunk: TextChunk, char_table: CharacterTable, state: CarryoverState
    ) -> np.ndarray:
        in_word = chunk.kinds != SPACE
        code_points = (
            char_table.fold(chunk.points) if self.fold_case else chunk.points
        ) * in_word
        buckets = np.zeros((len(self.char_ngrams) + 1, len(code_points)), np.intp)

        hashes = code_points + np.uint32(1)
        valid = in_word
        for length in range(1, max(self.char_ngrams) + 1):
            if length > 1:
                hashes = hashes[:-1] * STEP + code_points[length - 1 :]
                # Only the first and last character of an n-gram may be a word boundary.
                valid = (
                    in_word[:-1] | in_word[1:]
                    if length == 2
                    else valid[:-1] & in_word[length - 2 : -1]
                )
            if length in self.char_ngrams:
                row = buckets[self.char_ngrams.index(length)]
                row[: len(hashes)] = (hashes * SPREAD >> 32 - self.bucket_bits) * valid

        starts, ends = find_true_spans(in_word)
        words = char_table.hash_spans(code_points, starts, ends)
        text_ids = chunk.owners[chunk.piece_at(starts)]
        buckets[-1, starts] = words >> 64 - self.bucket_bits

        # Only a chunk's first text can be a continuation. Its carried words end at the leading space, cleared below.
        n_carried = len(state.words)
        words = np.concatenate([state.words, words])
        ends = np.concatenate([np.zeros(n_carried, np.intp), ends])
        text_ids = np.concatenate([np.full(n_carried, chunk.owners[0]), text_ids])
        in_last_text = text_ids == chunk.owners[-1]
        if self.word_pairs:
            buckets[-1, ends[1:]] = (
                window_hashes(words, 2) >> 64 - self.bucket_bits
            ) * (text_ids[1:] == text_ids[:-1])
        if self.repeat_words:
            phrases = window_hashes(
                words + text_ids.astype(np.uint64), self.repeat_words
            )
            is_repeated = pd.Index(phrases).duplicated() | state.has(phrases)
            buckets[-1, ends[self.repeat_words - 1 :][is_repeated]] = REPEATED
            if chunk.owners[-1] != chunk.owners[0]:
                state.forget()
            state.add(phrases[in_last_text[: len(phrases)] & ~is_repeated])
        buckets[-1, 0] = NO_FEATURE
        state.words = words[in_last_text][-max(self.repeat_words - 1, 1) :]
        return buckets

    def bag(self, text: str, char_table: CharacterTable) -> FeatureBag:
        """Return the bag of features for a full text."""
        chunk_bags = [
            np.unique(buckets, return_counts=True)
            for _, buckets in self.buckets([text], char_table)
        ]
        buckets, counts = map(np.concatenate, zip(*chunk_bags))
        if len(chunk_bags) > 1:
            buckets, inverse = np.unique(buckets, return_inverse=True)
            counts = np.bincount(inverse, counts)
        is_feature = buckets != NO_FEATURE
        return buckets[is_feature].astype(np.int32), counts[is_feature].astype(
            np.float32
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at `max_examples` full texts and `max_characters` in total."""

    max_examples: int = 6000
    max_characters: int = 12_000_000
    dimensions: int = 16
    epochs: int = 4
    min_steps: int = 5000
    learning_rate: float = 0.5
    seed: int = 7


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per feature bucket, and a linear layer that maps the mean embedding to class logits."""

    features: FeatureConfig
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, bag: FeatureBag) -> np.ndarray:
        """Return the logits for one text, which equal the bias if it has no features."""
        buckets, counts = bag
        return (
            counts @ self.embeddings[buckets] @ self.weights / max(counts.sum(), 1)
            + self.bias
        )

    def apply(
        self,
        docs: DataFrame,
        text_col: str,
        schema: str,
        predict: Callable[[pa.Array, np.ndarray, np.ndarray], Columns],
    ) -> DataFrame:
        """Add the columns that `predict` computes from the texts, their logits and their feature counts."""
        features, embeddings, weights, bias = (
            self.features,
            self.embeddings,
            self.weights,
            self.bias,
        )
        if len(bias) < len(weights):
            # Averaging commutes with the linear layer, so project first when there are fewer classes than dimensions.
            embeddings, weights = embeddings @ weights, np.eye(len(bias))
        embeddings_bc = docs.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(embeddings.T)
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
            char_table = CharacterTable()
            columns = embeddings_bc.value
            for texts in sliced(batches):
                sums = np.zeros((len(columns), len(texts)))
                n_features = np.zeros(len(texts))
                for chunk, buckets in features.buckets(texts.to_pylist(), char_table):
                    _accumulate_per_text(
                        n_features,
                        chunk,
                        (buckets != NO_FEATURE).sum(axis=0, dtype=np.uint8),
                    )
                    for total, column in zip(sums, columns):
                        _accumulate_per_text(
                            total, chunk, column.take(buckets).sum(axis=0)
                        )
                yield predict(
                    texts,
                    (sums / np.maximum(n_features, 1)).T @ weights + bias,
                    n_features,
                )

        return add_columns(docs, sanitize_text_column(text_col), schema, score_batches)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sample_candidates(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Take a stratified sample of about `max_examples` rows, as balanced by `label` as the class sizes allow.

    The added `draw` column is a row's pseudo-random position within its class, derived from the hash of its `id`.
    """
    counts = labelled.groupBy("label").count()
    class_sizes = counts.limit(MAX_CLASSES + 1).toArrow()
    if class_sizes.num_rows > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    remaining, quota = max_examples, max_examples
    for i, size in enumerate(sorted(class_sizes["count"].to_pylist())):
        quota = remaining / (class_sizes.num_rows - i)
        remaining -= min(size, quota)
    uniform = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    lookup = F.broadcast(
        labelled.sparkSession.createDataFrame(class_sizes, counts.schema)
    )
    return (
        labelled.join(lookup, "label")
        .withColumn("draw", uniform * F.col("count"))
        .where(F.col("draw") < quota)
    )


def take_bounded_sample(candidates: DataFrame, training: TrainingConfig) -> DataFrame:
    """Select distinct (`text`, `label`) pairs in `draw` order, within the size limits of `training`."""
    examples = materialize(
        candidates.groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
        .withColumns({"key": F.xxhash64("text", "label"), "size": F.length("text")})
    )
    selected_keys = []
    remaining_chars = training.max_characters
    for key, size in (
        examples.orderBy("draw", "key")
        .select("key", "size")
        .limit(training.max_examples)
        .collect()
    ):
        if size <= remaining_chars:
            selected_keys.append(key)
            remaining_chars -= size
    spark = candidates.sparkSession
    keys = spark.createDataFrame(pa.table({"key": pa.array(selected_keys, pa.int64())}))
    sample = examples.join(F.broadcast(keys), "key", "left_semi").select(
        "key", "text", "label"
    )
    return sample.repartition(SAMPLE_TASKS, "key")


def collect_feature_bags(
    sample: DataFrame, features: FeatureConfig
) -> tuple[list[FeatureBag], list[dict]]:
    """Featurize each `text` of a bounded sample on the executors, then collect the bags and the remaining columns.

    Results are sorted by `key`, so training does not depend on how the sample was partitioned.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        char_table = CharacterTable()
        for texts in sliced(batches):
            bags = [features.bag(text, char_table) for text in texts.to_pylist()]
            yield [
                build_list_array(
                    [len(array) for array in arrays], np.concatenate(arrays)
                )
                for arrays in zip(*bags)
            ]

    featurized = add_columns(
        sample,
        sanitize_text_column("text"),
        "buckets array<int>, counts array<float>",
        featurize,
    )
    table = featurized.drop("text").toArrow()
    bags = [
        (ids.values.to_numpy(), counts.values.to_numpy())
        for ids, counts in zip(table["buckets"], table["counts"])
    ]
    rows = table.drop_columns(["buckets", "counts"]).to_pylist()
    order = sorted(range(len(rows)), key=lambda i: rows[i]["key"])
    return [bags[i] for i in order], [rows[i] for i in order]


def fit(
    bags: Sequence[FeatureBag],
    targets: Sequence[int],
    n_classes: int,
    features: FeatureConfig,
    training: TrainingConfig,
) -> SubwordModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

    Embeddings are initialised to zero, so features unseen in training contribute no signal.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << features.bucket_bits, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, n_classes)
    ).astype(np.float32)
    bias = np.zeros(n_classes, np.float32)

    epochs = max(training.epochs, ceil(training.min_steps / len(bags))) if bags else 0
    order = [
        index for _ in range(epochs) for index in rng.permutation(len(bags)).tolist()
    ]
    for step, index in enumerate(order):
        lr = training.learning_rate * (1 - step / len(order))
        buckets, counts = bags[index]
        freqs = counts / max(counts.sum(), 1)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        logit_grad = softmax(mean_embedding @ weights + bias)
        logit_grad[targets[index]] -= 1
        if len(buckets):
            # Scale the update so that the step size of the mean embedding is independent of text length.
            embeddings[buckets] = vectors - np.outer(
                freqs * (lr / (freqs @ freqs)), weights @ logit_grad
            )
        weights -= OUTPUT_LEARNING_RATE * lr * np.outer(mean_embedding, logit_grad)
        bias -= OUTPUT_LEARNING_RATE * lr * logit_grad
    return SubwordModel(features, embeddings, weights, bias)


def _accumulate_per_text(
    totals: np.ndarray, chunk: TextChunk, values: np.ndarray
) -> None:
    np.add.at(
        totals, chunk.owners, np.add.reduceat(values.astype(np.float64), chunk.starts)
    )
