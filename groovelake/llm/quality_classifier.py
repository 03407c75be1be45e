"""Text quality scoring with a classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm import subword_model
from groovelake.llm.batches import Columns, sanitize_text_column
from groovelake.llm.subword_model import (
    FeatureConfig,
    SubwordModel,
    TrainingConfig,
    softmax,
)

# Preserve case, since all-caps text is a signal of low quality.
FEATURES = FeatureConfig(char_ngrams=(2, 3, 4), word_pairs=True, repeat_words=3)
TRAINING = TrainingConfig()
QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: TrainingConfig = TRAINING,
) -> SubwordModel:
    """Train on a sample, bounded by `training`, of the documents labelled 1 (high quality) or 0 (low quality).

    The labels are sampled and broadcast, so the corpus is read once and never shuffled. Labels that are null, have
    another value, or match no document are ignored. Duplicate labels count once, conflicting labels both count, and
    a null text is treated as empty. With no training examples, the model scores every text 0.5.
    """
    typed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    valid_labels = typed_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = subword_model.sample_candidates(
        valid_labels, training.max_examples
    ).distinct()
    lookup = F.broadcast(
        sampled_labels.orderBy("draw", "id", "label").limit(training.max_examples)
    )
    candidates = docs.select(
        F.col(id_col).alias("id"), sanitize_text_column(text_col).alias("text")
    ).join(lookup, "id")
    bags, rows = subword_model.collect_feature_bags(
        subword_model.take_bounded_sample(candidates, training), FEATURES
    )
    return subword_model.fit(
        bags, [int(row["label"]) for row in rows], 2, FEATURES, training
    )


def score_quality(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted` (1 if >= `threshold`, else 0).

    A null or blank text has no features and is scored from the model's bias alone. Rows are scored independently,
    without a shuffle. Existing `score` and `predicted` columns are replaced.
    """

    def predict(texts: pa.Array, logits: np.ndarray, n_features: np.ndarray) -> Columns:
        score = softmax(logits)[:, 1]
        return score, (score >= threshold).astype(np.int32)

    return model.apply(docs, text_col, "score double, predicted int", predict)


def drop_low_quality_documents(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_quality` classifies as high quality, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_quality(rows, model, "text", threshold)
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )
