"""Language identification with calibrated confidence scores and rejection of low-confidence predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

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

UNDETERMINED = "und"
FEATURES = FeatureConfig(char_ngrams=(2, 3, 4), fold_case=True)
TRAINING = TrainingConfig(max_examples=3000, max_characters=8_000_000, epochs=2)
# Full documents are nearly always easy to classify, so training and calibration also use excerpts of these lengths.
EXCERPT_WORDS = (1, 2, 4, 12)
CALIBRATION_FOLDS = 5
# Grid search values for calibration.
SHARPNESS = np.geomspace(0.25, 8, 21)
HALF_TRUST = (0, 4, 16, 64, 256)
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling in which a text with `half_trust` features gets half the logit scale of a very long one."""

    sharpness: float = 1.0
    half_trust: float = 0.0
    threshold: float = MIN_THRESHOLD

    def probabilities(
        self, logits: np.ndarray, feature_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated probabilities given each text's logits and feature count."""
        length_weights = feature_counts / np.maximum(
            feature_counts + self.half_trust, 1
        )
        return softmax(logits * (self.sharpness * length_weights)[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration. `languages` follows the order of the classifier's outputs."""

    languages: Sequence[str]
    classifier: SubwordModel
    calibration: Calibration


def calibrate(
    logits: np.ndarray,
    feature_counts: np.ndarray,
    targets: np.ndarray,
    precision: float,
) -> Calibration:
    """Fit temperature scaling on held-out examples, then pick the lowest threshold that achieves `precision`."""
    if not len(targets):
        return Calibration()

    def log_loss(candidate: Calibration) -> float:
        return -np.log(
            candidate.probabilities(logits, feature_counts)[
                np.arange(len(targets)), targets
            ]
            + 1e-12
        ).mean()

    best = min(
        (Calibration(*params) for params in product(SHARPNESS, HALF_TRUST)),
        key=log_loss,
    )
    confidence = best.probabilities(logits, feature_counts).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    num_correct = np.cumsum(logits.argmax(axis=1)[order] == targets[order])
    num_accepted = (
        max(
            np.flatnonzero(num_correct >= precision * np.arange(1, len(order) + 1)),
            default=-1,
        )
        + 1
    )
    threshold = confidence[order[num_accepted]] if num_accepted < len(order) else 0
    return Calibration(
        float(best.sharpness), best.half_trust, max(float(threshold), MIN_THRESHOLD)
    )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    precision: float = 0.99,
    training: TrainingConfig = TRAINING,
) -> LanguageModel:
    """Train on a sample, bounded by `training`, of the texts that contain a letter and have a non-null language.

    Only `text_col` and `lang_col` are read, and duplicate texts count once. A fifth of the sample is held out from
    gradient descent for `calibrate`. If no text qualifies, the model has no languages.
    """
    labelled_df = (
        docs.select(
            sanitize_text_column(text_col).alias("text"),
            F.col(lang_col).cast("string").alias("label"),
        )
        .filter(F.col("label").isNotNull())
        .withColumn("id", F.col("text"))
    )
    candidates_df = subword_model.sample_candidates(
        labelled_df, training.max_examples
    ).filter(F.col("text").rlike(r"\p{L}"))
    sample_df = subword_model.take_bounded_sample(candidates_df, training)
    bags, rows = subword_model.collect_feature_bags(_with_excerpts(sample_df), FEATURES)

    languages = sorted({row["label"] for row in rows})
    targets = np.array([languages.index(row["label"]) for row in rows], int)
    is_held_out = np.array([row["fold"] == 0 for row in rows], bool)
    is_held_out &= np.isin(targets, targets[~is_held_out])
    train_bags, val_bags = (
        [bag for bag, selected in zip(bags, mask) if selected]
        for mask in (~is_held_out, is_held_out)
    )
    classifier = subword_model.fit(
        train_bags, targets[~is_held_out], max(len(languages), 1), FEATURES, training
    )
    logits = np.array([classifier.logits(bag) for bag in val_bags])
    feature_counts = np.array([bag[1].sum() for bag in val_bags])
    return LanguageModel(
        languages,
        classifier,
        calibrate(logits, feature_counts, targets[is_held_out], precision),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's predicted language `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

    A prediction is rejected unless its score exceeds the model's threshold. Ties are broken alphabetically. Texts that
    are null or contain no letters are labelled "und", scored 0 and rejected, as are all texts if the model has no
    languages. Each row is classified from its text alone, without a shuffle, and existing columns with these three
    names are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    calibration = model.calibration

    def predict(
        texts: pa.Array, logits: np.ndarray, feature_counts: np.ndarray
    ) -> Columns:
        is_scorable = np.array(
            [
                len(labels) > 1 and any(map(str.isalpha, text))
                for text in texts.to_pylist()
            ],
            bool,
        )
        probabilities = calibration.probabilities(logits, feature_counts)
        score = probabilities.max(axis=1) * is_scorable
        return (
            labels[np.where(is_scorable, probabilities.argmax(axis=1), -1)],
            score,
            score <= calibration.threshold,
        )

    return model.classifier.apply(
        docs, text_col, "lang_pred string, score double, rejected boolean", predict
    )


def _with_excerpts(sample_df: DataFrame) -> DataFrame:
    """Augment the sample with short excerpts, each assigned to the same `fold` as its source text."""
    words = F.col("words")
    excerpts = [
        F.array_join(
            F.slice(
                words,
                (F.pmod(F.xxhash64("key", F.lit(n)), F.size(words)) + 1).cast("int"),
                n,
            ),
            " ",
        )
        for n in EXCERPT_WORDS
    ]
    return (
        sample_df.withColumn("words", F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        .select(
            "key",
            "label",
            F.posexplode(F.array("text", *excerpts)).alias("part", "text"),
        )
        .select(
            F.xxhash64("key", "part").alias("key"),
            F.pmod("key", CALIBRATION_FOLDS).alias("fold"),
            "label",
            "text",
        )
    )
