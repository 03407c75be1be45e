import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from groovelake.llm import characters, jobs, language_id, quality_classifier
from groovelake.llm.characters import CharacterTable
from groovelake.llm.language_id import (
    calibrate,
    identify_languages,
    train_language_model,
)
from groovelake.llm.quality_classifier import (
    drop_low_quality_documents,
    score_quality,
    train_quality_model,
)
from groovelake.llm.subword_model import (
    REPEATED,
    FeatureConfig,
    TrainingConfig,
    take_bounded_sample,
    sample_candidates,
    fit,
    softmax,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows

# Synthetic languages, each defined by its syllables.
LANGUAGES = {"aa": "ba de ki lo mu", "bb": "sch ä ung ei tz", "cc": "ción ñ os ar ue"}
LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingConfig(min_steps=800)


def test_feature_bag_contains_words_and_character_ngrams():
    char_table = CharacterTable()
    features = FeatureConfig(char_ngrams=(2, 3, 4), fold_case=True)
    buckets, counts = features.bag("ab\n AB", char_table)
    assert counts.tolist() == [2] * len(["ab", "<a", "ab", "b>", "<ab", "ab>", "<ab>"])
    assert buckets.tolist() == features.bag("Ab", char_table)[0].tolist()
    assert not len(features.bag(" \n", char_table)[0])


def test_repeated_phrases_share_one_feature():
    bag = dict(
        zip(*quality_classifier.FEATURES.bag("a b c d a b c d b c", CharacterTable()))
    )
    assert bag[REPEATED] == 2


def test_chunking_long_text_preserves_bigram_and_repetition_features(monkeypatch):
    block = " ".join(f"word{i}" for i in range(30_000))
    text = f"{block} {' ' * 2 * characters.RUN_LENGTH} {block}"
    bag = dict(zip(*quality_classifier.FEATURES.bag(text, CharacterTable())))
    assert bag.get(REPEATED, 0) == pytest.approx(29_998, abs=2)
    monkeypatch.setattr(characters, "RUN_LENGTH", len(text))
    assert bag == dict(zip(*quality_classifier.FEATURES.bag(text, CharacterTable())))


@pytest.mark.parametrize("classes", [2, 20])
def test_batch_scoring_matches_per_document_logits(spark, classes):
    features = quality_classifier.FEATURES
    char_table = CharacterTable()
    texts = [
        *(generate_text(seed, 30) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
    ]
    bags = [features.bag(text or "", char_table) for text in texts]
    model = fit(bags[:20], np.arange(20) % classes, classes, features, FAST_TRAINING)
    scored = model.apply(
        make_df(spark, enumerate(texts)),
        "text",
        "logit double",
        lambda _, logits, __: [logits[:, 1]],
    )
    expected = [model.logits(bag)[1] for bag in bags]
    assert [logit for _, logit in rows_of(scored, "doc_id", "logit")] == pytest.approx(
        expected, abs=1e-3
    )


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    label = (
        F.when(F.col("id") < 20, "rare")
        .when(F.col("id") % 3 == 0, "copied")
        .otherwise("common")
    )
    text = F.when(label == "copied", "always the same").otherwise(F.lpad("id", 10, "x"))
    candidates = sample_candidates(
        spark.range(9000).withColumns({"label": label, "text": text}), 300
    )
    label_counts = dict(
        rows_of(
            take_bounded_sample(candidates, TrainingConfig(max_examples=300))
            .groupBy("label")
            .count()
        )
    )
    assert label_counts == {
        "rare": 20,
        "copied": 1,
        "common": pytest.approx(140, abs=35),
    }
    assert (
        rows_of(
            take_bounded_sample(candidates, TrainingConfig(max_characters=500)).agg(
                F.sum(F.length("text"))
            )
        )[0][0]
        <= 500
    )


def test_calibration_matches_confidence_to_accuracy_and_meets_target_precision():
    rng = np.random.default_rng(5)
    true_logits = rng.normal(size=(6000, 3)) * 3
    sizes = np.full(6000, 1000)
    targets = (softmax(true_logits).cumsum(axis=1) > rng.random((6000, 1))).argmax(
        axis=1
    )
    calibration = calibrate(3 * true_logits, sizes, targets, precision=0.95)
    confidence = calibration.probabilities(3 * true_logits, sizes).max(axis=1)
    correct = true_logits.argmax(axis=1) == targets
    accepted = confidence > calibration.threshold
    assert confidence.mean() == pytest.approx(correct.mean(), abs=0.02)
    assert correct[accepted].mean() >= 0.95 > correct.mean() and accepted.mean() > 0.4


def test_edge_case_and_unknown_language_texts_are_undetermined_or_rejected(spark):
    rows = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(25)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None), rows[0]]
    model = train_language_model(
        make_df(spark, rows, "text string, lang string"), training=FAST_TRAINING
    )
    assert model.languages == list(LANGUAGES)

    texts = [
        None,
        "",
        " 12 !",
        "歌手と音楽",
        generate_text(99, 50_000, LANGUAGES["bb"]).upper(),
        "ciónos",
        "ciónos",
    ]
    docs = make_df(spark, enumerate(texts)).withColumn("score", F.lit("clash"))
    predictions = [
        row[1:]
        for row in rows_of(
            identify_languages(docs, model), "doc_id", "lang_pred", "rejected", "score"
        )
    ]
    assert predictions[:3] == [("und", True, 0.0)] * 3
    assert predictions[3][0] in LANGUAGES and predictions[3][1]
    assert [row[:2] for row in predictions[4:]] == [
        ("bb", False),
        ("cc", False),
        ("cc", False),
    ]
    assert identify_languages(make_df(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined_language_and_keeps_all_documents(
    spark,
):
    docs = make_df(spark, [(1, "some text")])
    empty_df = make_df(spark, [], "doc_id bigint, text string, lang string")
    assert rows_of(
        identify_languages(docs, train_language_model(empty_df)), "lang_pred", "score"
    ) == [("und", 0.0)]
    model = train_quality_model(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert rows_of(score_quality(docs, model), "score", "predicted") == [(0.5, 1)]
    assert drop_low_quality_documents(empty_df, model).isEmpty()


def test_ignores_invalid_labels_and_drops_only_low_quality_documents(spark):
    def make_text(seed):
        return (
            generate_text(seed, 60)
            if seed % 2
            else generate_text(seed, 60).replace(" ", "### ")
        )

    docs = make_df(
        spark,
        [*((seed, make_text(seed)) for seed in range(40)), (41, None), (None, "no id")],
    )
    labels = [
        *((seed, seed % 2) for seed in range(42)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (5, 0),
    ]
    model = train_quality_model(
        docs, make_df(spark, labels, LABEL_SCHEMA), training=FAST_TRAINING
    )
    unseen_rows = [
        (seed, make_text(seed), "clash", "clash") for seed in (100, 101, 101, 102)
    ]
    unseen_rows.append((None, generate_text(1, 90_000), None, None))
    filtered_df = drop_low_quality_documents(
        make_df(
            spark,
            unseen_rows,
            "doc_id bigint, text string, predicted string, row string",
        ),
        model,
    )
    assert_same_rows(
        rows_of(filtered_df), [unseen_rows[1], unseen_rows[2], unseen_rows[4]]
    )
    for score, predicted in rows_of(
        score_quality(make_df(spark, enumerate(EDGE_CASE_TEXTS)), model),
        "score",
        "predicted",
    ):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = rows_of(jobs.document_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        >= 0.98
    )

    masked_lang = F.when(jobs.in_fold(2, 4), language_id.UNDETERMINED).otherwise(
        F.col("lang")
    )
    documents = jobs.read_corpus_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    documents.drop("source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        rows_of(jobs.document_languages(spark, str(tmp_path))), predictions
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    predictions = rows_of(jobs.document_quality(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in predictions
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predicted_labels = [
            predicted
            for doc_id, held_out, _, predicted in predictions
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predicted_labels.count(label) >= min_recall * len(predicted_labels) > 0

    flipped_quality = F.when(jobs.in_fold(1, 3), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    documents, labels = (
        jobs.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(rows_of(jobs.document_quality(spark, str(tmp_path))), predictions)
