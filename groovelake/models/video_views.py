"""Predict a video's view count from features that are available before it is viewed."""

import uuid
from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.analytics.content import with_posting_time
from groovelake.errors import NoDataError
from groovelake.settings import VIDEO_MODEL_TEST_START
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

LABEL = "actual_log_views"
PREDICTION = "predicted_log_views"
NUMERIC_FEATURES = [
    "log_followers",
    "no_followers",
    "log_hours",
    "log_hours_squared",
    "log_duration",
    "no_duration",
]
CATEGORY_HASH_BUCKETS = 256


def build_labelled_examples(posts_df: DataFrame) -> DataFrame:
    """Build the feature columns and label for every video with a parseable posting time.

    Views grow in proportion to audience and age, so values are log-transformed. No feature uses a video's
    own views or reactions. The label is null where the view count is missing or negative.
    """

    def clipped_log1p(name: str) -> Column:
        return F.log1p(F.greatest(name, F.lit(0)))

    valid_posts_df = with_posting_time(posts_df).dropna(subset="posted_utc")
    return valid_posts_df.select(
        "video_id",
        "posted_utc",
        "observed_at",
        "content_category",
        clipped_log1p("followers").alias("log_followers"),
        F.isnull("followers").cast("double").alias("no_followers"),
        clipped_log1p("hours_live").alias("log_hours"),
        (clipped_log1p("hours_live") ** 2).alias("log_hours_squared"),
        clipped_log1p("duration_seconds").alias("log_duration"),
        F.isnull("duration_seconds").cast("double").alias("no_duration"),
        F.when(F.col("video_views") >= 0, F.log1p("video_views")).alias(LABEL),
    )


def with_features(
    examples_df: DataFrame, category_slots: int = CATEGORY_HASH_BUCKETS
) -> DataFrame:
    """Add the `features` vector to the output of `build_labelled_examples`.

    Categories are hashed, which handles unseen values and keeps the vector size fixed. Colliding categories share a
    coefficient, so set `category_slots` well above the number of categories, up to 4,090.
    """
    hasher = FeatureHasher(
        inputCols=["content_category"], outputCol="category", numFeatures=category_slots
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "category"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples_df))


def train_views_model(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on the output of `with_features`. The normal equation solver needs only one pass."""
    if train_df.isEmpty():
        raise NoDataError("there are no videos to learn from")
    return LinearRegression(
        labelCol=LABEL, predictionCol=PREDICTION, regParam=0.001, solver="normal"
    ).fit(train_df)


def save_model(lake: Lake, model: LinearRegressionModel) -> str:
    """Save a model under a unique name and return its path."""
    path = (lake.root / "models/video_views" / uuid.uuid4().hex).path
    model.save(path)
    return path


def video_views_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    train_before: datetime = VIDEO_MODEL_TEST_START,
    category_slots: int = CATEGORY_HASH_BUCKETS,
) -> DataFrame:
    """Train on videos posted before `train_before` and predict ln(1 + views) for the rest.

    The model is saved, then reloaded to generate the predictions. Their root mean squared error is logged.
    """
    features_df = with_features(
        build_labelled_examples(read_table(spark, data_dir, "video_posts")),
        category_slots,
    )
    is_train = F.col("posted_utc") < train_before
    lake = Lake(spark, root)
    path = save_model(
        lake, train_views_model(features_df.filter(is_train).dropna(subset=LABEL))
    )
    scored_df = (
        LinearRegressionModel.load(path)
        .transform(features_df.filter(~is_train))
        .select("video_id", LABEL, PREDICTION)
    )
    table = lake.snapshot("models/video_view_predictions")
    predictions_df = table.publish(
        scored_df, rmse=F.sqrt(F.avg((F.col(PREDICTION) - F.col(LABEL)) ** 2))
    )
    lake.note("video_views_error", model=path, rmse=table.last_commit()["rmse"])
    return predictions_df
