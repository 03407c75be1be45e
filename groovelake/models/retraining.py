"""Monitor the deployed video views model, retrain it when needed, and deploy candidates that pass validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.numbers import safe_divide
from groovelake.models.video_views import (
    CATEGORY_HASH_BUCKETS,
    LABEL,
    PREDICTION,
    build_labelled_examples,
    save_model,
    train_views_model,
    with_features,
)
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT, VIDEO_MODEL_REVIEW_DATES
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table

DRIFT_COLUMNS = ["log_followers", "log_hours", "log_duration", LABEL]
REVIEW_LOG_SCHEMA = pa.schema(
    {
        "reviewed_at": pa.timestamp("us", "UTC"),
        "new_rows": "int64",
        "live_score": "double",
        "drift": "double",
        "triggers": "string",
        "training_rows": "int64",
        "candidate_score": "double",
        "incumbent_score": "double",
        "decision": "string",
        "model_version": "int32",
    }
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for triggering retraining and validating the candidate model.

    `max_drift` is in standard deviations of the pre-deployment data; `new_data_share` is a fraction of the training
    set size. A model that has been deployed for `max_age` is always retrained. Observations from the last
    `validation_period` are held out of training to evaluate the candidate.
    """

    min_score: float = 0.90
    max_drift: float = 0.25
    new_data_share: float = 0.75
    max_age: timedelta = timedelta(days=180)
    validation_period: timedelta = timedelta(days=30)


def accuracy(label: Column) -> Column:
    """Return an aggregate expression for 1 - sum(absolute error) / sum(label), ignoring rows with a null `label`."""
    return 1 - safe_divide(F.sum(F.abs(F.col(PREDICTION) - label)), F.sum(label))


def score(model: LinearRegressionModel, labelled_df: DataFrame) -> float | None:
    """Return the model's `accuracy` on `labelled_df`, or None if it is empty."""
    return model.transform(labelled_df).agg(accuracy(F.col(LABEL))).first()[0]


def get_current_deployment(lake: Lake) -> dict | None:
    """Return the latest deployment record (`version`, `path`, `training_rows`, `deployed_at`), if there is one."""
    registry = lake.root / "models/deployments"
    deployments = registry.names("v")
    return registry.read_record(deployments[-1]) if deployments else None


def monitor_model(
    model: LinearRegressionModel,
    observed_df: DataFrame,
    deployment: dict,
    as_of: datetime,
    policy: RetrainingPolicy,
) -> dict:
    """Return the model's metrics on data observed since deployment, and the retraining `triggers` that fired."""
    deployed_at = datetime.fromisoformat(deployment["deployed_at"])
    is_new = F.col("observed_at") >= deployed_at
    mean_shifts = []
    for name in DRIFT_COLUMNS:
        current = F.when(is_new, F.col(name))
        baseline = F.when(~is_new, F.col(name))
        mean_shifts.append(
            safe_divide(F.abs(F.avg(current) - F.avg(baseline)), F.stddev_pop(baseline))
        )
    agg_exprs = (
        F.count_if(is_new),
        F.greatest(*mean_shifts),
        accuracy(F.when(is_new, F.col(LABEL))),
    )
    new_rows, drift, live_score = model.transform(observed_df).agg(*agg_exprs).first()
    triggers = {
        "low_score": live_score is not None and live_score < policy.min_score,
        "drift": drift is not None and drift > policy.max_drift,
        "new_data": new_rows >= policy.new_data_share * deployment["training_rows"],
        "scheduled": as_of - deployed_at >= policy.max_age,
    }
    fired_triggers = ",".join(name for name, fired in triggers.items() if fired)
    return {
        "new_rows": new_rows,
        "live_score": live_score,
        "drift": drift,
        "triggers": fired_triggers,
    }


def review_model(
    lake: Lake, labelled_df: DataFrame, as_of: datetime, policy: RetrainingPolicy
) -> dict:
    """Review the deployed model on data observed before `as_of`. The decision is "kept", "deployed" or "rejected".

    A candidate is deployed only if its validation score reaches the minimum and is no worse than
    the incumbent model's.
    """
    observed_df = labelled_df.filter(F.col("observed_at") < as_of)
    deployment = get_current_deployment(lake)
    incumbent = LinearRegressionModel.load(deployment["path"]) if deployment else None
    version = deployment["version"] if deployment else 0
    review = {
        "reviewed_at": as_of,
        "decision": "kept",
        "model_version": version or None,
    }
    review |= (
        monitor_model(incumbent, observed_df, deployment, as_of, policy)
        if incumbent
        else {"triggers": "no_model"}
    )
    if not review["triggers"]:
        return review

    train_cutoff = as_of - policy.validation_period
    train_df = observed_df.filter(F.col("observed_at") < train_cutoff)
    validation_df = observed_df.filter(F.col("observed_at") >= train_cutoff)
    review |= {"decision": "rejected", "training_rows": train_df.count()}
    if not review["training_rows"]:
        return review
    candidate = train_views_model(train_df)
    candidate_score = score(candidate, validation_df)
    incumbent_score = score(incumbent, validation_df) if incumbent else None
    review |= {"candidate_score": candidate_score, "incumbent_score": incumbent_score}
    if candidate_score is None or candidate_score < max(
        policy.min_score, incumbent_score or 0
    ):
        return review

    record = {
        "version": version + 1,
        "path": save_model(lake, candidate),
        "training_rows": review["training_rows"],
        "deployed_at": as_of.isoformat(),
    }
    (lake.root / "models/deployments").write_record(f"v{version + 1:06d}.json", record)
    return review | {"decision": "deployed", "model_version": version + 1}


def model_retraining(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = CAPTURED_AT,
    earlier_reviews: Sequence[datetime] = VIDEO_MODEL_REVIEW_DATES,
    policy: RetrainingPolicy = RetrainingPolicy(),
    category_slots: int = CATEGORY_HASH_BUCKETS,
) -> DataFrame:
    """Review the video views model and retrain on a low score, drift, new data or age. Return one row per review.

    If no model is deployed yet, `earlier_reviews` are backfilled first. `category_slots` must stay the same across
    all runs against a lake.
    """
    examples_df = materialize(
        build_labelled_examples(read_table(spark, data_dir, "video_posts")).dropna(
            subset=LABEL
        )
    )
    labelled_df = with_features(examples_df, category_slots)
    lake = Lake(spark, root)
    backfill_times = (
        []
        if get_current_deployment(lake)
        else [ts for ts in earlier_reviews if ts < as_of]
    )
    reviews = [
        review_model(lake, labelled_df, ts, policy) for ts in (*backfill_times, as_of)
    ]
    for review in reviews:
        lake.note("model_reviews", **review)
    return spark.createDataFrame(pa.Table.from_pylist(reviews, REVIEW_LOG_SCHEMA))
