"""Accuracy tests for models and estimates, using holdout data and datasets too large to fit on in full."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from groovelake.analytics.attribution import multi_touch_attribution
from groovelake.models import kmeans
from groovelake.models.forecasts import (
    fit_holt_winters,
    profitability_timeline,
    revenue_forecast_seasonal,
)
from groovelake.models.retraining import get_current_deployment, model_retraining
from groovelake.models.segments import FEATURES, artist_segments
from groovelake.models.video_views import (
    LABEL,
    PREDICTION,
    build_labelled_examples,
    video_views_prediction,
)
from groovelake.runtime import materialize
from groovelake.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of, run_sql, to_tuples
from tests.support.plans import largest_partition_share
from tests.support.tables import read_rows, parse_utc


def test_segments_are_converged_non_empty_and_deterministic(
    spark, cluster, data_dir, lake, root
):
    result = artist_segments(spark, data_dir, root)
    assert_same_rows(rows_of(artist_segments(cluster, data_dir)), rows_of(result))
    inertia = dict(
        rows_of(lake.snapshot("models/artist_segment_centres").read(), "k", "inertia")
    )
    assert list(inertia) == list(range(2, 10))
    for k, artists in result.toPandas().groupby("k"):
        features = artists[FEATURES].to_numpy(float)
        points, segments = (features - features.mean(axis=0)) / features.std(
            axis=0
        ), artists.segment.to_numpy()
        assert set(segments) == set(range(k))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(k)]
        )
        distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
        assert artists.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(points)), segments], abs=1e-8
        )
        assert (distances.argmin(axis=1) == segments).mean() >= 0.99
        assert inertia[k] == pytest.approx((artists.distance**2).sum())


def test_segment_features_match_sql(spark, odd_dir):
    roster_join = (
        "LEFT JOIN artist_roster ON alias = lower(trim(artist, ' ')) WHERE name <> ''"
    )
    query = f"""
        SELECT * FROM (
            SELECT coalesce(artist_name, trim(artist, ' ')) AS name,
                coalesce(sum(quantity), 0) / count(DISTINCT date_trunc('month', sale_date))
            FROM royalty_lines {roster_join} AND sale_date IS NOT NULL GROUP BY name
        ) JOIN (
            SELECT coalesce(artist_name, trim(artist, ' ')) AS name,
                sum(list_sum([likes, comments, shares])) / sum(video_views), max(coalesce(followers, 0))
            FROM video_posts {roster_join} GROUP BY name
        ) USING (name)
    """
    features = rows_of(
        artist_segments(spark, odd_dir, counts=[2]), "artist_name", *FEATURES
    )
    assert_same_rows(features, to_tuples(run_sql(query, odd_dir)))


def test_no_more_clusters_than_distinct_points(spark):
    points = spark.createDataFrame(
        [([float(i % 3), 0.0],) for i in range(30)], "point array<double>"
    )
    labelled = kmeans.assign(points, *kmeans.fit(points, range(2, 10)))
    assert rows_of(
        labelled.groupBy("k").agg(F.count_distinct("segment"), F.count("*"))
    ) == [(2, 2, 30), (3, 3, 30)]


def test_kmeans_reseeds_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "find_centres", lambda vectors, k: [[0.0], [500.0], [900.0]]
    )
    points = spark.createDataFrame(
        [([value],) for value in (0.0, 1.0, 10.0, 11.0, 30.0)], "point array<double>"
    )
    _, centroids = kmeans.fit(points, [3])
    assert sorted(centroids[3]) == [[0.5], [10.5], [30.0]]


def test_kmeans_distributes_small_input_across_partitions(spark, monkeypatch):
    partition_shares = []
    find_centres = kmeans.find_centres

    def find_centres_spy(vectors, k):
        partition_shares.append(
            largest_partition_share(vectors.select(F.isnull("features")))
        )
        return find_centres(vectors, k)

    monkeypatch.setattr(kmeans, "find_centres", find_centres_spy)
    kmeans.fit(
        spark.range(800).select(F.array(F.col("id").cast("double")).alias("point")), [2]
    )
    assert max(partition_shares) < 0.25


def test_kmeans_assigns_extreme_outliers_to_singleton_clusters(cluster):
    matrix = np.random.default_rng(2).lognormal(0, 1.5, size=(50_000, 3))
    matrix[:3] = np.eye(3) * 20_000
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    points = materialize(
        cluster.createDataFrame(
            pa.table({"id": range(len(matrix)), "point": list(matrix)})
        )
    )
    labelled = (
        kmeans.assign(points, *kmeans.fit(points, [4, 9]))
        .drop("point")
        .toArrow()
        .to_pandas()
    )
    for k, rows in labelled.sort_values("id").groupby("k"):
        segments = rows.segment.to_numpy()
        centroids = np.array(
            [matrix[segments == segment].mean(axis=0) for segment in range(k)]
        )
        assert (
            np.linalg.norm(matrix[:, None] - centroids[None], axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.99
        assert np.bincount(segments)[segments[:3]].tolist() == [1, 1, 1]


@pytest.mark.parametrize("december_peak", [1, 3])
def test_holt_winters_extrapolates_noiseless_seasonal_series(december_peak):
    months = np.arange(36)
    series = 100 * 1.02**months * np.exp(0.3 * np.sin(2 * np.pi * months / 12))
    series[11::12] *= december_peak
    model = fit_holt_winters(series[:30])
    assert model["level"] * model["growth"] ** np.arange(1, 7) * model["seasons"][
        :6
    ] == pytest.approx(series[30:])


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, tables, lake, root
):
    forecasts = rows_of(revenue_forecast_seasonal(spark, sample_dir, root))
    lines = read_rows(sample_dir, "royalty_lines")
    revenue = defaultdict(Decimal)
    for line in lines:
        if line["store"] and line["sale_date"]:
            revenue[line["store"], line["sale_date"].replace(day=1)] += (
                line["earnings_usd"] or 0
            )
    train_months = [
        date(2022 + month // 12, month % 12 + 1, 1) for month in range(6, 36)
    ]
    stores = {
        store
        for store, _ in list(revenue)
        if all(revenue[store, month] > 0 for month in train_months)
    }
    holdout = sorted(
        (store, date(2025, month, 1)) for store in stores for month in range(1, 7)
    )
    assert [row[:3] for row in forecasts] == [(*key, revenue[key]) for key in holdout]
    error = sum(abs(forecast - float(actual)) for _, _, actual, forecast in forecasts)
    naive_error = sum(
        abs(revenue[store, month.replace(year=2024)] - revenue[store, month])
        for store, month in holdout
    )
    assert error <= 0.6 * float(naive_error)
    overall = lake.read_report("store_revenue_backtest").where("store IS NULL").first()
    assert overall.mae == pytest.approx(error / len(forecasts))
    train_dir = tables(
        royalty_lines=[
            line
            for line in lines
            if line["sale_date"] and line["sale_date"].year < 2025
        ]
    )
    assert [row[3] for row in rows_of(revenue_forecast_seasonal(spark, train_dir))] == [
        row[3] for row in forecasts
    ]


def test_profitability_timeline_computes_cumulative_profit(spark, tables):
    lines = [
        {
            "line_id": month,
            "account_id": 1,
            "sale_date": date(2024, month, 1),
            "earnings_usd": Decimal(100),
        }
        for month in range(1, 13)
    ]
    expenses = [
        (date(2024, 7, 1), -120, "USD"),
        (date(2025, 6, 30), -120, "EUR"),
        (date(2024, 6, 30), -999, "USD"),
    ]
    entries = [
        {
            "entry_id": i,
            "account_id": 1,
            "entry_date": day,
            "amount": Decimal(amount),
            "currency": currency,
        }
        for i, (day, amount, currency) in enumerate(expenses)
    ]
    rates = [{"currency": "EUR", "rate_date": date(2025, 1, 1), "usd_rate": Decimal(2)}]
    timeline = profitability_timeline(
        spark, tables(royalty_lines=lines, bank_entries=entries, fx_rates=rates)
    )
    assert timeline.count() == 36
    june_rows = rows_of(
        timeline.where("month_start = '2026-06-01'"),
        "scenario",
        "cost_usd",
        "cumulative_profit_usd",
    )
    assert_same_rows(
        june_rows, [(scenario, 30.0, 840.0) for scenario in ("best", "base", "worst")]
    )


def test_profitability_timeline_sums_costs_and_reports_excluded_entries(spark, tables):
    sale = {"account_id": 1, "earnings_usd": Decimal(100), "fee_usd": Decimal(6)}
    lines = [
        sale | {"line_id": month, "sale_date": date(2024, month, 1)}
        for month in range(1, 13)
    ]
    expense = {
        "account_id": 1,
        "entry_date": date(2025, 3, 1),
        "amount": Decimal(-12),
        "currency": "USD",
    }
    overrides = [
        {},
        {"status": "Reversed"},
        {"entry_date": None},
        *({"currency": ccy} for ccy in ("eur", "XTS", None)),
    ]
    entries = [
        expense | override | {"entry_id": i} for i, override in enumerate(overrides)
    ]
    rates = [{"currency": "EUR", "rate_date": date(2025, 1, 1), "usd_rate": Decimal(2)}]
    timeline = profitability_timeline(
        spark, tables(royalty_lines=lines, bank_entries=entries, fx_rates=rates)
    )
    actual = rows_of(
        timeline,
        "fee_usd",
        "cost_usd",
        "unconverted_entries",
        "undated_entries",
        "profit_usd",
    )
    assert_same_rows(actual, [(6.0, 3.0, 2, 1, 91.0)] * 36)


def test_attribution_applies_time_decay_and_defaults_to_organic(spark, tables):
    day = date(2025, 6, 29)
    sales = [(day, 90), (day - timedelta(days=100), 7), (None, 3)]
    lines = [
        {"artist": "Mia", "sale_date": sale_date, "earnings_usd": Decimal(amount)}
        for sale_date, amount in sales
    ]
    links = [
        {
            "link_id": f"{age} days",
            "artist": "Mia",
            "stat_date": day - timedelta(days=age),
            "clicked": 5,
        }
        for age in (-1, 0, 7, 28)
    ]
    shares = multi_touch_attribution(
        spark, tables(royalty_lines=lines, promo_links=links)
    )
    expected = {
        "-1 days": 0.0,
        "0 days": 0.6,
        "7 days": 0.3,
        "28 days": 0.0,
        "organic": 0.1,
    }
    assert_same_rows(rows_of(shares, "touchpoint", "revenue_share"), expected.items())


def test_views_prediction_beats_mean_baseline_without_leakage(
    spark, sample_dir, tables, lake, root
):
    predictions = video_views_prediction(spark, sample_dir, root)
    scored = predictions.toPandas().dropna()
    videos = build_labelled_examples(read_table(spark, sample_dir, "video_posts"))
    training_mean = (
        videos.where(F.col("posted_utc") < parse_utc("2025-04-01"))
        .agg(F.avg(LABEL))
        .first()[0]
    )
    rmse = np.sqrt(((scored[PREDICTION] - scored[LABEL]) ** 2).mean())
    assert rmse <= 0.65 * np.sqrt(((training_mean - scored[LABEL]) ** 2).mean())
    assert lake.read_report("video_views_error").first().rmse == pytest.approx(rmse)

    test_ids = {video_id for (video_id,) in rows_of(predictions, "video_id")}
    nulls = dict.fromkeys(
        ["video_views", "likes", "comments", "shares", "completion_rate"]
    )
    masked = [
        post | nulls if post["video_id"] in test_ids else post
        for post in read_rows(sample_dir, "video_posts")
    ]
    masked_predictions = video_views_prediction(spark, tables(video_posts=masked))
    assert_same_rows(
        rows_of(masked_predictions, "video_id", PREDICTION),
        rows_of(predictions, "video_id", PREDICTION),
    )


def test_all_holdout_videos_get_finite_predictions(spark, odd_dir, lake, root):
    predictions = video_views_prediction(
        spark, odd_dir, root, category_slots=512
    ).toPandas()
    assert (
        LinearRegressionModel.load(
            lake.read_report("video_views_error").first().model
        ).numFeatures
        > 512
    )
    assert (
        predictions[LABEL].isna().any() and np.isfinite(predictions[PREDICTION]).all()
    )


def test_retraining_runs_on_triggers_and_deploys_only_validated_models(
    spark, tables, lake, root
):
    rng, posts = Random(5), []

    def run_review(month, num_new_posts, views_fn):
        for _ in range(num_new_posts):
            followers = rng.randrange(9000)
            observed_at = parse_utc(f"2025-{month}-01") - timedelta(
                hours=rng.randrange(1, 1400)
            )
            posted_at = f"{observed_at - timedelta(hours=rng.randrange(1, 50)):%Y-%m-%dT%H:%M:%S}"
            post = {
                "posted_at": posted_at,
                "observed_at": observed_at,
                "followers": followers,
            }
            posts.append(
                {"video_id": len(posts), "video_views": views_fn(followers), **post}
            )
        log = model_retraining(
            spark,
            tables(video_posts=posts),
            root,
            parse_utc(f"2025-{month}-01"),
            earlier_reviews=(),
        )
        return rows_of(log, "triggers", "decision", "model_version")[0]

    assert run_review("01", 200, lambda followers: 5 * followers) == (
        "no_model",
        "deployed",
        1,
    )
    assert run_review("03", 10, lambda followers: 5 * followers) == ("", "kept", 1)
    assert run_review("05", 2000, lambda followers: 300 * followers) == (
        "low_score,drift,new_data",
        "deployed",
        2,
    )
    triggers, *outcome = run_review(
        "07", 400, lambda followers: int(1.5 ** rng.randrange(60))
    )
    assert "low_score" in triggers and outcome == ["rejected", 2]
    assert get_current_deployment(lake)["version"] == 2
    assert "scheduled" not in triggers and "scheduled" in run_review("11", 0, None)[0]
