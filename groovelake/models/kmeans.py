"""MLlib's k-means for several cluster counts, with the guarantee that it lacks: no cluster is empty."""

import json
from collections.abc import Iterable
from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from groovelake.errors import DataError
from groovelake.runtime import cached, run_concurrently

# By cluster count, the coordinates of each centre.
Centroids = dict[int, list[list[float]]]

SEED = 1
POINTS_PER_TASK = 500_000
# Fixed rather than taken from the cluster, since the seeding depends on how the points are partitioned.
MIN_TASKS = 8
MAX_ITERATIONS = 200
# A clustering is final once a pass would move no more than this share of the points.
CONVERGENCE_THRESHOLD = 0.005


def find_centres(vectors: DataFrame, k: int) -> list[list[float]]:
    """At most `k` centres for column `features`, seeded from all points by k-means||."""
    model = KMeans(k=k, seed=SEED, maxIter=MAX_ITERATIONS, tol=0.01).fit(vectors)
    return [centre.round(12).tolist() for centre in model.clusterCenters()]


def fit(points: DataFrame, counts: Iterable[int]) -> tuple[Centroids, Centroids]:
    """Cluster array column `point` for each count that does not exceed the number of distinct points.

    Returns the centres that assign points to segments, and the means of the segments so assigned. The points are
    dealt out and sorted by value, so the result depends neither on row order nor on partitioning.
    """
    size, distinct = points.agg(F.count("*"), F.count_distinct("point")).first()
    if not (counts := [k for k in counts if k <= distinct]):
        return {}, {}
    tasks = max(MIN_TASKS, ceil(size / POINTS_PER_TASK))
    in_order = (
        points.select("point").repartition(tasks, "point").sortWithinPartitions("point")
    )
    with cached(in_order.select(array_to_vector("point").alias("features"))) as vectors:
        found = run_concurrently(
            points.sparkSession, *[partial(find_centres, vectors, k) for k in counts]
        )
    return _reseed_empty_clusters(points, dict(zip(counts, found)), size)


def assign(points: DataFrame, assigning: Centroids, means: Centroids) -> DataFrame:
    """Each row once per count `k`, with its `segment` and its `distance` to that segment's mean."""
    return (
        _explode_per_k(points, assigning, means)
        .withColumn("segment", _nearest_cluster("centres"))
        .withColumn(
            "distance", F.sqrt(_squared_distance(F.col("others")[F.col("segment")]))
        )
        .drop("centres", "others")
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: Centroids, size: int
) -> tuple[Centroids, Centroids]:
    """Start each missing cluster at the point farthest from its centre, and let the clustering settle again."""
    before: Centroids = {}
    assigning: Centroids = {}
    means: Centroids = {}
    for _ in range(MAX_ITERATIONS):
        if not centres:
            return assigning, means
        tallies = _collect_cluster_stats(points, centres, centres | before)
        for k in list(centres):
            segments = sorted(
                (row for row in tallies if row.k == k), key=lambda row: row.segment
            )
            found = [[round(value, 12) for value in row.mean] for row in segments]
            if (
                k in before
                and sum(row.moved for row in segments) <= CONVERGENCE_THRESHOLD * size
            ):
                assigning[k], means[k] = before[k], centres.pop(k)
            elif len(segments) == k:
                before[k], centres[k] = centres[k], found
            else:
                before.pop(k, None)
                centres[k] = [*found, max(row.farthest for row in segments).point]
    raise DataError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _collect_cluster_stats(
    points: DataFrame, centres: Centroids, before: Centroids
) -> list[Row]:
    """One pass: per count and segment its mean, its farthest point, and how many points `moved` into it."""
    dimensions = range(len(next(iter(centres.values()))[0]))
    return (
        _explode_per_k(points.select("point"), centres, before)
        .withColumn("segment", _nearest_cluster("centres"))
        .groupBy("k", "segment")
        .agg(
            F.array(*[F.avg(F.col("point")[axis]) for axis in dimensions]).alias(
                "mean"
            ),
            F.count_if(F.col("segment") != _nearest_cluster("others")).alias("moved"),
            F.max(
                F.struct(_squared_distance(F.col("centres")[F.col("segment")]), "point")
            ).alias("farthest"),
        )
        .collect()
    )


def _explode_per_k(
    points: DataFrame, centres: Centroids, others: Centroids
) -> DataFrame:
    clusterings = json.dumps(
        [{"k": k, "centres": centres[k], "others": others[k]} for k in centres]
    )
    layout = "array<struct<k: int, centres: array<array<double>>, others: array<array<double>>>>"
    return points.select("*", F.inline(F.from_json(F.lit(clusterings), layout)))


def _nearest_cluster(centres: str) -> Column:
    ranked = F.transform(
        centres,
        lambda centre, index: F.struct(
            _squared_distance(centre), index.alias("segment")
        ),
    )
    return F.array_min(ranked)["segment"]


def _squared_distance(centre: Column) -> Column:
    return F.aggregate(
        F.zip_with("point", centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda a, b: a + b,
    )
