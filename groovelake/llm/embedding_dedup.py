"""Near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least `t` lie within `epsilon = sqrt(2 - 2t)` of each other, as do their
projections onto the top principal axes. Vectors are sorted by their cell in an epsilon grid on those axes, and the
sorted sequence is self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart are pruned,
and the rest are split. Spark runs the upper levels down to block pairs, and the recursion continues within each task.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import Columns, add_columns, build_list_array, map_batches
from groovelake.llm.components import UnionFind, connected_components
from groovelake.operators.joins import join_dimension
from groovelake.operators.ranking import with_global_row_number
from groovelake.runtime import materialize

FAN_OUT = 32
LEAF_SIZE = 512
# Maximum number of vector elements per block, unless a single leaf exceeds it. Each task holds two blocks.
MAX_VALUES_PER_BLOCK = 1 << 21
TILES_PER_CORE = 2
# Floating-point tolerance for bounds that only select candidates for exact comparison.
DISTANCE_TOLERANCE = 1e-3

Interval = tuple[int, int]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    grid_dimensions: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` and `kept` flag for each input row.

    Two rows are linked if and only if their double-precision cosine similarity is at least `threshold`. `n_links`
    counts a row's direct links, `component_id` is the smallest id in its connected component, and the row with that id
    is kept. Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. A row with a null id has no links and a null component. Duplicate rows link to
    each other, and other columns are ignored.

    Identical vectors are deduplicated before the join. Each task holds two blocks and returns counts and a spanning
    forest rather than pairs. Pruning depends on the data: without dominant principal axes, the cost is quadratic in
    the number of distinct vectors. `block_size` affects only the plan, never the result, and defaults to the value
    from `compute_max_block_size`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    prepared_df = _prepare_vectors(vectors, id_col, vector_col)
    distinct_df = materialize(
        prepared_df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    if block_size is None:
        count, length = distinct_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        block_size = compute_max_block_size(
            count, length or 1, vectors.sparkSession.sparkContext.defaultParallelism
        )
    epsilon = sqrt(2 - 2 * threshold) + DISTANCE_TOLERANCE
    ordered_df = materialize(
        _with_grid_order(
            distinct_df,
            compute_principal_axes(distinct_df, grid_dimensions),
            epsilon,
            block_size,
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold, epsilon)

    pairs_df = find_candidate_block_pairs(ordered_df, grid_dimensions, epsilon)
    tile_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("first", "second")))
    )
    matches_df = materialize(
        ordered_df.join(materialize(tile_blocks_df), "block")
        .groupBy("first", "second")
        .applyInArrow(join_tile, "rank bigint, node bigint, other bigint, links bigint")
    )
    degrees_df = matches_df.groupBy("rank").agg(F.sum("links").alias("links"))
    linked_df = (
        ordered_df.join(degrees_df, "rank", "left")
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("links") > 0)
        .join(connected_components(matches_df.select("node", "other")), "node", "left")
        .select("vector", "links", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.coalesce("root", "id")
    return join_dimension(prepared_df, materialize(linked_df), ["vector"], "id").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def compute_max_block_size(count: int, vector_length: int, num_cores: int) -> int:
    """Return the largest number of vectors per block that fits in a task and keeps all cores busy.

    A vector is shuffled once per block pair it belongs to, so doubling the block size halves the shuffle. Larger
    blocks add no comparisons, because recursive pruning continues within the task.
    """
    num_blocks = ceil(sqrt(2 * TILES_PER_CORE * num_cores))
    return max(
        min(ceil(count / num_blocks), MAX_VALUES_PER_BLOCK // vector_length), LEAF_SIZE
    )


def compute_principal_axes(rows: DataFrame, count: int) -> np.ndarray:
    """Return the top `count` principal axes, as columns, of the normalised vectors with the most common length."""
    most_common = (
        rows.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.zeros((0, count))
    length, num_vectors = most_common

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Prepend a 1 to each vector so that the first row of the Gram matrix holds the column sums.
        gram_matrix = np.zeros((length + 1, length + 1))
        for batch in batches:
            augmented = np.pad(
                _normalize_vectors(batch["vector"]), ((0, 0), (1, 0)), constant_values=1
            )
            gram_matrix += augmented.T @ augmented
        if gram_matrix[0, 0]:
            yield np.arange(gram_matrix.size), gram_matrix.ravel()

    partial_df = map_batches(
        rows.filter(F.size("vector") == length).select("vector"),
        "cell int, sum double",
        sum_moments,
    )
    totals = (
        partial_df.groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    moments = totals["sum"].to_numpy().reshape(length + 1, length + 1) / num_vectors
    _, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]))
    return np.pad(axes[:, ::-1][:, :count], ((0, 0), (0, max(count - length, 0))))


def find_candidate_block_pairs(
    ordered_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs, `first` <= `second`, whose bounding boxes are within `epsilon` of each other.

    The search starts with the whole sequence paired with itself. Each level splits both sides of every pair into
    `FAN_OUT` intervals and prunes pairs that are too far apart, so their blocks are never enumerated.
    """

    def compute_bounding_boxes(
        rows: DataFrame, key_col: str, low_col: str, high_col: str
    ) -> DataFrame:
        lows = [F.min(F.col(low_col)[dim]) for dim in range(dimensions)]
        highs = [F.max(F.col(high_col)[dim]) for dim in range(dimensions)]
        boxes_df = rows.groupBy(F.col(key_col).alias("at")).agg(
            F.array(*lows).alias("low"), F.array(*highs).alias("high")
        )
        return boxes_df.withColumn("within", F.expr(f"at div {FAN_OUT}"))

    levels = [
        materialize(compute_bounding_boxes(ordered_df, "block", "point", "point"))
    ]
    num_intervals = levels[0].count()
    while (num_intervals := ceil(num_intervals / FAN_OUT)) > 1:
        levels.append(compute_bounding_boxes(levels[-1], "within", "low", "high"))

    gaps = [
        F.greatest(
            F.col("a.low")[dim] - F.col("b.high")[dim],
            F.col("b.low")[dim] - F.col("a.high")[dim],
            F.lit(0),
        )
        for dim in range(dimensions)
    ]
    pairs_df = ordered_df.sparkSession.range(1).select(
        F.col("id").alias("first"), F.col("id").alias("second")
    )
    for level in reversed(levels):
        if level is not levels[-1]:
            # The input is tiny relative to the join output, so Spark would otherwise run it all in a single task.
            pairs_df = pairs_df.repartition(
                ordered_df.sparkSession.sparkContext.defaultParallelism,
                "first",
                "second",
            )
        pairs_df = (
            pairs_df.join(level.alias("a"), F.col("first") == F.col("a.within"))
            .join(level.alias("b"), F.col("second") == F.col("b.within"))
            .filter(
                (F.col("a.at") <= F.col("b.at"))
                & (sum(gap * gap for gap in gaps) <= epsilon**2)
            )
            .select(F.col("a.at").alias("first"), F.col("b.at").alias("second"))
        )
    return pairs_df


def find_candidate_interval_pairs(
    points: np.ndarray, a: Interval, b: Interval, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively yield, within a task, the leaf interval pairs of `points` that may hold a pair within `epsilon`."""
    left, right = points[slice(*a)], points[slice(*b)]
    if not len(left) or not len(right):
        return
    gaps = np.maximum(
        left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
    ).clip(min=0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= LEAF_SIZE:
        yield slice(*a), slice(*b)
        return
    for first in _split_interval(a):
        for second in _split_interval(b):
            if first <= second:
                yield from find_candidate_interval_pairs(points, first, second, epsilon)


def _split_interval(interval: Interval) -> list[Interval]:
    start, stop = interval
    return (
        [interval]
        if stop - start <= LEAF_SIZE
        else [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
    )


def _prepare_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and `vector`, nulling out vectors that cannot be linked. Single-precision vectors are not upcast."""
    df = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    vector = (
        F.col("vector")
        if df.dtypes[1][1] == "array<float>"
        else F.col("vector").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    return df.withColumn("vector", F.when(is_valid & F.col("id").isNotNull(), vector))


def _with_grid_order(
    distinct_df: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Add each vector's projected `point`, its `rank` by length and grid cell, and the `block` of that rank."""

    def project(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for vectors in batches:
            lengths = vectors.value_lengths().to_numpy()
            points = np.zeros((len(vectors), axes.shape[1]))
            for length in np.unique(lengths):
                # Truncating or zero-padding to match the axes never increases distances between same-length vectors.
                unit_vectors = _normalize_vectors(vectors.filter(lengths == length))[
                    :, : len(axes)
                ]
                points[lengths == length] = unit_vectors @ axes[:length]
            yield [
                build_list_array(
                    [axes.shape[1]] * len(vectors), points.astype(np.float32).ravel()
                )
            ]

    projected_df = materialize(
        add_columns(distinct_df, F.col("vector"), "point array<float>", project)
    )
    cells = [F.floor(F.col("point")[dim] / epsilon) for dim in range(axes.shape[1])]
    ranked_df = with_global_row_number(
        projected_df, [F.size("vector"), *cells, "node"], "rank", after=-1
    )
    return ranked_df.withColumn("block", F.expr(f"rank div {block_size}"))


def _join_tile(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Return the link count and a component representative (`other`) for each linked vector in a block pair."""
    batch = tile.sort_by("rank").combine_chunks().to_batches()[0]
    points = np.asfortranarray(
        batch["point"].flatten().to_numpy().reshape(len(batch), -1)
    )
    lengths = batch["vector"].value_lengths().to_numpy()
    copies = batch["copies"].to_numpy()
    second_start = np.searchsorted(
        batch["block"].to_numpy(), batch["second"][0].as_py()
    )
    links = np.zeros(len(batch), np.int64)
    forest = UnionFind(len(batch))

    for length in np.unique(lengths):
        start, stop = np.searchsorted(lengths, [length, length + 1])
        boundary = np.clip(second_start, start, stop) - start
        intervals = (
            [(0, boundary), (boundary, stop - start)]
            if second_start
            else [(0, stop - start)] * 2
        )
        scaled, norms = _scale_vectors(batch["vector"][start:stop])
        unit_vectors = (scaled / norms[:, None]).astype(np.float32)
        for a, b in find_candidate_interval_pairs(
            points[start:stop], *intervals, epsilon
        ):
            is_candidate = (
                unit_vectors[a] @ unit_vectors[b].T >= threshold - DISTANCE_TOLERANCE
            )
            if not is_candidate.any():
                continue
            left = a.start + np.flatnonzero(is_candidate.any(axis=1))
            right = b.start + np.flatnonzero(is_candidate.any(axis=0))
            similarities = (
                scaled[left] @ scaled[right].T / np.outer(norms[left], norms[right])
            )
            is_match = (similarities >= threshold) & (left[:, None] < right)
            left, right = start + left, start + right
            links[left] += is_match @ copies[right]
            links[right] += copies[left] @ is_match
            match_indices = np.nonzero(is_match)
            forest.merge(left[match_indices[0]], right[match_indices[1]])

    roots = forest.smallest(batch["node"].to_numpy())
    return pa.table(
        {"rank": batch["rank"], "node": batch["node"], "other": roots, "links": links}
    ).filter(links > 0)


def _scale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a scaled float64 matrix, along with the norms of its rows.

    Scaling by a power of two is exact and prevents overflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    scaled, norms = _scale_vectors(vectors)
    return scaled / norms[:, None]
