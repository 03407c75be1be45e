"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import Columns, map_batches
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize

EDGES_PER_MERGE = 1 << 20


class UnionFind:
    """Vectorized union-find over array indices. The root of each set is its lowest index."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing `left[i]` and `right[i]` for every `i`."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def smallest(self, nodes: np.ndarray) -> np.ndarray:
        """Return the minimum node id in the set of each index."""
        min_ids = nodes.copy()
        np.minimum.at(min_ids, self.roots, nodes)
        return min_ids[self.roots]

    def links(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each node to its set's minimum, omitting self-loops: always fewer edges than nodes."""
        min_ids = self.smallest(nodes)
        return nodes[nodes != min_ids], min_ids[nodes != min_ids]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    Alternates the small-star and large-star steps of Kiveris et al. (2014) until every component is a star. Edges
    are partitioned by their larger endpoint, so a very large star does not cause skew. Each task also merges its
    edges locally, which eliminates most iterations. Every iteration is materialized to shared storage.
    """
    ends = [F.col(name) for name in edge_list.columns]
    edges = edge_list.filter(ends[0] != ends[1]).select(
        F.greatest(*ends).alias("node"), F.least(*ends).alias("root")
    )
    while True:
        edges = materialize(
            map_batches(
                edges.repartition("node"), "node bigint, root bigint", _merge_locally
            )
        )
        if _is_star_forest(edges):
            return edges
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        edges = join_dimension(edges, parents, ["root"], "node").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_edges(edge_arrays: list[np.ndarray]) -> Columns:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.merge(*indices.reshape(2, -1))
        return union_find.links(nodes)

    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_MERGE:
            yield merge_edges(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield merge_edges(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and never appears as a `root` itself."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("uses") > 1)).isEmpty()
