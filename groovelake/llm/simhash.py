"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance comparison."""

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import (
    Columns,
    add_columns,
    map_batches,
    sliced,
    sanitize_text_column,
)
from groovelake.llm.bit_slices import BITS, find_hamming_pairs
from groovelake.llm.components import UnionFind, connected_components
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize

SEED = 42
# Text chunk size, small enough for a chunk's per-bit counts to fit in 16 bits.
STRETCH_BYTES = 1 << 16
WHITESPACE = re.compile(rb"\s")
MAX_KEY_BANDS = 4


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add each text's 64-bit SimHash `fingerprint`, as a signed integer.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the space-joined shingles, including duplicates. A text with fewer than `shingle_words` words forms a
    single shingle; a null or blank text has fingerprint zero.
    """

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in sliced(batches):
            packed = b"".join(
                _compute_simhash(text, shingle_words) for text in texts.to_pylist()
            )
            yield [np.frombuffer(packed, "<i8")]

    return add_columns(
        docs,
        sanitize_text_column(text_col).cast("binary"),
        "fingerprint bigint",
        hash_batches,
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    slice_size: int = 2048,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `radius` are connected, with no false negatives. They are deduplicated before
    the search, so a large group of exact duplicates costs no more than one text. Null and blank texts have
    fingerprint zero and are matched normally. Duplicate rows get identical results, rows with a null id are excluded
    from matching and get a null component, and other columns are ignored. `slice_size` only bounds the work per task.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).select("id", "fingerprint")
    )
    nodes = materialize(
        fingerprints.filter(F.col("id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    roots = connected_components(
        find_fingerprint_edges(nodes.select("node", "fingerprint"), radius, slice_size)
    )
    duplicate_roots = (
        nodes.join(roots, "node", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return join_dimension(
        fingerprints, materialize(duplicate_roots), ["fingerprint"], "id"
    ).select(
        F.col("id").alias(id_col), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Rows that share that id are deduplicated to one. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius).toDF(
        "id", "print", "component"
    )
    duplicate_ids = materialize(
        groups.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.bool_or(F.col("id") == F.col("component")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )
    unaffected_docs = docs.join(
        duplicate_ids, docs[id_col] == duplicate_ids["id"], "left_anti"
    )
    repeated_roots = duplicate_ids.filter("leads")
    if repeated_roots.isEmpty():
        return unaffected_docs
    rows = docs.join(
        repeated_roots, docs[id_col] == repeated_roots["id"], "left_semi"
    ).select(F.struct("*").alias("row"))
    deduplicated = rows.groupBy(F.col("row")[id_col]).agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, slice_size: int
) -> DataFrame:
    """Return edges between `node`s that connect all distinct `fingerprint`s within Hamming distance `radius`.

    Such fingerprints match under at least one mask from `build_band_masks`, so only members of the same bucket are
    compared. Buckets larger than `slice_size` are split into slices, and each pair of slices forms a tile that can be
    processed independently. Each task emits a spanning forest of its matches rather than every matching pair.
    """
    if not 0 <= radius <= BITS - MAX_KEY_BANDS:
        raise ValueError(f"radius must be from 0 to {BITS - MAX_KEY_BANDS}")
    masks = build_band_masks(fingerprints.count(), radius, slice_size)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    members = fingerprints.select(
        "node", "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    hot_buckets = (
        members.groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )

    n_slices = F.coalesce("slices", F.lit(1))
    tiles = (
        join_dimension(members, materialize(hot_buckets), ["bucket"], "fingerprint")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        # Every tile also compares the pairs within each slice, so only single-slice buckets need a diagonal tile.
        .filter((F.col("own") != F.col("other")) | (n_slices == 1))
        .withColumn(
            "tile",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")),
        )
        .select("tile", "node", "fingerprint")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile_ids, nodes, hashes in _rebatch_by_tile(batches):
            forest = UnionFind(len(nodes))
            for left, right in find_hamming_pairs(
                hashes.view(np.uint64),
                np.searchsorted(tile_ids, tile_ids, "right"),
                radius,
            ):
                forest.merge(left, right)
            yield forest.links(nodes)

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        "node bigint, other bigint",
        find_edges,
    )


def build_band_masks(count: int, radius: int, slice_size: int) -> list[int]:
    """Return signed bit masks such that fingerprints within Hamming distance `radius` match under at least one.

    Bits are assigned round-robin to `radius + k` bands, and each combination of `k` bands forms a mask. A larger `k`
    gives more masks but longer keys. The smallest `k` is chosen, up to `MAX_KEY_BANDS`, for which `count` random
    fingerprints give an expected bucket size of at most half of `slice_size`.
    """
    for key_bands in range(1, MAX_KEY_BANDS + 1):
        n_bands = radius + key_bands
        if count <= slice_size / 2 * 2 ** (BITS // n_bands * key_bands):
            break
    bands = [
        sum(1 << bit for bit in range(band, BITS, n_bands)) for band in range(n_bands)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, key_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays rebatched so that no tile is split. The input must be sorted by tile, its first column."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.concatenate(
            [pending, np.stack([column.to_numpy() for column in batch.columns])], axis=1
        )
        complete, pending = np.split(
            columns, [np.searchsorted(columns[0], columns[0, -1])], axis=1
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    counts, n_shingles = np.zeros(BITS, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * counts > n_shingles, bitorder="little").tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, to avoid holding all the words of a large text in memory."""
    words, start, too_short = [], 0, True
    while start < len(text):
        boundary = WHITESPACE.search(text, start + STRETCH_BYTES)
        end = boundary.end() if boundary else len(text)
        words, start = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split(),
            end,
        )
        if len(words) >= shingle_words:
            too_short = False
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(shingle_words))),
            )
    if too_short and words:
        yield [b" ".join(words)]
