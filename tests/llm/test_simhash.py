import re
import tracemalloc
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from groovelake.llm import bit_slices, simhash
from groovelake.llm.components import connected_components
from groovelake.llm.jobs import simhash_groups
from groovelake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    build_band_masks,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    reference_components,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*bit_strings))
        or "0",
        2,
    )


def reference_clusters(fingerprints, radius=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def generate_clustered_fingerprints(seed, num_clusters, cluster_size, max_bit_flips):
    rng = Random(seed)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for centre in (rng.getrandbits(64) for _ in range(num_clusters))
        for _ in range(cluster_size)
    }
    return rng.sample(sorted(fingerprints), len(fingerprints))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force_within_stop_indices(radius, monkeypatch):
    monkeypatch.setattr(bit_slices, "COMPARISONS_AT_ONCE", 100)
    fingerprints = generate_clustered_fingerprints(radius, 4, 90, 5)
    fingerprints[1] = fingerprints[0]
    stops = [
        next(stop for stop in (64, 65, 200, len(fingerprints)) if stop > index)
        for index in range(len(fingerprints))
    ]
    batches = bit_slices.find_hamming_pairs(
        np.array(fingerprints, np.uint64), np.array(stops), radius
    )
    pairs = [(i, j) for i, stop in enumerate(stops) for j in range(i + 1, stop)]
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        expected
        and sorted(pair for batch in batches for pair in zip(*batch)) == expected
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(10**5, 5), (10**9, 15), (10**11, 35), (10**15, 70)]
)
def test_four_bit_flips_leave_at_least_one_band_unchanged(count, tables):
    masks = build_band_masks(count, 4, 2048)
    rng = Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(cluster):
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    fingerprints = dict(enumerate(generate_clustered_fingerprints(3, 3, 250, 7)))
    nodes_df = make_df(
        cluster,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node bigint, fingerprint bigint",
    )
    components_df = connected_components(
        find_fingerprint_edges(nodes_df, 4, slice_size=16)
    )
    assert rows_of(components_df) == [
        (node, root)
        for node, root in reference_clusters(fingerprints).items()
        if node != root
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = with_fingerprints(make_df(spark, [(1, "A b\n\nÇ d")]))
    ((actual, expected),) = rows_of(
        fingerprints_df, "fingerprint", F.xxhash64(F.lit("a b Ç d"))
    )
    assert actual == expected


def test_edge_case_long_and_duplicate_rows_match_brute_force(cluster):
    long_text = generate_text(1, 70_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + " more",
                long_text.upper(),
                "a b c d a",
                *["same words"] * 30,
            ]
        )
    )
    rows = [
        (doc_id, text, "clash", "clash")
        for doc_id, text in [*texts.items(), (3, texts[3]), (None, long_text)]
    ]
    docs = make_df(
        cluster, rows, "doc_id bigint, text string, fingerprint string, id string"
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_clusters(fingerprints)
    assert groups[12] == groups[13] == 11
    expected = [
        (
            doc_id,
            to_signed_int64(fingerprints.get(doc_id, fingerprints[11])),
            groups.get(doc_id),
        )
        for doc_id, *_ in rows
    ]
    assert_same_rows(rows_of(near_duplicate_groups(docs)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "twin", "a"),
        (2, "Twin", None),
        (2, "Twin", None),
        (7, "own", "b"),
        (8, None, "c"),
        (9, "", "d"),
    ]
    docs = make_df(
        spark, [*rows, (None, "twin", "e")], "doc_id bigint, text string, id string"
    )
    assert rows_of(drop_near_duplicates(docs)) == [(None, "twin", "e"), *rows[2:5]]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_clusters(fingerprints).items()
    ]
    assert_same_rows(rows_of(simhash_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize("stretch", [1, 5, 40])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", stretch)
    rng = Random(stretch)
    texts = ["".join(rng.choices("abCé  \n\x0b\x1c", k=size)) for size in range(200)]
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS)]:
        assert int.from_bytes(
            simhash._compute_simhash(text.encode(), 4), "little"
        ) == reference_fingerprint(text)


def test_fingerprints_long_text_in_bounded_memory():
    text = b"ab " * 300_000
    tracemalloc.start()
    fingerprint = simhash._compute_simhash(text, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert int.from_bytes(fingerprint, "little") == reference_fingerprint("ab ab ab ab")
    assert peak < 5_000_000
