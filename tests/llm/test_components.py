import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from groovelake.llm.batches import add_columns, slices, sanitize_text_column
from groovelake.llm.characters import RUN_LENGTH, CharacterTable
from groovelake.llm.components import UnionFind, connected_components
from tests.llm.support import make_df, reference_components
from tests.support.compare import rows_of
from tests.support.plans import largest_partition_share, physical_plan

EDGE_SCHEMA = "one bigint, other bigint"


def test_union_find_uses_lowest_index_as_root():
    left, right = np.random.default_rng(1).integers(500, size=(2, 400))
    union_find = UnionFind(500)
    for batch in np.split(np.arange(400), 4):
        union_find.merge(left[batch], right[batch])
    assert dict(enumerate(union_find.roots)) == reference_components(
        range(500), list(zip(left, right))
    )


def test_large_star_graph_does_not_skew_partitions(cluster):
    components = connected_components(
        cluster.range(1, 30_000).select("id", F.lit(0).cast("bigint").alias("hub"))
    )
    assert rows_of(components.groupBy("root").count()) == [(0, 29_999)]
    assert largest_partition_share(components) < 0.3


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(make_df(spark, [], EDGE_SCHEMA)).isEmpty()


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["", "a" * 7, "b" * 100, "c", "", "d" * 9, "e" * 9])
    batches = [texts[batch_slice].to_pylist() for batch_slice in slices(texts, 10)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[1:])) <= 10 for batch in batches)
    assert not list(slices(texts[:0]))


def test_runs_preserve_all_characters_for_any_text_length():
    texts = ["", "é😀 b", "word " * RUN_LENGTH, "x" * (2 * RUN_LENGTH + 1)]
    reconstructed = [""] * len(texts)
    for run in CharacterTable().runs(texts):
        assert len(run.points) <= RUN_LENGTH + 2
        for segment, text_index, offset in zip(
            np.split(run.points, run.starts[1:]), run.owners, run.offsets
        ):
            assert offset == len(reconstructed[text_index])
            reconstructed[text_index] += segment[1:-1].tobytes().decode("utf-32-le")
    assert reconstructed == texts


def test_add_columns_evaluates_udf_once_on_sanitized_text(spark):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text"), F.lit(1).alias("COPY")
    )
    result = add_columns(
        df,
        sanitize_text_column("text"),
        "copy string",
        lambda batches: ([texts] for texts in batches),
    )
    assert rows_of(result.drop("text")) == [("a\ufffd",)]
    assert physical_plan(result.filter("copy <> ''")).count("ArrowEvalPython") == 1
