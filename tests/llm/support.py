"""Small synthetic corpora and reference implementations of logic shared by several operators."""

from random import Random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "ÉCOLE école İ ß",
    "a\u00a0b\u2003c\x1cd",
    "\x00",
    "12345 !!!",
    "歌手 😀 שׁ",
    "x" * 3000,
]


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def generate_text(seed, num_words, syllables="ba de ki lo mu na pe ri so tu"):
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_components(nodes, edges):
    """Return each node's connected component by propagating the minimum ID along edges until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
