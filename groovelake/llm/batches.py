"""Running NumPy and Arrow code over a frame's rows, in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21

# The values of each output column, as lists, NumPy arrays or Arrow arrays of one length.
Columns = Sequence[Sequence]


def sanitize_text_column(name: str) -> Column:
    """A text column as the operators read it: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges that cover `texts`. Each holds at most `size` bytes beyond its first text."""
    blocks = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    bounds = [*np.flatnonzero(np.diff(blocks, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def sliced(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches, in `slices`."""
    return (texts[part] for texts in batches for part in slices(texts))


def add_columns(
    frame: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Columns]],
) -> DataFrame:
    """Add the columns that `compute` makes, row for row, from a task's batches of `source`.

    Only `source` travels to Python. Columns that the frame already has under the new names are replaced.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield _to_record_batch(columns, layout).to_struct_array()

    packed = f"_{uuid.uuid4().hex}"
    # The mark keeps the optimiser from copying the call into a later filter, which would run it twice.
    return (
        frame.withColumn(packed, computed.asNondeterministic()(source))
        .withColumns({name: F.col(packed)[name] for name in fields.names})
        .drop(packed)
    )


def map_batches(
    frame: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """The rows, however many, that `compute` makes from each task's batches."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)
    return frame.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, layout) for columns in compute(batches)
        ),
        fields,
    )


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of the given lengths laid end to end: the range that each element is in, and its place there."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def build_list_array(
    counts: Sequence[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    """`values` divided into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)
