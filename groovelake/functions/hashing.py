"""Content fingerprints that are independent of row order, so they can be aggregated in parallel."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from groovelake.functions import ColumnOrName
from groovelake.functions.numbers import zero_if_null


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns in `schema`.

    Spark's hash skips nulls, so a null indicator is included for each column. Nested values are hashed as JSON.
    """
    hash_inputs = [F.lit(seed)]
    for field in schema:
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        hash_inputs += [
            F.isnull(field.name),
            F.to_json(field.name) if is_nested else field.name,
        ]
    return F.xxhash64(*hash_inputs)


def hash_sum(schema: StructType) -> Column:
    """Aggregate function: sum the row hashes. Partial sums can be added to get the sum for the full dataset."""
    return F.sum(row_hash(schema).cast("decimal(28,0)"))


def digest(row_count: ColumnOrName, hash_total: ColumnOrName) -> Column:
    """Combine a row count and a `hash_sum` into a 16-character hex digest."""
    return F.substring(
        F.sha2(F.concat_ws(":", row_count, zero_if_null(hash_total)), 256), 1, 16
    )


def fingerprint(schema: StructType) -> Column:
    """Aggregate function: compute a 16-character hex digest that is sensitive to value changes and duplicate rows."""
    return digest(F.count("*"), hash_sum(schema))
