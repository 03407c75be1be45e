"""Conform DataFrames from different providers to a common schema."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.errors import SchemaError
from groovelake.functions import ColumnOrName, column


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from `df`."""
    return [name for name in required if name not in df.columns]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `SchemaError` if `df` is missing any required column."""
    if missing := missing_columns(df, required):
        raise SchemaError(f"missing required columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], mapping: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Project and cast `df` to a target schema of column names and types.

    `mapping` gives the source column or expression for each target column. Unmapped columns are null.
    """
    return df.select(
        *[
            column(mapping.get(name, F.lit(None))).cast(data_type).alias(name)
            for name, data_type in schema.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema. Spark prunes it from a union without executing it."""
    return conform_to_schema(spark.range(0).limit(0), schema, {})


def split_by_cutoffs(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split `df` into consecutive batches at ascending cutoffs. Rows with a null `time_col` go into the last batch."""
    batches = []
    for cutoff in cutoffs:
        before_cutoff = F.col(time_col) < F.lit(cutoff)
        batches.append(df.filter(before_cutoff))
        df = df.filter(~before_cutoff | F.col(time_col).isNull())
    return [*batches, df]
