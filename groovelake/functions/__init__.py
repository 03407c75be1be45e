"""Column expressions that use only Spark's built-in functions and run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use directly in `select` or `withColumn`.

    During predicate pushdown, Catalyst inlines a projected expression into every filter it pushes below the
    projection. It cannot inline a generator, and exploding a single-element array is otherwise a no-op.
    """
    return F.explode(F.array(value))
