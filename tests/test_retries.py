"""Tests for retry-sensitive operations, with every task failing on its first attempt."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension
from groovelake.operators.ranking import with_global_row_number
from tests.support.compare import rows_of

NUM_ROWS = 3000


def fail_first_attempt(df):
    """Return the rows unchanged, but make each task's first attempt fail after emitting them."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retried_write_stores_and_counts_each_row_exactly_once(spark, lake):
    table = lake.appending("raw/numbers")
    metrics = table.append(
        fail_first_attempt(spark.range(0, NUM_ROWS, numPartitions=3)), total=F.sum("id")
    )
    assert metrics == {"rows": NUM_ROWS, "total": sum(range(NUM_ROWS))}
    assert rows_of(table.read()) == [(i,) for i in range(NUM_ROWS)]


def test_retried_tasks_assign_row_numbers_without_gaps_or_duplicates(cluster):
    numbered_df = with_global_row_number(
        fail_first_attempt(cluster.range(0, NUM_ROWS, numPartitions=3)),
        [F.desc("id")],
        "place",
    )
    assert rows_of(numbered_df) == [(i, NUM_ROWS - i) for i in range(NUM_ROWS)]


def test_retried_salted_join_preserves_all_rows(cluster):
    df = fail_first_attempt(
        cluster.range(0, NUM_ROWS, numPartitions=3).withColumn("key", F.col("id") % 2)
    )
    joined_df = join_dimension(
        df, cluster.range(2).toDF("key"), ["key"], spread_by="id", how="inner"
    )
    assert rows_of(joined_df) == [(i, i % 2) for i in range(NUM_ROWS)]
