"""Helpers for inspecting Spark physical plans and partition skew."""

from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import functions as F


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    plans = []
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    last_prior_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    yield plans
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        last_prior_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


def largest_partition_share(df):
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def find_scalability_risks(df):
    """Return the plan's Cartesian products, broadcast nested loop joins, and single-partition windows or sorts."""
    nodes = [line.lstrip(" :+-") for line in physical_plan(df).splitlines()]
    cartesian_nodes = [
        node
        for node in nodes
        if node.startswith(("CartesianProduct", "BroadcastNestedLoopJoin"))
    ]
    single_partition_nodes = [
        node
        for node, child in pairwise(nodes)
        if node.startswith(("Window", "Sort "))
        and child.startswith("Exchange SinglePartition")
    ]
    return cartesian_nodes + single_partition_nodes
