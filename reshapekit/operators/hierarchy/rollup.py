"""Roll up measures over subtrees."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.operators.hierarchy.cycles import break_cycles
from reshapekit.operators.joins import join_aggregate
from reshapekit.storage import materialize, materialize_with_metrics


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each node's ``id`` and the sums of ``measures`` over the node and its descendants.

    Every node is counted once, even in a cycle, where all members share the same subtree.

    Uses pointer jumping to avoid building the transitive closure. In iteration k, a node holds the
    sums of the top 2^k levels of its subtree and propagates them to the ancestor 2^k levels up.
    Nodes with no such ancestor are pruned. Each iteration has at most one row per node, and a
    depth of 1,000 takes ten iterations.
    """
    measure_cols = as_columns(measures)
    sum_aggs = [F.sum(as_column(name)).alias(name) for name in measures]
    edges = break_cycles(nodes.select("id", "parent_id"))
    forest = materialize(nodes.select("id", *measure_cols).join(edges, "id"), "forest")

    active_nodes = forest.select(
        "id", F.col("parent_id").alias("target"), *measure_cols
    )
    partial_sums = [active_nodes.drop("target")]
    remaining = True
    while remaining:
        propagated_sums = active_nodes.select(
            F.col("target").alias("id"), *measure_cols
        )
        partial_sums.append(propagated_sums)
        next_hops = active_nodes.select(
            F.col("id").alias("target"), F.col("target").alias("onward")
        )
        next_active_nodes = (
            active_nodes.unionByName(propagated_sums, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("target").alias("target"), *sum_aggs)
            .join(next_hops.dropna(), "target")
            .select("id", F.col("onward").alias("target"), *measure_cols)
        )
        active_nodes, metrics = materialize_with_metrics(
            next_active_nodes, "sums", remaining=F.count("*")
        )
        remaining = metrics["remaining"]

    partial_sums = reduce(DataFrame.union, partial_sums)
    non_cycle_ids = forest.filter(F.col("cycle_id").isNull()).select("id")
    # Each cycle was broken at its minimum id, so that node's subtree sums apply to every member.
    cycle_members = forest.select("id", "cycle_id").dropna()
    cycle_partials = partial_sums.withColumnRenamed("id", "cycle_id").join(
        cycle_members, "cycle_id", "semi"
    )
    cycle_sums = join_aggregate(
        cycle_members, cycle_partials.groupBy("cycle_id").agg(*sum_aggs), "cycle_id"
    )
    return (
        partial_sums.groupBy("id")
        .agg(*sum_aggs)
        .join(non_cycle_ids, "id")
        .union(cycle_sums.drop("cycle_id"))
    )
