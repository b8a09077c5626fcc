"""Detect and break cycles in parent links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.operators.joins import join_aggregate
from reshapekit.storage import materialize_with_metrics


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return the ``id`` of every node in a cycle, with the cycle's minimum id as ``cycle_id``.

    Uses pointer jumping: each node tracks an ancestor pointer, whose distance doubles every
    iteration, and the minimum id along the way. A node is pruned once its pointer leaves the
    hierarchy or nothing points to it, neither of which happens in a cycle. Row size is constant
    and the number of iterations is logarithmic, even for long cycles.
    """
    pointers = nodes.select(
        "id", F.col("parent_id").alias("target"), F.col("id").alias("least")
    )
    previous_count = None
    while True:
        next_hops = pointers.toDF("target", "onward_target", "onward_least")
        target_ids = pointers.select(F.col("target").alias("id")).distinct()
        next_pointers = (
            pointers.join(target_ids, "id", "semi")
            .join(next_hops, "target")
            .select(
                "id",
                F.col("onward_target").alias("target"),
                F.least("least", "onward_least").alias("least"),
                (F.col("onward_least") < F.col("least")).alias("lowered"),
            )
        )
        next_pointers, metrics = materialize_with_metrics(
            next_pointers,
            "jumps",
            remaining=F.count("*"),
            lowered=F.count_if("lowered"),
        )
        pointers = next_pointers.drop("lowered")
        if metrics["remaining"] in (0, previous_count) and not metrics["lowered"]:
            return pointers.select("id", F.col("least").alias("cycle_id"))
        previous_count = metrics["remaining"]


def find_cycles(nodes: DataFrame) -> DataFrame:
    """Return the result of :func:`find_cycle_members` with each cycle's ``cycle_length``."""
    members = find_cycle_members(nodes)
    lengths = members.groupBy("cycle_id").agg(
        F.count("*").cast("int").alias("cycle_length")
    )
    return join_aggregate(members, lengths, "cycle_id").select(
        "id", "cycle_id", "cycle_length"
    )


def break_cycles(nodes: DataFrame) -> DataFrame:
    """Convert the hierarchy to a forest by making the minimum-id node of each cycle a root.

    Adds ``cycle_id``, which is NULL for nodes that were not in a cycle.
    """
    labeled_nodes = nodes.join(find_cycle_members(nodes), "id", "left")
    keeps_parent = ~F.col("id").eqNullSafe(F.col("cycle_id"))
    return labeled_nodes.withColumn(
        "parent_id", F.when(keeps_parent, F.col("parent_id"))
    )
