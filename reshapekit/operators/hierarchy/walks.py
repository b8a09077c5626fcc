"""Traverse parent links to any depth, ignoring stored paths.

Uses path doubling: each iteration extends every unfinished walk with the entire walk of its last
node, so a depth of 1,000 takes ten iterations. Finished walks are written only once, and each
iteration is materialized, so losing an executor reruns only that executor's tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.paths import build_path
from reshapekit.operators.hierarchy import is_root
from reshapekit.operators.hierarchy.lookups import parent_lookup
from reshapekit.storage import materialize_with_metrics


def walk_up(
    nodes: DataFrame, around_loops: bool = False, root_status: Column | str = "rooted"
) -> DataFrame:
    """Return each node's ``id``, ``status`` and ``walk``: the node, then its ancestors in order.

    The status is the topmost node's ``root_status`` if it is a root, ``orphaned`` if its parent is
    missing, and ``cyclic`` for nodes in or below a cycle. A cyclic walk traverses its cycle once if
    ``around_loops`` is set. Otherwise it is NULL, and cycle length does not affect the cost.
    """
    status, walk = F.col("status"), F.col("walk")
    walks = _init_walks(nodes, F.lit(root_status))
    finished = []
    max_finishable_length = 1
    while True:
        walks, metrics = materialize_with_metrics(
            walks,
            "walks",
            unfinished=F.count_if(status.isNull()),
            longest=F.max(F.when(status != "cyclic", F.size(walk))),
        )
        finished.append(walks.filter(status.isNotNull()))
        unfinished = walks.filter(status.isNull())
        # Depths are contiguous, so if no walk finished at the maximum length, the rest are cyclic.
        only_cycles_remain = metrics["longest"] != max_finishable_length
        if not metrics["unfinished"] or (only_cycles_remain and not around_loops):
            break
        walks = _extend_walks(
            unfinished, reduce(DataFrame.union, [*finished[:-1], walks])
        )
        max_finishable_length *= 2

    walks = reduce(DataFrame.union, [*finished[:-1], walks]).fillna(
        {"status": "cyclic"}
    )
    return (
        walks
        if around_loops
        else walks.withColumn("walk", F.when(status != "cyclic", walk))
    )


def _init_walks(nodes: DataFrame, root_status: Column) -> DataFrame:
    parent_found = F.col("parent_found")
    edges = nodes.select("id", "parent_id", root_status.alias("status"))
    return parent_lookup(edges, columns=[]).select(
        "id",
        F.when(
            ~parent_found, F.when(is_root(), F.col("status")).otherwise("orphaned")
        ).alias("status"),
        F.when(parent_found, F.array("id", "parent_id"))
        .otherwise(F.array("id"))
        .alias("walk"),
    )


def _extend_walks(unfinished: DataFrame, all_walks: DataFrame) -> DataFrame:
    extensions = all_walks.toDF("reached", "onward_status", "onward")
    joined = unfinished.withColumn("reached", F.element_at("walk", -1)).join(
        extensions, "reached"
    )
    extended_walk = F.array_union("walk", "onward")
    # The two walks overlap at the node they were joined on. Any other duplicate indicates a cycle.
    has_cycle = F.size(extended_walk) < F.size("walk") + F.size("onward") - 1
    status = F.when(has_cycle, "cyclic").otherwise(F.col("onward_status"))
    return joined.select("id", status.alias("status"), extended_walk.alias("walk"))


def rebuild_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``status``, ``top_id``, ``new_path`` and ``new_depth``.

    The last three are NULL for ``cyclic`` nodes. See :func:`walk_up` for the statuses.
    """
    depth = F.array_size("walk") - 1
    return walk_up(nodes).select(
        "id",
        "status",
        F.element_at("walk", -1).alias("top_id"),
        build_path(F.reverse(F.slice("walk", 2, depth))).alias("new_path"),
        depth.alias("new_depth"),
    )


def build_ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Pair every ``id`` with each ``ancestor_id`` and its minimum ``distance`` (0 for itself)."""
    ancestors = F.posexplode("walk").alias("distance", "ancestor_id")
    pairs = walk_up(nodes, around_loops=True).select("id", ancestors)
    return pairs.select("id", "ancestor_id", "distance")
