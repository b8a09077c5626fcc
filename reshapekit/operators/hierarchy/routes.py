"""Hierarchy operators based on depth-first order.

A node's *route* lists the ids from the root of its tree down to the node itself. Sorting by route
yields a preorder traversal, in which every node immediately precedes its descendants. An orphaned
branch is treated as a separate tree, and a cycle is broken at its minimum id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_columns
from reshapekit.operators.hierarchy.cycles import break_cycles
from reshapekit.operators.hierarchy.walks import walk_up
from reshapekit.operators.positional import with_row_ids


def build_node_routes(nodes: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``route`` and the ``status`` assigned by ``walk_up``.

    Cycles are broken first, so they are never traversed. If ``nodes`` already has these columns
    from a stored result, they are reused without validation or recomputation.
    """
    if {"route", "status"} <= set(nodes.columns):
        return nodes.select("id", "route", "status")
    forest = break_cycles(nodes.select("id", "parent_id"))
    root_status = F.when(F.col("cycle_id").isNotNull(), "opened").otherwise("rooted")
    walks = walk_up(forest, root_status=root_status).replace(
        "opened", "cyclic", "status"
    )
    return walks.select("id", F.reverse("walk").alias("route"), "status")


def build_nested_sets(nodes: DataFrame) -> DataFrame:
    """Number all nodes from 0 in depth-first order, so that each subtree is a contiguous range.

    Returns ``id``, ``top_id``, the node's own ``first_number`` and its subtree's ``last_number``.
    Descendant queries can then use a range filter instead of a recursive join.
    """
    numbered_routes = with_row_ids(
        build_node_routes(nodes).select("route"), "number", ["route"]
    )
    top_id = F.col("route")[0].alias("top_id")
    return (
        numbered_routes.select(F.explode("route").alias("id"), top_id, "number")
        .groupBy("id", "top_id")
        .agg(
            F.min("number").alias("first_number"), F.max("number").alias("last_number")
        )
    )


def find_lowest_common_ancestors(
    members: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the lowest common ancestor of the node ids in each group of ``members``.

    Returns ``n_nodes``, ``ancestor_id`` and ``ancestor_depth``. The last two are NULL for a group
    that spans several trees. A node counts as its own ancestor, and unknown ids are ignored.
    """
    keys = as_columns(keys)
    # The common prefix of the minimum and maximum routes is shared by every route in the group.
    route_bounds = (
        members.select(*keys, "id")
        .distinct()
        .join(build_node_routes(nodes).select("id", "route"), "id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_nodes"),
            F.min("route").alias("_a"),
            F.max("route").alias("_z"),
        )
    )
    common_ancestors = F.array_intersect("_a", "_z")
    return route_bounds.select(
        *keys,
        "n_nodes",
        F.try_element_at(common_ancestors, F.lit(-1)).alias("ancestor_id"),
        (F.nullif(F.size(common_ancestors), F.lit(0)) - 1).alias("ancestor_depth"),
    )
