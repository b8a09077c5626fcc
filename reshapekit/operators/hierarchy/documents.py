"""Serialize trees as nested JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.operators.aggregates import nest_pages
from reshapekit.operators.hierarchy.routes import build_node_routes

DEFAULT_PAGE_SIZE = 10_000


def build_tree_documents(
    nodes: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Serialize every tree as JSON, with ``{"id", "name", "children"}`` nested to any depth.

    Returns ``top_id``, ``status``, ``page``, ``n_nodes`` and ``document``. Every node belongs to
    exactly one document, and children are ordered by id. An orphaned branch is treated as a
    separate tree, and a cycle is broken at its minimum id and marked ``cyclic``.

    A tree with more than ``page_size`` nodes is paginated in depth-first order, so no task holds
    an entire large tree. Each page is a complete document that starts at the root: ancestors from
    earlier pages are repeated as ``{"id", "continued": true, "children"}``.
    """
    nodes_with_routes = build_node_routes(nodes).join(nodes.select("id", "name"), "id")
    # Sorting by route yields depth-first preorder, which is the serialization order.
    pages = nest_pages(
        nodes_with_routes.withColumns(
            {"top_id": F.col("route")[0], "level": F.size("route")}
        ),
        into="entries",
        fields=["id", "name", "level"],
        keys=["top_id"],
        order=["route"],
        page_size=page_size,
        header={"status": F.min("status"), "first_route": F.min("route")},
    )
    return pages.select(
        "top_id",
        "status",
        "page",
        F.size("entries").alias("n_nodes"),
        F.concat(
            _ancestor_json_prefix(F.col("first_route")),
            _serialize_nodes(F.col("entries")),
        ).alias("document"),
    )


def _ancestor_json_prefix(route: Column) -> Column:
    """Concatenate the JSON prefixes of all ancestors of a page's first node."""
    ancestors = F.slice(route, 1, F.size(route) - 1)
    prefixes = F.transform(
        ancestors,
        lambda node_id: _node_json_prefix(
            node_id.alias("id"), F.lit(True).alias("continued")
        ),
    )
    return F.array_join(prefixes, "")


def _serialize_nodes(entries: Column) -> Column:
    """Serialize nodes in order, closing finished subtrees after each and all after the last."""

    def serialize_entry(entry: Column, i: Column) -> Column:
        next_level = F.get(entries, i + 1)["level"]
        levels_to_close = entry["level"] - F.coalesce(next_level, F.lit(1)) + 1
        return F.concat(
            _node_json_prefix(entry["id"].alias("id"), entry["name"].alias("name")),
            F.repeat(F.lit("]}"), levels_to_close),
            F.when(next_level <= entry["level"], ",").otherwise(""),
        )

    return F.array_join(F.transform(entries, serialize_entry), "")


def _node_json_prefix(*fields: Column) -> Column:
    """Return a node's JSON up to and including the opening bracket of its ``children`` array."""
    node_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.concat(F.rtrim(node_json, F.lit("}")), F.lit(',"children":['))
