"""Jobs on ``places``, a hierarchy whose parent links and stored paths may be inconsistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.functions.decimals import split_decimal, combine_partial_sums
from reshapekit.operators.hierarchy import lookups
from reshapekit.operators.hierarchy.cycles import find_cycles
from reshapekit.operators.hierarchy.documents import (
    DEFAULT_PAGE_SIZE,
    build_tree_documents,
)
from reshapekit.operators.hierarchy.rollup import subtree_sums
from reshapekit.operators.hierarchy.routes import (
    find_lowest_common_ancestors,
    build_nested_sets,
    build_node_routes,
)
from reshapekit.operators.hierarchy.walks import build_ancestor_closure, rebuild_paths
from reshapekit.plans.postings import with_exact_cost
from reshapekit.sinks.files import sink_lines, sink_parquet
from reshapekit.sources.archive import read_table
from reshapekit.storage import working_folder

# Maps the column names used by the hierarchy operators to those of the places table.
_PLACE_COLUMNS = {
    "id": "place_id",
    "name": "place_name",
    "path": "place_path",
    "depth": "place_depth",
}

_CHILDREN = "array<struct<place_id:bigint, place_name:string>>"


def flatten_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place with its parent's name, repeated once per stored path segment.

    A place at depth d produces d + 1 identical rows. For one row per ancestor, use
    :func:`ancestors_from_paths`.
    """
    return lookups.flatten_hierarchy(_read_nodes(spark, data_dir))


def parent_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each place's parent name and flag whether the parent exists.

    ``parent_found`` distinguishes a missing parent from a parent with a NULL name.
    """
    nodes = _read_nodes(spark, data_dir).select("id", "name", "parent_id")
    return _rename_to_place_columns(lookups.parent_lookup(nodes))


def explode_place_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored path into one row per segment.

    Segments are kept as strings, including empty ones, so that malformed paths can be inspected.
    """
    return _rename_to_place_columns(
        lookups.explode_path(_read_nodes(spark, data_dir).select("id", "path"))
    )


def ancestors_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names of the ancestors in each place's stored path.

    This needs only one join but assumes the paths are correct. :func:`place_ancestor_closure`
    follows parent links instead.
    """
    return _rename_to_place_columns(
        lookups.path_ancestors(_read_nodes(spark, data_dir))
    )


def place_level_columns(
    spark: SparkSession, data_dir: str, levels: int = 5
) -> DataFrame:
    """Build a dimension table of places, with a column per level and a breadcrumb.

    Reports can then group by any level without traversing the hierarchy.
    """
    return _rename_to_place_columns(
        lookups.build_level_columns(_read_nodes(spark, data_dir), levels)
    )


def nest_place_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each place's direct children into an array.

    All children of a place must fit in one row. For high fan-out, use :func:`page_place_children`.
    """
    return _rename_to_place_columns(
        lookups.nest_children(_read_nodes(spark, data_dir))
    ).select(
        "place_id",
        "place_name",
        F.size("children").cast("bigint").alias("n_children"),
        F.col("children").cast(_CHILDREN),
    )


def page_place_children(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate each place's children to keep row size bounded regardless of fan-out."""
    pages = lookups.page_children(_read_nodes(spark, data_dir), page_size)
    parent_id = F.col("parent_id").alias("place_id")
    return pages.select(parent_id, "page", F.col("children").cast(_CHILDREN))


def audit_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places with an invalid parent link, or a path or depth inconsistent with their parent.

    Run this before any job that relies on the stored paths.
    """
    return _rename_to_place_columns(
        lookups.audit_hierarchy(_read_nodes(spark, data_dir))
    )


def reattach_orphan_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new parent for each orphaned place based on its stored path.

    Deleting a place disconnects its descendants, but their paths still list their ancestors.
    """
    return _rename_to_place_columns(
        lookups.find_replacement_parents(_read_nodes(spark, data_dir))
    )


def rebuild_place_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all paths and depths from parent links, flagging orphaned and cyclic branches.

    Stored paths go stale when a place is moved. The result contains the corrected values.
    """
    return _rename_to_place_columns(rebuild_paths(_read_nodes(spark, data_dir)))


def place_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table of (place, ancestor) pairs by following parent links.

    With this table, finding all ancestors or descendants of a place takes a single join.
    """
    return _rename_to_place_columns(
        build_ancestor_closure(_read_nodes(spark, data_dir))
    )


def store_place_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each place's route from its root to Parquet, so other jobs can skip the traversal.

    Pass ``output`` as ``routes`` to jobs that accept it. It is only valid until ``places`` changes.
    """
    routes = _rename_to_place_columns(build_node_routes(_read_nodes(spark, data_dir)))
    return sink_parquet(routes, output or working_folder(spark, "routes"))


def place_nested_sets(
    spark: SparkSession, data_dir: str, routes: str | None = None
) -> DataFrame:
    """Number the places using the nested set model, so each subtree is a contiguous range.

    This supports the same queries as the closure table with only one row per place.
    """
    return _rename_to_place_columns(
        build_nested_sets(_read_nodes(spark, data_dir, routes))
    )


def account_common_places(
    spark: SparkSession, data_dir: str, routes: str | None = None
) -> DataFrame:
    """Find the lowest common ancestor of all the places each account has posted to.

    The ancestor identifies the account's region. It is NULL if the account's places span multiple
    trees.
    """
    account_places = read_table(spark, data_dir, "postings").select(
        "acc", F.col("place_id").alias("id")
    )
    ancestors = find_lowest_common_ancestors(
        account_places, _read_nodes(spark, data_dir, routes), ["acc"]
    )
    return ancestors.withColumnRenamed("n_nodes", "n_places")


def find_parent_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places that belong to a cycle of parent links.

    Cycles have no root and must be fixed manually. Each is identified by its smallest place id.
    """
    return _rename_to_place_columns(find_cycles(_read_nodes(spark, data_dir)))


def subtree_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up place counts, posting counts and exact costs over each place's subtree.

    Redelivered postings are deduplicated, and postings for unknown places are excluded.
    """
    postings = read_table(spark, data_dir, "postings")
    costs = with_exact_cost(
        postings.select("posting_id", "place_id", "cost_amount").distinct()
    )
    high, low = split_decimal("cost")
    direct_totals = costs.groupBy(F.col("place_id").alias("id")).agg(
        F.count("*").alias("n_postings"),
        F.sum(high).alias("high"),
        F.sum(low).alias("low"),
    )
    nodes = (
        _read_nodes(spark, data_dir)
        .join(direct_totals, "id", "left")
        .withColumn("n_places", F.lit(1))
    )
    subtree_totals = subtree_sums(nodes, ["n_places", "n_postings", "high", "low"])
    return _rename_to_place_columns(subtree_totals.fillna({"n_postings": 0})).select(
        "place_id",
        "n_places",
        "n_postings",
        combine_partial_sums(F.col("high"), F.col("low")).alias("total_cost"),
    )


def export_nested_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    routes: str | None = None,
) -> DataFrame:
    """Export each place tree as JSON Lines, with children nested inside their parents.

    Returns the written documents with their tree, status, page and number of places.
    """
    documents = build_tree_documents(_read_nodes(spark, data_dir, routes), page_size)
    sink_lines(documents, output or working_folder(spark, "trees"), "document")
    return documents.withColumnRenamed("n_nodes", "n_places")


def _read_nodes(
    spark: SparkSession, data_dir: str, routes: str | None = None
) -> DataFrame:
    column_mapping = {
        place_col: node_col for node_col, place_col in _PLACE_COLUMNS.items()
    }
    places = read_table(spark, data_dir, "places")
    if routes:
        places = places.join(spark.read.parquet(routes), "place_id")
    return places.withColumnsRenamed(column_mapping)


def _rename_to_place_columns(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnsRenamed(_PLACE_COLUMNS)
