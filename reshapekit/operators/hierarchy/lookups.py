"""Non-recursive hierarchy operators that rely on direct parent links or stored paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column
from reshapekit.functions.paths import filled_segments, path_segments, segment_id
from reshapekit.operators.aggregates import nest_pages, nest_rows
from reshapekit.operators.hierarchy import is_root


def explode_path(
    df: DataFrame, column: str = "path", separator: str = "/"
) -> DataFrame:
    """Replace a path column with one row per ``pos`` and ``segment``.

    See :func:`reshapekit.functions.paths.path_segments` for what counts as a segment.
    """
    segments = F.posexplode(path_segments(column, separator)).alias("pos", "segment")
    return df.select("*", segments).drop(as_column(column))


def parent_lookup(nodes: DataFrame, columns: Sequence[str] = ("name",)) -> DataFrame:
    """Add ``parent_<column>`` for each of ``columns``, and a ``parent_found`` flag."""
    parents = nodes.select(
        F.col("id").alias("_parent"),
        *[as_column(c).alias(f"parent_{c}") for c in columns],
    )
    joined = nodes.join(parents, F.col("parent_id") == F.col("_parent"), "left")
    return joined.withColumn("parent_found", F.col("_parent").isNotNull()).drop(
        "_parent"
    )


def flatten_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``name``, ``parent`` and ``depth`` once per segment of each node's path.

    ``parent`` is always the direct parent's name; use :func:`path_ancestors` for segment names.
    """
    # Join before exploding to look up the parent once per node rather than once per segment.
    exploded = explode_path(parent_lookup(nodes))
    return exploded.select("id", "name", F.col("parent_name").alias("parent"), "depth")


def path_ancestors(nodes: DataFrame) -> DataFrame:
    """Return ``ancestor_level``, ``ancestor_id`` and ``ancestor_name`` per non-empty segment."""
    return _join_ancestor_names(nodes, _path_ids())


def build_level_columns(
    nodes: DataFrame, levels: int, separator: str = " > "
) -> DataFrame:
    """Build a flat dimension table from each node's stored path, followed by the node itself.

    Columns from ``level_0`` on hold the first ``levels`` names; ``n_levels`` counts all entries.
    ``breadcrumb`` concatenates all names, using ``?`` for unknown ones.
    """
    ancestors = _join_ancestor_names(nodes, F.array_append(_path_ids(), F.col("id")))
    chains = nest_rows(
        ancestors, "chain", ["ancestor_level", "ancestor_name"], keys=["id"]
    )
    names = F.col("chain.ancestor_name")
    return chains.select(
        "id",
        *[F.get(names, level).alias(f"level_{level}") for level in range(levels)],
        F.size(names).alias("n_levels"),
        F.array_join(names, separator, "?").alias("breadcrumb"),
    )


def _path_ids() -> Column:
    return F.transform(filled_segments("path"), lambda segment: segment_id(segment))


def _join_ancestor_names(nodes: DataFrame, ancestor_ids: Column) -> DataFrame:
    ancestors = nodes.select(
        "id", F.posexplode(ancestor_ids).alias("ancestor_level", "ancestor_id")
    )
    names = nodes.select(
        F.col("id").alias("ancestor_id"), F.col("name").alias("ancestor_name")
    )
    return ancestors.join(names, "ancestor_id", "left").select(
        *ancestors.columns, "ancestor_name"
    )


def nest_children(nodes: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``name`` with its direct ``children``, ordered by id.

    All children of a node must fit in one row; :func:`page_children` has no such limit.
    """
    children_by_parent = nest_rows(
        _nodes_with_existing_parent(nodes),
        "children",
        ["id", "name"],
        keys=["parent_id"],
    )
    joined = nodes.join(
        children_by_parent.withColumnRenamed("parent_id", "id"), "id", "left"
    )
    return joined.select(
        "id", "name", F.coalesce("children", F.array()).alias("children")
    )


def page_children(nodes: DataFrame, page_size: int) -> DataFrame:
    """Paginate the ``children`` of each ``parent_id`` in id order, with one row per ``page``."""
    children = _nodes_with_existing_parent(nodes)
    return nest_pages(
        children, "children", ["id", "name"], ["parent_id"], ["id"], page_size
    )


def _nodes_with_existing_parent(nodes: DataFrame) -> DataFrame:
    """Keep only nodes whose parent exists, so roots and orphans cannot form a skewed group."""
    parents = nodes.select(F.col("id").alias("parent_id"))
    return nodes.select("parent_id", "id", "name").join(parents, "parent_id", "semi")


def audit_hierarchy(nodes: DataFrame) -> DataFrame:
    """Validate each node against its parent, returning one row per ``id`` and ``problem``.

    A node with a ``missing_parent`` skips the other checks: ``own_parent``, ``bad_path`` and
    ``bad_depth``. If the parent's stored value is NULL, the node's value fails only if it is NULL.
    """
    expected_path = F.when(is_root(), "").otherwise(
        F.concat("parent_path", F.lit("/"), "parent_id")
    )
    expected_depth = F.when(is_root(), 0).otherwise(
        F.col("parent_depth").cast("bigint") + 1
    )
    is_linked = is_root() | F.col("parent_found")
    checks = {
        "missing_parent": ~is_linked,
        "own_parent": F.col("parent_id") == F.col("id"),
        "bad_path": is_linked
        & (F.col("path").isNull() | (F.col("path") != expected_path)),
        "bad_depth": is_linked
        & (F.col("depth").isNull() | (F.col("depth") != expected_depth)),
    }
    problems = F.array(*[F.when(failed, problem) for problem, failed in checks.items()])
    nodes_with_parents = parent_lookup(nodes, ["path", "depth"])
    return nodes_with_parents.select("id", F.explode(problems).alias("problem")).dropna(
        subset="problem"
    )


def find_replacement_parents(nodes: DataFrame) -> DataFrame:
    """Find the nearest existing ancestor in each orphan's stored path, excluding the node itself.

    Returns ``id``, ``lost_parent_id`` and ``new_parent_id``, which is NULL if no ancestor exists.
    """
    orphans = parent_lookup(nodes, columns=[]).filter(
        ~is_root() & ~F.col("parent_found")
    )
    path_entries = F.posexplode_outer(_path_ids()).alias("level", "named")
    candidates = orphans.select(
        "id", F.col("parent_id").alias("lost_parent_id"), path_entries
    )
    existing_id = F.col("survivor")
    joined = candidates.join(
        nodes.select("id").toDF("survivor"), F.col("named") == existing_id, "left"
    )
    nearest_ancestor = F.max_by(
        existing_id, F.when(existing_id != F.col("id"), F.col("level"))
    )
    return joined.groupBy("id", "lost_parent_id").agg(
        nearest_ancestor.alias("new_parent_id")
    )
