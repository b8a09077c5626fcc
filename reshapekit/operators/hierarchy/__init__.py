"""Operators for parent-child hierarchies.

``nodes`` has one row per node: a unique, non-NULL ``id`` and its ``parent_id``. Some operators
also need ``name``, the stored ``path`` (ancestor ids from the root down, e.g. ``/5/7``) or the
stored ``depth``. A root's parent is NULL or :data:`ROOT_PARENT`. Parents may be missing, and
parent links may form cycles.

Many nodes can share a parent or an ancestor, which skews those keys. Sums per ancestor are
therefore partially aggregated before the shuffle, and joins on those keys are kept simple so that
adaptive query execution can split skewed partitions. Spark broadcasts the node table only if it
is small.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_PARENT = -1


def is_root() -> Column:
    """Return whether a node's ``parent_id`` marks it as a root."""
    return F.coalesce(F.col("parent_id") == ROOT_PARENT, F.lit(True))
