"""Materialized hierarchy paths such as ``/5/7``, which list a node's ancestors root first."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.functions.text import matches_whole, split_tokens


def path_segments(path: ColumnOrName, separator: str = "/") -> Column:
    """Split a path into segments, keeping leading and interior empty ones.

    A NULL path, or one without the separator, yields a single NULL segment.
    """
    path = as_column(path)
    null_segment = F.array(F.lit(None).cast("string"))
    return F.when(path.contains(separator), split_tokens(path, separator)).otherwise(
        null_segment
    )


def filled_segments(path: ColumnOrName, separator: str = "/") -> Column:
    """Return a path's non-empty segments, or an empty array if it is NULL or has no separator."""
    path = as_column(path)
    segments = F.array_remove(F.split(path, re.escape(separator)), "")
    return F.when(path.contains(separator), segments).otherwise(F.array())


def segment_id(segment: ColumnOrName) -> Column:
    """Parse a segment as a node id; NULL unless it is all ASCII digits and fits in a bigint."""
    segment = as_column(segment)
    return F.when(matches_whole(segment, r"\d+"), segment.try_cast("bigint"))


def build_path(ancestors: Column, separator: str = "/") -> Column:
    """Build a path from an array of ancestor ids, root first. An empty array yields ``""``."""
    return F.array_join(F.array_prepend(ancestors.cast("array<string>"), ""), separator)
