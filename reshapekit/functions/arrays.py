"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column


def flatten_distinct(arrays: ColumnOrName) -> Column:
    """Flatten and deduplicate an array of arrays, keeping each element's first occurrence.

    NULL inner arrays are skipped; a NULL element is kept once.
    """
    return F.array_distinct(F.flatten(F.array_compact(as_column(arrays))))


def length(array: ColumnOrName) -> Column:
    """Return the array size, or 0 for a NULL array."""
    return F.coalesce(F.array_size(as_column(array)), F.lit(0))
