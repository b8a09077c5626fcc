"""Aggregations that select one row per key, or collect values and rows into arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column, as_columns
from reshapekit.operators.positional import with_row_ids_by_key


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` per key, using map-side partial aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(
        F.struct(*as_columns(value_columns)), F.struct(*as_columns(order))
    )
    latest_df = df.groupBy(*as_columns(keys)).agg(latest.alias("_latest"))
    return latest_df.select(*as_columns(keys), "_latest.*").select(
        *as_columns(df.columns)
    )


def ordered_list(value: ColumnOrName, order: Sequence[ColumnOrName] = ()) -> Column:
    """Aggregate the non-NULL values into an array, ascending by ``order`` and then by value."""
    value = as_column(value)
    if not order:
        return F.sort_array(F.collect_list(value))
    sort_keys = [key.alias(f"rank_{i}") for i, key in enumerate(as_columns(order))]
    entry = F.when(value.isNotNull(), F.struct(*sort_keys, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def collect_by_key(
    df: DataFrame, keys: Sequence[str], column: str, order: Sequence[str] = ()
) -> DataFrame:
    """Collect each group's non-NULL values of ``column`` into one ordered array.

    Each group must fit in a single output row. For larger groups, use :func:`nest_pages`.
    """
    return df.groupBy(*as_columns(keys)).agg(ordered_list(column, order).alias(column))


def union_arrays_by_key(
    df: DataFrame, keys: Sequence[str], column: str, order: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's arrays into one deduplicated array, treating NULL as a regular element.

    Elements are ordered by first occurrence if ``order`` is given, and by value otherwise. Rows
    are first deduplicated by group and element, so memory use scales with the size of the result
    rather than the number of rows in a group.
    """
    keys = as_columns(keys)
    exploded_df = df.select(
        "*", F.posexplode_outer(as_column(column)).alias("_position", "_element")
    )
    # NULL and empty arrays produce a row with a NULL position, keeping their group in the result.
    group_keys = [*keys, "_element", F.col("_position").isNotNull().alias("_present")]
    if order:
        first_occurrence = F.min(F.struct(*as_columns(order), "_position")).alias(
            "_first"
        )
        distinct_df = exploded_df.groupBy(*group_keys).agg(first_occurrence)
        entry = F.struct("_first", "_element")
    else:
        distinct_df = exploded_df.select(*group_keys).distinct()
        entry = F.struct("_element")
    merged = ordered_list(F.when(F.col("_present"), entry))["_element"]
    return distinct_df.groupBy(*keys).agg(merged.alias(column))


def nest_rows(
    df: DataFrame,
    into: str,
    fields: Sequence[str],
    keys: Sequence[str] = (),
    order: Sequence[str] = (),
    header: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each group into one row with an array of structs containing ``fields``.

    The array is sorted by ``order``, then by the fields. ``header`` adds constant or
    aggregate columns. Without keys the result has exactly one row, even for empty input.
    Each group must fit in a single output row. For larger groups, use :func:`nest_pages`.
    """
    header_columns = [value.alias(name) for name, value in (header or {}).items()]
    nested = ordered_list(F.struct(*as_columns(fields)), order).alias(into)
    return df.groupBy(*as_columns(keys)).agg(*header_columns, nested)


def nest_pages(
    df: DataFrame,
    into: str,
    fields: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    page_size: int,
    header: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`nest_rows` for groups of any size: one row per ``page`` of ``page_size`` rows.

    Pages are 0-based, and only a group's last can be partial. ``header`` aggregates are per page.
    """
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}.")
    page = F.call_function("div", F.col("_number"), F.lit(page_size))
    paged_df = with_row_ids_by_key(df, "_number", keys, order).withColumn("page", page)
    return nest_rows(paged_df, into, fields, [*keys, "page"], ["_number"], header)
