"""Track record changes across batches without collecting all rows for a key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.operators.aggregates import latest_per_key, ordered_list
from reshapekit.operators.positional import range_partition_and_sort


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, keeping only rows that start a new version of a record.

    ``order`` must start with a time column. All columns outside ``keys`` and ``order`` are
    tracked. Adds ``changed``, the columns that differ from the previous version (NULL for the
    first), and ``valid_to``, the start time of the next version (NULL for the current one).

    The table is sorted once, and each window covers one key within one range partition. To handle
    partition boundaries, each partition's last row is copied to the next partition, and its first
    version is broadcast so that earlier partitions can compute ``valid_to``.
    """
    tracked_columns = [name for name in df.columns if name not in (*keys, *order)]
    key_col = F.struct(*as_columns(keys)).alias("_key")
    time_col = as_column(order[0])
    window = Window.partitionBy(*as_columns(keys), "_range").orderBy("_position")
    sorted_df = range_partition_and_sort(df, [*keys, *order], "_position").withColumn(
        "_own", F.lit(True)
    )
    boundary_df = _select_row_per_range(sorted_df, F.max_by).withColumns(
        {"_range": F.col("_range") + 1, "_own": F.lit(False)}
    )

    previous = F.col("_previous")
    changed = F.col("changed")
    differences = [
        F.when(~previous[name].eqNullSafe(as_column(name)), name)
        for name in tracked_columns
    ]
    changed_names = F.array_compact(F.array(*differences).cast("array<string>"))
    versions_df = (
        sorted_df.union(boundary_df)
        .withColumn(
            "_previous", F.lag(F.struct(*as_columns(tracked_columns))).over(window)
        )
        .withColumn("changed", F.when(previous.isNotNull(), changed_names))
        .filter(F.col("_own") & (changed.isNull() | (F.size(changed) > 0)))
        .drop("_previous", "_own")
    )

    # Safe to broadcast: one row per range partition, regardless of table size.
    version_start = F.struct("_range", time_col.alias("time"))
    first_versions_df = _select_row_per_range(versions_df, F.min_by)
    first_versions_df = first_versions_df.groupBy(key_col).agg(
        ordered_list(version_start).alias("_firsts")
    )
    next_range_start = F.get(
        F.filter("_firsts", lambda start: start["_range"] > F.col("_range")), 0
    )
    valid_to = F.coalesce("_next", next_range_start)["time"].alias("valid_to")
    return (
        versions_df.select(
            "*", key_col, F.lead(version_start).over(window).alias("_next")
        )
        .join(F.broadcast(first_versions_df), "_key", "left")
        .select(*as_columns(df.columns), changed, valid_to)
    )


def _select_row_per_range(
    df: DataFrame, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    return (
        df.groupBy("_range")
        .agg(agg_func(F.struct("*"), "_position").alias("row"))
        .select("row.*")
    )


def merge_patches(
    df: DataFrame, keys: Sequence[str], patch_column: str, order: Sequence[str]
) -> DataFrame:
    """Merge each key's maps in order with JSON Merge Patch semantics, returning a sorted map.

    Later entries overwrite earlier ones, and a NULL value deletes the entry. Entries absent from
    a patch are unchanged. Rows are pre-aggregated to one per key and entry before the shuffle.
    """
    entries = F.explode_outer(as_column(patch_column)).alias("_field", "_value")
    changes_df = df.select(*as_columns([*keys, *order]), entries)
    latest_df = latest_per_key(changes_df, [*keys, "_field"], order)
    non_null_entries = ordered_list(
        F.when(F.col("_value").isNotNull(), F.struct("_field", "_value"))
    )
    return latest_df.groupBy(*as_columns(keys)).agg(
        F.map_from_entries(non_null_entries).alias(patch_column)
    )
