"""Row numbering and positional operators that avoid moving a table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column, as_columns
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.storage import materialize

# Number of consecutive rows per window partition when computing lag.
_BLOCK_ROWS = 4096


def with_row_ids(
    df: DataFrame, name: str, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Add a unique, non-negative 64-bit ID.

    Without ``order``, no shuffle is needed, but IDs have gaps and depend on partitioning. With
    ``order``, IDs are contiguous from 0 and tied rows get consecutive IDs.
    """
    if not order:
        return df.withColumn(name, F.monotonically_increasing_id())

    sorted_df = range_partition_and_sort(df, order, name)
    # Collects only one row per partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min(as_column(name))).collect()
    )
    offsets, preceding_rows = [], 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets.append((partition_id, preceding_rows - first_id))
        preceding_rows += row_count
    offsets_df = F.broadcast(
        create_inline_table(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    numbered_df = sorted_df.join(offsets_df, "_range").withColumn(
        name, as_column(name) + F.col("_shift")
    )
    return numbered_df.drop("_range", "_shift")


def with_row_ids_by_key(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Number each group's rows from 0. Unlike a window, this sorts a skewed group in parallel."""
    counted_df = with_running_sums(df, keys, order, _count=F.lit(1))
    return counted_df.withColumn(name, F.col("_count") - 1).drop("_count")


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[ColumnOrName],
    right_order: Sequence[ColumnOrName],
    position: str = "pos",
) -> DataFrame:
    """Join ``left`` and ``right`` by row position, truncating to the shorter side."""
    return with_row_ids(left, position, left_order).join(
        with_row_ids(right, position, right_order), position
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    into: str = "previous",
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in the group, or NULL for the first row.

    Equivalent to ``lag``, but the window is partitioned by fixed-size blocks of the sorted table
    instead of by group. Each block includes a copy of the previous block's last row.
    """
    position = F.col("_position")
    current_block = F.call_function("div", position, F.lit(block_rows))
    next_row_block = F.call_function("div", position + 1, F.lit(block_rows))
    blocks_df = with_row_ids(df, "_position", [*keys, *order]).withColumn(
        "_block", F.explode(F.sequence(current_block, next_row_block))
    )
    window = Window.partitionBy("_block").orderBy(position)
    is_same_group = F.lit(True)
    for key in as_columns(keys):
        is_same_group &= F.lag(key).over(window).eqNullSafe(key)
    previous_row = F.when(
        is_same_group, F.lag(F.struct(*as_columns(columns))).over(window)
    )
    lagged_df = blocks_df.withColumn(into, previous_row).filter(
        F.col("_block") == current_block
    )
    return lagged_df.drop("_position", "_block")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **sum_exprs: Column
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression.

    Each window covers only a group's rows within one range partition. The totals from earlier
    partitions are carried into that window as an extra leading row.
    """
    keys = as_columns(keys)
    sorted_df = range_partition_and_sort(
        df.withColumns(sum_exprs), [*keys, *order], "_position"
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .withColumns({name: F.sum(name).over(preceding_window) for name in sum_exprs})
        .filter("_continues")
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_first("_position")
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sorted_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sum_exprs})
        .filter(F.col("_position").isNotNull())
        .drop("_range", "_position", "_continues")
    )


def limit_rows(
    df: DataFrame, n: int = 20, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return up to ``n`` rows. ``order`` makes this repeatable; each task emits its top ``n``."""
    return (df.orderBy(*as_columns(order)) if order else df).limit(n)


def range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName], position: str
) -> DataFrame:
    """Sort into balanced range partitions, adding their ID and an increasing ``position``.

    The partition ID is stored in ``_range``. The result is materialized because range boundaries
    are sampled and would differ between evaluations.
    """
    order = as_columns(order)
    return materialize(
        # Break ties by source partition ID so that a skewed sort key can span several partitions.
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order, "_range")
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                position: F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
