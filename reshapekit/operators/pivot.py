"""Pivot from long to wide format, keeping the first value in each cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns, make_unique_names
from reshapekit.sources.small_tables import collect_at_most


def get_pivot_values(df: DataFrame, pivot_col: str) -> list:
    """Return the distinct values of ``pivot_col`` in ascending order, NULL first.

    Each value becomes a column, so exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_df = df.select(as_column(pivot_col).alias("value")).distinct()
    rows = collect_at_most(
        distinct_df.orderBy("value"), max_values, f"values of {pivot_col!r}"
    )
    return [row.value for row in rows]


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    order_col: str | None = None,
    values: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, keeping the first non-NULL value.

    Values are ordered by ``order_col``. If it is omitted, the minimum value is kept so the result
    never depends on partitioning. Pass ``values`` to set the output columns and skip the scan for
    distinct values. Column names are ``prefix`` plus the pivot value, with ``null`` for NULL.
    """
    pivot_expr = as_column(pivot_col)
    pivot_type = df.schema[pivot_col].dataType
    is_candidate = as_column(value_col).isNotNull()
    if values is None:
        values = get_pivot_values(df, pivot_col)
    else:
        is_requested = pivot_expr.isin([v for v in values if v is not None])
        is_candidate &= F.coalesce(is_requested, F.lit(None in values))

    # For string values, Spark's built-in pivot evaluates every row against every output column.
    # Here each row is aggregated only into its own cell; rows with no cell just preserve their key.
    # Wrapping the pivot value in a struct allows NULL as a map key.
    first_value = F.min_by(
        as_column(value_col), as_column(order_col or value_col)
    ).alias("_value")
    map_key = F.when(is_candidate, F.struct(pivot_expr.alias("value"))).alias("_slot")
    cells_df = df.groupBy(*as_columns(keys), map_key).agg(first_value)
    entries = F.collect_list(
        F.when(F.col("_slot").isNotNull(), F.struct("_slot", "_value"))
    )
    grouped_df = cells_df.groupBy(*as_columns(keys)).agg(
        F.map_from_entries(entries).alias("_cells")
    )

    labels = [f"{prefix}{'null' if v is None else v}" for v in values]
    names = make_unique_names([*keys, *labels])[len(keys) :]
    columns = [
        F.col("_cells")[F.struct(F.lit(v).cast(pivot_type).alias("value"))].alias(name)
        for v, name in zip(values, names)
    ]
    return grouped_df.select(*as_columns(keys), *columns)


def find_pivot_conflicts(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str, order_col: str
) -> DataFrame:
    """Find cells with multiple distinct values, of which :func:`pivot_first` keeps only one.

    Returns each cell's ``n_rows`` and ``n_values``, plus its ``kept_value`` and
    ``latest_value`` by ``order_col``. NULL values are ignored.
    """
    cell_keys = as_columns([*keys, pivot_col])
    value_col = as_column(value_col)
    order_col = as_column(order_col)
    value_stats_df = (
        df.filter(value_col.isNotNull())
        .groupBy(*cell_keys, value_col)
        .agg(
            F.count("*").alias("_rows"),
            F.min(order_col).alias("_first"),
            F.max(order_col).alias("_last"),
        )
    )
    cell_stats_df = value_stats_df.groupBy(*cell_keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min_by(value_col, "_first").alias("kept_value"),
        F.max_by(value_col, "_last").alias("latest_value"),
    )
    return cell_stats_df.filter(F.col("n_values") > 1)
