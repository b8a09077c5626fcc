"""Expand array columns into scalar columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.arrays import length
from reshapekit.functions.columns import as_column


def arrays_to_columns(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Replace each array column in ``widths`` with ``<name>_0``, ``<name>_1`` and so on.

    Column order is preserved. Long arrays are truncated; short or NULL arrays are NULL-padded.
    """
    missing_columns = [name for name in widths if name not in df.columns]
    if missing_columns:
        raise ValueError(f"The table has no columns {missing_columns}.")
    columns = []
    for name in df.columns:
        column = as_column(name)
        if name in widths:
            columns += [
                F.get(column, i).alias(f"{name}_{i}") for i in range(widths[name])
            ]
        else:
            columns.append(column)
    return df.select(*columns)


def get_max_array_lengths(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return each column's maximum array length, which is the width needed to avoid truncation."""
    max_lengths = df.agg(*[F.max(length(name)) for name in columns]).first()
    return {name: width or 0 for name, width in zip(columns, max_lengths)}


def compute_column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, non-NULL count ``n_filled`` and ``total`` per integer column."""
    values = F.array(*[as_column(name) for name in columns]).cast("array<bigint>")
    names = F.lit(list(columns)).cast("array<string>")
    unpivoted_df = df.select(F.posexplode(values).alias("position", "value"))
    totals_df = unpivoted_df.groupBy("position").agg(
        F.count("value").alias("n_filled"), F.sum("value").alias("total")
    )
    return totals_df.select(
        F.get(names, "position").alias("column_name"), "n_filled", "total"
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, total ``n_rows`` and non-NULL count ``n_filled`` for every column."""
    non_null_counts = F.array(*[F.count(as_column(name)) for name in df.columns]).alias(
        "n_filled"
    )
    column_stats = F.inline(
        F.arrays_zip(F.lit(df.columns).alias("column_name"), "n_filled")
    )
    counts_df = df.agg(F.count("*").alias("n_rows"), non_null_counts).select(
        "n_rows", column_stats
    )
    return counts_df.select("column_name", "n_rows", "n_filled")
