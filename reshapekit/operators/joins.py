"""Joins and set operations that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_columns
from reshapekit.storage import materialize


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Column | list, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per join key.

    The aggregate is materialized first so that Spark knows its size when planning the join. A
    small aggregate is broadcast, which avoids shuffling ``df``. With a large one, both sides read
    directly from a shuffle, which adaptive query execution needs to split a hot key across tasks.
    """
    return df.join(materialize(aggregate_df, "summary"), on, how)


def set_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the sorted, distinct rows of ``left`` not in ``right``, using null-safe equality.

    Unlike ``subtract``, which joins first and deduplicates afterwards, this deduplicates both
    sides before the shuffle.
    """
    compare_cols = as_columns(columns or left.columns)
    union_df = left.select(*compare_cols, F.lit(False).alias("_on_right")).union(
        right.select(*compare_cols, F.lit(True))
    )
    distinct_df = union_df.groupBy(*compare_cols).agg(
        F.max("_on_right").alias("_on_right")
    )
    return (
        distinct_df.filter(~F.col("_on_right")).drop("_on_right").orderBy(*compare_cols)
    )


def find_dangling_references(
    df: DataFrame, columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the foreign keys in ``columns`` missing from ``keys_df``, with counts in ``n_rows``.

    Columns are matched by position. As in SQL, a foreign key with a NULL in any column is not
    checked or reported.
    """
    references_df = df.select(*as_columns(columns)).dropna()
    union_df = references_df.withColumn("_is_key", F.lit(False)).union(
        keys_df.select("*", F.lit(True))
    )
    counts_df = union_df.groupBy(*as_columns(columns)).agg(
        F.count("*").alias("n_rows"), F.max("_is_key").alias("_is_key")
    )
    return counts_df.filter(~F.col("_is_key")).drop("_is_key")
