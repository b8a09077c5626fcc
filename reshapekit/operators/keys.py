"""Validate hashed surrogate keys and assign stable, sequential ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.functions.text import hash_key
from reshapekit.operators.positional import with_row_ids


def find_key_collisions(
    df: DataFrame, columns: Sequence[str], separator: str = "|"
) -> DataFrame:
    """Find distinct values of ``columns`` whose ``hash_key`` collides when no separator is used.

    Returns the colliding ``key``, ``n_sharing``, and the ``separated_key`` that disambiguates them.
    """
    distinct_df = df.select(*as_columns(columns)).dropna().distinct()
    concatenated = F.concat(*[column.cast("string") for column in as_columns(columns)])
    # After deduplication, each window partition only holds the distinct splits of one short string.
    counts_df = distinct_df.withColumn(
        "n_sharing", F.count("*").over(Window.partitionBy(concatenated))
    )
    return counts_df.filter(F.col("n_sharing") > 1).select(
        *as_columns(columns),
        hash_key(*columns).alias("key"),
        "n_sharing",
        hash_key(*columns, separator=separator).alias("separated_key"),
    )


def find_inconsistent_keys(
    df: DataFrame, columns: Sequence[str], normalizers: Mapping[str, Column]
) -> DataFrame:
    """Find distinct values of ``columns`` that are equal when normalized but get different keys.

    ``normalizers`` maps a subset of the columns to normalizing expressions, each added as
    ``<column>_meaning``. Returns each raw value's ``key`` and its normalized value's ``n_keys``.
    """
    normalized_cols = {f"{name}_meaning": expr for name, expr in normalizers.items()}
    distinct_df = (
        df.select(*as_columns(columns)).distinct().withColumns(normalized_cols).dropna()
    )
    partition_cols = as_columns(
        [*[name for name in columns if name not in normalizers], *normalized_cols]
    )
    # After deduplication, each window partition only holds the distinct raw forms of one value.
    counts_df = distinct_df.withColumn(
        "n_keys", F.count("*").over(Window.partitionBy(*partition_cols))
    )
    return counts_df.filter(F.col("n_keys") > 1).withColumn("key", hash_key(*columns))


def assign_surrogate_keys(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    key_column: str,
) -> DataFrame:
    """Assign surrogate keys to the natural keys in ``columns`` that are not in ``existing_df``.

    Keys are assigned in first-seen order, continuing after the maximum existing ``key_column`` or
    starting at 1. The result includes the ``order`` columns of each first occurrence and is meant
    to be appended to ``existing_df``. Natural keys are compared with null-safe equality.
    """
    natural_key = F.struct(*as_columns(columns)).alias("_value")
    first_seen_df = incoming_df.groupBy(natural_key).agg(
        F.min(F.struct(*as_columns(order))).alias("_first")
    )
    new_df = first_seen_df.join(
        existing_df.select(natural_key), "_value", "anti"
    ).select("_value.*", "_first.*")
    (max_key,) = existing_df.agg(F.max(as_column(key_column))).first()
    numbered_df = with_row_ids(new_df, key_column, [*order, *columns])
    return numbered_df.withColumn(
        key_column, as_column(key_column) + (max_key or 0) + 1
    )
