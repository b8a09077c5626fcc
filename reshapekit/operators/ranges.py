"""Expand integer ranges into rows, count their steps, and collapse rows back into ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.operators.positional import with_row_ids
from reshapekit.session import get_parallelism

# Maximum number of range elements built as a single array.
DEFAULT_CHUNK_SIZE = 65_536


def expand_range(
    df: DataFrame, column: str, chunk: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Explode each value n into rows for 0 through n. A negative or NULL n produces no rows.

    Ranges longer than ``chunk`` are split into chunks and repartitioned before they are
    exploded. All other rows are exploded without a shuffle.
    """
    n = as_column(column)
    n_type = df.schema[column].dataType
    short_ranges_df = df.filter(n.between(0, chunk - 1)).withColumn(
        column, F.explode(F.sequence(F.lit(0), n))
    )

    start = F.col("_start")
    # Chunks are small until exploded, so set the partition count to stop AQE coalescing them.
    num_partitions = get_parallelism(df.sparkSession)
    long_ranges_df = (
        df.filter(n >= chunk)
        .withColumn("_start", _explode_chunk_starts(n, chunk))
        .repartition(num_partitions)
        .withColumn(column, F.explode(F.sequence(start, _chunk_end(start, n, chunk))))
        .drop("_start")
    )
    return short_ranges_df.unionByName(long_ranges_df).withColumn(
        column, n.cast(n_type)
    )


def count_range_steps(
    df: DataFrame, column: str, owner: str, chunk: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Count ``n_rows`` and distinct non-NULL ``n_owners`` per ``step`` of :func:`expand_range`.

    Input rows are never exploded. A row covers every step up to its n and an owner every step up
    to its maximum n, so both counts are running sums over range endpoints in descending order.
    """
    endpoints_df = (
        df.filter(as_column(column) >= 0)
        .groupBy(as_column(owner).alias("owner"), as_column(column).alias("n"))
        .agg(F.count("*").alias("rows"))
    )
    # Each owner now has one row per distinct n, so this window stays small even for a hot key.
    is_owner_max = F.col("n") == F.max("n").over(Window.partitionBy("owner"))
    endpoints_df = endpoints_df.withColumn(
        "owners", (is_owner_max & F.col("owner").isNotNull()).cast("bigint")
    )
    sum_exprs = [F.sum("rows").alias("rows"), F.sum("owners").alias("owners")]
    histogram_df = endpoints_df.groupBy("n").agg(*sum_exprs)

    # Split ranges at chunk boundaries so that each chunk has an independent running sum.
    start = F.col("start")
    chunks_df = (
        histogram_df.withColumn("start", _explode_chunk_starts(F.col("n"), chunk))
        .groupBy(start, _chunk_end(start, F.col("n"), chunk).alias("end"))
        .agg(*sum_exprs)
    )
    desc_window = Window.partitionBy(start).orderBy(F.desc("end"))
    intervals_df = chunks_df.select(
        F.coalesce(F.lead("end").over(desc_window) + 1, start).alias("first"),
        "end",
        F.sum("rows").over(desc_window).alias("n_rows"),
        F.sum("owners").over(desc_window).alias("n_owners"),
    )
    steps_df = intervals_df.withColumn("step", F.explode(F.sequence("first", "end")))
    return steps_df.select(
        F.col("step").cast(df.schema[column].dataType), "n_rows", "n_owners"
    )


def collapse_ranges(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``first`` and ``last`` of each run of consecutive integers or dates per group.

    NULLs and duplicates are ignored. This is the inverse of :func:`expand_range`.
    """
    keys, value = as_columns(keys), F.col("_value")
    values_df = df.select(*keys, as_column(column).alias("_value")).filter(
        value.isNotNull()
    )
    is_date = isinstance(df.schema[column].dataType, DateType)
    # Gaps and islands: the value minus its row number is constant within a run.
    island_id = (F.unix_date(value) if is_date else value) - F.col("_number")
    return (
        with_row_ids(values_df.distinct(), "_number", [*keys, value])
        .groupBy(*keys, island_id.alias("_run"))
        .agg(F.min(value).alias("first"), F.max(value).alias("last"))
        .drop("_run")
    )


def _explode_chunk_starts(n: Column, chunk: int) -> Column:
    return F.explode(F.sequence(F.lit(0), n.cast("bigint"), F.lit(chunk)))


def _chunk_end(start: Column, n: Column, chunk: int) -> Column:
    return F.least(start + (chunk - 1), n)
