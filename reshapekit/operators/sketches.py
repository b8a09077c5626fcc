"""Single-pass approximate aggregations over large columns.

Each task emits a fixed-size sketch instead of its rows. With many tasks, a single merge would
still be a bottleneck, so sketches are merged in intermediate groups first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column

_NUM_MERGE_GROUPS = 512

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096

# A frequent-items sketch has an error below 3.5 * total count / number of tracked items.
_SKETCH_ERROR_FACTOR = 3.5


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a ``merge_group`` column that groups partitions for two-stage aggregation."""
    return df.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), _NUM_MERGE_GROUPS)
    )


def approx_quantiles(
    df: DataFrame, value_col: ColumnOrName, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate ``value`` at each percentile ``pct``, with the exact ``n_values``.

    Values come from the column and are not interpolated. If it has none, the result is empty.
    """
    values_df = df.select(as_column(value_col).cast("double").alias("value"))
    sketch_expr = F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE)
    merged_df = _aggregate_sketch(
        values_df, sketch_expr, F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    )

    count = F.kll_sketch_get_n_double("sketch")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    entries = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), quantiles.alias("value")
    )
    quantiles_df = merged_df.filter(count > 0).select(
        count.alias("n_values"), F.inline(entries)
    )
    return quantiles_df.select("pct", "n_values", "value")


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float, error_share: float
) -> DataFrame:
    """Find every key in at least ``min_share`` of the rows, with its ``approx_rows``.

    NULL counts as a key. The estimation error is at most ``error_share`` of all rows, so keys up
    to ``2 * error_share`` below the threshold may appear as false positives.
    """
    if not 0 < error_share < min_share / 2:
        raise ValueError(
            "The error share must be positive and below half of the least share."
        )
    sketch_size = int(_SKETCH_ERROR_FACTOR / error_share) + 1
    max_candidates = min(sketch_size, int(1 / (min_share - 2 * error_share)) + 1)

    sketch_expr = F.call_function(
        "approx_top_k_accumulate", as_column(key), F.lit(sketch_size)
    )
    merge_expr = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(sketch_size)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    candidates_df = _aggregate_sketch(df, sketch_expr, merge_expr).select(
        F.inline(top_k), "n_rows"
    )
    heavy_hitters_df = candidates_df.filter(
        F.col("count") >= F.col("n_rows") * (min_share - error_share)
    )
    return heavy_hitters_df.select(
        F.col("item").alias(key), F.col("count").alias("approx_rows")
    )


def _aggregate_sketch(
    df: DataFrame, sketch_expr: Column, merge_expr: Column
) -> DataFrame:
    """Return one row with the global ``sketch`` and ``n_rows``, or no rows if ``df`` is empty."""
    grouped = with_merge_group(df).groupBy("merge_group")
    partial_sketches_df = grouped.agg(
        sketch_expr.alias("sketch"), F.count("*").alias("n_rows")
    )
    # Group by a constant: without a key, empty partitions would still have to emit a sketch,
    # which some sketch types do not support.
    global_group = partial_sketches_df.groupBy(F.lit(True).alias("whole"))
    return global_group.agg(merge_expr.alias("sketch"), F.sum("n_rows").alias("n_rows"))
