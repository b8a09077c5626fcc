"""Route validated rows to an accepted table or to quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns


def sink_with_quarantine(
    validated_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows with a ``reason`` to ``verdict=quarantined`` and others to ``verdict=accepted``.

    Both folders are filled by one write, so the input is checked once and every row lands in
    exactly one of them, even when tasks are retried. Within each, rows are split into
    ``by_<column>=<value>`` folders. Returns the quarantined rows as written.
    """
    # Partition paths cannot distinguish "" from NULL, so the data files keep the original columns.
    partition_columns = {
        "verdict": F.when(F.col("reason").isNull(), "accepted").otherwise(
            "quarantined"
        ),
        **{f"by_{name}": as_column(name) for name in partition_by},
    }
    output_df = validated_df.withColumns(partition_columns)
    output_df.write.partitionBy(*partition_columns).parquet(folder)
    written_df = validated_df.sparkSession.read.schema(output_df.schema).parquet(folder)
    return written_df.filter(F.col("verdict") == "quarantined").select(
        *as_columns(validated_df.columns)
    )
