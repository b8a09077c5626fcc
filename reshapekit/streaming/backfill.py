"""Backfill by replaying an archived table through the same stream that processes live data.

The archive is replayed in time-based batches (waves). After each batch the stream processes all
available data and stops, so every later batch resumes from the checkpoint, like a scheduled job.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit import storage
from reshapekit.functions.columns import as_column
from reshapekit.streaming.streams import Stream

DEFAULT_NUM_BATCHES = 2


def split_into_time_batches(
    df: DataFrame, time_column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into ``num_batches`` equal time ranges; NULL timestamps go to the first batch."""
    if num_batches < 1:
        raise ValueError(f"There must be at least one wave, not {num_batches}.")
    timestamp = as_column(time_column)
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    if min_time is None or num_batches == 1:
        return [df]
    boundary_times = [
        min_time + (max_time - min_time) * i / num_batches
        for i in range(1, num_batches)
    ]
    boundaries = [
        F.lit(ts.isoformat()).cast(df.schema[time_column].dataType)
        for ts in boundary_times
    ]
    return [
        df.filter((timestamp < boundaries[0]) | timestamp.isNull()),
        *[
            df.filter((timestamp >= start) & (timestamp < end))
            for start, end in pairwise(boundaries)
        ],
        df.filter(timestamp >= boundaries[-1]),
    ]


def _append_parquet(wave: DataFrame, landing: str) -> None:
    wave.write.parquet(landing, mode="append")


def backfill(
    stream_factory: Callable[[SparkSession, str, str], Stream],
    archive_df: DataFrame,
    time_column: str,
    deliver: Callable[[DataFrame, str], None] = _append_parquet,
    num_batches: int = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay ``archive_df`` through a stream and return the stream's output table.

    ``stream_factory(spark, landing, output)`` creates the stream. ``deliver(batch_df, landing)``
    writes one batch to the landing folder, as Parquet by default.
    """
    spark = archive_df.sparkSession
    landing = storage.working_folder(spark, "landing")
    storage.make_folder(spark, landing)
    stream = stream_factory(spark, landing, storage.working_folder(spark, "streamed"))
    for batch_df in split_into_time_batches(archive_df, time_column, num_batches):
        deliver(batch_df, landing)
        stream.catch_up(state_partitions)
    return stream.read()
