"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], thin: bool = False
) -> DataFrame:
    """Keep one row per key, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles all rows for a key to one task. For hot keys, set
    ``thin`` to deduplicate within each Arrow batch first, at the cost of a pass through Python.
    """
    if thin:
        stream_df = stream_df.mapInArrow(
            partial(_deduplicate_batches, list(keys)), stream_df.schema
        )
    return stream_df.dropDuplicates(list(keys))


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].combine_chunks())
