"""Per-partition side effects that run on the executors."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 10_000


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Call ``action`` with the Arrow batches of each non-empty partition.

    This is ``foreachPartition`` without the cost of pickling row by row. A task can run more
    than once, so the action must be idempotent.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            action(chain([first_batch], batches))
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def sink_partitions(
    df: DataFrame,
    connect: Callable,
    statement: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Execute a parameterised statement for every row, using one connection per partition.

    ``connect`` is called on the executors and returns a DB-API connection. The columns are bound
    to the statement's parameters in order. Delivery is at-least-once, so use an upsert.
    """
    for_each_partition(
        df, partial(execute_batches, connect, statement, batch_size=batch_size)
    )


def execute_batches(
    connect: Callable,
    statement: str,
    batches: Iterable[pa.RecordBatch],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Execute ``statement`` for all rows in one transaction to avoid partial writes on failure."""
    with closing(connect()) as connection, closing(connection.cursor()) as cursor:
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_size):
                columns = batch.slice(offset, batch_size).columns
                cursor.executemany(
                    statement, list(zip(*[c.to_pylist() for c in columns]))
                )
        connection.commit()
