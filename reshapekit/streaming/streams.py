"""Streaming queries that maintain a table through appends, running aggregations or upserts.

Each stream stores its checkpoint alongside its table, so the two cannot be mismatched. Restarting
it on the same folder, from any process, resumes without data loss or duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reshapekit.session import overridden, get_parallelism, temporary_conf_defaults
from reshapekit.sinks.keyed_table import KeyedTable

DEFAULT_INTERVAL = "5 seconds"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Late rows are never dropped, so state never expires. Store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream(ABC):
    """Base class for streaming ``rows`` to a table, with table and checkpoint in ``folder``."""

    def __init__(self, rows: DataFrame, folder: str):
        self._spark = rows.sparkSession
        self._rows = rows
        self._folder = folder

    def start(
        self,
        interval: str | None = DEFAULT_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if None, process available data and stop.

        ``state_partitions`` cannot change after the first start, so size it for future state
        growth. It defaults to the session's shuffle partitions if set, otherwise its core count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self._folder}/_checkpoint"
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        # A query copies the session config at startup, so it can be restored right afterwards.
        with (
            temporary_conf_defaults(
                self._spark,
                _STATE_STORE_SETTINGS
                | {_SHUFFLE_PARTITIONS_KEY: str(get_parallelism(self._spark))},
            ),
            overridden(self._spark, overrides),
        ):
            return writer.trigger(**trigger).start()

    def run(
        self,
        interval: str | None = DEFAULT_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        """:meth:`start` the stream and block until it terminates."""
        self.start(interval, state_partitions).awaitTermination()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(None, state_partitions)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the writer that saves each micro-batch to the table."""


class AppendingStream(Stream):
    """Appends each row exactly once to a Parquet table."""

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._rows.schema).parquet(self._folder)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self._folder)


class AggregatingStream(Stream):
    """Materializes a streaming aggregation as a table.

    Spark's state store holds the groups. Each micro-batch upserts the groups it updated.
    """

    def __init__(self, aggregated_df: DataFrame, folder: str, keys: Sequence[str]):
        super().__init__(aggregated_df, folder)
        schema = StructType([*aggregated_df.schema, StructField("_batch", LongType())])
        self._table = KeyedTable(self._spark, folder, schema, keys, order=["_batch"])

    def read(self) -> DataFrame:
        return self._table.read().drop("_batch")

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: self._table.upsert(
                df.withColumn("_batch", F.lit(batch_id))
            )
        )


class UpsertTarget(Protocol):
    """A table that supports idempotent upserts."""

    def upsert(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


class UpsertingStream(Stream):
    """Upserts each micro-batch into a table, such as a ``KeyedTable`` or a ``SqliteTable``."""

    def __init__(self, rows: DataFrame, folder: str, table: UpsertTarget):
        super().__init__(rows, folder)
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(lambda df, _: self._table.upsert(df))
