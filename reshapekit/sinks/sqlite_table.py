"""An embedded database table backed by SQLite files and sharded by key."""

import json
import os
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reshapekit import storage
from reshapekit.functions.columns import as_columns
from reshapekit.functions.text import hash_key, key_text
from reshapekit.operators.aggregates import latest_per_key
from reshapekit.schemas.binding import bind_schema
from reshapekit.session import get_parallelism
from reshapekit.sinks.partitions import (
    DEFAULT_BATCH_SIZE,
    execute_batches,
    for_each_partition,
)
from reshapekit.task_files import to_local_path

# How long a task waits for an earlier attempt to release the lock on its shard.
_LOCK_TIMEOUT_SECONDS = 600


class SqliteTable:
    """A table that keeps the latest row per key, i.e. the greatest by the ``order`` columns.

    SQLite allows one writer per file, so keys are hash-partitioned into ``shards`` files, each
    written or read by one task. The folder must be mounted on every executor; for a database
    server use :func:`reshapekit.sinks.partitions.sink_partitions`. An existing table keeps its
    shard count, and a missing shard fails the job. Key and order columns must not be NULL.

    If ``key_parts`` is given, the first key column is derived as the ``hash_key`` of those
    columns. This avoids shuffling the 64-digit hash, which can be larger than the rest of the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        shards: int | None = None,
        key_parts: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._key_parts = key_parts
        folder = storage.qualify_path(spark, folder)
        arrow_schema = to_arrow_schema(schema)
        storage_schema = pa.schema(
            [(field.name, _get_storage_type(field)) for field in arrow_schema]
        )
        self._files = _ShardFiles(
            to_local_path(folder), arrow_schema, storage_schema, keys, order
        )
        layout_path = f"{folder}/layout.json"
        if not storage.exists(spark, layout_path):
            shards = shards or get_parallelism(spark)
            storage.make_folder(spark, folder)
            for_each_partition(spark.range(shards), self._files.create)
            storage.write_small_file(spark, layout_path, json.dumps({"shards": shards}))
        self._shards = json.loads(storage.read_small_file(spark, layout_path))["shards"]

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace older rows. The operation is idempotent."""
        keys = as_columns(self._files.keys)
        if self._key_parts:
            df = df.withColumn(self._files.keys[0], key_text(*self._key_parts))
        conformed_df = bind_schema(df, self._schema).select(
            *as_columns(self._schema.names)
        )
        # Deduplicate by key first to reduce database load and skew from hot keys.
        latest_df = latest_per_key(conformed_df, self._files.keys, self._files.order)
        if self._key_parts:
            hashed_key = hash_key(*self._key_parts)
            sharded_df = self._by_shard(latest_df, hashed_key, *keys[1:]).withColumn(
                self._files.keys[0], hashed_key
            )
        else:
            sharded_df = self._by_shard(latest_df, *keys)
        for_each_partition(sharded_df.sortWithinPartitions(*keys), self._files.write)

    def read(self) -> DataFrame:
        """Read all shards into a DataFrame."""
        shard_ids_df = self._spark.range(self._shards, numPartitions=self._shards)
        return shard_ids_df.mapInArrow(self._files.read, self._schema)

    def _by_shard(self, rows: DataFrame, *keys: Column) -> DataFrame:
        shard_id = F.pmod(F.xxhash64(*keys), self._shards).cast("int")
        return rows.repartitionById(self._shards, shard_id)


@dataclass(frozen=True)
class _ShardFiles:
    """Serializable shard reader and writer that runs on the executors."""

    folder: str
    schema: pa.Schema
    stored: pa.Schema
    keys: Sequence[str]
    order: Sequence[str]

    def create(self, batches: Iterator[pa.RecordBatch]) -> None:
        column_defs = [
            _format_column_list([name]) + (" NOT NULL" if name in self.order else "")
            for name in self.schema.names
        ]
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            with closing(sqlite3.connect(self._path(shard_id))) as connection:
                connection.execute(
                    f"CREATE TABLE IF NOT EXISTS records "
                    f"({', '.join(column_defs)}, PRIMARY KEY ({_format_column_list(self.keys)})) WITHOUT ROWID"
                )

    def write(self, batches: Iterator[pa.RecordBatch]) -> None:
        shard_id = TaskContext.get().partitionId()
        columns = self.schema.names
        statement = (
            f"INSERT INTO records VALUES ({', '.join('?' * len(columns))}) "
            f"ON CONFLICT ({_format_column_list(self.keys)}) "
            f"DO UPDATE SET ({_format_column_list(columns)}) = ({_format_column_list(columns, 'excluded.')}) "
            f"WHERE ({_format_column_list(self.order, 'excluded.')}) > ({_format_column_list(self.order)})"
        )
        storage_batches = (batch.cast(self.stored) for batch in batches)
        execute_batches(lambda: self._connect(shard_id), statement, storage_batches)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        )
        for shard_id in shard_ids:
            with closing(self._connect(shard_id)) as connection:
                cursor = connection.execute(
                    f"SELECT {_format_column_list(self.schema.names)} FROM records"
                )
                while rows := cursor.fetchmany(DEFAULT_BATCH_SIZE):
                    yield pa.record_batch(list(zip(*rows)), schema=self.stored).cast(
                        self.schema
                    )

    def _path(self, shard_id: int) -> str:
        if not os.path.isdir(self.folder):
            raise FileNotFoundError(f"{self.folder} is not mounted on this executor.")
        return f"{self.folder}/shard-{shard_id:05d}.db"

    def _connect(self, shard_id: int) -> sqlite3.Connection:
        if not os.path.exists(self._path(shard_id)):
            raise FileNotFoundError(f"The shard {self._path(shard_id)} is lost.")
        return sqlite3.connect(self._path(shard_id), timeout=_LOCK_TIMEOUT_SECONDS)


def _get_storage_type(field: pa.Field) -> pa.DataType:
    """Return a SQLite-compatible type that preserves the column's values and sort order."""
    types = pa.types
    if types.is_timestamp(field.type):
        return pa.int64()
    if types.is_date32(field.type) or types.is_boolean(field.type):
        return pa.int32()
    native_type_checks = (
        types.is_integer,
        types.is_floating,
        types.is_string,
        types.is_binary,
    )
    if any(check(field.type) for check in native_type_checks):
        return field.type
    raise TypeError(f"Column {field.name!r} is {field.type}, which SQLite cannot hold.")


def _format_column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + '"' + name.replace('"', '""') + '"' for name in names)
