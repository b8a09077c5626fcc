"""Sync a DataFrame to a table in any DB-API database, writing from the executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from pkgutil import resolve_name

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.functions.text import hash_key, key_text
from reshapekit.operators.aggregates import latest_per_key
from reshapekit.sinks.partitions import DEFAULT_BATCH_SIZE, sink_partitions
from reshapekit.storage import Scratch


@dataclass(frozen=True)
class DatabaseConfig:
    """Connection settings and SQL for one table, in the database's dialect and parameter style.

    ``connect`` is a DB-API function or its import path, e.g. ``"sqlite3:connect"``. Executors call
    it with ``options``. ``upsert`` binds all columns and ``delete`` binds the keys, with decimals
    as strings. Each query in ``selects`` runs in its own task and must return all columns;
    together they must return every row exactly once.
    """

    connect: Callable | str
    upsert: str
    selects: Sequence[str]
    delete: str | None = None
    options: dict = field(default_factory=dict)

    def open(self):
        """Open a new database connection."""
        connect = (
            resolve_name(self.connect)
            if isinstance(self.connect, str)
            else self.connect
        )
        return connect(**self.options)


@dataclass(frozen=True)
class DatabaseTable:
    """A database-agnostic ``SqliteTable``. The ``upsert`` statement must keep the newer row."""

    spark: SparkSession
    database: DatabaseConfig
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    key_parts: Sequence[str] = ()

    def upsert(self, df: DataFrame) -> None:
        """Upsert the latest row per key, as determined by the ``order`` columns."""
        if self.key_parts:
            df = df.withColumn(self.keys[0], key_text(*self.key_parts))
        latest = latest_per_key(
            df.select(*as_columns(self.schema.names)), self.keys, self.order
        )
        if self.key_parts:
            latest = latest.withColumn(self.keys[0], hash_key(*self.key_parts))
        _execute_statement(latest, self.database, self.database.upsert)

    def read(self) -> DataFrame:
        """Read the table into a DataFrame."""
        return read_database(self.spark, self.database, self.schema)


def read_database(
    spark: SparkSession, database: DatabaseConfig, schema: StructType
) -> DataFrame:
    """Read the table into a DataFrame, with one partition per query in ``database.selects``."""
    partition_ids = spark.range(
        len(database.selects), numPartitions=len(database.selects)
    )
    return partition_ids.mapInArrow(
        partial(_fetch_batches, database, to_arrow_schema(schema)), schema
    )


def sync_to_database(
    df: DataFrame,
    database: DatabaseConfig,
    keys: Sequence[str],
    **audit_columns: Column,
) -> None:
    """Sync the table with ``df``: insert new rows, update changed rows and delete missing rows.

    The table has the columns of ``df`` followed by ``audit_columns``, which are set on each write
    and excluded from change detection. Keys must be unique and non-null; other columns use
    null-safe equality. Changes are materialized before the first write, so retries and reruns
    are idempotent.
    """
    if not database.delete:
        raise ValueError("A mirror needs a statement that deletes a row.")
    spark = df.sparkSession
    source = df.withColumns(audit_columns)
    row_struct = F.struct(*as_columns(df.columns))
    target = read_database(spark, database, source.schema.toNullable())
    joined = source.withColumn("_wanted", row_struct).join(
        target.select(*as_columns(keys), row_struct.alias("_stored")),
        list(keys),
        "full",
    )

    with Scratch(spark, "changes") as scratch:
        diff = joined.where(~F.col("_wanted").eqNullSafe(F.col("_stored")))
        is_deleted = F.col("_wanted").isNull().alias("_gone")
        changes = scratch.store(diff.select(*as_columns(source.columns), is_deleted))
        _execute_statement(
            changes.where("NOT _gone").drop("_gone"), database, database.upsert
        )
        _execute_statement(
            changes.where("_gone").select(*as_columns(keys)), database, database.delete
        )


def _execute_statement(df: DataFrame, database: DatabaseConfig, statement: str) -> None:
    decimal_columns = [f.name for f in df.schema if isinstance(f.dataType, DecimalType)]
    string_casts = {
        name: as_column(name).try_cast("string") for name in decimal_columns
    }
    sink_partitions(df.withColumns(string_casts), database.open, statement)


def _fetch_batches(
    database: DatabaseConfig, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id in (
        partition_id for batch in batches for partition_id in batch["id"].to_pylist()
    ):
        with closing(database.open()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(database.selects[partition_id])
            while rows := cursor.fetchmany(DEFAULT_BATCH_SIZE):
                yield pa.record_batch(list(zip(*rows)), names=schema.names).cast(schema)
