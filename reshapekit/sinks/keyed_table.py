"""A merge-on-read Parquet table that supports upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reshapekit import storage
from reshapekit.functions.columns import as_columns
from reshapekit.operators.aggregates import latest_per_key
from reshapekit.schemas.binding import bind_schema
from reshapekit.sources.small_tables import create_inline_table


class _Part(NamedTuple):
    """A directory containing the merged result of upsert versions ``first`` through ``last``."""

    last: int
    first: int
    folder: str


class KeyedTable:
    """A table that keeps the latest row per key, as determined by the ``order`` columns.

    Each upsert writes to a new directory, so its cost scales with the batch size rather than the
    table size. Directories are merged on read. To limit their number, every ``fan_in``-th upsert
    compacts the preceding ones, every ``fan_in``-th compaction does the same, and so on.
    A directory is only visible once fully written. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        fan_in: int = 8,
    ):
        if not keys or not order:
            raise ValueError("A keyed table needs key columns and order columns.")
        if fan_in < 2:
            raise ValueError(f"A merge takes in at least two folders, not {fan_in}.")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = keys
        self._order = order
        self._fan_in = fan_in

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace older rows. Upserts are idempotent and order-independent."""
        rows = bind_schema(df, self._schema).select(*as_columns(self._schema.names))
        parts = self._parts()
        version = parts[0].last + 1 if parts else 1
        compaction_span = 1
        while version % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        parts_to_compact = [
            part for part in self._live(parts) if part.last > version - compaction_span
        ]
        if parts_to_compact:
            rows = rows.unionByName(self._scan(parts_to_compact))

        first_version = parts_to_compact[-1].first if parts_to_compact else version
        folder = f"{self._folder}/upserts-{first_version}-{version}"
        latest_per_key(rows, self._keys, self._order).write.parquet(folder)
        storage.mark_finished(self._spark, folder)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not change the returned DataFrame."""
        live_parts = self._live(self._parts())
        if not live_parts:
            return create_inline_table(self._spark, [], self._schema)
        rows = self._scan(live_parts)
        return (
            latest_per_key(rows, self._keys, self._order)
            if len(live_parts) > 1
            else rows
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need, for the table owner to delete."""
        parts = self._parts()
        live_parts = self._live(parts)
        return [
            part.folder
            for part in parts
            if live_parts and part < live_parts[0] and part not in live_parts
        ]

    def _parts(self) -> list[_Part]:
        """List all parts, including uncommitted ones, newest first."""
        parts = []
        for folder in storage.glob_folders(self._spark, f"{self._folder}/upserts-*"):
            _, first_version, last_version = folder.rsplit("-", 2)
            parts.append(_Part(int(last_version), int(first_version), folder))
        return sorted(parts, reverse=True)

    def _live(self, parts: list[_Part]) -> list[_Part]:
        """Return the committed parts that have not been compacted into another, newest first."""
        live_parts = []
        for part in parts:
            is_superseded = live_parts and part.last >= live_parts[-1].first
            if not is_superseded and storage.is_finished(self._spark, part.folder):
                live_parts.append(part)
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[part.folder for part in parts]
        )
