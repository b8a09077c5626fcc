"""A versioned Parquet table with atomic overwrites."""

from pyspark.sql import DataFrame, SparkSession

from reshapekit import storage
from reshapekit.sinks.files import sink_parquet


class VersionedTable:
    """A table whose data and schema come from its latest committed version.

    Spark's overwrite mode deletes the existing data before writing, so concurrent reads fail
    and a failed job loses the table. Here each write creates a new version folder, which becomes
    visible only once committed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version and return the written rows."""
        folder = f"{self._folder}/version-{max(self._versions(), default=0) + 1}"
        written_df = sink_parquet(df, folder)
        storage.mark_finished(self._spark, folder)
        return written_df

    def clear(self) -> None:
        """Commit an empty version with the same schema, if the table exists and has rows."""
        if (
            self._current(self._versions())
            and not (current_df := self.read()).isEmpty()
        ):
            self.replace(current_df.limit(0))

    def read(self) -> DataFrame:
        """Read the latest committed version. Raises ``FileNotFoundError`` if there is none."""
        versions = self._versions()
        current_version = self._current(versions)
        if not current_version:
            raise FileNotFoundError(f"There is no complete table at {self._folder}.")
        return self._spark.read.parquet(versions[current_version])

    def superseded_folders(self) -> list[str]:
        """List version folders older than the current one, for the table's owner to clean up."""
        versions = self._versions()
        current_version = self._current(versions)
        return [
            folder for version, folder in versions.items() if version < current_version
        ]

    def _versions(self) -> dict[int, str]:
        folders = storage.glob_folders(self._spark, f"{self._folder}/version-*")
        return {int(folder.rpartition("-")[2]): folder for folder in folders}

    def _current(self, versions: dict[int, str]) -> int:
        versions_desc = sorted(versions, reverse=True)
        return next(
            (v for v in versions_desc if storage.is_finished(self._spark, versions[v])),
            0,
        )
