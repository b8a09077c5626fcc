"""Shared storage: working folders, durable intermediate tables and small control files.

Intermediate results are written under ``spark.checkpoint.dir``, which every cluster node can
access, so losing an executor never loses data. Results are read lazily from their working
folders, so retention is up to the folder's owner. Only :class:`Scratch` deletes data, and
only the folder that it created.
"""

import gc
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Completion marker for a folder, needed because Spark's own _SUCCESS file can be disabled.
_FINISHED = "_FINISHED"


def working_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique URI for a new working folder in shared storage."""
    return qualify_path(
        spark, f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reshapekit-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage, prevents non-deterministic values from being recomputed, and gives
    the optimizer accurate size statistics.
    """
    folder = working_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named aggregates during the write."""
    observed_df, observation = _observe_metrics(df, aggregates)
    return materialize(observed_df, purpose), observation.get


class Scratch:
    """Context manager for intermediate tables in shared storage that are deleted on exit.

    Use :func:`materialize` for any result that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = working_folder(spark, purpose)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, hadoop_path = _get_hadoop_fs_and_path(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch folder and read it back."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(folder, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(folder)

    def store_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also compute the named aggregates during the write."""
        observed_df, observation = _observe_metrics(df, aggregates)
        return self.store(observed_df), observation.get

    def store_bucketed(self, df: DataFrame, column: str, num_buckets: int) -> DataFrame:
        """Like :meth:`store`, but bucket by ``column`` so later grouping on it needs no shuffle.

        The write shuffles once. Spark reads bucketing metadata only from its catalog, so the table
        is briefly registered there. It is an external table, so dropping it keeps the files.
        """
        spark = self._spark
        table_name = f"scratch_{uuid.uuid4().hex}"
        num_buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        writer = df.repartition(num_buckets, column).write.bucketBy(num_buckets, column)
        try:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._folder}/{table_name}",
                compression="zstd",
            )
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark frees unused shuffle files before the next large step.

    Spark removes them when their plans are garbage-collected, by default only every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, resolved against the default file system."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith((".", "_"))


def iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of the non-hidden files and folders in ``folder``."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not is_hidden(name := entries.next().getPath().getName()):
            yield name


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs of the folders that match a glob pattern."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or []
    return sorted(
        match.getPath().toString() for match in matches if match.isDirectory()
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 control file, such as a descriptor or a sample document."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not filesystem.isFile(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 control file. Fails if the file exists."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``."""
    write_small_file(spark, f"{folder}/{_FINISHED}", "")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the completion marker written by :func:`mark_finished`."""
    return exists(spark, f"{folder}/{_FINISHED}")


def _observe_metrics(
    df: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metric_columns), observation


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, using the session's schemes and credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
