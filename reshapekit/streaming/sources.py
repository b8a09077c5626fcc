"""Streaming file sources that monitor landing directories."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reshapekit import storage
from reshapekit.session import clone_session, get_parallelism
from reshapekit.sources.archive import TABLE_SCHEMAS

# By default, Spark ignores files more than a week older than the newest file it has seen.
_ANY_AGE = "365000d"

# Limit the micro-batch size so that a failure reprocesses one batch, not the whole backlog.
_BATCH_BYTES_PER_CORE = 2**30

# Millions of small text files fit within the byte limit, and each adds an entry to the batch plan.
_BATCH_TEXT_FILES = 100_000

# Spark's file source lists the input directories, then launches a job to fetch the status of each
# new file again. On a mounted file system, a lookup from the driver costs about as much as
# collecting the job's result, and there are no block locations to fetch.
_DIRECT_LOOKUPS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}


def stream_files(
    spark: SparkSession,
    read: Callable[[DataStreamReader], DataFrame],
    paths: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Return ``read(reader)``, using a reader that ingests every new file regardless of age.

    ``options`` are passed to Spark's file source. A source keeps reading config from the session
    that created it, so it is built in a cloned session tuned for small files, leaving ``spark``
    unchanged. Pass the ``paths`` that ``read`` monitors to skip the listing job for mounted files.
    """
    defaults = {"maxFileAge": _ANY_AGE}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(
            get_parallelism(spark) * _BATCH_BYTES_PER_CORE
        )
    # By default, Spark runs one listing task per new file and reads only 32 files per task.
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    if paths and all(
        storage.qualify_path(spark, path).startswith("file:") for path in paths
    ):
        small_files_conf |= _DIRECT_LOOKUPS
    reader = clone_session(spark, small_files_conf).readStream.options(
        **defaults | options
    )
    view_name = f"files_{uuid.uuid4().hex}"
    read(reader).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_feed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Stream Parquet files from ``landing`` using the schema of the archive table ``name``."""
    schema = TABLE_SCHEMAS[name]
    return stream_files(
        spark, lambda reader: reader.schema(schema).parquet(landing), [landing]
    )


def stream_text_dirs(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Stream lines from several directories as ``folder`` (the directory name) and ``value``.

    A path may be a glob pattern, which also picks up directories created later. A file
    must be complete when it appears, and must not match more than one path. Each micro-batch
    reads up to 100,000 files, unless ``options`` set a different batch limit.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("Give a list of one or more directories.")
    encoded_folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    # url_decode assumes form encoding, so escape "+" to stop it being decoded as a space.
    folder = F.url_decode(F.replace(encoded_folder, F.lit("+"), F.lit("%2B"))).alias(
        "folder"
    )

    def read_lines(reader: DataStreamReader) -> DataFrame:
        return reduce(
            DataFrame.union, [reader.text(p).select(folder, "value") for p in paths]
        )

    if "maxBytesPerTrigger" not in options:
        options.setdefault("maxFilesPerTrigger", _BATCH_TEXT_FILES)
    return stream_files(spark, read_lines, paths, recursiveFileLookup=True, **options)
