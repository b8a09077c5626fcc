"""Read very large directory trees as whole files or line by line.

Spark's file sources hold the full file listing in memory and skip empty files. These readers
build a table of paths with a distributed breadth-first listing, then read the files in parallel.
"""

import codecs
import io
import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit import storage
from reshapekit.session import get_parallelism
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.task_files import open_filesystem

# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 128 * 2**10
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_SPLIT = 16 * 2**20
_BYTES_PER_BATCH = 16 * 2**20
_ENTRIES_PER_BATCH = 10_000

# The size is NULL for folders.
_LISTING_SCHEMA = "path string, size bigint"
_LINES_SCHEMA = "path string, offset bigint, data binary"


def scan_whole_text(spark: SparkSession, root: str, folders: str = "") -> DataFrame:
    """Recursively read the UTF-8 files in the folders of ``root`` that match a glob pattern.

    Without a pattern, all of ``root`` is read. Returns ``path`` (unescaped, relative to ``root``)
    and ``content``. Empty files are included; hidden files (``.x``, ``_x``) are skipped.
    """
    root = storage.qualify_path(spark, root).rstrip("/")
    listing_df, num_partitions = _list_files_recursively(spark, root, folders)
    paths_df = listing_df.repartition(num_partitions, "path")
    files_df = paths_df.mapInArrow(
        lambda batches: _read_files(root, batches), "path string, data binary"
    )
    return files_df.select("path", F.col("data").cast("string").alias("content"))


def scan_text_lines(
    spark: SparkSession,
    root: str,
    folders: str = "",
    piece_bytes: int = _BYTES_PER_SPLIT,
) -> DataFrame:
    """Read the same files as :func:`scan_whole_text` into ``path``, byte ``offset`` and ``line``.

    As in Spark's reader, a line ends at LF, CRLF or CR, and a file's byte order mark is dropped.
    Large files are read in parallel, in splits of ``piece_bytes``.
    """
    root = storage.qualify_path(spark, root).rstrip("/")
    listing_df, num_partitions = _list_files_recursively(spark, root, folders)
    split_start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(piece_bytes)))
    splits_df = listing_df.filter(F.col("size") > 0).select(
        "path", split_start.alias("start")
    )
    lines_df = splits_df.repartition(num_partitions, "path", "start").mapInArrow(
        lambda batches: _read_splits(root, piece_bytes, batches), _LINES_SCHEMA
    )
    return lines_df.select("path", "offset", F.col("data").cast("string").alias("line"))


def _list_files_recursively(
    spark: SparkSession, root: str, folders: str
) -> tuple[DataFrame, int]:
    """Return each file's ``path`` and ``size``, and the partition count for reading the files."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"There is no folder at {root}.")
    matched_paths = [
        f.removeprefix(root) for f in storage.glob_folders(spark, f"{root}/{folders}")
    ]
    start_paths = [
        (path,)
        for path in matched_paths
        if not any(map(storage.is_hidden, path.split("/")))
    ]

    pending_df = create_inline_table(spark, start_paths, "path string")
    level_dfs = []
    cost_bytes = 0
    while pending_df is not None:
        listing_df, metrics = storage.materialize_with_metrics(
            pending_df.mapInArrow(
                lambda batches: _list_folders(root, batches), _LISTING_SCHEMA
            ),
            "listing",
            work=F.sum(F.col("size") + _FILE_OPEN_COST_BYTES),
            folders=F.count_if(F.col("size").isNull()),
        )
        level_dfs.append(listing_df.dropna(subset="size"))
        cost_bytes += metrics["work"] or 0
        num_partitions = min(metrics["folders"], get_parallelism(spark))
        pending_df = (
            listing_df.filter("size IS NULL").repartition(num_partitions, "path")
            if num_partitions
            else None
        )

    return reduce(DataFrame.union, level_dfs), max(
        get_parallelism(spark), cost_bytes // _BYTES_PER_TASK
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    entries = (
        (f"{folder}/{name}", size)
        for folder in _iter_paths(batches)
        for name, size in _entries(filesystem, base_path + folder)
        if not storage.is_hidden(name)
    )
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each folder entry's name and size. Only locally mounted folders are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (e.name, None if e.is_dir() else e.stat().st_size) for e in entries
            )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        yield from ((entry.base_name, entry.size) for entry in entries)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    contents, buffered_bytes = {}, 0
    for path in _iter_paths(batches):
        with filesystem.open_input_file(base_path + path) as file:
            contents[path.removeprefix("/")] = file.read()
            buffered_bytes += file.size() + len(path)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch({"path": [*contents], "data": [*contents.values()]})
            contents, buffered_bytes = {}, 0
    if contents:
        yield pa.record_batch({"path": [*contents], "data": [*contents.values()]})


def _read_splits(
    root: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    schema = pa.schema({"path": pa.string(), "offset": pa.int64(), "data": pa.binary()})
    splits = (
        s for b in batches for s in zip(b["path"].to_pylist(), b["start"].to_pylist())
    )
    rows, buffered_bytes = [], 0
    for path, start in splits:
        with filesystem.open_input_file(base_path + path) as file:
            for offset, line in _read_lines_in_range(file, start, start + piece_bytes):
                rows.append((path.removeprefix("/"), offset, line))
                buffered_bytes += len(line)
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or len(rows) >= _ENTRIES_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each line starting in the range, even if it ends beyond it."""
    offset = max(start - 1, 0)
    file.seek(offset)
    # Latin-1 maps each byte to one character, so lengths are byte counts and decoding is lossless.
    reader = io.TextIOWrapper(file, encoding="latin-1", newline="")
    if start:
        offset += len(reader.readline())
    while offset < end and (line := reader.readline()):
        data = line.rstrip("\r\n").encode("latin-1")
        yield offset, data if offset else data.removeprefix(codecs.BOM_UTF8)
        offset += len(line)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())
