"""File writers. Those that write part files fail by default if the output directory exists."""

import csv
import io
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from reshapekit import storage
from reshapekit.functions.columns import as_column, as_columns
from reshapekit.sinks.partitions import for_each_partition
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.task_files import open_filesystem, write_then_rename


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return the written rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per row, including NULL fields, and return the written rows."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def sink_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write CSV files, one per partition, and return the written rows.

    NULL is written as an empty field. Leading and trailing whitespace is preserved.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, header=header, escape='"', **whitespace_options)
    return _read_csv_like(df, path, header)


def sink_csv_single(df: DataFrame, path: str, name: str = "data.csv") -> DataFrame:
    """Write CSV like :func:`sink_csv`, but as a single file for consumers that require one.

    The directory may exist; a previous file is replaced atomically. Raises ``FileExistsError`` if
    it contains any other data, since readers would load that too. Rows are formatted in parallel,
    then a single task concatenates the part files, because a file can only have one writer.
    """
    spark = df.sparkSession
    storage.make_folder(spark, path)
    if unexpected_name := next(
        (n for n in storage.iter_visible_names(spark, path) if n != name), None
    ):
        raise FileExistsError(
            f"{path} holds {unexpected_name!r}, but may hold only {name!r}."
        )
    staged = sink_csv(df, storage.working_folder(spark, "csv-parts"), header=False)
    parts = create_inline_table(
        spark, [(unquote(p),) for p in sorted(staged.inputFiles())], "uri string"
    )
    target = storage.qualify_path(spark, f"{path}/{name}")
    for_each_partition(
        parts.coalesce(1),
        partial(_concatenate_files, target, _encode_csv_header(df.columns)),
    )
    return _read_csv_like(df, target, header=True)


def sink_lines(df: DataFrame, path: str, column: str, append: bool = False) -> None:
    """Write a string column verbatim to text files, one line per row."""
    df.select(as_column(column)).write.mode(
        "append" if append else "errorifexists"
    ).text(path)


def sink_whole_files(
    df: DataFrame, root: str, path: str = "path", text: str = "content"
) -> None:
    """Write each row as one UTF-8 file, at the relative ``path`` under ``root``.

    Streaming readers of the directory never see a partial file, and task retries are
    idempotent. A path that would escape ``root`` fails the job.
    """
    spark = df.sparkSession
    storage.make_folder(spark, root)
    files = df.select(
        as_column(path).alias("path"), as_column(text).cast("binary").alias("data")
    )
    for_each_partition(files, partial(_write_files, storage.qualify_path(spark, root)))


def sink_line_files(
    df: DataFrame, root: str, name: str, line: str, order: Sequence[str]
) -> None:
    """Write each file's lines verbatim, sorted by ``order``, to the path ``name`` under ``root``.

    Each file is streamed by one task, never fully held in memory. A retried task overwrites it.
    """
    spark = df.sparkSession
    storage.make_folder(spark, root)
    lines = df.repartition(as_column(name)).sortWithinPartitions(
        *as_columns([name, *order])
    )
    lines = lines.select(as_column(name), as_column(line).cast("binary")).toDF(
        "name", "line"
    )
    for_each_partition(
        lines, partial(_write_line_files, storage.qualify_path(spark, root))
    )


def _read_csv_like(df: DataFrame, path: str, header: bool) -> DataFrame:
    # Only strings can contain newlines; without them, disabling multiLine keeps files splittable.
    has_string_columns = any(type_name == "string" for _, type_name in df.dtypes)
    # With the default nullValue, quoted empty strings would also be read as NULL.
    reader = df.sparkSession.read.options(
        nullValue=uuid.uuid4().hex, multiLine=has_string_columns
    )
    return reader.csv(path, schema=df.schema, header=header, escape='"')


def _encode_csv_header(column_names: list[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(column_names)
    return buffer.getvalue().encode()


def _concatenate_files(
    target: str, head: bytes, parts: Iterator[pa.RecordBatch]
) -> None:
    with write_then_rename(*open_filesystem(target)) as output_stream:
        output_stream.write(head)
        for uri in (uri for batch in parts for uri in batch["uri"].to_pylist()):
            filesystem, path = open_filesystem(uri)
            with filesystem.open_input_stream(path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream)


def _write_files(root: str, batches: Iterator[pa.RecordBatch]) -> None:
    filesystem, base = open_filesystem(root)
    created_dirs = set()
    for batch in batches:
        for path, data in zip(batch["path"].to_pylist(), batch["data"].to_pylist()):
            with write_then_rename(
                filesystem, _prepare_output_path(filesystem, base, path, created_dirs)
            ) as stream:
                stream.write(data or b"")


def _write_line_files(root: str, batches: Iterator[pa.RecordBatch]) -> None:
    filesystem, base = open_filesystem(root)
    created_dirs = set()
    rows = (
        row
        for b in batches
        for row in zip(b["name"].to_pylist(), b["line"].to_pylist())
    )
    for name, lines in groupby(rows, key=lambda row: row[0]):
        with write_then_rename(
            filesystem, _prepare_output_path(filesystem, base, name, created_dirs)
        ) as stream:
            stream.writelines((line or b"") + b"\n" for _, line in lines)


def _prepare_output_path(
    filesystem: fs.FileSystem, base: str, path: str | None, created_dirs: set[str]
) -> str:
    """Resolve ``path`` under ``base``, creating its parent and recording it in ``created_dirs``."""
    if not path or {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a relative path below the output folder.")
    target = f"{base}/{path}"
    parent_dir = posixpath.dirname(target)
    if parent_dir not in created_dirs:
        filesystem.create_dir(parent_dir)
        created_dirs.add(parent_dir)
    return target
