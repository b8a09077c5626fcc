"""Extract records and running aggregates from message files, in batch or streaming mode.

A file is named ``<anything>@<id>`` and contains colon-separated tokens, of which the
second-to-last is the message. ``files`` has the columns ``path`` and ``content``; the
aggregations also require ``modified_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName
from reshapekit.functions.text import line_count, token_from_end


def record_id(path: ColumnOrName) -> Column:
    """Return the last ``@``-separated token of a file's path."""
    return token_from_end(path, "@", 1)


def message(content: ColumnOrName) -> Column:
    """Return the second-to-last ``:``-separated token of a file's content, or its only token."""
    return token_from_end(content, ":", 2)


def extract_file_records(files: DataFrame) -> DataFrame:
    """Return one record per file, with its ``id`` and its message as ``input``."""
    return files.select(
        record_id("path").alias("id"), message("content").alias("input")
    )


def latest_file_records(files: DataFrame) -> DataFrame:
    """Return ``n_files`` and the latest file's ``last_modified`` and ``latest_input`` per id."""
    return files.groupBy(record_id("path").alias("id")).agg(
        F.count("*").alias("n_files"),
        F.max("modified_at").alias("last_modified"),
        F.max_by(message("content"), F.struct("modified_at", "path")).alias(
            "latest_input"
        ),
    )


def folder_activity(files: DataFrame, window_duration: str = "5 seconds") -> DataFrame:
    """Count files and lines per top-level ``folder`` and tumbling window over ``modified_at``."""
    folder = F.substring_index("path", "/", 1).alias("folder")
    counts = files.groupBy(folder, F.window("modified_at", window_duration)).agg(
        F.count("*").alias("n_files"), F.sum(line_count("content")).alias("n_lines")
    )
    window_start = F.col("window.start").alias("window_start")
    return counts.select("folder", window_start, "n_files", "n_lines")
