"""Restore archived feeds to their original files so that file loaders can reprocess them.

Each function writes to a new working folder and returns the path. The text is written unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.sinks.files import sink_line_files, sink_lines, sink_whole_files
from reshapekit.sources.archive import read_schema_text
from reshapekit.storage import working_folder, write_small_file

# A single folder causes write contention and can only be listed by one task.
_EXPORT_FOLDERS = 256


def restore_lines(lines_df: DataFrame) -> str:
    """Write the ``raw_line`` column as text files."""
    folder = working_folder(lines_df.sparkSession, "lines")
    sink_lines(lines_df, folder, "raw_line")
    return folder


def restore_files(files_df: DataFrame) -> str:
    """Write each row's ``content`` as one file at its relative ``path``."""
    folder = working_folder(files_df.sparkSession, "files")
    sink_whole_files(files_df, folder)
    return folder


def restore_exports(headers_df: DataFrame, lines_df: DataFrame) -> str:
    """Write each ``header_line``, followed by its file's ``raw_line``s, as ``<file_id>.csv``.

    The files are hash-partitioned into numbered subfolders.
    """
    folder = working_folder(lines_df.sparkSession, "exports")
    data_lines_df = lines_df.join(headers_df, "file_id", "semi").select(
        "file_id", "line_id", "raw_line"
    )
    all_lines_df = data_lines_df.union(
        headers_df.select("file_id", F.lit(None), "header_line")
    )
    subfolder = F.pmod(F.xxhash64("file_id"), F.lit(_EXPORT_FOLDERS))
    output_df = all_lines_df.withColumn(
        "name", F.concat(subfolder, F.lit("/"), "file_id", F.lit(".csv"))
    )
    sink_line_files(output_df, folder, "name", "raw_line", order=["line_id"])
    return folder


def restore_schema(spark: SparkSession, data_dir: str, kind: str, dataset: str) -> str:
    """Write a dataset's descriptor or sample as a file."""
    path = f"{working_folder(spark, kind)}/{kind}.json"
    write_small_file(spark, path, read_schema_text(spark, data_dir, kind, dataset))
    return path
