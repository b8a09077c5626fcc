"""CSV readers that take their schema from a column descriptor."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.functions.columns import evaluate_once
from reshapekit.functions.csv_fields import (
    DEFAULT_DIALECT,
    CsvDialect,
    field_value,
    parse_as_descriptor_type,
    split_fields,
    split_raw_fields,
    decode_field,
)
from reshapekit.functions.headers import field_positions
from reshapekit.functions.text import is_blank
from reshapekit.schemas.descriptor import Descriptor
from reshapekit.session import get_parallelism
from reshapekit.storage import materialize


def scan_csv_descriptor(
    spark: SparkSession,
    path: str,
    descriptor_path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the headerless CSV files at ``path`` using the descriptor at ``descriptor_path``.

    See :func:`parse_typed_rows` for the parsing rules.
    """
    descriptor = Descriptor.load(spark, descriptor_path)
    return parse_typed_rows(spark.read.text(path), "value", descriptor, dialect)


def parse_typed_rows(
    lines_df: DataFrame,
    column: str,
    descriptor: Descriptor,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Parse a column of raw CSV lines into typed rows. Supports streaming DataFrames.

    Every non-blank line produces a row, and extra fields are dropped. A field is NULL if it is
    missing, unquoted and empty, the null token, or invalid for its type. Only doubles are trimmed
    before parsing. The descriptor's ``trim`` and ``nullable`` are left to the checks in
    :mod:`reshapekit.operators.csv_checks`.
    """
    typed_columns = []
    for index, column_spec in enumerate(descriptor.columns):
        text = decode_field(F.get("_fields", index), dialect)
        if column_spec.type_name == "double":
            text = F.trim(text)
        value = parse_as_descriptor_type(text, column_spec.type_name, dialect)
        typed_columns.append(
            value.alias(column_spec.name, metadata=column_spec.metadata)
        )
    records_df = lines_df.filter(~is_blank(column))
    return evaluate_once(
        records_df, "_fields", split_raw_fields(column, dialect)
    ).select(*typed_columns)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    # One task reads a file's first block in order, so the header gets that block's lowest id.
    line_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    return spark.read.text(path).select("_metadata.file_path", line_id, "value")


class CsvFilesWithHeaders:
    """CSV files that each start with a header, scanned once regardless of their count or size.

    ``headers`` has one row per file, with its ``file_path`` and ``header_line``. The header is
    the first line, or the first non-blank line if ``skip_blank`` is set.

    ``scan`` returns each line's file path, a sort key that is lowest for the first line, and its
    text. The default is Spark's reader, which supports globs and compressed files but lists all
    files in one process. For very large directory trees, use
    :func:`reshapekit.sources.whole_files.scan_text_lines`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        skip_blank: bool = False,
        scan: Callable[[SparkSession, str], DataFrame] = _read_numbered_lines,
    ):
        lines_df = scan(spark, path).toDF("file_path", "_number", "raw_line")
        if skip_blank:
            lines_df = lines_df.filter(~is_blank("raw_line"))
        num_partitions = max(
            get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._lines = materialize(lines_df.coalesce(num_partitions), "lines")
        headers_df = self._lines.groupBy("file_path").agg(
            F.min_by("raw_line", "_number").alias("header_line"),
            F.min("_number").alias("_first"),
        )
        self.headers = materialize(headers_df, "headers")

    def bodies(self, files_df: DataFrame) -> DataFrame:
        """Join each non-header ``raw_line`` to ``files_df``, which must derive from ``headers``."""
        joined_df = self._lines.join(files_df, "file_path")
        return joined_df.filter(~F.col("_number").eqNullSafe(F.col("_first"))).drop(
            "_number", "_first"
        )


def scan_csv_by_header(
    spark: SparkSession,
    path: str,
    descriptor_path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV files with differing headers, resolving columns by name in each file.

    Spark's reader resolves by position, so a dropped or reordered column silently misaligns the
    data. Here missing columns are NULL, and spelling variants of a column name still match.
    Fields are trimmed as the descriptor specifies. Blank lines and repeated headers are skipped.
    """
    column_specs = Descriptor.load(spark, descriptor_path).columns
    files = CsvFilesWithHeaders(spark, path, skip_blank=True)
    column_names = F.lit([column_spec.name for column_spec in column_specs])
    positions = field_positions(split_fields("header_line", dialect), column_names)
    records_df = files.bodies(files.headers.withColumn("positions", positions)).filter(
        ~is_blank("raw_line") & (F.col("raw_line") != F.col("header_line"))
    )
    typed_columns = []
    for index, column_spec in enumerate(column_specs):
        text = field_value(
            F.get("fields", F.col("positions")[index]), column_spec.trim, dialect
        )
        value = parse_as_descriptor_type(text, column_spec.type_name, dialect)
        typed_columns.append(
            value.alias(column_spec.name, metadata=column_spec.metadata)
        )
    return evaluate_once(
        records_df, "fields", split_fields("raw_line", dialect)
    ).select(*typed_columns)
