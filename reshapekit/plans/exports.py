"""Jobs on exported files (``export_headers`` and ``export_lines``) and their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.functions.csv_fields import DEFAULT_DIALECT, CsvDialect
from reshapekit.operators import csv_exports, header_drift
from reshapekit.operators.csv_datasets import replace_tables, skipped_table
from reshapekit.schemas.ddl import parse_ddl_schemas
from reshapekit.sinks.files import sink_lines
from reshapekit.sources.archive import read_schemas, read_referenced_schemas, read_table
from reshapekit.sources.csv_files import CsvFilesWithHeaders
from reshapekit.sources.restore import restore_exports
from reshapekit.sources.whole_files import scan_text_lines
from reshapekit.storage import materialize, working_folder
from reshapekit.streaming.backfill import backfill
from reshapekit.streaming.sources import stream_feed
from reshapekit.streaming.streams import AppendingStream, Stream


def missing_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared columns missing from each file's header.

    Files with missing columns cannot be loaded by position. Datasets without a schema are ignored.
    """
    headers = read_table(spark, data_dir, "export_headers")
    return header_drift.detect_schema_drift(
        headers, read_schemas(spark, data_dir, "ddl")
    )


def header_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing and unexpected columns with file counts, sender counts and time ranges.

    Drift from one sender suggests an upstream error; drift from many suggests an outdated schema.
    """
    return header_drift.summarize_drift(*_read_headers_and_schemas(spark, data_dir))


def suggest_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing columns that were probably renamed rather than dropped.

    Returns pairs of declared and header names with their file counts, for use in a rename
    mapping.
    """
    return header_drift.find_likely_renames(*_read_headers_and_schemas(spark, data_dir))


def header_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each sender adds or removes between consecutive exports.

    Each row identifies the file that introduced the change. No declared schema is required.
    """
    return header_drift.detect_header_changes(
        read_table(spark, data_dir, "export_headers")
    )


def merge_dataset_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each dataset's headers into a superset of columns that covers all its files.

    Columns are ordered by first appearance, so new ones are appended.
    """
    return header_drift.superset_columns(read_table(spark, data_dir, "export_headers"))


def match_headers_to_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each header's best-matching schema, to route files with a wrong or missing dataset.

    ``as_filed`` is true if the best match is the file's assigned dataset.
    """
    matches = header_drift.match_best_schemas(
        *_read_headers_and_schemas(spark, data_dir)
    )
    same_dataset = F.coalesce(F.col("best_dataset") == F.col("dataset"), F.lit(False))
    return matches.select(
        "file_id", "best_dataset", "similarity", same_dataset.alias("as_filed")
    )


def align_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map declared columns to each file's header positions, falling back to normalised names.

    ``positions`` is in schema order, with NULL for each column missing from the file.
    """
    return header_drift.align_headers(*_read_headers_and_schemas(spark, data_dir))


def load_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Restore the exported files and load them by column name into one typed table per dataset.

    Senders drop, reorder and rename columns, so positions are unreliable. Files with no schema or
    none of the declared columns are listed in ``skipped``. Returns each line's values as strings.
    """
    headers = read_table(spark, data_dir, "export_headers")
    schemas = parse_ddl_schemas(read_referenced_schemas(headers, data_dir, "ddl"))
    lines = read_table(spark, data_dir, "export_lines")
    csv_files = CsvFilesWithHeaders(
        spark, restore_exports(headers, lines), scan=scan_text_lines
    )
    file_id = F.regexp_extract("file_path", r"([^/]+)\.csv$", 1).cast("bigint")
    file_headers = csv_files.headers.withColumn("file_id", file_id).join(
        headers.select("file_id", "dataset"), "file_id"
    )
    layouts = materialize(
        csv_exports.resolve_file_layouts(file_headers, schemas, dialect), "layouts"
    )

    # Partition the lines by dataset in one pass, so each table reads only its own partition.
    staging_dir = working_folder(spark, "cells")
    loadable_lines = csv_files.bodies(layouts.filter(F.col("reason").isNull()))
    cells = csv_exports.extract_declared_cells(loadable_lines, schemas, dialect)
    cells = cells.withColumn("part", F.sha2("dataset", 256))
    cells.write.partitionBy("part").parquet(staging_dir)
    cells = spark.read.schema(cells.schema).parquet(staging_dir)

    def read_dataset(dataset: str) -> DataFrame:
        dataset_cells = cells.filter(F.col("part") == F.sha2(F.lit(dataset), 256))
        return csv_exports.cast_cells(dataset_cells, schemas[dataset])

    output = output or working_folder(spark, "exported-datasets")
    skipped_files = layouts.select("file_id", "dataset", "reason").dropna(
        subset="reason"
    )
    skipped_table(spark, output).replace(skipped_files)
    replace_tables(spark, output, schemas, read_dataset)
    return cells.drop("part")


def nest_dotted_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Write the exported lines as JSON Lines, rebuilding nested objects from dotted column names.

    Nesting follows each file's header, so no declared schema is required. Returns the documents.
    """
    lines = read_table(spark, data_dir, "export_lines")
    headers = read_table(spark, data_dir, "export_headers")
    documents = materialize(
        csv_exports.nest_dotted_columns(lines, headers, dialect), "documents"
    )
    sink_lines(documents, output or working_folder(spark, "nested-exports"), "document")
    return documents.select("line_id", "file_id", "dataset", "document")


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill schema drift alerts by streaming the archived headers."""
    headers = read_table(spark, data_dir, "export_headers")
    return backfill(
        partial(follow_drift_alerts, data_dir=data_dir), headers, "exported_at"
    )


def follow_drift_alerts(
    spark: SparkSession, landing: str, output: str, data_dir: str
) -> Stream:
    """Append an alert for each header with missing columns or no schema in the archive."""
    headers = stream_feed(spark, landing, "export_headers")
    alerts = header_drift.build_drift_alerts(
        headers, read_schemas(spark, data_dir, "ddl")
    )
    return AppendingStream(alerts, output)


def _read_headers_and_schemas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "export_headers"), read_schemas(
        spark, data_dir, "ddl"
    )
