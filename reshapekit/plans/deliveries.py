"""Jobs for ``csv_lines``, the raw lines of delivered CSV files, and their schema descriptors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_columns
from reshapekit.functions.csv_fields import DEFAULT_DIALECT, CsvDialect
from reshapekit.operators import csv_checks
from reshapekit.operators.csv_conversion import find_changed_datasets, convert_lines
from reshapekit.operators.csv_datasets import (
    load_datasets,
    count_nulls,
    resolve_descriptors,
)
from reshapekit.operators.history import build_scd2_history
from reshapekit.operators.joins import find_dangling_references
from reshapekit.schemas.descriptor import Descriptor
from reshapekit.sinks.files import sink_lines, sink_whole_files
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.quarantine import sink_with_quarantine
from reshapekit.sources.archive import (
    read_schema_text,
    read_schemas,
    read_referenced_schemas,
    read_table,
)
from reshapekit.sources.csv_files import scan_csv_descriptor, parse_typed_rows
from reshapekit.sources.restore import restore_lines, restore_schema
from reshapekit.storage import materialize, working_folder
from reshapekit.streaming.backfill import backfill, split_into_time_batches
from reshapekit.streaming.sources import stream_files
from reshapekit.streaming.streams import AppendingStream, Stream

# Among lines with the same key, the one that sorts last by these columns is the current record.
DELIVERY_ORDER = ("delivered_at", "line_id")

# Dialect for consumers whose spreadsheets use continental European locale settings.
SEMICOLON_DIALECT = CsvDialect(
    delimiter=";", date_format="dd/MM/yyyy", null_token="\\N"
)


def load_csv_by_descriptor(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "employee",
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Restore a dataset's CSV files and load them using the schema in its descriptor file.

    Producers supply their own schemas, so a new dataset needs no new code. Every line produces a
    row, and fields that cannot be parsed as their declared type become NULL.
    """
    csv_path = restore_lines(_read_dataset_lines(spark, data_dir, dataset))
    descriptor_path = restore_schema(spark, data_dir, "descriptor", dataset)
    return scan_csv_descriptor(spark, csv_path, descriptor_path, dialect)


def load_all_described_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Load every dataset with a valid descriptor into a typed table and count its NULLs.

    Other datasets are listed in the ``skipped`` table. Rerunning with the same ``output``
    overwrites all tables and truncates those whose dataset is no longer loaded.
    """
    landing = working_folder(spark, "lines")
    lines_df = read_table(spark, data_dir, "csv_lines").select("dataset", "raw_line")
    lines_df.write.partitionBy("dataset").text(landing)
    descriptors = read_referenced_schemas(lines_df, data_dir, "descriptor")
    output = output or working_folder(spark, "datasets")
    report = load_datasets(spark, landing, descriptors, output, dialect)
    return count_nulls(spark, report.tables)


def convert_csv_dialect(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: CsvDialect = DEFAULT_DIALECT,
    target: CsvDialect = SEMICOLON_DIALECT,
) -> DataFrame:
    """Convert datasets that have a descriptor from the ``source`` to the ``target`` CSV dialect.

    Files are written to ``files/dataset=<name>``; other datasets are listed in ``skipped``.
    The job fails unless the files round-trip to the same typed rows. Returns the converted lines.
    """
    output = output or working_folder(spark, "converted")
    lines_df = read_table(spark, data_dir, "csv_lines").select(
        "line_id", "dataset", "raw_line"
    )
    dataset_names = [
        row.dataset for row in lines_df.select("dataset").distinct().collect()
    ]
    raw_descriptors = read_referenced_schemas(lines_df, data_dir, "descriptor")
    descriptors, _ = resolve_descriptors(spark, dataset_names, raw_descriptors, output)
    converted_df = materialize(
        convert_lines(lines_df, descriptors, source, target), "converted-lines"
    )
    converted_df.select("dataset", "new_line").write.partitionBy("dataset").text(
        f"{output}/files"
    )

    text_df = spark.read.schema("value string, dataset string").text(f"{output}/files")
    written_df = text_df.fillna({"dataset": ""}).withColumnRenamed("value", "raw_line")
    if changed_datasets := find_changed_datasets(
        descriptors, (lines_df, source), (written_df, target)
    ):
        raise ValueError(
            f"The target dialect cannot hold all values of the datasets {changed_datasets}."
        )
    return converted_df.select("line_id", "dataset", "new_line")


def quarantine_csv_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Write valid lines and quarantine those that fail schema validation, with a reason.

    A regular load silently turns invalid fields into NULLs. Returns the quarantined lines'
    IDs, reasons and column names for reporting back to the producer.
    """
    validated_df = csv_checks.check_csv_lines(
        *_read_lines_and_descriptors(spark, data_dir), dialect
    )
    quarantined_df = sink_with_quarantine(
        validated_df, output or working_folder(spark, "checked-csv"), ["dataset"]
    )
    return quarantined_df.select("line_id", "dataset", "reason", "column_name")


def primary_key_violations(
    spark: SparkSession, data_dir: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Find duplicate primary keys within each delivered file.

    ``n_variants`` distinguishes harmless exact duplicates from conflicting records.
    """
    lines_df, descriptors_df = _read_lines_and_descriptors(spark, data_dir)
    duplicates_df = csv_checks.find_duplicate_keys(
        lines_df, descriptors_df, ["file_name"], "line_id", dialect
    )
    return duplicates_df.select(
        "first_line_id", "dataset", "file_name", "key_values", "n_lines", "n_variants"
    )


def merge_employee_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str = "employee",
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Upsert successive deliveries into a stored table on the descriptor's primary key.

    The entire latest record is kept for each key, so late or replayed deliveries are safe to
    apply. Returns the current records.
    """
    descriptor = _load_descriptor(spark, data_dir, dataset)
    raw_batches = split_into_time_batches(
        _read_dataset_lines(spark, data_dir, dataset), "delivered_at"
    )
    batches = [
        _parse_keyed_records(lines_df, descriptor, dialect) for lines_df in raw_batches
    ]
    table_path = output or working_folder(spark, "current-records")
    table = KeyedTable(
        spark, table_path, batches[0].schema, descriptor.primary_key, DELIVERY_ORDER
    )
    for batch_df in batches:
        table.upsert(batch_df)
    return table.read()


def employee_history(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "employee",
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Build an SCD Type 2 history with each record version's changes and validity period.

    Unlike the merged table, which holds only current state, this supports point-in-time queries.
    """
    descriptor = _load_descriptor(spark, data_dir, dataset)
    records_df = _parse_keyed_records(
        _read_dataset_lines(spark, data_dir, dataset), descriptor, dialect
    )
    history_df = build_scd2_history(records_df, descriptor.primary_key, DELIVERY_ORDER)
    return history_df.withColumnRenamed("delivered_at", "valid_from")


def unknown_shift_employees(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "shift",
    columns: Sequence[str] = ("employee_id",),
    referenced: str = "employee",
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Find foreign keys in ``dataset`` with no matching primary key in ``referenced``.

    By default, returns employees who have shifts but no employee record, with their shift
    counts. An inner join would silently drop these rows.
    """
    child_descriptor, parent_descriptor = [
        _load_descriptor(spark, data_dir, name) for name in (dataset, referenced)
    ]
    child_df = csv_checks.clean_records(
        _read_dataset_lines(spark, data_dir, dataset), child_descriptor, (), dialect
    )
    parent_df = csv_checks.clean_records(
        _read_dataset_lines(spark, data_dir, referenced), parent_descriptor, (), dialect
    )
    return find_dangling_references(
        child_df, columns, parent_df.select(*as_columns(parent_descriptor.primary_key))
    )


def draft_csv_descriptors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Infer each dataset's field types from its values and write a draft descriptor.

    Use this as a starting point for datasets that arrive without a descriptor. Returns each
    field's inferred type and the supporting evidence.
    """
    lines_df = read_table(spark, data_dir, "csv_lines")
    field_types_df = materialize(
        csv_checks.infer_field_types(lines_df, dialect=dialect), "field-types"
    )
    file_name = F.concat(F.lit("draft-"), F.url_encode("dataset"), F.lit(".json"))
    drafts_df = csv_checks.generate_descriptors(field_types_df).withColumn(
        "path", file_name
    )
    sink_whole_files(
        drafts_df, output or working_folder(spark, "drafts"), text="schema_text"
    )
    return field_types_df


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "shift",
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Backfill a dataset's typed table by streaming its restored CSV files."""
    descriptor_path = restore_schema(spark, data_dir, "descriptor", dataset)
    return backfill(
        partial(follow_csv, descriptor=descriptor_path, dialect=dialect),
        _read_dataset_lines(spark, data_dir, dataset),
        "delivered_at",
        deliver=partial(sink_lines, column="raw_line", append=True),
    )


def follow_csv(
    spark: SparkSession,
    landing: str,
    output: str,
    descriptor: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> Stream:
    """Parse incoming CSV files using the descriptor file and append their rows exactly once."""
    lines_df = stream_files(spark, lambda reader: reader.text(landing), [landing])
    parsed_df = parse_typed_rows(
        lines_df, "value", Descriptor.load(spark, descriptor), dialect
    )
    return AppendingStream(parsed_df, output)


def _load_descriptor(spark: SparkSession, data_dir: str, dataset: str) -> Descriptor:
    return Descriptor.parse(read_schema_text(spark, data_dir, "descriptor", dataset))


def _parse_keyed_records(
    lines_df: DataFrame, descriptor: Descriptor, dialect: CsvDialect
) -> DataFrame:
    records_df = csv_checks.clean_records(lines_df, descriptor, DELIVERY_ORDER, dialect)
    return records_df.dropna(subset=descriptor.primary_key)


def _read_dataset_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines").filter(F.col("dataset") == dataset)


def _read_lines_and_descriptors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines_df = read_table(spark, data_dir, "csv_lines")
    return lines_df, read_schemas(spark, data_dir, "descriptor")
