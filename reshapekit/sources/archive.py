"""The feed archive: a folder with one Parquet table, ``<name>.parquet``, per raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    # One schema per dataset: a column descriptor, a sample document or a DDL string.
    "schema_files": "dataset string, schema_kind string, schema_text string",
    # Raw lines of the delivered headerless CSV files.
    "csv_lines": (
        "line_id bigint, dataset string, file_name string, delivered_at timestamp_ntz, "
        "raw_line string"
    ),
    # Device and person records as JSON Lines.
    "json_lines": "line_id bigint, received_at timestamp_ntz, raw_line string",
    "person_lines": "line_id bigint, received_at timestamp_ntz, raw_line string",
    # Counts per version as a JSON array string. Rows with the same id are redelivered duplicates.
    "version_reports": (
        "report_id bigint, app string, reported_at timestamp_ntz, total_users int, "
        "versions_json string"
    ),
    # One row per message file. Some are manually labelled with a topic.
    "text_files": "file_path string, modified_at timestamp_ntz, file_text string, topic string",
    # The header line of each exported file.
    "export_headers": (
        "file_id bigint, dataset string, sender_id bigint, exported_at timestamp_ntz, "
        "header_line string"
    ),
    # The data lines of the exported files, ordered by line_id.
    "export_lines": "line_id bigint, file_id bigint, raw_line string",
    # Account postings. Rows with the same id are redelivered duplicates.
    "postings": (
        "posting_id bigint, acc bigint, place_id bigint, date_text string, credit int, "
        "cost_amount double, ccy array<string>, posted_at timestamp_ntz"
    ),
    # Place hierarchy. The materialized path lists a place's ancestors from the root, e.g. /5/7.
    "places": (
        "place_id bigint, place_name string, parent_id bigint, place_path string, place_depth int"
    ),
    # One row per attribute value entered for a product (p_col), ordered by seq_no.
    "product_attributes": "seq_no bigint, attr_id int, attr_value string, p_col string",
    # Two tables that align by row position when ordered by row_no and label_no respectively.
    "code_rows": "row_no bigint, c1 array<int>, c2 int, c3 array<int>",
    "code_labels": "label_no bigint, val1 string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`TABLE_SCHEMAS` from the archive at ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_schemas(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``dataset`` and ``schema_text`` for all schemas of a kind: descriptor, sample or ddl."""
    schemas_df = read_table(spark, data_dir, "schema_files")
    return schemas_df.filter(F.col("schema_kind") == kind).select(
        "dataset", "schema_text"
    )


def read_referenced_schemas(df: DataFrame, data_dir: str, kind: str) -> dict[str, str]:
    """Map each dataset in ``df`` to its schema text without collecting the whole catalog."""
    schemas_df = read_schemas(df.sparkSession, data_dir, kind)
    return dict(schemas_df.join(df.select("dataset").distinct(), "dataset").collect())


def read_schema_text(
    spark: SparkSession, data_dir: str, kind: str, dataset: str
) -> str:
    """Return a dataset's schema text. Raises ``LookupError`` if it is not in the archive."""
    row = (
        read_schemas(spark, data_dir, kind).filter(F.col("dataset") == dataset).first()
    )
    if row is None:
        raise LookupError(f"{data_dir} holds no {kind} for dataset {dataset!r}.")
    return row.schema_text
