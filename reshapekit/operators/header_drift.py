"""Detect schema drift by comparing exported file headers with declared schemas and each other.

``files`` has one row per file: ``file_id``, ``dataset``, ``header_line`` and, where an operator
needs them, ``sender_id`` and ``exported_at``. ``schemas`` has ``dataset`` and ``schema_text``,
a list of ``name type`` entries. Column names must match exactly; order and types are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshapekit.functions.columns import evaluate_once
from reshapekit.functions.headers import (
    declared_names,
    field_positions,
    folded_name,
    header_names,
    split_header,
    parse_ddl_names,
)
from reshapekit.operators.joins import join_aggregate
from reshapekit.operators.positional import with_previous_row


def detect_schema_drift(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row per file and declared ``column_name`` its header lacks, in sorted order."""
    files_with_schemas = files.join(_declared_columns(schemas), "dataset")
    return files_with_schemas.select(
        "file_id", "dataset", F.explode(_missing_columns()).alias("column_name")
    )


def build_drift_alerts(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row per file that lacks declared columns or has no schema. Supports streaming.

    ``reason`` is ``missing_columns`` or ``unknown_dataset``; ``missing`` lists the column names.
    """
    is_unknown_dataset = F.col("declared").isNull()
    files_with_schemas = files.join(_declared_columns(schemas), "dataset", "left")
    checked_files = evaluate_once(
        files_with_schemas, "missing", F.coalesce(_missing_columns(), F.array())
    )
    reason = F.when(is_unknown_dataset, "unknown_dataset").otherwise("missing_columns")
    alerts = checked_files.filter(is_unknown_dataset | (F.size("missing") > 0))
    return alerts.select("file_id", "dataset", reason.alias("reason"), "missing")


def summarize_drift(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return file and sender counts and time range per dataset and missing or unexpected column."""
    columns_by_drift = F.create_map(
        F.lit("missing"), _missing_columns(), F.lit("unexpected"), _unexpected_columns()
    )
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Senders reuse headers across files, so pre-aggregate to compare each header only once.
    headers = files.groupBy("dataset", "sender_id", "header_line").agg(
        F.count("*").alias("n_files"),
        F.min("exported_at").alias("first_seen"),
        F.max("exported_at").alias("last_seen"),
    )
    return (
        headers.join(_declared_columns(schemas), "dataset")
        .select("*", F.explode(columns_by_drift).alias("drift", "names"))
        .withColumn("column_name", F.explode("names"))
        .groupBy("dataset", "column_name", "drift")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.count_distinct("sender_id").alias("n_senders"),
            *time_range_aggs,
        )
    )


def find_likely_renames(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Match missing and unexpected column names that differ only in case or punctuation.

    Returns ``n_files`` per ``dataset``, ``declared_name`` and ``header_name``.
    """
    schema_columns = _declared_columns(schemas)
    normalized_names = (
        schema_columns.select("dataset", F.explode("declared").alias("declared_name"))
        .withColumn("folded", folded_name("declared_name"))
        .filter(F.col("folded") != "")
    )
    headers = (
        files.groupBy("dataset", "header_line").count().join(schema_columns, "dataset")
    )
    return (
        headers.withColumn("missing", _missing_columns())
        .select(
            "dataset",
            "count",
            "missing",
            F.explode(_unexpected_columns()).alias("header_name"),
        )
        .withColumn("folded", folded_name("header_name"))
        .join(normalized_names, ["dataset", "folded"])
        .filter(F.array_contains("missing", F.col("declared_name")))
        .groupBy("dataset", "declared_name", "header_name")
        .agg(F.sum("count").alias("n_files"))
    )


def detect_header_changes(files: DataFrame) -> DataFrame:
    """Return columns ``added`` and ``removed`` since a sender's previous export of the dataset."""
    files_with_previous = with_previous_row(
        files.dropna(subset=["dataset", "header_line"]),
        keys=["dataset", "sender_id"],
        order=["exported_at", "file_id"],
        columns=["file_id", "header_line"],
    )
    previous_header = F.col("previous.header_line")
    new_names = header_names("header_line")
    old_names = header_names(previous_header)
    changes = files_with_previous.filter(
        F.col("header_line") != previous_header
    ).select(
        "file_id",
        "dataset",
        "sender_id",
        F.col("previous.file_id").alias("previous_file_id"),
        F.sort_array(F.array_except(new_names, old_names)).alias("added"),
        F.sort_array(F.array_except(old_names, new_names)).alias("removed"),
    )
    return changes.filter(F.size("added") + F.size("removed") > 0)


def superset_columns(files: DataFrame) -> DataFrame:
    """Return every ``column_name`` seen per dataset, with ``pos`` ordered by first occurrence.

    Also returns ``n_files`` and an ``in_all_files`` flag.
    """
    headers = (
        files.dropna(subset=["dataset", "header_line"])
        .groupBy("dataset", "header_line")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("exported_at", "file_id")).alias("file"),
        )
    )
    # Prepend a NULL sentinel to every header; its count is the dataset's total file count.
    names = F.array_prepend(F.array_distinct(header_names("header_line")), None)
    columns = (
        headers.select("*", F.posexplode(names).alias("place", "column_name"))
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.min(F.struct("file", "place")).alias("first"),
        )
    )
    # Each window partition has only one row per column, regardless of the number of files.
    occurrence_window = Window.partitionBy("dataset").orderBy("first")
    return columns.select(
        "dataset",
        "column_name",
        (F.row_number().over(occurrence_window) - 2).alias("pos"),
        "n_files",
        (F.col("n_files") == F.first("n_files").over(occurrence_window)).alias(
            "in_all_files"
        ),
    ).filter(F.col("column_name").isNotNull())


def match_best_schemas(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Replace ``header_line`` with its ``best_dataset`` match and their Jaccard ``similarity``.

    Ties go to the dataset name that sorts first. A header that shares no column with any schema
    gets NULL and 0. Each distinct header is scored once, and is joined to schemas on column name
    to avoid a cross join.
    """
    hashed_files = _with_header_digest(files)
    headers = evaluate_once(
        hashed_files.select("digest", "header_line").distinct(),
        "names",
        F.array_distinct(header_names("header_line")),
    )
    header_columns = headers.select("digest", F.size("names").alias("n_found"), "names")
    schema_columns = _declared_columns(schemas).withColumn(
        "n_declared", F.size("declared")
    )
    overlap_counts = (
        header_columns.select("digest", "n_found", F.explode("names").alias("name"))
        .join(
            schema_columns.select(
                "dataset", "n_declared", F.explode("declared").alias("name")
            ),
            "name",
        )
        .groupBy("digest", "n_found", "dataset", "n_declared")
        .count()
    )
    similarity = F.col("count") / (
        F.col("n_found") + F.col("n_declared") - F.col("count")
    )
    best_matches = overlap_counts.groupBy("digest").agg(
        F.min_by("dataset", F.struct(-similarity, "dataset")).alias("best_dataset"),
        F.max(similarity).alias("similarity"),
    )
    matched_files = join_aggregate(
        hashed_files.drop("header_line"), best_matches, "digest", "left"
    )
    return matched_files.drop("digest").fillna({"similarity": 0.0})


def align_headers(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the header ``positions`` of the declared columns for each file that has a schema.

    See :func:`reshapekit.functions.headers.field_positions`. Each distinct header is aligned once.
    """
    hashed_files = _with_header_digest(
        files.select("file_id", "dataset", "header_line")
    )
    schema_columns = schemas.select(
        "dataset", parse_ddl_names("schema_text").alias("declared")
    )
    headers = hashed_files.drop("file_id").distinct().join(schema_columns, "dataset")
    positions = field_positions(split_header("header_line"), F.col("declared")).alias(
        "positions"
    )
    aligned_headers = headers.select("dataset", "digest", positions)
    matched_files = join_aggregate(hashed_files, aligned_headers, ["dataset", "digest"])
    return matched_files.select("file_id", "dataset", "positions")


def _with_header_digest(files: DataFrame) -> DataFrame:
    """Add the header's SHA-256 hash as a compact grouping and join key, treating NULL as empty."""
    filled = files.fillna({"header_line": ""})
    return filled.withColumn("digest", F.unhex(F.sha2("header_line", 256)))


def _declared_columns(schemas: DataFrame) -> DataFrame:
    return schemas.select("dataset", declared_names("schema_text").alias("declared"))


def _missing_columns() -> Column:
    return F.array_except("declared", header_names("header_line"))


def _unexpected_columns() -> Column:
    return F.array_except(header_names("header_line"), "declared")
