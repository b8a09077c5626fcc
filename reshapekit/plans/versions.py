"""Jobs on ``version_reports``, which stores each app's per-version counts as JSON array strings."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType

from reshapekit.functions.decimals import exact_sum
from reshapekit.functions.json_types import json_key
from reshapekit.functions.json_values import get_member, string_value
from reshapekit.operators.aggregates import latest_per_key, nest_rows
from reshapekit.operators.json_keys import unpivot_wide_table
from reshapekit.operators.json_parsing import (
    JSON_KIND,
    parse_json_array,
    with_object_array,
    with_record_array,
)
from reshapekit.operators.positional import with_previous_row
from reshapekit.schemas.binding import bind_schema
from reshapekit.session import get_parallelism
from reshapekit.sinks.files import sink_json, sink_parquet
from reshapekit.sinks.mirror import DatabaseConfig, sync_to_database, read_database
from reshapekit.sources.archive import read_table
from reshapekit.storage import make_folder, materialize, working_folder
from reshapekit.task_files import to_local_path

# Chronological sort order for reports; report_id breaks timestamp ties.
REPORT_ORDER = ("reported_at", "report_id")

VERSION_COUNT = StructType().add("version", "string").add("count", DecimalType(38, 0))

# Schema of an exported summary, using the field names that downstream consumers expect.
SUMMARY = (
    StructType()
    .add("reportId", "long")
    .add("totalUsers", "integer")
    .add("versionData", ArrayType(VERSION_COUNT))
)

# Schema of the database table that mirrors each app's current counts.
MIRRORED = "app string, version string, count decimal(38,0), written_in int"


def parse_version_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's JSON array into one typed row per element.

    Redelivered reports are deduplicated, and truncated JSON produces no rows.
    """
    reports = _read_deduplicated_reports(spark, data_dir, "versions_json")
    return parse_json_array(reports, "versions_json", VERSION_COUNT)


def load_json_arrays_inferred(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the array elements to Parquet with an inferred schema that preserves every field.

    Returns the written table in long format: one row per non-null value, with its column's
    ``data_type``. ``field_value`` is NULL for doubles, structs and arrays.
    """
    reports = _read_deduplicated_reports(spark, data_dir, "versions_json")
    elements = parse_json_array(reports, "versions_json")
    written = sink_parquet(elements, output or working_folder(spark, "elements"))
    type_map_args = [
        arg for f in written.schema[2:] for arg in (json_key(f), f.metadata[JSON_KIND])
    ]
    data_type = F.create_map(*map(F.lit, type_map_args)).cast("map<string,string>")[
        F.col("field")
    ]
    value = F.when(~data_type.isin("double", "struct", "array"), F.col("field_value"))
    return unpivot_wide_table(written, ["report_id", "pos"]).select(
        "report_id",
        "pos",
        "field",
        data_type.alias("data_type"),
        value.alias("field_value"),
    )


def export_version_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON line per report, containing its user total and nested version counts.

    The total is the value reported by the app. Fails if ``output`` already exists. Returns the
    summaries read back from the output.
    """
    reports = _read_deduplicated_reports(
        spark, data_dir, "total_users", "versions_json"
    )
    parsed = with_record_array(reports, "versions_json", "version_data", VERSION_COUNT)
    summaries = parsed.select("report_id", "total_users", "version_data")
    exported = bind_schema(summaries.toDF(*SUMMARY.names), SUMMARY)
    written = sink_json(exported, output or working_folder(spark, "summaries"))
    return written.toDF(*summaries.columns)


def nest_version_totals(
    spark: SparkSession, data_dir: str, total_users: int = 100500
) -> DataFrame:
    """Nest the per-version totals across all reports into a single row with ``total_users``.

    Counts are aggregated first, so row size scales with the number of versions, not reports.
    """
    total = _sum_counts(F.col("count")).alias("count")
    totals = parse_version_arrays(spark, data_dir).groupBy("version").agg(total)
    header = {"total_users": F.lit(total_users)}
    return nest_rows(totals, "version_data", VERSION_COUNT.names, header=header)


def version_major_pivot(
    spark: SparkSession, data_dir: str, majors: Sequence[int] = (6, 7, 8, 9)
) -> DataFrame:
    """Pivot each app's latest report into one row, with counts summed by major version.

    Versions outside ``majors`` are summed in ``major_other``, so no counts are lost.
    """
    reports = read_table(spark, data_dir, "version_reports")
    latest = latest_per_key(reports, ["app"], REPORT_ORDER)
    parsed = with_record_array(latest, "versions_json", "elements", VERSION_COUNT)
    group_columns = ["app", "report_id", "total_users"]
    major = F.substring_index("version", ".", 1)
    labels = [str(number) for number in majors]
    counts = parsed.select(*group_columns, F.inline_outer("elements")).withColumn(
        "label", F.when(major.isin(labels), major).otherwise("other")
    )
    aggregations = [
        exact_sum(F.when(F.col("label") == label, F.col("count")), scale=0).alias(
            f"major_{label}"
        )
        for label in [*labels, "other"]
    ]
    return counts.groupBy(*group_columns).agg(*aggregations)


def version_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions whose count changed between consecutive reports of the same app.

    A count is NULL if the report has none for that version, so an empty report changes all counts
    to NULL. A report is skipped only if its JSON is neither an array of objects nor an object.
    """
    reports = _read_deduplicated_reports(
        spark, data_dir, "app", "reported_at", "versions_json"
    )
    valid_reports = with_record_array(
        reports, "versions_json", "elements", VERSION_COUNT, keep_unsound=False
    ).drop("versions_json")
    pairs = with_previous_row(
        valid_reports, ["app"], REPORT_ORDER, ["report_id", "elements"]
    )
    sides = F.posexplode(F.array("previous.elements", "elements")).alias(
        "side", "counts"
    )
    old_count, new_count = [
        _sum_counts(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    ]
    return (
        pairs.dropna(subset="previous")
        .select(
            "app",
            "report_id",
            F.col("previous.report_id").alias("previous_report_id"),
            sides,
        )
        .select("*", F.inline("counts"))
        .groupBy("app", "report_id", "previous_report_id", "version")
        .agg(old_count.alias("old_count"), new_count.alias("new_count"))
        .filter(~F.col("old_count").eqNullSafe(F.col("new_count")))
    )


def sync_versions_to_database(
    spark: SparkSession,
    data_dir: str,
    database: DatabaseConfig | None = None,
    cutoffs: Sequence[str] = ("2025-06-01 00:00:00",),
) -> DataFrame:
    """Sync each app's current counts to a database, writing only the rows that changed.

    Runs one sync per cutoff using the reports before it, then a final sync using all reports.
    ``written_in`` is the 1-based sync step. Pass ``database`` to target an existing table with
    the :data:`MIRRORED` schema; the default is a new SQLite file. Returns the table's rows.
    """
    database = database or _create_database(spark)
    reports = read_table(spark, data_dir, "version_reports").dropna(subset="app")
    parsed = with_object_array(reports, "versions_json", "objects").dropna(
        subset="objects"
    )
    versions = F.transform(
        "objects", lambda obj: string_value(get_member(obj, "version"))
    )
    valid_reports = materialize(
        parsed.withColumn("versions", versions).drop("objects"), "reports"
    )

    cutoff_filters = [
        F.col("reported_at") < F.lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs
    ]
    for step, condition in enumerate([*cutoff_filters, F.lit(True)], start=1):
        counts = _get_latest_counts(valid_reports.filter(condition))
        sync_to_database(counts, database, ["app", "version"], written_in=F.lit(step))
    return read_database(spark, database, StructType.fromDDL(MIRRORED))


def _get_latest_counts(reports: DataFrame) -> DataFrame:
    """Sum the counts per version in each app's latest report, ignoring non-string versions."""
    latest = latest_per_key(reports, ["app"], REPORT_ORDER)
    parsed = with_record_array(latest, "versions_json", "elements", VERSION_COUNT[1:])
    entries = F.inline(F.arrays_zip("versions", "elements.count")).alias(
        "version", "count"
    )
    version_counts = parsed.select("app", entries).dropna(subset="version")
    return version_counts.groupBy("app", "version").agg(
        _sum_counts(F.col("count")).alias("count")
    )


def _create_database(spark: SparkSession) -> DatabaseConfig:
    folder = working_folder(spark, "versions")
    num_partitions = get_parallelism(spark)
    make_folder(spark, folder)
    database = DatabaseConfig(
        connect="sqlite3:connect",
        options={"database": f"{to_local_path(folder)}/versions.db", "timeout": 600},
        upsert="INSERT OR REPLACE INTO versions VALUES (?, ?, ?, ?)",
        delete="DELETE FROM versions WHERE app = ? AND version = ?",
        selects=[
            f"SELECT * FROM versions WHERE rowid % {num_partitions} = {n}"
            for n in range(num_partitions)
        ],
    )
    with closing(database.open()) as connection:
        connection.execute(
            "CREATE TABLE versions "
            "(app TEXT, version TEXT, count TEXT, written_in INT, PRIMARY KEY (app, version))"
        )
    return database


def _sum_counts(count: Column) -> Column:
    """Return the exact sum of a group's counts, or NULL if it has no non-null counts."""
    return F.when(F.count(count) > 0, exact_sum(count, scale=0))


def _read_deduplicated_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate reports. Rows that share a ``report_id`` are redelivered copies."""
    return (
        read_table(spark, data_dir, "version_reports")
        .select("report_id", *columns)
        .distinct()
    )
