"""Jobs for ``code_rows``, which has array columns, and the related ``code_labels`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.operators import positional
from reshapekit.operators.spread import (
    get_max_array_lengths,
    arrays_to_columns,
    compute_column_totals,
)
from reshapekit.schemas.binding import bind_schema
from reshapekit.sinks.files import sink_csv_single, sink_parquet
from reshapekit.sources.archive import read_table
from reshapekit.sources.small_tables import temp_view
from reshapekit.storage import working_folder

# Number of leading elements from each array to include in the CSV export.
DELIVERED_WIDTHS = {"c1": 4, "c3": 1}

WIDE_CODE_RECORD = "c2 decimal(38,0), c1 array<bigint>, row_no bigint"


def flatten_arrays_to_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Export the leading codes as scalar columns in a single CSV file and return its rows.

    The columns are named ``_1`` to ``_6``. Any existing export in ``output`` is overwritten.
    """
    with temp_view(read_table(spark, data_dir, "code_rows"), view) as view_name:
        flat_df = arrays_to_columns(
            spark.table(view_name).select("c1", "c2", "c3"), DELIVERED_WIDTHS
        )
    renamed_df = flat_df.toDF(
        *[f"_{position}" for position, _ in enumerate(flat_df.columns, start=1)]
    )
    return sink_csv_single(
        renamed_df, output or working_folder(spark, "codes"), "codes.csv"
    )


def spread_arrays_full_width(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the codes with one column per array element and return totals for the new columns.

    Widths are inferred from the data, so unlike in the CSV export, nothing is truncated. The
    per-column counts and totals show how sparse the trailing columns are.
    """
    codes_df = read_table(spark, data_dir, "code_rows").select(
        "row_no", "c2", "c1", "c3"
    )
    wide_df = arrays_to_columns(codes_df, get_max_array_lengths(codes_df, ["c1", "c3"]))
    written_df = sink_parquet(wide_df, output or working_folder(spark, "wide-codes"))
    return compute_column_totals(
        written_df, [name for name in wide_df.columns if name not in codes_df.columns]
    )


def bind_record_schema(
    spark: SparkSession, data_dir: str, record: str = WIDE_CODE_RECORD
) -> DataFrame:
    """Upcast the codes to the ``record`` schema, preserving columns that are not in it.

    A missing field or narrowing cast raises an error naming the field before any rows are read.
    """
    return bind_schema(read_table(spark, data_dir, "code_rows"), record)


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to codes by row position, since the tables share no join key.

    Each table is numbered by its own sort key, so the result does not depend on storage layout.
    Extra rows in the longer table are dropped.
    """
    labels_df = read_table(spark, data_dir, "code_labels")
    codes_df = read_table(spark, data_dir, "code_rows").select(
        "row_no", F.col("c2").alias("val2")
    )
    zipped_df = positional.zip_by_position(
        labels_df, codes_df, ["label_no"], ["row_no"]
    )
    return zipped_df.select("pos", "val1", "val2")
