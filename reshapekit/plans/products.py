"""Jobs on ``product_attributes``: one row per value entered for a product's attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_columns
from reshapekit.operators.pivot import find_pivot_conflicts, pivot_first
from reshapekit.sources.archive import read_table
from reshapekit.sources.small_tables import create_inline_table, temp_view

ATTRIBUTE_LABELS = ((1, "colour"), (2, "size"), (3, "material"), (99, "origin"))

# The attributes that downstream consumers of pivot_listed_attributes depend on.
LISTED_ATTRIBUTES = (1, 2, 3, 10, 99, 250)


def wide_products(
    attributes: DataFrame, listed: Sequence[int] | None = None, prefix: str = ""
) -> DataFrame:
    """Pivot to one row per product and one column per attribute, keeping the earliest value."""
    return pivot_first(
        attributes, ["p_col"], "attr_id", "attr_value", "seq_no", listed, prefix
    )


def pivot_first_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot on all attributes and return each product's values as an array in column order.

    The array keeps the output schema fixed. Use :func:`wide_products` for named columns.
    """
    pivoted = wide_products(read_table(spark, data_dir, "product_attributes"))
    cells = F.array(*as_columns(pivoted.columns[1:])).cast("array<string>")
    return pivoted.select("p_col", cells.alias("cells"))


def pivot_listed_attributes(
    spark: SparkSession, data_dir: str, listed: Sequence[int] = LISTED_ATTRIBUTES
) -> DataFrame:
    """Pivot on an explicit list of attributes, so the output schema does not depend on the data.

    Every product gets a row, even if it has none of the listed attributes.
    """
    return wide_products(
        read_table(spark, data_dir, "product_attributes"), listed, "attr_"
    )


def pivot_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values for the same product.

    The pivots keep the earliest value, so later corrections are silently ignored.
    """
    attributes = read_table(spark, data_dir, "product_attributes")
    return find_pivot_conflicts(
        attributes, ["p_col"], "attr_id", "attr_value", "seq_no"
    )


def label_with_inline_table(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[tuple[int, str]] = ATTRIBUTE_LABELS,
    view: str | None = None,
) -> DataFrame:
    """Join attribute labels from an inline lookup table registered as a temporary view.

    Rows without a matching label are kept. Fails if the ``view`` name is already in use.
    """
    attributes = read_table(spark, data_dir, "product_attributes")
    with temp_view(
        create_inline_table(spark, labels, "attr_id int, attr_label string"), view
    ) as view_name:
        labelled = attributes.join(spark.table(view_name), "attr_id", "left")
    product = F.col("p_col").alias("product")
    return labelled.select("seq_no", product, "attr_id", "attr_value", "attr_label")
