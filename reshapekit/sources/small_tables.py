"""Small-table helpers: inline tables, temporary views and bounded collects for building plans."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows.

    The rows are passed via Arrow, so they are embedded in the query plan: no Python task
    has to produce them, and the optimizer knows their size when it chooses a join strategy.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


@contextmanager
def temp_view(df: DataFrame, name: str | None = None) -> Iterator[str]:
    """Register ``df`` as a temporary view for the duration of a ``with`` block and yield its name.

    If the name is taken, ``AnalysisException`` is raised and the existing view is kept. A unique
    name is generated by default. DataFrames read from the view stay valid after the block.
    """
    name = name or f"view_{uuid.uuid4().hex}"
    df.createTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)
