"""JSON Lines readers that use an explicit, sample-derived or inferred schema.

Spark's JSON reader accepts trailing text, explodes a top-level array into multiple rows and
partially parses truncated lines. These readers are strict: every non-blank line produces
exactly one row, which is all NULL unless the line is a single complete JSON object.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reshapekit import storage
from reshapekit.functions.text import is_blank
from reshapekit.operators.json_parsing import infer_object_schema, parse_records
from reshapekit.schemas.json_schema import schema_from_sample


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines using ``schema``. Extra keys are dropped, and missing keys are NULL."""
    return parse_records(_lines(spark, path), "value", schema)


def scan_json_sample(spark: SparkSession, path: str, sample_path: str) -> DataFrame:
    """Read JSON Lines using an all-string schema derived from the document at ``sample_path``."""
    return scan_json(
        spark, path, schema_from_sample(storage.read_small_file(spark, sample_path))
    )


def scan_json_inferred(
    spark: SparkSession,
    path: str,
    expected_schema: StructType | None = None,
    include_extra: bool = True,
) -> DataFrame:
    """Read JSON Lines using a schema inferred from all files, at the cost of an extra pass.

    ``expected_schema`` supplies the types that cannot be inferred. If ``include_extra`` is false,
    only its fields are read, so that extra keys do not grow the query plan.
    """
    return scan_json(
        spark,
        path,
        infer_object_schema(
            _lines(spark, path), "value", expected_schema, include_extra
        ),
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select("value").filter(~is_blank("value"))
