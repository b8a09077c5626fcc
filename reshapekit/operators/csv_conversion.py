"""Convert CSV lines between dialects using descriptors, and verify that values are unchanged."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.csv_fields import (
    CsvDialect,
    parse_as_descriptor_type,
    encode_field,
    split_raw_fields,
    decode_field,
)
from reshapekit.functions.text import is_blank
from reshapekit.schemas.descriptor import Descriptor
from reshapekit.sources.csv_files import parse_typed_rows
from reshapekit.sources.small_tables import create_inline_table


def convert_lines(
    lines: DataFrame,
    descriptors: Mapping[str, Descriptor],
    source: CsvDialect,
    target: CsvDialect,
) -> DataFrame:
    """Replace ``raw_line`` with ``new_line`` in the target dialect, in a single pass.

    Missing values and unparseable dates become the target's null token. Non-date fields keep their
    text, including extra fields. Blank lines and datasets without a descriptor are dropped.
    """
    type_rows = [
        (name, [c.type_name for c in d.columns]) for name, d in descriptors.items()
    ]
    types_df = create_inline_table(
        lines.sparkSession, type_rows, "dataset string, _types array<string>"
    )

    def convert_field(field: Column, position: Column) -> Column:
        value = decode_field(field, source)
        date = F.date_format(
            parse_as_descriptor_type(value, "date", source), target.date_format
        )
        return F.when(F.get("_types", position) == "date", date).otherwise(value)

    values = F.transform(split_raw_fields("raw_line", source), convert_field)
    fields = F.transform(values, lambda value: encode_field(value, target))
    lines_with_types = lines.filter(~is_blank("raw_line")).join(types_df, "dataset")
    new_line = F.array_join(fields, target.delimiter)
    return lines_with_types.withColumn("new_line", new_line).drop("raw_line", "_types")


def find_changed_datasets(
    descriptors: Mapping[str, Descriptor], *versions: tuple[DataFrame, CsvDialect]
) -> list[str]:
    """Return the names of datasets whose typed rows differ between ``versions``.

    Each version pairs a DataFrame of ``dataset`` and ``raw_line`` with its dialect. Versions are
    compared by row count and sum of row hashes, which avoids shuffling the rows.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")
    checksums = [
        parse_typed_rows(
            lines.filter(F.col("dataset") == name), "raw_line", descriptor, dialect
        ).agg(
            F.lit(name).alias("dataset"),
            F.struct(F.count("*"), F.sum(row_hash)).alias("checksum"),
        )
        for name, descriptor in descriptors.items()
        for lines, dialect in versions
    ]
    if not checksums:
        return []
    checksum_counts = (
        reduce(DataFrame.union, checksums).distinct().groupBy("dataset").count()
    )
    return sorted(row.dataset for row in checksum_counts.filter("count > 1").collect())
