"""Split CSV lines into fields and convert them to declared types.

Loading, validation and conversion all use this module, so they split fields consistently.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
)

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.functions.dates import parse_date
from reshapekit.functions.text import is_blank, matches_whole

# Spark's casts also accept padding, "NaN", "1d" and similar, so validate the format first.
_INTEGER = r"[+-]?\d+"
_DECIMAL_NUMBER = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

_QUOTED = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options: field delimiter, date format and null token."""

    delimiter: str = ","
    date_format: str = "yyyy.MM.dd"
    null_token: str = "null"

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate fields.")


DEFAULT_DIALECT = CsvDialect()


def split_raw_fields(
    line: ColumnOrName, dialect: CsvDialect = DEFAULT_DIALECT
) -> Column:
    """Split a line on every delimiter outside a quoted field, keeping the enclosing quotes."""
    line = as_column(line)
    delimiter = re.escape(dialect.delimiter)
    pattern = f"({_QUOTED}|[^{delimiter}]*+){delimiter}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(dialect.delimiter)), F.lit(pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, delimiter)
    )


def split_fields(line: ColumnOrName, dialect: CsvDialect = DEFAULT_DIALECT) -> Column:
    """Split a line with :func:`split_raw_fields` and unquote each field."""
    raw_fields = split_raw_fields(line, dialect)
    return F.when(
        as_column(line).contains('"'), F.transform(raw_fields, _unquote)
    ).otherwise(raw_fields)


def decode_field(field: Column, dialect: CsvDialect = DEFAULT_DIALECT) -> Column:
    """Unquote a raw field, returning NULL for an unquoted empty field or the null token."""
    text = _unquote(field)
    return F.when((field != "") & (text != dialect.null_token), text)


def encode_field(value: Column, dialect: CsvDialect = DEFAULT_DIALECT) -> Column:
    """Encode a value as a CSV field, quoting only when needed. Inverse of :func:`decode_field`."""
    needs_quotes = (
        is_blank(value) | value.contains(dialect.delimiter) | value.contains('"')
    )
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(value.isNull(), dialect.null_token)
        .when(needs_quotes, quoted)
        .otherwise(value)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def field_value(
    field: Column, trim: Column | bool = True, dialect: CsvDialect = DEFAULT_DIALECT
) -> Column:
    """Trim a field if ``trim`` is true, returning NULL if the result is empty or the null token."""
    text = F.when(F.lit(trim), F.trim(field)).otherwise(field)
    return F.when(~text.isin("", dialect.null_token), text)


def parse_as_descriptor_type(
    text: Column, type_name: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> Column:
    """Parse a string as a descriptor type, returning NULL unless the entire string is valid."""
    match type_name:
        case "string":
            return text
        case "integer":
            return parse_as_spark_type(text, IntegerType())
        case "double":
            return parse_as_spark_type(text, DoubleType())
        case "bool":
            return F.when(F.lower(text) == "true", True).when(
                F.lower(text) == "false", False
            )
        case "date":
            return parse_date(text, dialect.date_format)
    raise ValueError(f"Unknown type {type_name!r}.")


def parse_as_spark_type(text: Column, data_type: DataType) -> Column:
    """Parse a string as a Spark type, or return NULL. Decimals round half away from zero."""
    match data_type:
        case IntegralType():
            text = F.when(matches_whole(text, _INTEGER), text)
        case DecimalType():
            # Guard against extreme exponents: rounding 1e-999999999 would expand all its zeros.
            magnitude = F.abs(parse_as_spark_type(text, DoubleType()))
            text = F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
        case FractionalType():
            text = F.when(matches_whole(text, _DECIMAL_NUMBER), text)
    return text.try_cast(data_type)
