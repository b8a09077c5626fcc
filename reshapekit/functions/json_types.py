"""Convert parsed JSON to a declared Spark type.

Fields are converted independently: a missing or incompatible field becomes NULL without affecting
the others. String fields accept any value, unescaping strings and keeping the source text of
anything else. Integer fields accept only JSON integers. Other scalar types follow Spark's variant
casts.

Conversion has two steps. :func:`extract_variant` casts the whole document at once, and
:func:`convert_to_type` applies the rules above to the result. The document must have been parsed
with its numbers quoted.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from reshapekit.functions.columns import let
from reshapekit.functions.json_source import child_sources, member_sources

# Field metadata entry that stores the source JSON key when it differs from the column name.
JSON_KEY = "json_key"


def json_key(field: StructField) -> str:
    """Return the JSON key that a field is read from."""
    return field.metadata.get(JSON_KEY, field.name)


def extract_variant(value: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path`` in the shape of ``data_type``, with string or variant leaves."""
    extracted = F.try_variant_get(
        value, path, _intermediate_type(data_type, json_key).json()
    )
    return extracted.cast(_intermediate_type(data_type, lambda field: field.name))


def convert_to_type(parsed: Column, source: Column, data_type: DataType) -> Column:
    """Convert :func:`extract_variant` output to ``data_type``. ``source`` is its raw JSON text."""
    match data_type:
        case StructType():
            return F.when(
                parsed.isNotNull(), F.struct(*convert_fields(parsed, source, data_type))
            )
        case ArrayType(elementType=inner_type):
            sources = F.when(
                _needs_source(parsed, data_type), let(source, child_sources)
            )
            sources_or_empty = sources.otherwise(F.array())
            return F.zip_with(
                parsed,
                sources_or_empty,
                lambda item, text: convert_to_type(item, text, inner_type),
            )
        case MapType(valueType=inner_type):
            sources = let(source, member_sources)
            converted = F.map_zip_with(
                parsed, sources, lambda _, v, text: convert_to_type(v, text, inner_type)
            )
            if isinstance(inner_type, StringType):
                return F.when(_needs_source(parsed, data_type), converted).otherwise(
                    parsed
                )
            return converted
        case StringType():
            raw_text = let(source, lambda text: F.when(~text.startswith('"'), text))
            return F.coalesce(
                F.when(_needs_source(parsed, data_type), raw_text), parsed
            )
        case IntegralType() | DecimalType(scale=0):
            type_name = F.substring_index(F.schema_of_variant(parsed), "(", 1)
            integer = F.when(
                type_name.isin("BIGINT", "DECIMAL"), parsed.try_cast(data_type)
            )
            return integer.when(
                _needs_source(parsed, data_type), source.try_cast(data_type)
            )
    return parsed.try_cast(data_type)


def convert_fields(parsed: Column, source: Column, schema: StructType) -> list[Column]:
    """Apply :func:`convert_to_type` to each field of a struct, returning one column per field."""
    sources = let(source, member_sources)
    return [
        convert_to_type(
            parsed[field.name], sources[json_key(field)], field.dataType
        ).alias(field.name)
        for field in schema
    ]


def _intermediate_type(data_type: DataType, name_fn) -> DataType:
    match data_type:
        case StructType():
            fields = [
                StructField(name_fn(f), _intermediate_type(f.dataType, name_fn))
                for f in data_type
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(_intermediate_type(data_type.elementType, name_fn))
        case MapType():
            return MapType(
                StringType(), _intermediate_type(data_type.valueType, name_fn)
            )
        case StringType():
            return data_type
    return VariantType()


def _needs_source(parsed: Column, data_type: DataType) -> Column:
    """Check whether any string leaf may be a container, or any integer leaf may be a quoted -0."""
    match data_type:
        case StructType():
            conditions = [
                _needs_source(parsed[field.name], field.dataType) for field in data_type
            ]
            return reduce(or_, conditions, F.lit(False))
        case ArrayType(elementType=inner_type):
            return F.exists(parsed, lambda item: _needs_source(item, inner_type))
        case MapType(valueType=inner_type):
            return F.exists(
                F.map_values(parsed), lambda item: _needs_source(item, inner_type)
            )
        case StringType():
            return parsed.startswith("{") | parsed.startswith("[")
        case IntegralType() | DecimalType(scale=0):
            return (F.schema_of_variant(parsed) == "STRING") & (
                parsed.cast("string") == "-0"
            )
    return F.lit(False)
