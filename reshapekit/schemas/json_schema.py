"""Schemas for JSON feeds, derived from one sample document or inferred from all the data."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from reshapekit.functions.columns import make_unique_names
from reshapekit.functions.json_types import JSON_KEY


def schema_from_sample(sample: str) -> StructType:
    """A schema with the sample's keys in its order: objects are records, all else is text."""
    return _build_string_schema(parse_sample(sample))


def parse_sample(sample: str) -> dict:
    """The sample document. Raises ``ValueError`` unless it is a JSON object."""
    document = json.loads(sample)
    if not isinstance(document, dict):
        raise ValueError("A sample document must be a JSON object.")
    return document


def _build_string_schema(document: dict) -> StructType:
    return _build_struct_type(
        {
            key: (
                _build_string_schema(value)
                if isinstance(value, dict) and value
                else StringType()
            )
            for key, value in document.items()
        }
    )


def infer_schema(
    df: DataFrame, obj: Column, expected: StructType | None = None
) -> StructType:
    """Infer one nested schema from a column of parsed objects, looking at every row.

    Where the data leaves a type open, because it holds only nulls or values of several kinds,
    the type comes from ``expected`` and is text otherwise. Values that are expected as text
    become text, so that they can be read as written.
    """
    (described,) = df.agg(F.schema_of_variant_agg(obj)).first()
    if not described.startswith("OBJECT"):
        return expected or StructType()
    return parse_variant_schema(described, expected)


def parse_variant_schema(described: str, expected: DataType | None = None) -> DataType:
    """The type under which to read values that ``schema_of_variant_agg`` describes."""
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", described)
    return _resolve_type(DataType.fromDDL(ddl), expected)


def replace_empty_structs(found: DataType) -> DataType:
    """``found`` with text in the place of records without fields, which no file can hold."""
    match found:
        case StructType():
            fields = [
                StructField(f.name, replace_empty_structs(f.dataType), True, f.metadata)
                for f in found
            ]
            return StructType(fields) if fields else StringType()
        case ArrayType():
            return ArrayType(replace_empty_structs(found.elementType))
    return found


def prune_schema(found: DataType, wanted: DataType) -> DataType:
    """``found`` without the fields, at any depth of records, that ``wanted`` does not name."""
    if not isinstance(found, StructType) or not isinstance(wanted, StructType):
        return found
    return StructType(
        [
            StructField(
                f.name,
                prune_schema(f.dataType, wanted[f.name].dataType),
                True,
                f.metadata,
            )
            for f in found
            if f.name in wanted.names
        ]
    )


def _resolve_type(found: DataType, expected: DataType | None) -> DataType:
    match found:
        case _ if isinstance(expected, StringType):
            return expected
        case StructType():
            known = expected if isinstance(expected, StructType) else StructType()
            hints = {field.name: field.dataType for field in known}
            types = {
                field.name: _resolve_type(field.dataType, hints.get(field.name))
                for field in found
            }
            return _build_struct_type(types, preferred=frozenset(hints))
        case ArrayType():
            return ArrayType(
                _resolve_type(found.elementType, getattr(expected, "elementType", None))
            )
        case VariantType() | NullType():
            return expected or StringType()
        # Small whole decimals were written with a fraction, as in 5.0.
        case DecimalType() if found.scale > 0 or found.precision < 19:
            return DoubleType()
    return found


def _build_struct_type(
    types: dict[str, DataType], preferred: frozenset[str] = frozenset()
) -> StructType:
    """A field per key. Of keys that differ only in case, all but one get a numbered name."""
    by_claim = sorted(types, key=lambda key: (key not in preferred, key != key.lower()))
    names = dict(zip(by_claim, make_unique_names(by_claim)))
    return StructType(
        [
            StructField(
                names[key],
                data_type,
                True,
                {JSON_KEY: key} if names[key] != key else {},
            )
            for key, data_type in types.items()
        ]
    )
