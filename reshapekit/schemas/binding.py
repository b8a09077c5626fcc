"""Validate a DataFrame against a schema, similar to a typed Dataset on the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from reshapekit.functions.columns import as_column

# Lossless widening conversions for each numeric type.
_NUMERIC_PROMOTIONS = {
    ByteType: (ShortType, IntegerType, LongType, FloatType, DoubleType),
    ShortType: (IntegerType, LongType, FloatType, DoubleType),
    IntegerType: (LongType, DoubleType),
    FloatType: (DoubleType,),
}

# Number of decimal digits in each integer type's maximum value.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaBindingError(ValueError):
    """Raised when a DataFrame is incompatible with a schema. The message names the field."""


def bind_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Validate that ``df`` has the fields in ``schema`` and widen them to the declared types.

    Fields match by exact name at every level. Extra columns and nested fields are preserved in
    their original order. A missing field or lossy cast raises :class:`SchemaBindingError`
    immediately. A NULL in a ``not null`` field fails the job when that field is evaluated.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: as_column(name) for name in df.columns}
    return df.select(*_bind_fields(columns, df.schema, schema, prefix=""))


def _bind_fields(
    columns: dict[str, Column], source: StructType, target: StructType, prefix: str
) -> list[Column]:
    bound_columns = dict(columns)
    for field in target:
        path = prefix + field.name
        if field.name not in columns:
            raise SchemaBindingError(
                f"Field {path!r} is missing; there are only {source.names}."
            )
        source_field = source[field.name]
        column = _widen_column(
            columns[field.name], source_field.dataType, field.dataType, path
        )
        if source_field.nullable and not field.nullable:
            column = F.coalesce(
                column, F.raise_error(f"Required field {path!r} is null.")
            )
        bound_columns[field.name] = column
    return [column.alias(name) for name, column in bound_columns.items()]


def _widen_column(
    column: Column, source: DataType, target: DataType, path: str
) -> Column:
    match source, target:
        case _ if source == target:
            return column
        case StructType(), StructType():
            children = {name: column[name] for name in source.names}
            fields = _bind_fields(children, source, target, prefix=f"{path}.")
            return F.when(column.isNotNull(), F.struct(*fields))
        case ArrayType(), ArrayType() if not _can_widen(
            source.elementType, target.elementType
        ):
            return F.transform(
                column,
                lambda item: _widen_column(
                    item, source.elementType, target.elementType, path
                ),
            )
        case ArrayType(), ArrayType():
            return column.cast(ArrayType(target.elementType))
        case MapType(), MapType():
            with_widened_keys = F.transform_keys(
                column,
                lambda key, _: _widen_column(key, source.keyType, target.keyType, path),
            )
            return F.transform_values(
                with_widened_keys,
                lambda _, value: _widen_column(
                    value, source.valueType, target.valueType, path
                ),
            )
        case _ if _can_widen(source, target):
            return column.cast(target)
    raise SchemaBindingError(
        f"Field {path!r} is {source.simpleString()}, which does not widen to "
        f"{target.simpleString()}."
    )


def _can_widen(source: DataType, target: DataType) -> bool:
    """Return whether the scalar type ``source`` can be cast losslessly to ``target``."""
    match source, target:
        case (NullType(), _) | (AtomicType(), StringType()):
            return True
        case DateType(), TimestampType() | TimestampNTZType():
            return True
        case DecimalType(), DecimalType():
            return (
                _count_integer_digits(source) <= _count_integer_digits(target)
                and source.scale <= target.scale
            )
        case IntegralType(), DecimalType():
            return _INTEGER_DIGITS[type(source)] <= _count_integer_digits(target)
        case DecimalType(scale=0), IntegralType():
            return source.precision < _INTEGER_DIGITS[type(target)]
    return source == target or isinstance(
        target, _NUMERIC_PROMOTIONS.get(type(source), ())
    )


def _count_integer_digits(decimal_type: DecimalType) -> int:
    return decimal_type.precision - decimal_type.scale
