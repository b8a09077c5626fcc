"""Validate JSON lines against a schema of strings and nested structs."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reshapekit.functions.columns import as_columns
from reshapekit.functions.json_values import (
    is_non_null,
    is_object,
    is_string,
    string_value,
)
from reshapekit.functions.text import is_blank
from reshapekit.operators.json_parsing import extract_json_fields

# The sequence of keys from the document root to a field.
Path = tuple[str, ...]


def check_json_lines(
    df: DataFrame, column: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Validate non-blank lines, adding ``reason``, ``field`` and the typed fields of ``schema``.

    ``reason`` is NULL for a valid line, and otherwise the first error that applies:

    - ``malformed``: the line is not one complete JSON object;
    - ``wrong_type``: a non-null value does not match its type; ``field`` names the first one;
    - ``no_<field>``: a ``required`` top-level field is missing or null.
    """
    is_struct_by_path = dict(_member_paths(schema))
    aliases = {
        path: f"_member_{index}" for index, path in enumerate([(), *is_struct_by_path])
    }
    values = {path: F.col(name) for path, name in aliases.items()}

    error = F.when(values[()].isNull(), _verdict("malformed", None))
    for path, is_struct in is_struct_by_path.items():
        matches_type = is_object(values[path]) if is_struct else is_string(values[path])
        has_wrong_type = is_non_null(values[path]) & ~matches_type
        error = error.when(has_wrong_type, _verdict("wrong_type", ".".join(path)))
    for name in required:
        error = error.when(~is_non_null(values[(name,)]), _verdict(f"no_{name}", name))

    paths = {name: path for path, name in aliases.items()}
    parsed_df = extract_json_fields(
        df.filter(~is_blank(column)), column, paths, keep_unsound=True
    )
    fields = _typed_fields(schema, values)
    return parsed_df.withColumn("_verdict", error).select(
        *as_columns(df.columns), "_verdict.*", *fields
    )


def _typed_fields(
    schema: StructType, values: Mapping[Path, Column], parent_path: Path = ()
) -> Iterator[Column]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            nested = F.struct(*_typed_fields(field.dataType, values, path))
            yield F.when(is_object(values[path]), nested).alias(field.name)
        else:
            yield string_value(values[path]).alias(field.name)


def _verdict(reason: str, field: str | None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("field")
    )


def _member_paths(
    schema: StructType, parent_path: Path = ()
) -> Iterator[tuple[Path, bool]]:
    """Yield ``(path, is_struct)`` for every field, parents before their children."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield path, True
            yield from _member_paths(field.dataType, path)
        elif isinstance(field.dataType, StringType):
            yield path, False
        else:
            raise TypeError(
                f"Field {'.'.join(path)!r} is neither a string nor a record."
            )
