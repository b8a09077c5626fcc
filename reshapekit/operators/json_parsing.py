"""Strict parsing of JSON string columns.

Input is *valid* if it is exactly one JSON value, optionally surrounded by whitespace, with no
duplicate keys in any object. Valid input is never silently dropped: if it exceeds the depth or size
limits of Spark's parser (see :mod:`reshapekit.functions.json_limits`), the job fails with the input
in the error message. See :mod:`reshapekit.functions.json_types` for the type conversion rules.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from reshapekit.functions.columns import (
    as_column,
    as_columns,
    evaluate_once,
    sanitize_column_names,
)
from reshapekit.functions.json_limits import (
    fail_if_beyond_limits,
    replace_oversized_numbers,
)
from reshapekit.functions.json_source import quote_numbers
from reshapekit.functions.json_types import (
    JSON_KEY,
    convert_to_type,
    convert_fields,
    extract_variant,
)
from reshapekit.functions.json_values import is_object, get_member, members
from reshapekit.functions.text import matches_whole
from reshapekit.schemas.json_schema import (
    parse_variant_schema,
    infer_schema,
    prune_schema,
    replace_empty_structs,
)

# Field metadata key for the kind of JSON value that the field's type was inferred from.
JSON_KIND = "json_kind"

# The output column of _parse_and_validate, and the path to the root JSON value within it.
_PARSED_COLUMN = "_parsed"
_ROOT_VALUE_PATH = "$[0]"


def extract_json_fields(
    df: DataFrame,
    column: str,
    paths: Mapping[str, Sequence[str]],
    keep_unsound: bool = False,
) -> DataFrame:
    """Add a variant column for each entry in ``paths``, which maps column names to key paths.

    An empty path selects the whole document. Rows that are not a single valid JSON object are
    dropped, or get NULLs if ``keep_unsound`` is set.
    """
    parsed_df, is_valid = _parse_and_validate(df, column)
    is_valid &= _is_json_object()
    fields = {
        name: get_member(F.col(_PARSED_COLUMN), *path, start=_ROOT_VALUE_PATH)
        for name, path in paths.items()
    }
    if keep_unsound:
        return parsed_df.withColumns(
            {k: F.when(is_valid, v) for k, v in fields.items()}
        ).drop(_PARSED_COLUMN)
    return parsed_df.filter(is_valid).withColumns(fields).drop(_PARSED_COLUMN)


def infer_object_schema(
    df: DataFrame,
    column: str,
    expected: StructType | None = None,
    include_extra: bool = True,
) -> StructType:
    """Infer one nested schema for all valid objects, using ``expected`` for ambiguous types.

    If ``include_extra`` is false, only the expected fields are inferred, and other keys add
    negligible overhead.
    """
    documents_df = extract_json_fields(df, column, {"_document": ()})
    document = F.col("_document")
    if include_extra:
        return infer_schema(documents_df, document, expected)
    expected_members = F.map_filter(
        members(document), lambda key, _: key.isin(expected.names)
    )
    return prune_schema(
        infer_schema(documents_df, F.to_variant_object(expected_members), expected),
        expected,
    )


def with_parsed_object(
    df: DataFrame, column: str, output_column: str, data_type: StructType | MapType
) -> DataFrame:
    """Parse valid JSON objects into a struct or map ``output_column``, dropping all other rows."""
    valid_df = _read(df, column, data_type).filter(F.col("_read").isNotNull())
    converted = convert_to_type(F.col("_read"), as_column(column), data_type)
    return valid_df.withColumn(output_column, converted).drop("_read")


def parse_records(
    df: DataFrame, column: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the fields of ``schema``, which are NULL for invalid JSON."""
    fields = convert_fields(F.col("_read"), as_column(column), schema)
    return _read(df, column, schema).select(*as_columns(keep), *fields)


def with_object_array(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Parse a JSON array of objects, or a single object, into a variant array ``output_column``.

    Any other input yields NULL, which distinguishes it from an empty array.
    """
    parsed_df, is_valid = _parse_and_validate(df, column)
    singleton = F.array(F.variant_get(_PARSED_COLUMN, _ROOT_VALUE_PATH, "variant"))
    elements = F.coalesce(
        F.try_variant_get(_PARSED_COLUMN, _ROOT_VALUE_PATH, "array<variant>"), singleton
    )
    objects = F.when(is_valid & F.forall(elements, is_object), elements)
    return evaluate_once(parsed_df, output_column, objects).drop(_PARSED_COLUMN)


def with_record_array(
    df: DataFrame,
    column: str,
    output_column: str,
    element_schema: StructType | None = None,
    keep_unsound: bool = True,
) -> DataFrame:
    """Parse a JSON array of objects into an array of structs named ``output_column``.

    A single object is treated as a one-element array. Any other input yields an empty array, or
    is dropped if ``keep_unsound`` is false. If ``element_schema`` is omitted,
    :func:`infer_element_schema` scans the data first.
    """
    if element_schema is None:
        element_schema = infer_element_schema(df, column)
    array_type = ArrayType(element_schema)
    value = F.col(_PARSED_COLUMN)
    text = as_column(column)
    parsed_df, is_valid = _parse_and_validate(df, column, as_written=True)
    elements = F.coalesce(
        extract_variant(value, _ROOT_VALUE_PATH, array_type),
        F.array(extract_variant(value, _ROOT_VALUE_PATH, element_schema)),
    )
    parsed_df = evaluate_once(parsed_df, "_read", F.when(is_valid, elements))

    has_only_objects = F.forall("_read", lambda record: record.isNotNull())
    if not keep_unsound:
        parsed_df = parsed_df.filter(has_only_objects)
    array_text = F.when(
        _is_json_object(), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    converted = F.when(
        has_only_objects, convert_to_type(F.col("_read"), array_text, array_type)
    ).otherwise(F.array())
    return evaluate_once(parsed_df, output_column, converted).drop(
        _PARSED_COLUMN, "_read"
    )


def parse_json_array(
    df: DataFrame,
    column: str,
    element_schema: StructType | None = None,
    position_column: str = "pos",
) -> DataFrame:
    """Explode ``column`` into one row per element, with its zero-based position and its fields.

    Elements are parsed as in :func:`with_record_array`.
    """
    if element_schema is None:
        element_schema = infer_element_schema(
            df, column, taken=[*df.columns, position_column]
        )
    other_cols = as_columns(name for name in df.columns if name != column)
    exploded_df = with_record_array(df, column, "_records", element_schema).select(
        *other_cols, F.posexplode("_records").alias(position_column, "_record")
    )
    fields = [
        F.col("_record")[f.name].alias(f.name, metadata=f.metadata)
        for f in element_schema
    ]
    return exploded_df.select(*other_cols, position_column, *fields)


def infer_element_schema(
    df: DataFrame, column: str, taken: Sequence[str] = ()
) -> StructType:
    """Infer a schema with a field for every key in any element, avoiding the names in ``taken``.

    A field's :data:`JSON_KIND` is the first that matches all its values: ``bigint``, ``decimal``
    for integers of up to 38 digits, ``double``, ``boolean``, ``struct``, ``array`` or ``string``.
    """
    objects_df = with_object_array(df.select(as_column(column)), column, "_objects")
    # Use both forms: parsing loses whether a number had a fraction, and quoting loses its type.
    quoted_df, _ = _parse_and_validate(
        objects_df.dropna(subset="_objects"), column, as_written=True
    )
    map_array = F.try_variant_get(
        _PARSED_COLUMN, _ROOT_VALUE_PATH, "array<map<string,string>>"
    )
    text_maps = F.coalesce(
        map_array,
        F.array(
            F.try_variant_get(_PARSED_COLUMN, _ROOT_VALUE_PATH, "map<string,string>")
        ),
    )
    elements_df = quoted_df.select(
        F.inline(F.arrays_zip("_objects", text_maps)).alias("object", "texts")
    )
    entries_df = elements_df.select(
        "texts", F.explode(members(F.col("object"))).alias("key", "value")
    )

    value_type = F.substring_index(F.schema_of_variant("value"), "(", 1)
    text = F.col("texts")[F.col("key")]
    is_number = value_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    is_integer = is_number & matches_whole(text, r"-?\d{1,38}")
    type_checks = {
        "bigint": is_integer
        & text.try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1),
        "decimal": is_integer,
        "double": is_number,
        "boolean": value_type == "BOOLEAN",
        "struct": value_type.startswith("OBJECT"),
        "array": value_type.startswith("ARRAY"),
    }
    first_match = F.coalesce(
        *[F.when(F.bool_and(check), name) for name, check in type_checks.items()]
    )
    key_types_df = (
        entries_df.withColumn("value", F.when(value_type != "VOID", F.col("value")))
        .groupBy("key")
        .agg(F.coalesce(first_match, F.lit("string")), F.schema_of_variant_agg("value"))
    )
    key_types = sorted(key_types_df.collect())
    fields = []
    for (key, kind, variant_schema), name in zip(
        key_types, sanitize_column_names([row.key for row in key_types], taken)
    ):
        if kind in ("struct", "array"):
            data_type = replace_empty_structs(parse_variant_schema(variant_schema))
        else:
            data_type = (
                DecimalType(38, 0) if kind == "decimal" else DataType.fromDDL(kind)
            )
        fields.append(
            StructField(name, data_type, True, {JSON_KEY: key, JSON_KIND: kind})
        )
    return StructType(fields)


def _read(df: DataFrame, column: str, data_type: DataType) -> DataFrame:
    """Add ``_read``, the input to type conversion; NULL for invalid JSON or a structure mismatch."""
    parsed_df, is_valid = _parse_and_validate(df, column, as_written=True)
    extracted = F.when(
        is_valid, extract_variant(F.col(_PARSED_COLUMN), _ROOT_VALUE_PATH, data_type)
    )
    return evaluate_once(parsed_df, "_read", extracted).drop(_PARSED_COLUMN)


def _parse_and_validate(
    df: DataFrame, column: str, as_written: bool = False
) -> tuple[DataFrame, Column]:
    """Return ``df`` with the parsed column added, and a predicate that is true for valid JSON.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped as ``[<text>,<checksum>]``, and the second parsed element must equal the checksum.
    """
    text = as_column(column)
    checksum = F.xxhash64(text)
    preprocessed = (
        quote_numbers(text) if as_written else replace_oversized_numbers(text)
    )
    wrapped = F.concat(F.lit("["), preprocessed, F.lit(","), checksum, F.lit("]"))
    value = F.coalesce(F.try_parse_json(wrapped), fail_if_beyond_limits(text))
    parsed_df = evaluate_once(df, _PARSED_COLUMN, value)
    return parsed_df, F.try_variant_get(_PARSED_COLUMN, "$[1]", "bigint") == checksum


def _is_json_object() -> Column:
    return F.try_variant_get(_PARSED_COLUMN, _ROOT_VALUE_PATH, "struct<>").isNotNull()
