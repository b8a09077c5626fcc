"""Traverse JSON documents of arbitrary depth.

Spark expressions cannot recurse, so these operators traverse each document in Python using
``mapInArrow``. Fields are identified by JSON Pointers (RFC 6901), which cannot collide.
Lines that are not a single valid object, as defined in :mod:`.json_parsing`, are skipped.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.storage import materialize


class _IntegerLiteral(str):
    """The source text of a JSON number with no fraction or exponent."""


class _FloatLiteral(str):
    """The source text of a JSON number with a fraction or exponent."""


# Maps each decoded Python type to its (JSON leaf kind, Spark type name).
_JSON_TYPE_MAP = {
    str: ("string", "string"),
    _IntegerLiteral: ("number", "bigint"),
    _FloatLiteral: ("number", "double"),
    bool: ("boolean", "boolean"),
    type(None): ("null", None),
    dict: ("object", "struct"),
    list: ("array", "array"),
}

# Matches a string literal, a bracket or separator, or a run of other non-whitespace characters.
_TOKEN_PATTERN = re.compile(r""""(?:[^"\\]++|\\.)*+"|[][{},:"]|[^][{},:" \t\r\n]++""")

_LEAF_COLUMNS = ["pointer", "kind", "leaf_value"]


def extract_json_leaves(
    df: DataFrame, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scalar or empty container: ``pointer``, ``kind`` and ``leaf_value``.

    The value is the unescaped string or the source text of a number or boolean, and NULL otherwise.
    """
    passthrough_schema = df.select(*as_columns(keep)).schema
    schema = StructType(
        [
            *passthrough_schema,
            *[StructField(name, StringType()) for name in _LEAF_COLUMNS],
        ]
    )
    lines_df = df.select(*as_columns(keep), as_column(column).alias("_line"))
    return lines_df.mapInArrow(_extract_leaf_batches, schema)


def count_json_types(df: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` per ``pointer`` and ``data_type``, which is NULL for JSON null.

    Covers the fields of nested objects, but does not descend into arrays.
    """
    lines_df = df.select(as_column(column).alias("_line"))
    counts_df = lines_df.mapInArrow(
        _count_types_per_batch, "pointer string, data_type string, n_rows bigint"
    )
    return counts_df.groupBy("pointer", "data_type").agg(
        F.sum("n_rows").alias("n_rows")
    )


def find_json_type_conflicts(df: DataFrame, column: str) -> DataFrame:
    """Return the :func:`count_json_types` rows for fields with more than one non-null type."""
    types_df = count_json_types(df, column).dropna(subset="data_type")
    # Each window partition has only one row per type.
    counts_df = types_df.withColumn(
        "n_types", F.count("*").over(Window.partitionBy("pointer"))
    )
    return counts_df.filter(F.col("n_types") > 1).drop("n_types")


def infer_json_field_types(df: DataFrame, column: str) -> DataFrame:
    """Infer the feed's nested schema as a table of ``pointer``, ``data_type`` and ``n_rows``.

    Mixed integers and floats widen to ``double``. Other type conflicts and all-null fields fall
    back to ``string``. Descendants of a field that is not a ``struct`` are excluded.
    """
    types = F.sort_array(F.collect_set("data_type"))
    merged_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    fields_df = materialize(
        count_json_types(df, column)
        .groupBy("pointer")
        .agg(
            merged_type.alias("data_type"),
            F.sum("n_rows").alias("n_rows"),
            (F.array_contains(types, "struct") & (F.size(types) > 1)).alias(
                "hides_members"
            ),
        ),
        "json-fields",
    )
    segments = F.split("pointer", "/")
    ancestors = F.transform(
        segments,
        lambda _, i: F.call_function(
            "substring_index", F.col("pointer"), F.lit("/"), i
        ),
    )
    conflicts_df = fields_df.filter("hides_members").select(
        F.col("pointer").alias("above")
    )
    descendants_df = fields_df.select(
        "pointer", F.explode(ancestors).alias("above")
    ).join(conflicts_df, "above", "semi")
    return fields_df.join(descendants_df, "pointer", "anti").drop("hides_members")


def _extract_leaf_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = []
        pointers = []
        kinds = []
        leaf_values = []
        for row_index, pointer, value in _iter_nodes(batch["_line"], enter_arrays=True):
            if isinstance(value, str):
                leaf_values.append(value)
            elif isinstance(value, bool):
                leaf_values.append("true" if value else "false")
            elif not value:
                leaf_values.append(None)
            else:
                continue
            row_indices.append(row_index)
            pointers.append(pointer)
            kinds.append(_JSON_TYPE_MAP[type(value)][0])
        passthrough = batch.drop_columns("_line").take(
            pa.array(row_indices, pa.int32())
        )
        leaf_arrays = [
            _to_string_array(pointers),
            _to_string_array(kinds),
            _to_string_array(leaf_values),
        ]
        yield pa.record_batch(
            passthrough.columns + leaf_arrays,
            names=passthrough.schema.names + _LEAF_COLUMNS,
        )


def _count_types_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = _iter_nodes(batch["_line"], enter_arrays=False)
        counts = Counter((pointer, type(value)) for _, pointer, value in nodes)
        yield pa.record_batch(
            {
                "pointer": _to_string_array([pointer for pointer, _ in counts]),
                "data_type": _to_string_array(
                    [_JSON_TYPE_MAP[python_type][1] for _, python_type in counts]
                ),
                "n_rows": pa.array(counts.values(), pa.int64()),
            }
        )


def _iter_nodes(
    lines: pa.Array, enter_arrays: bool
) -> Iterator[tuple[int, str, object]]:
    """Yield the row index, pointer and value of each node below the root of a valid document."""
    decoder = json.JSONDecoder(
        parse_int=_IntegerLiteral,
        parse_float=_FloatLiteral,
        parse_constant=_reject_constant,
        object_pairs_hook=_object,
    )
    for row_index, line in enumerate(lines.to_pylist()):
        try:
            document = _decode(decoder, line or "")
        except ValueError:
            continue
        stack = [("", document.items())] if isinstance(document, dict) else []
        while stack:
            parent, children = stack.pop()
            for segment, value in children:
                pointer = (
                    f"{parent}/{str(segment).replace('~', '~0').replace('/', '~1')}"
                )
                yield row_index, pointer, value
                if isinstance(value, dict):
                    stack.append((pointer, value.items()))
                elif enter_arrays and isinstance(value, list):
                    stack.append((pointer, enumerate(value)))


def _decode(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON text, falling back to iterative parsing if it exceeds the recursion limit."""
    try:
        return decoder.decode(text)
    except RecursionError:
        # One frame per open container: its tokens, with [] as a placeholder for each nested
        # container, and the decoded values of those nested containers.
        stack = [([], [])]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            value = decoder.decode(" ".join(tokens))
            keys = value if isinstance(value, dict) else range(len(value))
            for key, child in zip([key for key in keys if value[key] == []], children):
                value[key] = child
            stack[-1][1].append(value)
    if len(stack) > 1 or stack[0][0] != ["[]"]:
        raise ValueError("The text is not one complete JSON value.")
    return stack[0][1][0]


def _object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object repeats a key.")
    return members


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _to_string_array(values: list[str | None]) -> pa.Array:
    """Build an Arrow string array, replacing unpaired surrogates with ``?`` to match the JVM."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [value and value.encode(errors="replace") for value in values], pa.string()
        )
