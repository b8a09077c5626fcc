"""Parse CSV lines into declared columns or nested JSON documents using each file's header.

``files`` has ``file_id``, ``dataset`` and ``header_line``, and ``lines`` has ``file_id`` and
``raw_line``. Each distinct header is parsed only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshapekit.functions.columns import make_unique_names, evaluate_once, let
from reshapekit.functions.csv_fields import (
    DEFAULT_DIALECT,
    CsvDialect,
    parse_as_spark_type,
    split_fields,
    split_raw_fields,
    decode_field,
)
from reshapekit.functions.headers import field_positions
from reshapekit.functions.text import is_blank
from reshapekit.operators.joins import join_aggregate
from reshapekit.session import get_parallelism
from reshapekit.sources.small_tables import create_inline_table


def resolve_file_layouts(
    files: DataFrame,
    schemas: Mapping[str, StructType],
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Replace ``header_line`` with the ``positions`` of the dataset's columns.

    ``reason`` is NULL if the file can be loaded, otherwise ``no_schema`` or ``no_columns``.
    """
    spark = files.sparkSession
    positions = field_positions(split_fields("header_line", dialect), F.col("names"))
    # Headers are small but expensive to align. Repartition so Spark does not put them in one task.
    distinct_headers = (
        files.select("dataset", "header_line")
        .distinct()
        .repartition(get_parallelism(spark))
    )
    headers = distinct_headers.join(
        _schemas_to_df(spark, schemas).drop("types"), "dataset"
    )
    is_matched = F.exists("positions", lambda position: position.isNotNull())
    reason = F.when(F.col("positions").isNull(), "no_schema").when(
        ~is_matched, "no_columns"
    )
    aligned_headers = headers.withColumn("positions", positions).drop("names")
    layouts = join_aggregate(files, aligned_headers, ["dataset", "header_line"], "left")
    return layouts.withColumn("reason", reason).drop("header_line")


def extract_declared_cells(
    lines: DataFrame,
    schemas: Mapping[str, StructType],
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return ``file_id``, ``dataset`` and ``cells`` for each non-blank line, in a single pass.

    ``lines`` must already be joined with the file layouts. Cells are in schema order. Each holds
    its value as a canonical string, or NULL if the field is missing or invalid for its type.
    """

    def normalize_cell(value: Column, type_name: Column) -> Column:
        normalized = F.when(type_name == "string", value)
        for data_type in sorted(
            {f.dataType for s in schemas.values() for f in s}, key=str
        ):
            parsed = parse_as_spark_type(value, data_type).try_cast("string")
            normalized = normalized.when(type_name == data_type.simpleString(), parsed)
        return normalized

    types_df = _schemas_to_df(lines.sparkSession, schemas).drop("names")
    lines_with_types = lines.filter(~is_blank("raw_line")).join(
        F.broadcast(types_df), "dataset"
    )
    values = F.transform(
        "positions", lambda position: decode_field(F.get("fields", position), dialect)
    )
    split_lines = evaluate_once(
        lines_with_types, "fields", split_raw_fields("raw_line", dialect)
    )
    return split_lines.select(
        "file_id", "dataset", F.zip_with(values, "types", normalize_cell).alias("cells")
    )


def cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast one dataset's :func:`extract_declared_cells` output to ``file_id`` and typed columns."""
    casts = [
        f"CAST(cells[{i}] AS {f.dataType.simpleString()})" for i, f in enumerate(schema)
    ]
    *names, file_id_col = make_unique_names([*schema.names, "file_id"])
    return df.selectExpr("file_id", *casts).toDF(file_id_col, *names)


def nest_dotted_columns(
    lines: DataFrame, files: DataFrame, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Replace ``raw_line`` with its file's ``dataset`` and a JSON ``document`` of string values.

    Dotted column names become nested objects. A name is not split if the prefix before any of its
    dots is also a column name. Empty names, repeats of a name, extra fields, blank lines and lines
    without a header are dropped.
    """
    headers = files.select("header_line").dropna().distinct()
    templates = evaluate_once(
        headers, "template", _json_template(split_fields("header_line", dialect))
    )
    file_headers = files.select("file_id", "dataset", "header_line")
    file_templates = join_aggregate(file_headers, templates, "header_line").drop(
        "header_line"
    )
    lines_with_templates = join_aggregate(
        lines.filter(~is_blank("raw_line")), file_templates, "file_id"
    )

    def render_slot(slot: Column) -> Column:
        value = decode_field(F.get("fields", slot["position"]), dialect)
        return F.concat(slot["before"], let(value, _to_json_literal))

    members = F.array_join(F.transform("template.slots", render_slot), "")
    document = F.concat(F.lit("{"), members, "template.after")
    split_lines = evaluate_once(
        lines_with_templates, "fields", split_raw_fields("raw_line", dialect)
    )
    return split_lines.withColumn("document", document).drop(
        "raw_line", "fields", "template"
    )


def _schemas_to_df(spark: SparkSession, schemas: Mapping[str, StructType]) -> DataFrame:
    return create_inline_table(
        spark,
        [
            (name, s.names, [f.dataType.simpleString() for f in s])
            for name, s in schemas.items()
        ],
        "dataset string, names array<string>, types array<string>",
    )


def _json_template(header_fields: Column) -> Column:
    """Build a JSON template from a header: a prefix for each value and a closing suffix."""

    def build_sorted_leaves(names: Column) -> Column:
        def build_leaf(name: Column) -> Column:
            segments = F.split(name, r"\.")
            prefixes = F.transform(
                segments, lambda _, i: F.array_join(F.slice(segments, 1, i), ".")
            )
            is_flat = (F.size(segments) == 1) | F.arrays_overlap(
                F.array_remove(prefixes, ""), names
            )
            path = F.when(is_flat, F.array(name)).otherwise(segments)
            position = (F.array_position(names, name) - 1).cast("int")
            return F.struct(
                F.transform(path, _to_json_literal).alias("keys"),
                position.alias("position"),
            )

        return F.sort_array(
            F.transform(F.array_distinct(F.array_remove(names, "")), build_leaf)
        )

    def build_template(leaves: Column) -> Column:
        def build_slot(leaf: Column, index: Column) -> Column:
            keys = leaf["keys"]
            previous_keys = F.get(leaves, index - 1)["keys"]
            key_matches = F.zip_with(
                keys, previous_keys, lambda key, other: key.eqNullSafe(other)
            )
            first_mismatch = F.coalesce(
                F.array_position(key_matches, False), F.lit(1)
            ).cast("int")
            closing = F.concat(
                F.repeat(F.lit("}"), F.array_size(previous_keys) - first_mismatch),
                F.lit(","),
            )
            opening = F.array_join(F.slice(keys, first_mismatch, F.size(keys)), ":{")
            prefix = F.concat_ws("", closing, opening, F.lit(":"))
            return F.struct(prefix.alias("before"), leaf["position"].alias("position"))

        depth = F.coalesce(
            F.array_size(F.try_element_at(leaves, F.lit(-1))["keys"]), F.lit(1)
        )
        suffix = F.repeat(F.lit("}"), depth)
        return F.struct(
            F.transform(leaves, build_slot).alias("slots"), suffix.alias("after")
        )

    return let(let(header_fields, build_sorted_leaves), build_template)


def _to_json_literal(text: Column) -> Column:
    """Encode text as a JSON string literal, and NULL as JSON ``null``."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    unescaped = F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit("null"))
    return F.when(text.rlike(r'["\\\x00-\x1F]'), escaped).otherwise(unescaped)
