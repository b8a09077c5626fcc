"""Discover and profile the keys of a nested JSON object across a feed.

``path`` is the sequence of keys from the document root to the object. Lines that are
not one complete JSON object are skipped.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from reshapekit.functions.columns import (
    as_column,
    as_columns,
    evaluate_once,
    sanitize_column_names,
)
from reshapekit.functions.json_types import JSON_KEY, extract_variant
from reshapekit.functions.json_values import (
    is_string,
    object_keys,
    members,
    string_value,
)
from reshapekit.operators.aggregates import ordered_list
from reshapekit.operators.json_parsing import extract_json_fields, with_parsed_object

# Spark only uses vectorized reads and whole-stage codegen for rows of up to 100 fields.
_COLUMNS_PER_SCAN = 48

# 2^15 registers per HyperLogLog sketch: a standard error of about 0.6 percent in at most 32 kB.
_SKETCH_BITS = 15


def discover_json_keys(df: DataFrame, column: str, path: Sequence[str]) -> DataFrame:
    """Return each direct key of the object as ``field``, with its row count in ``n_rows``."""
    fields = F.explode(object_keys(F.col("_object"))).alias("field")
    keys_df = extract_json_fields(df, column, {"_object": path}).select(fields)
    return keys_df.groupBy("field").agg(F.count("*").alias("n_rows"))


def sample_json_keys(
    df: DataFrame,
    column: str,
    path: Sequence[str],
    fraction: float,
    seed: int | None = None,
) -> DataFrame:
    """Run :func:`discover_json_keys` on a random sample and scale the counts to ``est_rows``."""
    key_counts_df = discover_json_keys(
        df.sample(fraction=fraction, seed=seed), column, path
    )
    estimate = F.round(F.col("n_rows") / fraction).cast("bigint")
    return key_counts_df.select("field", estimate.alias("est_rows"))


def json_key_cardinality(df: DataFrame, column: str, path: Sequence[str]) -> DataFrame:
    """Count string values per ``field``: exact ``n_values`` and estimated ``approx_distinct``.

    Each task shuffles one small HyperLogLog sketch per key instead of the values themselves.
    """
    objects_df = extract_json_fields(df, column, {"_object": path})
    entries_df = objects_df.select(
        F.explode(members(F.col("_object"))).alias("field", "value")
    )
    strings_df = entries_df.filter(is_string(F.col("value")))
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(F.col("value").cast("string")), _SKETCH_BITS)
    return strings_df.groupBy("field").agg(
        F.count("*").alias("n_values"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def json_key_registry(
    df: DataFrame,
    column: str,
    path: Sequence[str],
    source_key: str,
    timestamp_column: str,
) -> DataFrame:
    """Return ``n_rows``, ``first_seen`` and ``last_seen`` per ``source`` and ``field``.

    The source is the document's ``source_key`` value, if it is a string. Supports streaming input.
    """
    parsed_df = extract_json_fields(
        df, column, {"_source": [source_key], "_object": path}
    ).select(
        string_value(F.col("_source")).alias("source"),
        as_column(timestamp_column).alias("seen_at"),
        "_object",
    )
    fields_df = parsed_df.withColumn("field", F.explode(object_keys(F.col("_object"))))
    return fields_df.groupBy("source", "field").agg(
        F.count("*").alias("n_rows"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def infer_record_types(
    df: DataFrame, column: str, path: Sequence[str], source_key: str
) -> DataFrame:
    """Infer a flat schema per ``source``, returning its DDL as ``record_type`` with ``n_rows``.

    A field is ``bigint``, ``double`` or ``boolean`` if all its values are, and otherwise ``string``.
    It is ``not null`` if it is populated in every row of the source. Fields are sorted by key.

    Spark column names are case-insensitive, so when keys differ only by case, all but the last in
    sort order get a hash suffix. ``json_keys`` lists each field's original key; use
    :func:`record_type_to_schema` to combine it with the DDL.
    """
    entries = F.posexplode_outer(members(F.col("_object"))).alias(
        "pos", "field", "value"
    )
    value_type = F.substring_index(F.schema_of_variant("value"), "(", 1)
    type_checks = {
        "bigint": value_type == "BIGINT",
        "double": value_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
        "boolean": value_type == "BOOLEAN",
    }
    fields_df = (
        extract_json_fields(df, column, {"source": [source_key], "_object": path})
        .withColumn("source", string_value(F.col("source")))
        .select("source", entries)
        .groupBy("source", "field")
        .agg(
            # Each row is counted once, under its first key.
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_opening"),
            F.count_if(value_type != "VOID").alias("n_filled"),
            *[
                F.bool_and(F.when(value_type != "VOID", check)).alias(name)
                for name, check in type_checks.items()
            ],
        )
        .withColumn(
            "type",
            F.coalesce(
                *[F.when(F.col(name), name) for name in type_checks], F.lit("string")
            ),
        )
    )
    key = F.col("field")
    is_max_key = key == F.max(key).over(Window.partitionBy("source", F.lower(key)))
    column_name = F.when(is_max_key, key).otherwise(
        F.concat_ws("_", key, F.md5(key).substr(1, 8))
    )
    field_info = F.when(key.isNotNull(), F.struct("field", "name", "type", "n_filled"))
    named_df = fields_df.repartition("source").withColumn("name", column_name)
    sources_df = named_df.groupBy("source").agg(
        F.sum("n_opening").alias("n_rows"), ordered_list(field_info).alias("fields")
    )

    def format_field_ddl(field: Column) -> Column:
        escaped_name = F.replace(field["name"], F.lit("`"), F.lit("``"))
        constraint = F.when(
            field["n_filled"] == F.col("n_rows"), " not null"
        ).otherwise("")
        return F.format_string("`%s` %s%s", escaped_name, field["type"], constraint)

    ddl = F.array_join(F.transform("fields", format_field_ddl), ", ")
    json_keys = F.col("fields.field").alias("json_keys")
    return sources_df.select("source", "n_rows", ddl.alias("record_type"), json_keys)


def record_type_to_schema(record_type: str, json_keys: Sequence[str]) -> StructType:
    """Convert inferred DDL to a schema whose metadata gives JSON readers each field's exact key."""
    fields = StructType.fromDDL(record_type) if json_keys else []
    return StructType(
        [
            StructField(field.name, field.dataType, field.nullable, {JSON_KEY: key})
            for field, key in zip(fields, json_keys, strict=True)
        ]
    )


def detect_drift_from_sample(
    df: DataFrame, column: str, sample: Mapping, source_key: str
) -> DataFrame:
    """Detect schema drift: keys that a schema derived from ``sample`` would drop or leave NULL.

    Returns ``n_rows`` per ``source``, ``scope``, ``field`` and ``drift`` (``extra`` or
    ``missing``). Each object in the sample has a scope: ``top`` for the root, or its dotted path.
    """
    scopes = list(_iter_objects(sample))
    scope_paths = {f"_scope_{index}": path for index, (path, _) in enumerate(scopes)}
    # There are few distinct key sets, so aggregate first and compare each set only once.
    key_sets_df = (
        extract_json_fields(df, column, {"_source": [source_key], **scope_paths})
        .groupBy(
            string_value(F.col("_source")).alias("source"),
            F.array(*[object_keys(F.col(name)) for name in scope_paths]).alias("keys"),
        )
        .count()
    )
    differences = []
    for index, (path, keys) in enumerate(scopes):
        scope = F.lit(".".join(path) if path else "top").alias("scope")
        actual = F.col("keys")[index]
        expected = _string_array_literal(keys)
        for drift, left, right in [
            ("extra", actual, expected),
            ("missing", expected, actual),
        ]:
            fields = F.array_except(left, right).alias("fields")
            differences.append(F.struct(scope, F.lit(drift).alias("drift"), fields))
    return (
        key_sets_df.select("source", "count", F.inline(F.array(*differences)))
        .withColumn("field", F.explode("fields"))
        .groupBy("source", "scope", "field", "drift")
        .agg(F.sum("count").alias("n_rows"))
    )


def _iter_objects(
    obj: Mapping, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple, list[str]]]:
    yield path, list(obj)
    for key, value in obj.items():
        if isinstance(value, Mapping):
            yield from _iter_objects(value, (*path, key))


def widen_json(
    df: DataFrame, column: str, path: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Pivot the object into one string column per distinct key, alongside the ``keep`` columns.

    Column names are sanitized for any file format, and each column's metadata records its
    original key. Columns are ordered by descending key frequency.
    """
    key_counts = discover_json_keys(df, column, path).collect()
    keys = [
        key for key, _ in sorted(key_counts, key=lambda row: (-row.n_rows, row.field))
    ]
    schema = StructType(
        [
            StructField(name, StringType(), metadata={JSON_KEY: key})
            for key, name in zip(keys, sanitize_column_names(keys, keep))
        ]
    )
    # A single cast only visits the keys present in a row, avoiding a map lookup for every column.
    record = extract_variant(F.to_variant_object("_cells"), "$", schema).cast(schema)
    return _with_cells(df, column, path).select(
        *as_columns(keep), F.inline(F.array(record))
    )


def _with_cells(df: DataFrame, column: str, path: Sequence[str]) -> DataFrame:
    """Add ``_cells``: the object at ``path`` as a map of strings."""
    cells = F.col("_document")
    data_type = MapType(StringType(), StringType())
    for key in reversed(path):
        data_type = StructType().add("inner", data_type, metadata={JSON_KEY: key})
        cells = cells["inner"]
    return evaluate_once(
        with_parsed_object(df, column, "_document", data_type), "_cells", cells
    )


def unpivot_wide_table(wide_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot columns with JSON key metadata to ``field`` and a non-NULL string ``field_value``."""
    json_fields = [field for field in wide_df.schema if JSON_KEY in field.metadata]
    offsets = range(0, max(len(json_fields), 1), _COLUMNS_PER_SCAN)
    chunk_dfs = [
        _unpivot_fields(wide_df, keep, json_fields[start : start + _COLUMNS_PER_SCAN])
        for start in offsets
    ]
    return reduce(DataFrame.union, chunk_dfs)


def _unpivot_fields(
    wide_df: DataFrame, keep: Sequence[str], fields: list[StructField]
) -> DataFrame:
    keys = _string_array_literal([field.metadata[JSON_KEY] for field in fields])
    values = F.array(*[as_column(field.name).cast("string") for field in fields])
    entries = F.arrays_zip(
        keys.alias("field"), values.cast("array<string>").alias("field_value")
    )
    non_null_entries = F.filter(entries, lambda entry: entry["field_value"].isNotNull())
    return wide_df.select(*as_columns(keep), F.inline(non_null_entries))


def _string_array_literal(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
