"""Flatten JSON documents with an unknown schema by one level.

A document's *candidate entries* are its top-level string fields and the children of its top-level
objects, each under its own unprefixed key. Other top-level fields are dropped. Child values are
converted to strings: strings are unescaped, numbers and booleans keep their source text, null
becomes ``null`` and containers become ``""``. Lines that are not one complete JSON object are
skipped. Only :func:`count_flattened_key_sets` triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns, evaluate_once, let
from reshapekit.functions.json_limits import replace_oversized_numbers
from reshapekit.functions.json_source import quote_numbers
from reshapekit.functions.json_values import (
    is_container,
    is_string,
    object_keys,
    members,
)
from reshapekit.operators.json_parsing import extract_json_fields


def flatten_json(
    df: DataFrame, column: str, output_column: str = "fields"
) -> DataFrame:
    """Replace ``column`` with a flattened map, keeping the last value for duplicate keys."""
    deduplicated = F.filter("_candidates", lambda entry, i: ~_is_overwritten(entry, i))
    candidates_df = _with_candidates(df, column).drop(as_column(column))
    return evaluate_once(
        candidates_df, output_column, F.map_from_entries(deduplicated)
    ).drop("_candidates")


def find_flatten_collisions(
    df: DataFrame, column: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per document and ``field`` with a key collision after flattening.

    Includes the ``kept_value`` and the overwritten ``lost_values`` in document order.
    """
    candidates = F.col("_candidates")
    field = F.col("field")
    duplicate_keys = F.array_distinct(F.filter(candidates, _is_overwritten)["key"])
    collisions_df = _with_candidates(df, column).select(
        *as_columns(keep), candidates, F.explode(duplicate_keys).alias("field")
    )
    values = F.filter(candidates, lambda entry: entry["key"] == field)["value"]
    return collisions_df.withColumn("_values", values).select(
        *as_columns(keep),
        field,
        F.element_at("_values", -1).alias("kept_value"),
        F.slice("_values", 1, F.size("_values") - 1).alias("lost_values"),
    )


def count_flattened_key_sets(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Return the sorted ``fields``, ``n_rows`` and minimum row ID for each flattened key set."""
    keys = F.transform(
        F.map_entries(members(F.col("_document"))),
        lambda member: F.when(
            is_string(member["value"]), F.array(member["key"])
        ).otherwise(object_keys(member["value"])),
    )
    key_set = F.sort_array(F.array_distinct(F.flatten(keys))).alias("fields")
    key_sets_df = extract_json_fields(df, column, {"_document": ()}).select(
        as_column(row_id), key_set
    )
    return key_sets_df.groupBy("fields").agg(
        F.count("*").alias("n_rows"), F.min(as_column(row_id)).alias(f"first_{row_id}")
    )


def _with_candidates(df: DataFrame, column: str) -> DataFrame:
    """Add ``_candidates``: (key, value) structs with duplicate keys adjacent, in document order.

    Parsing loses key order and the original formatting of some numbers, so the few documents
    where either matters are reparsed.
    """
    line = as_column(column)
    quoted = quote_numbers(line)
    json_texts = (replace_oversized_numbers(line), quoted)
    reparsed = _candidates(
        *[F.from_json(text, "map<string,variant>") for text in json_texts]
    )
    indexed = F.transform(
        reparsed, lambda entry, i: F.struct(entry["key"], i, entry.alias("entry"))
    )

    def reparse_if_needed(entries: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.when(
            has_duplicates | (quoted != line), F.sort_array(indexed)["entry"]
        ).otherwise(entries)

    entries = let(
        members(F.col("_document")),
        lambda root_members: _candidates(root_members, root_members),
    )
    documents_df = extract_json_fields(df, column, {"_document": ()})
    return evaluate_once(
        documents_df, "_candidates", let(entries, reparse_if_needed)
    ).drop("_document")


def _candidates(root_members: Column, verbatim_members: Column) -> Column:
    """Build candidate entries from a map of top-level members.

    Child values come from ``verbatim_members``, the same map with number formatting preserved.
    """

    def flatten_member(member: Column, verbatim_value: Column) -> Column:
        string_entry = F.array(_entry(member["key"], member["value"].cast("string")))
        children = F.transform(F.map_entries(members(verbatim_value)), _child_entry)
        return F.when(is_string(member["value"]), string_entry).otherwise(
            F.coalesce(children, F.array())
        )

    return F.flatten(
        F.zip_with(
            F.map_entries(root_members), F.map_values(verbatim_members), flatten_member
        )
    )


def _child_entry(child: Column) -> Column:
    text = F.coalesce(child["value"].cast("string"), F.lit("null"))
    return _entry(
        child["key"], F.when(is_container(child["value"]), "").otherwise(text)
    )


def _entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _is_overwritten(entry: Column, i: Column) -> Column:
    return entry["key"].eqNullSafe(F.get("_candidates", i + 1)["key"])
