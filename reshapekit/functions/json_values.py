"""Expressions for parsed JSON stored in Spark's variant type.

Keys are matched exactly: ``Lot`` differs from ``lot`` and dots are literal characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def members(value: Column) -> Column:
    """Convert a JSON object to a map sorted by key; return NULL for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_member(value: Column, *keys: str, start: str = "$") -> Column:
    """Return the nested value at the key path ``keys``, or NULL if it is missing.

    ``start`` is the variant path of the object where the lookup begins.
    """
    if all(re.fullmatch(r"\w+", key) for key in keys):
        return F.variant_get(value, ".".join([start, *keys]), "variant")
    # Variant paths are faster but cannot express every key, so fall back to a map lookup.
    return members(get_member(value, *keys[:-1], start=start))[keys[-1]]


def object_keys(value: Column) -> Column:
    """Return an object's keys regardless of their values, or an empty array for non-objects."""
    return F.coalesce(F.map_keys(members(value)), F.array())


def is_object(value: Column) -> Column:
    """Check whether a value is an object; false if it is missing."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_container(value: Column) -> Column:
    """Check whether a value is an object or an array."""
    return F.schema_of_variant(value).endswith(">")


def is_string(value: Column) -> Column:
    """Check whether a value is a string; false if it is missing."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_non_null(value: Column) -> Column:
    """Check whether a value is neither SQL NULL nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or NULL for any other type."""
    return F.when(is_string(value), value.cast("string"))
