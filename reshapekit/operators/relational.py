"""Normalize nested data into flat tables for consumers that do not support structs or arrays."""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from reshapekit.functions.columns import as_column, as_columns, make_unique_names


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into ``outer_inner`` columns, preserving column order.

    When names collide, later columns get a numeric suffix.
    """

    def iter_leaves(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, column
            return
        for field in data_type:
            yield from iter_leaves(
                name + separator + field.name, column[field.name], field.dataType
            )

    leaves = [
        leaf
        for f in df.schema
        for leaf in iter_leaves(f.name, as_column(f.name), f.dataType)
    ]
    names = make_unique_names(name for name, _ in leaves)
    return df.select(*[column.alias(name) for (_, column), name in zip(leaves, names)])


def split_into_tables(
    df: DataFrame, name: str, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Split ``df`` into flat tables, keyed by name, that preserve every value. Needs no shuffle.

    The root table ``name`` has the unique ``keys`` and all flattened scalar columns. Each array or
    map becomes a child table ``<name>.<column>`` with one row per element, the parent's keys, and
    ``<column>_at`` for the array index or map key. Empty and NULL collections produce no rows.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    flat_df = flatten_structs(df.select(*as_columns([*keys, *non_key_columns])))
    collection_fields = [
        f for f in flat_df.schema if isinstance(f.dataType, ArrayType | MapType)
    ]
    tables = {
        name: flat_df.drop(*as_columns(field.name for field in collection_fields))
    }
    for field in collection_fields:
        explode = F.posexplode if isinstance(field.dataType, ArrayType) else F.explode
        *_, index_col = make_unique_names([*keys, f"{field.name}_at"])
        child_df = flat_df.select(
            *as_columns(keys),
            explode(as_column(field.name)).alias(index_col, field.name),
        )
        tables |= split_into_tables(
            child_df, f"{name}.{_escape_path_component(field.name)}", [*keys, index_col]
        )
    return tables


def _escape_path_component(name: str) -> str:
    """Percent-encode a column name for use as a path-safe component of a table name."""
    return quote(name, safe="").replace(".", "%2E")
