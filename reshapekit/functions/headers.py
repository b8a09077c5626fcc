"""Parse and match column names from DDL strings and header lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column, let

# One "name type" entry: everything up to the next comma outside parentheses.
DDL_ENTRY = r"(?:[^,(]++|\([^)]*+\)?)++"


def parse_ddl_names(ddl: ColumnOrName) -> Column:
    """Return the distinct column names, in order, from DDL like ``id int, cost decimal(18,14)``."""
    entries = F.regexp_extract_all(as_column(ddl), F.lit(DDL_ENTRY), 0)
    names = F.transform(entries, lambda entry: F.substring_index(F.trim(entry), " ", 1))
    return F.array_distinct(F.array_remove(names, ""))


def declared_names(ddl: ColumnOrName) -> Column:
    """Return the names from :func:`parse_ddl_names` in sorted order."""
    return F.sort_array(parse_ddl_names(ddl))


def split_header(header: ColumnOrName) -> Column:
    """Split a header line on commas without trimming. NULL is treated as an empty string."""
    return F.split(F.coalesce(as_column(header), F.lit("")), ",")


def header_names(header: ColumnOrName) -> Column:
    """Return the non-empty fields from :func:`split_header`."""
    return F.array_remove(split_header(header), "")


def folded_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase ASCII letters and digits, so that ``a_b`` matches ``A.B``."""
    return F.lower(F.regexp_replace(as_column(name), "[^A-Za-z0-9]+", ""))


def field_positions(header_fields: Column, schema_names: Column) -> Column:
    """Return the zero-based position in ``header_fields`` of each name in ``schema_names``.

    A name without an exact match falls back to the first undeclared header field with the same
    normalized name. If that also fails, its position is NULL.
    """

    def normalize_if_undeclared(field: Column) -> Column:
        normalized = folded_name(field)
        return F.when(
            ~F.array_contains(schema_names, field) & (normalized != ""), normalized
        )

    def resolve_positions(header: Column) -> Column:
        return F.transform(
            schema_names,
            lambda name: F.coalesce(
                _index(header["written"], name),
                _index(header["spare"], folded_name(name)),
            ),
        )

    fallback_names = F.transform(header_fields, normalize_if_undeclared)
    return let(
        F.struct(header_fields.alias("written"), fallback_names.alias("spare")),
        resolve_positions,
    )


def _index(array: Column, value: Column) -> Column:
    return let(
        F.array_position(array, value), lambda n: F.when(n > 0, n - 1).cast("int")
    )
