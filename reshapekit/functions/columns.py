"""Helpers for naming and referencing columns."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert to a Column, quoting names so that dots are not parsed as nested field access."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def as_columns(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`as_column` to each of ``columns``."""
    return [as_column(column) for column in columns]


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter on the
    column. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique, as Spark requires, by numbering later duplicates."""
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def sanitize_column_names(
    keys: Iterable[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Convert keys to unique column names valid in any file format, avoiding ``reserved``."""
    sanitized = [re.sub(r"[^A-Za-z0-9]+", "_", key)[:64] or "_" for key in keys]
    return make_unique_names([*reserved, *sanitized])[len(reserved) :]
