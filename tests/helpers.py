"""Shared test helpers for building small tables and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from reshapekit.sources.archive import TABLE_SCHEMAS
from reshapekit.sources.small_tables import create_inline_table


def at(days: float) -> datetime:
    """Return a naive datetime the given number of days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=days)


def frozen(value):
    """Make a value hashable by recursively converting arrays and records to tuples."""
    if isinstance(value, dict):
        return tuple(frozen(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(frozen(item) for item in value)
    return value


def assert_rows_equal(actual: DataFrame, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, ignoring order but counting duplicates."""
    actual_counts = Counter(map(frozen, actual.collect()))
    expected_counts = Counter(map(frozen, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def assert_column_mapping(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    cases: dict,
    given: str = "string",
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    df = create_inline_table(spark, [(value,) for value in cases], f"value {given}")
    assert_rows_equal(df.select("value", transform(df["value"])), cases.items())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Compare column names and rows with DuckDB's result over the same archive."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows_equal(actual, result.fetchall())


def write_file(path: Path, text: str) -> str:
    """Write text as UTF-8 without newline translation and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_descriptor_text(**columns: str | dict) -> str:
    """Build a JSON descriptor from column names mapped to type names or dicts of properties."""
    entries = [
        {"name": name, **({"_type": spec} if isinstance(spec, str) else spec)}
        for name, spec in columns.items()
    ]
    return json.dumps(entries)


def write_archive(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as archive tables and return the archive path."""
    for name, rows in tables.items():
        table = create_inline_table(spark, rows, TABLE_SCHEMAS[name]).toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session config for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df.collect()``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()
