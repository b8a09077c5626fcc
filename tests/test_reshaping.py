"""Test aggregates, pivots, ranges and row numbering against plain Python across partition counts."""

import random
from collections import defaultdict
from itertools import count, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reshapekit.operators import aggregates, positional
from reshapekit.operators.history import merge_patches, build_scd2_history
from reshapekit.operators.joins import find_dangling_references, set_difference
from reshapekit.operators.pivot import find_pivot_conflicts, pivot_first
from reshapekit.operators.ranges import collapse_ranges, expand_range, count_range_steps
from reshapekit.operators.spread import (
    get_max_array_lengths,
    arrays_to_columns,
    compute_column_totals,
)
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, session_settings

RNG = random.Random(11)
CODES = [None, "", "usd", "USD", " USD", "EUR", "𝔷", "～"]
ROWS = [
    (
        seq,
        RNG.choice(["hot"] * 4 + [None, "", "a", "A", "b"]),
        RNG.choice([None, -1, 2, 10]),
        RNG.choice([None, "", "null", "x", "y"]),
        RNG.choice([None, [], RNG.choices(CODES, k=3), RNG.choices(CODES, k=1)]),
    )
    for seq in range(0, 600, 3)
] + [(600, "bare", 7, None, None), (601, "bare", 7, None, [])]


def nulls_first(value):
    return value is not None, value


def group_rows_by_key() -> dict[str | None, list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in ROWS:
        rows_by_key[row[1]].append(row)
    return rows_by_key


@pytest.fixture(scope="module", params=[1, 3, 16])
def table(spark, request):
    shuffled_rows = random.Random(request.param).sample(ROWS, len(ROWS))
    schema = "seq bigint, key string, attribute int, value string, codes array<string>"
    return create_inline_table(spark, shuffled_rows, schema).repartition(request.param)


def test_union_keeps_first_occurrences(table):
    codes_by_key = {
        key: list(dict.fromkeys(code for row in rows for code in row[4] or []))
        for key, rows in group_rows_by_key().items()
    }
    assert_rows_equal(
        aggregates.union_arrays_by_key(table, ["key"], "codes", ["seq"]),
        codes_by_key.items(),
    )
    assert_rows_equal(
        aggregates.union_arrays_by_key(table, ["key"], "codes"),
        [(key, sorted(codes, key=nulls_first)) for key, codes in codes_by_key.items()],
    )


def test_collect_skips_only_null_arrays(table):
    expected = [
        (key, [r[4] for r in rows if r[4] is not None])
        for key, rows in group_rows_by_key().items()
    ]
    assert_rows_equal(
        aggregates.collect_by_key(table, ["key"], "codes", ["seq"]), expected
    )


def test_latest_per_key_returns_entire_latest_row(table):
    expected = [rows[-1] for rows in group_rows_by_key().values()]
    assert_rows_equal(aggregates.latest_per_key(table, ["key"], ["seq"]), expected)


def test_nest_pages_fills_pages_in_order(table):
    expected = [
        (key, start // 7, [(row[0], row[3]) for row in rows[start : start + 7]])
        for key, rows in group_rows_by_key().items()
        for start in range(0, len(rows), 7)
    ]
    pages_df = aggregates.nest_pages(
        table, "rows", ["seq", "value"], ["key"], ["seq"], page_size=7
    )
    assert_rows_equal(pages_df, expected)


def test_nest_rows_without_keys_returns_one_row_even_for_empty_input(spark):
    df = create_inline_table(
        spark, [("b", 1), (None, 2), ("a", None)], "version string, n int"
    )
    for input_df, expected in [
        (df, [(None, 2), ("a", None), ("b", 1)]),
        (df.limit(0), []),
    ]:
        result_df = aggregates.nest_rows(
            input_df, "all", ["version", "n"], header={"users": F.lit(5)}
        )
        assert_rows_equal(result_df, [(5, expected)])


@pytest.mark.parametrize("values", [None, [10, 99, None], [2], []])
def test_pivot_keeps_first_non_null_value_per_cell(table, values):
    columns = [None, -1, 2, 7, 10] if values is None else values
    first_values = {row[1:3]: row[3] for row in reversed(ROWS) if row[3] is not None}
    expected = [
        (key, *[first_values.get((key, column)) for column in columns])
        for key in group_rows_by_key()
    ]
    wide_df = pivot_first(table, ["key"], "attribute", "value", "seq", values)
    assert wide_df.columns == [
        "key",
        *["null" if c is None else str(c) for c in columns],
    ]
    assert_rows_equal(wide_df, expected)


def test_pivot_on_strings_generates_unique_column_names(spark):
    rows = [(1, "a.b", 5), (1, "a.b", 3), (1, "ID", 4), (1, "null", 6), (1, None, 7)]
    wide_df = pivot_first(
        create_inline_table(spark, rows, "id int, name string, n int"),
        ["id"],
        "name",
        "n",
    )
    assert wide_df.columns == ["id", "null", "ID_2", "a.b", "null_2"]
    assert_rows_equal(wide_df, [(1, 7, 4, 3, 6)])


def test_pivot_raises_when_pivot_max_values_is_exceeded(spark):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        with pytest.raises(ValueError, match="more than 3 values"):
            pivot_first(spark.range(4), [], "id", "id")


def test_pivot_conflicts(table):
    values_by_cell = defaultdict(list)
    for _, key, attribute, value, _ in ROWS:
        if value is not None:
            values_by_cell[key, attribute].append(value)
    expected = [
        (*cell, len(values), len(set(values)), values[0], values[-1])
        for cell, values in values_by_cell.items()
        if len(set(values)) > 1
    ]
    assert_rows_equal(
        find_pivot_conflicts(table, ["key"], "attribute", "value", "seq"), expected
    )


def test_set_difference_is_sorted_and_null_safe(table):
    left_df = table.filter("seq < 500")
    right_df = table.filter("seq >= 500")
    expected = {r[1:4] for r in ROWS if r[0] < 500} - {
        r[1:4] for r in ROWS if r[0] >= 500
    }
    result = set_difference(left_df, right_df, ["key", "attribute", "value"]).collect()
    assert result == sorted(
        expected, key=lambda row: [nulls_first(value) for value in row]
    )


def test_dense_ids_follow_sort_order(table):
    numbered_df = positional.with_row_ids(table, "n", [F.desc("seq")])
    assert_rows_equal(numbered_df, [(*row, n) for n, row in enumerate(reversed(ROWS))])


def test_duplicate_rows_get_unique_ids(table):
    keys_df = table.select("key")
    sorted_keys = sorted((row[1] for row in ROWS), key=nulls_first)
    assert_rows_equal(
        positional.with_row_ids(keys_df, "n", ["key"]),
        [(k, n) for n, k in enumerate(sorted_keys)],
    )
    ids = [row.n for row in positional.with_row_ids(keys_df, "n").collect()]
    assert len(set(ids)) == len(ROWS) and min(ids) >= 0


def test_dense_ids_are_contiguous_across_range_partitions(spark):
    df = spark.range(20_000, numPartitions=5).select(
        (F.col("id") * 7919 % 20_000).alias("x")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = positional.with_row_ids(df, "n", ["x"])
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("n = x").count() == 20_000


def test_zip_truncates_to_shorter_input(spark, table):
    labels_df = spark.range(0, 500, 10, numPartitions=4)
    zipped_df = positional.zip_by_position(
        labels_df, table.select("seq", "value"), ["id"], ["seq"]
    )
    assert_rows_equal(
        zipped_df, [(n, n * 10, row[0], row[3]) for n, row in enumerate(ROWS[:50])]
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_previous_row_crosses_blocks_but_not_groups(table, block_rows):
    expected = [
        (row[0], (rows[i - 1][0], rows[i - 1][3]) if i else None)
        for rows in group_rows_by_key().values()
        for i, row in enumerate(rows)
    ]
    lagged_df = positional.with_previous_row(
        table, ["key"], ["seq"], ["seq", "value"], "last", block_rows
    )
    assert_rows_equal(lagged_df.select("seq", "last"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_accumulate_across_range_partitions(spark, table, keys):
    expected = []
    for rows in group_rows_by_key().values() if keys else [ROWS]:
        for end, row in enumerate(rows, start=1):
            values = [r[2] for r in rows[:end] if r[2] is not None]
            expected.append((row[0], end, sum(values) if values else None))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sums_df = positional.with_running_sums(
            table, keys, ["seq"], n=F.lit(1), sum=F.col("attribute")
        )
    assert len(sums_df.inputFiles()) > 1
    assert_rows_equal(sums_df.select("seq", "n", "sum"), expected)


def test_scd2_history_collapses_consecutive_duplicates(table):
    expected = []
    for key, rows in group_rows_by_key().items():
        versions = [next(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for index, (row, next_row) in enumerate(zip(versions, [*versions[1:], [None]])):
            expected.append(
                (key, row[0], row[3], ["value"] if index else None, next_row[0])
            )
    assert_rows_equal(
        build_scd2_history(table.select("key", "seq", "value"), ["key"], ["seq"]),
        expected,
    )


def test_merge_patches_updates_and_deletes_only_specified_keys(spark):
    rows = [
        ("a", 3, {"y": None, "z": ""}),
        ("a", 1, {"x": "old", "y": "removed", "w": "kept", "z": None}),
        ("a", 2, {"x": "new"}),
        ("a", 4, None),
        (None, 1, {}),
    ]
    df = create_inline_table(
        spark, rows, "key string, seq int, state map<string,string>"
    )
    merged_df = merge_patches(df, ["key"], "state", ["seq"])
    assert dict(merged_df.collect()) == {
        "a": {"w": "kept", "x": "new", "z": ""},
        None: {},
    }


def test_dangling_references_exclude_partially_null_foreign_keys(spark):
    child_df = create_inline_table(
        spark, [(1, "a"), (1, "b"), (1, "b"), (None, "c")], "n int, code string"
    )
    parent_df = create_inline_table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (1, None)], "id int, name string"
    )
    assert_rows_equal(
        find_dangling_references(child_df, ["n", "code"], parent_df), [(1, "b", 2)]
    )


def test_limit_rows_is_deterministic(table):
    assert [row.seq for row in positional.limit_rows(table, 3, ["seq"]).collect()] == [
        0,
        3,
        6,
    ]
    assert positional.limit_rows(table).count() == 20


CREDIT_ROWS_STRATEGY = st.lists(
    st.tuples(st.none() | st.integers(0, 4), st.none() | st.integers(-3, 25)),
    min_size=20,
)


@given(CREDIT_ROWS_STRATEGY)
def test_range_expansion_and_step_counts(spark, rows):
    df = create_inline_table(spark, rows, "owner int, n int")
    expected_rows = [
        (owner, step) for owner, n in rows if n is not None for step in range(n + 1)
    ]
    expanded_df = expand_range(df, "n", chunk=4)
    assert expanded_df.dtypes == df.dtypes
    assert_rows_equal(expanded_df, expected_rows)

    owners_by_step = defaultdict(list)
    for owner, step in expected_rows:
        owners_by_step[step].append(owner)
    expected_counts = [
        (step, len(owners), len(set(owners) - {None}))
        for step, owners in owners_by_step.items()
    ]
    assert_rows_equal(count_range_steps(df, "n", "owner", chunk=4), expected_counts)


@given(CREDIT_ROWS_STRATEGY)
def test_collapse_ranges_returns_maximal_contiguous_ranges(spark, rows):
    distinct_rows = {row for row in rows if row[1] is not None}
    expected = [
        (
            owner,
            n,
            next(end for end in count(n) if (owner, end + 1) not in distinct_rows),
        )
        for owner, n in distinct_rows
        if (owner, n - 1) not in distinct_rows
    ]
    df = create_inline_table(spark, rows, "owner int, n int")
    assert_rows_equal(collapse_ranges(df, ["owner"], "n"), expected)


def test_large_range_is_distributed_across_tasks(spark):
    n = 3_000_000
    expanded_df = expand_range(create_inline_table(spark, [(n,)], "n int"), "n")
    partition_stats = (
        expanded_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == n + 1
    assert sum(row[2] for row in partition_stats) == n * (n + 1) // 2
    assert len(partition_stats) == min(spark.sparkContext.defaultParallelism, 46)


def test_arrays_expand_to_columns_in_original_position(spark):
    rows = [([1, None, 3], "x", [2**31 - 1]), ([4], "y", [2**31 - 1]), (None, None, [])]
    df = create_inline_table(spark, rows, "a array<int>, b string, c array<int>")
    wide_df = arrays_to_columns(df, {"a": 2, "c": 1})
    assert wide_df.columns == ["a_0", "a_1", "b", "c_0"]
    assert_rows_equal(
        wide_df, [(1, None, "x", 2**31 - 1), (4, None, "y", 2**31 - 1), (None,) * 4]
    )
    assert_rows_equal(
        compute_column_totals(wide_df, ["a_0", "a_1", "c_0"]),
        [("a_0", 2, 5), ("a_1", 0, None), ("c_0", 2, 2**32 - 2)],
    )
    assert get_max_array_lengths(df, ["a", "c"]) == {"a": 3, "c": 1}
    with pytest.raises(ValueError, match="no columns"):
        arrays_to_columns(df, {"absent": 1})
