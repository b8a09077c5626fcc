import json
from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq

from reshapekit.operators.relational import flatten_structs, split_into_tables
from reshapekit.plans.people import split_person_tables
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, at, write_archive


def test_flatten_structs_preserves_order_and_renames_colliding_columns(spark):
    schema = "a struct<b:int, `c.d`:struct<e:int>>, A_b int"
    flat_df = flatten_structs(
        create_inline_table(spark, [((1, (2,)), 3), (None, 4)], schema)
    )
    assert flat_df.columns == ["a_b", "a_c.d_e", "A_b_2"]
    assert_rows_equal(flat_df, [(1, 2, 3), (None, None, 4)])


def test_arrays_and_maps_become_child_tables_with_parent_keys(spark):
    schema = "box struct<items:array<struct<n:int, grid:array<array<int>>>>>, id int"
    rows = [(([(5, [[], [7, None]]), None],), 1, {"k": 9}), (None, 2, {})]
    nested_df = create_inline_table(spark, rows, f"{schema}, `../m` map<string,int>")
    tables = split_into_tables(nested_df, "t", ["id"])
    expected = {
        "t": [(1,), (2,)],
        "t.box_items": [(1, 0, 5), (1, 1, None)],
        "t.box_items.box_items_grid": [(1, 0, 0), (1, 0, 1)],
        "t.box_items.box_items_grid.box_items_grid": [
            (1, 0, 1, 0, 7),
            (1, 0, 1, 1, None),
        ],
        "t.%2E%2E%2Fm": [(1, "k", 9)],
    }
    assert tables.keys() == expected.keys()
    assert tables["t.box_items"].columns == ["id", "box_items_at", "box_items_n"]
    for name, df in tables.items():
        assert_rows_equal(df, expected[name])


def test_split_person_tables_writes_parent_and_child_tables(spark, tmp_path):
    # Synthetic person records and one truncated line.
    lines = [
        '{"line_id": 1.5, "tags": ["a", 2.50], "none": {}}',
        '{"home": {"no": 4}}',
        '{"cut',
    ]
    rows = [(line_id, at(0), line) for line_id, line in enumerate(lines)]
    output_dir = tmp_path / "tables"
    split_person_tables(
        spark, write_archive(spark, tmp_path, person_lines=rows), str(output_dir)
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "people")), [(0, None, 1.5), (1, 4, None)]
    )
    tags_df = spark.read.parquet(str(output_dir / "people.person_tags"))
    assert_rows_equal(tags_df, [(0, 0, "a"), (0, 1, "2.50")])


def test_split_person_tables_non_null_counts_match_source(spark, data_root):
    def iter_non_null_columns(value, name):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_non_null_columns(child, f"{name}_{key}")
        elif isinstance(value, list):
            for child in value:
                yield from iter_non_null_columns(child, name)
        elif value is not None:
            yield name

    archive = data_root / "sf0.01"
    expected = Counter()
    for line in pq.read_table(archive / "person_lines.parquet")["raw_line"].to_pylist():
        with suppress(ValueError):
            expected.update(iter_non_null_columns(json.loads(line), "person"))
    counts_df = split_person_tables(spark, str(archive)).select(
        "column_name", "n_filled"
    )
    assert_rows_equal(
        counts_df.filter("NOT column_name RLIKE '^line_id$|_at$'"), expected.items()
    )
