"""Check loading by CSV header and by inferred record type against pure-Python reference results."""

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from reshapekit.operators.csv_datasets import dataset_table, skipped_table
from reshapekit.operators.csv_exports import nest_dotted_columns
from reshapekit.operators.json_keys import record_type_to_schema
from reshapekit.plans import devices, exports
from reshapekit.sources import restore
from reshapekit.sources.json_files import scan_json
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, write_archive, write_file
from tests.odd_archive import EDGE_CASE_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(spark, data_root, tmp_path_factory, request) -> str:
    if request.param == "odd":
        return write_archive(spark, tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
    return str(data_root / request.param)


def read_rows(archive: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{archive}/{table_name}.parquet").to_pylist()


def fields(line: str) -> list[str]:
    return re.findall(r'("[^"]*"|[^,]*),', line + ",")


def iter_lines_with_headers(archive: str):
    """Yield (line, file, values by column name) for each non-blank line whose file has a header."""
    files_by_id = {
        file["file_id"]: file for file in read_rows(archive, "export_headers")
    }
    for line in read_rows(archive, "export_lines"):
        file = files_by_id.get(line["file_id"], {})
        if line["raw_line"].strip(" ") and file.get("header_line") is not None:
            names, values = fields(file["header_line"]), {}
            for name, field in zip(names, fields(line["raw_line"]) + [""] * len(names)):
                is_null = field in ("", "null", '"null"')
                values.setdefault(
                    name.strip('"'), None if is_null else field.strip('"')
                )
            yield line, file, values


def format_as_type(text: str | None, type_name: str) -> str | None:
    if text is None or type_name == "string":
        return text
    if type_name in ("int", "tinyint"):
        limit = 2**31 if type_name == "int" else 2**7
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
        return str(int(text)) if is_valid else None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    precision, scale = map(int, re.findall(r"\d+", type_name))
    limit = 10 ** (precision - scale)
    clamped = max(min(Decimal(text), Decimal(limit)), Decimal(-limit))
    rounded = clamped.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return f"{rounded + 0:f}" if abs(rounded) < limit else None


def folded(name: str) -> str:
    return re.sub("[^A-Za-z0-9]", "", name).lower()


def test_files_are_loaded_by_column_name(spark, archive, tmp_path):
    declared_schemas = {}
    for schema in read_rows(archive, "schema_files"):
        if schema["schema_kind"] == "ddl":
            column_defs = re.findall(
                r"([^ ,]+) +(\w+(?:\(.*?\))?)", schema["schema_text"]
            )
            for name, type_name in column_defs:
                declared_schemas.setdefault(schema["dataset"], {}).setdefault(
                    name, type_name
                )
    expected = []
    for _, file, values in iter_lines_with_headers(archive):
        types = declared_schemas.get(file["dataset"], {})
        fallback_columns = {
            folded(n): n for n in reversed(values) if n not in types and folded(n)
        }
        source_columns = [
            name if name in values else fallback_columns.get(folded(name))
            for name in types
        ]
        if any(source_columns):
            cells = [
                format_as_type(values.get(name), dtype)
                for name, dtype in zip(source_columns, types.values())
            ]
            expected.append((file["file_id"], file["dataset"], cells))
    assert_rows_equal(
        exports.load_csv_by_header(spark, archive, str(tmp_path)), expected
    )

    ((dataset, n_rows),) = Counter(row[1] for row in expected).most_common(1)
    dataset_df = dataset_table(spark, str(tmp_path), dataset).read()
    assert dataset_df.count() == n_rows
    assert [dtype for _, dtype in dataset_df.dtypes[1:]] == [
        dtype.replace(" ", "") for dtype in declared_schemas[dataset].values()
    ]
    skipped_ids = {
        row.file_id for row in skipped_table(spark, str(tmp_path)).read().collect()
    }
    files = read_rows(archive, "export_headers")
    assert skipped_ids >= {
        file["file_id"] for file in files if file["dataset"] not in declared_schemas
    }
    assert not skipped_ids & {row[0] for row in expected}


def test_exports_are_sharded_across_directories_for_parallel_listing(
    spark, tmp_path, monkeypatch
):
    file_ids = range(-100, 100)
    restore_dir = tmp_path / "restored"
    archive = write_archive(
        spark,
        tmp_path,
        schema_files=[("stock", "ddl", "id int, shelf string")],
        export_headers=[(n, "stock", 1, None, "Shelf,id") for n in file_ids],
        export_lines=[(n, n, f"top,{n}") for n in file_ids],
    )
    monkeypatch.setattr(restore, "working_folder", lambda *_: str(restore_dir))
    # Disable Spark's text reader, which would list all the files in a single process.
    monkeypatch.delattr(DataFrameReader, "text")
    loaded_df = exports.load_csv_by_header(spark, archive)
    assert_rows_equal(loaded_df, [(n, "stock", [str(n), "top"]) for n in file_ids])
    files = list(restore_dir.rglob("*.csv"))
    assert {f.name: f.read_text() for f in files} == {
        f"{n}.csv": f"Shelf,id\ntop,{n}\n" for n in file_ids
    }
    assert max(Counter(f.parent for f in files).values()) < 10


def test_dotted_names_become_nested_objects(spark, archive, tmp_path):
    expected = {}
    for line, file, values in iter_lines_with_headers(archive):
        document = {}
        values.pop("", None)
        for name, value in values.items():
            has_prefix_conflict = any(name.startswith(f"{other}.") for other in values)
            *parents, key = [name] if has_prefix_conflict else name.split(".")
            node = document
            for parent in parents:
                node = node.setdefault(parent, {})
            node[key] = value
        expected[line["line_id"], file["file_id"], file["dataset"]] = document
    result = exports.nest_dotted_exports(
        spark, archive, str(tmp_path / "out")
    ).collect()
    assert {row[:3]: json.loads(row.document) for row in result} == expected
    assert_rows_equal(
        spark.read.text(str(tmp_path / "out")), [row[3:] for row in result]
    )


def test_nesting_handles_deep_paths_conflicts_and_special_characters(spark):
    header = 'x.y.z,"k,\\",x.w,a.b.c,x.y.v,a.b,.,x!'
    files_df = create_inline_table(
        spark, [(1, None, header)], "file_id int, dataset string, header_line string"
    )
    lines_df = create_inline_table(
        spark, [(1, '1,"",3,4,5,6,[\t]')], "file_id int, raw_line string"
    )
    assert json.loads(nest_dotted_columns(lines_df, files_df).first().document) == {
        "x": {"y": {"z": "1", "v": "5"}, "w": "3"},
        "k,\\": "",
        "a.b.c": "4",
        "a": {"b": "6"},
        "": {"": "[\t]"},
        "x!": None,
    }


def test_each_source_loads_with_its_inferred_record_type(spark, data_root, tmp_path):
    archive = str(data_root / "sf0.01")
    records_by_source = {}
    for line in read_rows(archive, "json_lines"):
        try:
            document = json.loads(line["raw_line"])
        except ValueError:
            continue
        if isinstance(document.get("key3"), dict):
            source = (
                document.get("key2") if isinstance(document.get("key2"), str) else None
            )
            records_by_source.setdefault(source, []).append(document["key3"])

    inferred_types = devices.draft_source_records(spark, archive).collect()
    assert any({"lot", "Lot"} <= set(row.json_keys) for row in inferred_types)
    for index, (source, _, record_type, keys) in enumerate(inferred_types):
        json_path = write_file(
            tmp_path / str(index), "\n".join(map(json.dumps, records_by_source[source]))
        )
        assert len(spark.read.schema(record_type).json(json_path).columns) == len(keys)
        schema = record_type_to_schema(record_type, keys)
        lot_columns = {
            key: name for key, name in zip(keys, schema.names) if key.lower() == "lot"
        }
        loaded_rows = (
            scan_json(spark, json_path, schema).select(*lot_columns.values()).collect()
        )
        for key, name in lot_columns.items():
            source_values = [record.get(key) for record in records_by_source[source]]
            assert [row[name] is None for row in loaded_rows] == [
                value is None for value in source_values
            ]
            assert {v for v in source_values if isinstance(v, str)} <= {
                row[name] for row in loaded_rows
            }
