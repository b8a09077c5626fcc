import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reshapekit.functions.csv_fields import CsvDialect
from reshapekit.plans.people import read_priced_people
from reshapekit.schemas.binding import SchemaBindingError
from reshapekit.sources.archive import read_schema_text
from reshapekit.sources.csv_files import scan_csv_by_header, scan_csv_descriptor
from reshapekit.sources.json_files import scan_json_inferred, scan_json_sample
from reshapekit.sources.small_tables import create_inline_table, temp_view
from reshapekit.sources.whole_files import scan_text_lines, scan_whole_text
from tests.helpers import (
    assert_rows_equal,
    make_descriptor_text,
    get_physical_plan,
    session_settings,
    write_file,
)
from tests.json_model import MALFORMED_JSON


def test_whole_text_scan_preserves_paths_and_contents(spark, tmp_path):
    root = tmp_path / "in box%20"
    files = {
        "a/m1@x y": "a:b\r\n:c\n",
        "a/m2@50%25+1": "é𝔷",
        "a/empty %41@x": "",
        "b=1/m3": "é𝔷",
        "b=1/deeper/m4": "﻿marked",
        "only_empty/m5": "",
    }
    hidden_files = {
        "a/_SUCCESS": "",
        "a/.m6": "x",
        "_temporary/m7": "x",
        "a/_logs/m8": "",
    }
    top_level_files = {"top": "x", "top_empty": ""}
    for path, text in {**files, **hidden_files, **top_level_files}.items():
        write_file(root / path, text)
    assert_rows_equal(scan_whole_text(spark, str(root), "*"), files.items())
    assert_rows_equal(
        scan_whole_text(spark, f"{root}/"), {**files, **top_level_files}.items()
    )
    assert_rows_equal(
        scan_whole_text(spark, str(root), "only_*"), [("only_empty/m5", "")]
    )
    assert_rows_equal(scan_whole_text(spark, str(root), "none*"), [])
    with pytest.raises(FileNotFoundError):
        scan_whole_text(spark, str(tmp_path / "absent"))


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    for i in range(200):
        write_file(tmp_path / f"m{i}", "x")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_ids = (
            scan_whole_text(spark, str(tmp_path))
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(partition_ids) == 200
    assert len(set(partition_ids)) <= spark.sparkContext.defaultParallelism


def test_file_listing_bypasses_spark_file_source(spark, tmp_path):
    write_file(tmp_path / "a" / "m1", "x")
    assert str(tmp_path) not in "".join(
        scan_whole_text(spark, str(tmp_path)).inputFiles()
    )


@pytest.mark.parametrize("piece_bytes", [1, 4, 2**20])
def test_file_splits_yield_each_line_once(spark, tmp_path, piece_bytes):
    files = {"a/m %41": "\ufeffé\r\n\r \x0b\x85\n\ufeff𝔷", "b": "\nx\r"}
    files |= {"empty": "", "_hidden": "x"}
    for path, text in files.items():
        write_file(tmp_path / path, text)
    lines_df = scan_text_lines(spark, str(tmp_path), piece_bytes=piece_bytes)
    bom_file_lines = [(0, "é"), (7, ""), (8, " \x0b\x85"), (13, "\ufeff𝔷")]
    assert_rows_equal(
        lines_df,
        [*(("a/m %41", *line) for line in bom_file_lines), ("b", 0, ""), ("b", 1, "x")],
    )
    expected_df = spark.read.text(str(tmp_path), recursiveFileLookup=True)
    assert_rows_equal(lines_df.select("line"), expected_df.collect())


def test_invalid_csv_fields_become_null_independently(spark, tmp_path):
    descriptor = make_descriptor_text(
        id="integer", pay="double", born="date", on="bool", note="string"
    )
    leap_day = date(2016, 2, 29)
    # Synthetic dirty CSV lines, mapped to their expected rows.
    cases = {
        '+7,1.5e2,2016.02.29,TRUE,"a, ""b"""': (7, 150.0, leap_day, True, 'a, "b"'),
        '"7"," 2.5 ","2016.02.29","false", x ,surplus': (
            7,
            2.5,
            leap_day,
            False,
            " x ",
        ),
        " 7, 2.5 ,2016.02.29 , true,NULL": (None, 2.5, None, None, "NULL"),
        'null,"null",,"",""': (None, None, None, None, ""),
        '2147483648,NaN,2015.02.29,yes,"null"': (None,) * 5,
        "7.0,1d,2020.1.5,1,": (None,) * 5,
        "٧,.5,+12020.01.05,t, null": (None, None, None, None, " null"),
        "1e2,5.,0000.01.05": (None,) * 5,
        "#1,0x10,2016-02-29": (None,) * 5,
        "\t": (None,) * 5,
        "3" + ",x" * 21_000: (3, None, None, None, "x"),
        "-2147483648": (-2147483648, None, None, None, None),
    }
    df = scan_csv_descriptor(
        spark,
        write_file(tmp_path / "data.csv", "\n".join([*cases, "", "   "])),
        write_file(tmp_path / "descriptor.json", descriptor),
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "date",
        "boolean",
        "string",
    ]
    assert_rows_equal(df, cases.values())
    assert_rows_equal(df.select("note"), [row[-1:] for row in cases.values()])
    assert df.count() == len(cases)


@pytest.mark.parametrize("split_bytes", ["128m", "16"])
def test_csv_columns_are_resolved_by_per_file_header(spark, tmp_path, split_bytes):
    files = {
        "plain": "id,geo_lat,note\n1,1.5,a\n\nid,geo_lat,note\n2,x,null\n",
        "swapped": '"note",,id,extra\n"b, c",?,3,?\nshort',
        "respelled": "GEO.LAT,ID,id\r\n4.5,?,4",
        "header only": "\nid\n",
        "empty": "",
    }
    for name, text in files.items():
        write_file(tmp_path / "in" / name, text)
    descriptor = make_descriptor_text(id="integer", geo_lat="double", note="string")
    descriptor_path = write_file(tmp_path / "descriptor.json", descriptor)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            scan_csv_by_header(spark, str(tmp_path / "in"), descriptor_path),
            [(1, 1.5, "a"), (2, None, None), (3, None, "b, c"), (None, None, "short")]
            + [(4, 4.5, None)],
        )


def test_csv_options(spark, tmp_path):
    df = scan_csv_descriptor(
        spark,
        write_file(tmp_path / "data.csv", "05/01/2020;n/a"),
        write_file(
            tmp_path / "descriptor.json",
            make_descriptor_text(day="date", note="string"),
        ),
        CsvDialect(delimiter=";", date_format="dd/MM/yyyy", null_token="n/a"),
    )
    assert_rows_equal(df, [(date(2020, 1, 5), None)])


def test_json_scan_with_sample_schema_yields_one_row_per_nonblank_line(spark, tmp_path):
    cases = {
        '{"b": {"y": 1.50, "x": {"k": [1, 2]}, "z": 0}, "a": "\\u00e9"}': (
            "é",
            ('{"k": [1, 2]}', "1.50"),
        ),
        '{"a": true, "b": {}}': ("true", (None, None)),
        '{"A": "x", "b": "text"}': (None, None),
    }
    df = scan_json_sample(
        spark,
        write_file(
            tmp_path / "feed.jsonl", "\n".join([*cases, "", "  ", *MALFORMED_JSON])
        ),
        write_file(tmp_path / "sample.json", '{"a": "", "b": {"x": "", "y": ""}}'),
    )
    assert_rows_equal(df, [*cases.values(), *[(None, None)] * len(MALFORMED_JSON)])


def test_json_schema_inference_scans_all_lines(spark, tmp_path):
    lines = [
        '{"n": 1, "r": 1, "mixed": 1, "Lot": "A", "o": {"OBJECT<`x": true}, "list": [1]}',
        '{"r": 2.5, "mixed": {"a": 1.0}, "lot": "a", "void": null}',
        '{"cut": ',
    ]
    df = scan_json_inferred(
        spark, write_file(tmp_path / "feed.jsonl", "\n".join(lines))
    )
    assert dict(df.dtypes) == {
        "Lot_2": "string",
        "list": "array<bigint>",
        "lot": "string",
        "mixed": "string",
        "n": "bigint",
        "o": "struct<OBJECT<`x:boolean>",
        "r": "double",
        "void": "string",
    }
    assert_rows_equal(
        df,
        [
            ("A", [1], None, "1", 1, (True,), 1.0, None),
            (None, None, "a", '{"a": 1.0}', None, None, 2.5, None),
            (None,) * 8,
        ],
    )


def test_read_priced_people_validates_schema_and_keeps_extra_fields(spark, tmp_path):
    # Synthetic person record.
    address = {"street": "Elm", "number": 12, "postcode": None}
    person = {"name": "Ada", "phone": 5550100, "address": address, "visits": 3}
    price = "USD 10.5 USD 5.00 USD 1,200.0 USD 0,9.00"
    priced_path = write_file(
        tmp_path / "priced.jsonl", json.dumps({**person, "price": price})
    )
    people_df = read_priced_people(spark, priced_path)
    assert_rows_equal(
        people_df.select("phone", "address.number", "visits", "price_in_dollars"),
        [("5550100", "12", 3, "USD 0,9.00")],
    )

    unpriced_path = write_file(tmp_path / "unpriced.jsonl", json.dumps(person))
    assert_rows_equal(
        read_priced_people(spark, unpriced_path).select("price_in_dollars"), [(None,)]
    )

    invalid_path = write_file(
        tmp_path / "misfit.jsonl", json.dumps({**person, "address": "Elm 12"})
    )
    with pytest.raises(SchemaBindingError, match="'address'"):
        read_priced_people(spark, invalid_path)


def test_unused_fields_are_pruned_and_containers_are_read_as_raw_json(spark, tmp_path):
    unused_fields = {f"unused{i}": i for i in range(1000)}
    address = {"street": {}, "number": 1, "postcode": None, **unused_fields}
    person = {"name": "Ada", "phone": [1, 2], "address": address, **unused_fields}
    input_path = write_file(tmp_path / "feed.jsonl", json.dumps(person))
    people_df = read_priced_people(spark, input_path, extra=False)
    assert "unused0" not in get_physical_plan(people_df)
    assert_rows_equal(people_df.select("phone", "address.street"), [("[1, 2]", "{}")])


def test_temp_view_rejects_duplicate_name_and_preserves_existing_view(spark):
    with temp_view(create_inline_table(spark, [(1,)], "n int"), "shared") as view_name:
        with pytest.raises(AnalysisException, match="already exists"):
            with temp_view(spark.range(5), view_name):
                pass
        view_df = spark.table(view_name)
    assert not spark.catalog.tableExists("shared")
    assert_rows_equal(view_df, [(1,)])


def test_missing_schema_error_names_dataset(spark, data_root):
    with pytest.raises(LookupError, match="no descriptor for dataset 'visitor'"):
        read_schema_text(spark, str(data_root / "sf0.001"), "descriptor", "visitor")
