from datetime import date

import pytest

from reshapekit.operators import csv_checks
from reshapekit.operators.csv_datasets import (
    dataset_table,
    load_datasets,
    count_nulls,
    skipped_table,
)
from reshapekit.schemas.descriptor import Descriptor
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, make_descriptor_text, write_file

# All CSV lines in this module are synthetic, and most intentionally contain dirty data.
STAFF_DESCRIPTOR = make_descriptor_text(
    id={"_type": "integer", "nullable": False, "trim": True, "primaryKey": True},
    day={"_type": "date", "nullable": False, "trim": True, "primaryKey": True},
    away="bool",
    note="string",
)
RATES_DESCRIPTOR = make_descriptor_text(code={"_type": "money", "primaryKey": True})


@pytest.fixture(scope="module")
def descriptors(spark):
    rows = [
        ("staff", STAFF_DESCRIPTOR),
        ("rates", RATES_DESCRIPTOR),
        ("keyless", make_descriptor_text(n="integer")),
    ]
    return create_inline_table(spark, rows, "dataset string, schema_text string")


def make_csv_lines_df(spark, rows):
    rows_with_ids = [(line_id, *row) for line_id, row in enumerate(rows)]
    return create_inline_table(
        spark, rows_with_ids, "id int, dataset string, raw_line string"
    )


def test_validation_reports_first_failed_check_and_leftmost_column(spark, descriptors):
    expected_errors = {
        ("staff", ' 1 ," 2025.01.02",TRUE,"a, b"'): (None, None),
        ("staff", '1,2025.01.02,"",'): (None, None),
        ("staff", "x,2025.01.02,true"): ("field_count", None),
        ("staff", "1,2025.01.02,true,a,"): ("field_count", None),
        ("staff", "null,2025.02.30,maybe,"): ("bad_value", "day"),
        ("staff", "1,2025.01.02,true ,"): ("bad_value", "away"),
        ("staff", "1,2025.01.02, null,"): ("bad_value", "away"),
        ("staff", " null ,,true,"): ("required", "id"),
        ("rates", "1"): ("no_descriptor", None),
        ("Staff", "1,2025.01.02,true,"): ("no_descriptor", None),
    }
    lines = make_csv_lines_df(
        spark, [*expected_errors, ("staff", "  "), ("unknown", "")]
    )
    result = csv_checks.check_csv_lines(lines, descriptors).drop("id")
    assert_rows_equal(
        result, [(*line, *error) for line, error in expected_errors.items()]
    )


def test_cleaning_trims_only_configured_columns(spark):
    texts = [
        '" 1", 2025.01.02 , true, x ,surplus',
        '2,"",false,"say ""hi"", then go"',
        "x",
        " ",
    ]
    lines = make_csv_lines_df(spark, [("staff", text) for text in texts])
    assert_rows_equal(
        csv_checks.clean_records(lines.drop("id"), Descriptor.parse(STAFF_DESCRIPTOR)),
        [
            (1, date(2025, 1, 2), None, " x "),
            (2, None, False, 'say "hi", then go'),
            (None,) * 4,
        ],
    )


def test_duplicate_keys_are_compared_as_strings(spark, descriptors):
    staff = [
        "1,a,true,",
        "1,a,true,",
        '" 1",a ,false,',
        "01,a,,",
        "2,null,,",
        "2,null,,",
        "3",
        "3",
    ]
    others = [
        ("rates", "x"),
        ("rates", "x"),
        ("rates", " x"),
        ("keyless", "1"),
        ("keyless", "1"),
    ]
    lines = make_csv_lines_df(spark, [("staff", text) for text in staff] + others)
    assert_rows_equal(
        csv_checks.find_duplicate_keys(lines, descriptors, within=[], line_id="id"),
        [("staff", ["1", "a"], 3, 2, 0), ("rates", ["x"], 2, 1, 8)],
    )


def test_schema_inference_tolerates_ten_percent_invalid_values_and_keeps_empty_columns(
    spark,
):
    texts = ["1, 1,,2025.01.02,True,1e3"] * 8
    texts += ["2,x,null,2025.01.03,false,1e3", "x,x,,y,1,1e3,2.5"]
    field_types = csv_checks.infer_field_types(
        make_csv_lines_df(spark, [("d", text) for text in texts])
    )
    assert_rows_equal(
        field_types.drop("dataset"),
        [
            (0, "integer", 10, 9),
            (1, "string", 10, 10),
            (3, "date", 10, 9),
            (4, "bool", 10, 9),
            (5, "string", 10, 10),
            (6, "double", 1, 1),
        ],
    )
    (row,) = csv_checks.generate_descriptors(field_types).collect()
    inferred_types = [
        column.type_name for column in Descriptor.parse(row.schema_text).columns
    ]
    assert inferred_types == [
        "integer",
        "string",
        "string",
        "date",
        "bool",
        "string",
        "double",
    ]


def test_load_reports_skipped_datasets_and_overwrites_tables_on_rerun(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "tables")
    for dataset, text in {
        "a%2Fb": "1,x\n2",
        "rates": "1",
        "guests": "1",
        "blank": " ",
    }.items():
        write_file(landing_dir / f"dataset={dataset}" / "1.csv", text)
    descriptors = {
        "a/b": STAFF_DESCRIPTOR,
        "rates": RATES_DESCRIPTOR,
        "blank": STAFF_DESCRIPTOR,
        "undelivered": STAFF_DESCRIPTOR,
    }

    for _ in range(2):
        report = load_datasets(spark, str(landing_dir), descriptors, output_dir)
    assert dataset_table(spark, output_dir, "a/b").read().count() == 2
    assert report.skipped.keys() == {"rates", "guests"}
    assert "'code'" in report.skipped["rates"] and "guests" in caplog.text
    assert_rows_equal(
        count_nulls(spark, report.tables),
        [
            ("a/b", "id", "integer", 2, 0),
            ("a/b", "day", "date", 2, 2),
            ("a/b", "away", "bool", 2, 2),
            ("a/b", "note", "string", 2, 2),
        ],
    )


def test_rerun_truncates_stale_tables_and_records_skipped_datasets(spark, tmp_path):
    output_dir = str(tmp_path / "tables")
    for run_index, datasets in enumerate([["gone", "spoilt"], ["spoilt"]]):
        for dataset in datasets:
            write_file(tmp_path / str(run_index) / f"dataset={dataset}" / "1.csv", "1")
        descriptors = {
            "gone": STAFF_DESCRIPTOR,
            "spoilt": RATES_DESCRIPTOR if run_index else STAFF_DESCRIPTOR,
        }
        load_datasets(spark, str(tmp_path / str(run_index)), descriptors, output_dir)
    for dataset in descriptors:
        table = dataset_table(spark, output_dir, dataset).read()
        assert (table.columns, table.count()) == (["id", "day", "away", "note"], 0)
    assert_rows_equal(
        skipped_table(spark, output_dir).read().select("dataset"), [("spoilt",)]
    )
