import json

import pytest

from reshapekit.cli import main
from reshapekit.plans import all_jobs, all_streams
from tests.helpers import assert_rows_equal, make_descriptor_text, write_file

# Synthetic person record.
PERSON = {
    "name": "Ada",
    "phone": "5550100",
    "price": "USD 10.5 USD 20.5",
    "address": {"street": "Elm", "number": "1", "postcode": "Z1"},
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads its output as a DataFrame."""

    def run_command(*arguments):
        output_path = str(tmp_path / "result")
        assert main([*map(str, arguments), "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize(
    ("command", "known"), [("jobs", all_jobs), ("streams", all_streams)]
)
def test_lists_jobs_and_streams_with_descriptions(capsys, command, known):
    assert main([command]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert entries and [name for name, _ in entries] == sorted(known())


@pytest.mark.parametrize("job", ["flatten_place_hierarchy", "missing_header_columns"])
def test_run_job(spark, run, data_root, job):
    archive = str(data_root / "sf0.001")
    assert_rows_equal(
        run("run", job, "--input", archive), all_jobs()[job](spark, archive).collect()
    )


def test_passes_settings_to_job(run, data_root):
    archive = data_root / "sf0.001"
    result = run(
        "run", "pivot_listed_attributes", "--input", archive, "--set", "listed=[3, 1]"
    )
    assert result.columns == ["p_col", "attr_3", "attr_1"]


def test_rerun_overwrites_csv_export(spark, data_root, tmp_path):
    for scale_factor in ("sf0.01", "sf0.001"):
        options = [
            "--input",
            str(data_root / scale_factor),
            "--set",
            f"output={tmp_path}",
        ]
        assert main(["run", "flatten_arrays_to_csv", *options]) == 0
    (output_file,) = tmp_path.iterdir()
    header, *lines = output_file.read_text().splitlines()
    assert header == "_1,_2,_3,_4,_5,_6"
    assert (
        len(lines)
        == spark.read.parquet(str(data_root / "sf0.001/code_rows.parquet")).count()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "preview_top_rows", "--set", "row=1"], "there are only ['rows']"),
        (["follow", "csv", "--output", "unused"], "Add --set descriptor=VALUE"),
    ],
)
def test_reports_unknown_or_missing_settings(spark, capsys, arguments, message):
    assert main([*arguments, "--input", "unused"]) == 1
    assert message in capsys.readouterr().err


def test_load_csv(run, tmp_path):
    data = write_file(tmp_path / "data.csv", "1,x")
    descriptor = write_file(
        tmp_path / "d.json", make_descriptor_text(n="integer", text="string")
    )
    assert_rows_equal(
        run("load-csv", "--input", data, "--descriptor", descriptor), [(1, "x")]
    )


def test_load_json_infers_schema_from_sample(run, tmp_path):
    feed = write_file(tmp_path / "feed.jsonl", json.dumps(PERSON))
    sample = write_file(tmp_path / "sample.json", '{"name": ""}')
    assert_rows_equal(run("load-json", "--input", feed, "--sample", sample), [("Ada",)])


def test_extract_price(run, tmp_path):
    feed = write_file(tmp_path / "feed.jsonl", json.dumps(PERSON))
    people = run("extract-price", "--input", feed, "--index", 1)
    assert people.first().price_in_dollars == "USD 20.5"


def test_flatten_json(run, tmp_path):
    feed = write_file(tmp_path / "feed.jsonl", '{"a": "x", "n": 1, "o": {"b": 2}}')
    assert run("flatten-json", "--input", feed).first().asDict() == {
        "fields": {"a": "x", "b": "2"}
    }


def test_load_files(run, tmp_path):
    write_file(tmp_path / "in" / "a" / "m@17", "a:b:c")
    assert_rows_equal(run("load-files", "--input", tmp_path / "in"), [("17", "b")])


def test_follow_text(run, tmp_path):
    write_file(tmp_path / "in" / "a" / "1", "x")
    write_file(tmp_path / "in" / "b" / "1", "y")
    result = run("follow", "text", "--input", tmp_path / "in", "--once")
    assert_rows_equal(result, [("a", "x"), ("b", "y")])


def test_follow_csv_resumes(run, tmp_path):
    descriptor = write_file(tmp_path / "d.json", make_descriptor_text(n="integer"))
    options = [
        "--input",
        tmp_path / "in",
        "--set",
        f"descriptor={descriptor}",
        "--once",
    ]
    for number in "12":
        write_file(tmp_path / "in" / f"{number}.csv", number)
        result = run("follow", "csv", *options)
    assert_rows_equal(result, [(1,), (2,)])


def test_prints_preview_when_output_is_omitted(spark, tmp_path, capsys):
    assert (
        main(["load-json", "--input", write_file(tmp_path / "f", json.dumps(PERSON))])
        == 0
    )
    assert "Ada" in capsys.readouterr().out


def test_invalid_descriptor_error_includes_column_name(spark, tmp_path, capsys):
    descriptor = write_file(tmp_path / "d.json", make_descriptor_text(amount="money"))
    assert main(["load-csv", "--input", descriptor, "--descriptor", descriptor]) == 1
    assert "Column 'amount'" in capsys.readouterr().err
