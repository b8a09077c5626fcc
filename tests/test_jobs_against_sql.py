"""Compare each job that has an equivalent SQL query against the query's result in DuckDB."""

from importlib import import_module

import pytest

from reshapekit.plans import all_jobs
from tests.helpers import assert_matches_sql, assert_rows_equal, write_archive
from tests.odd_archive import EDGE_CASE_TABLES

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def odd_archive(spark, tmp_path_factory):
    return write_archive(spark, tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    tables = {
        **dict.fromkeys(EDGE_CASE_TABLES, []),
        "schema_files": EDGE_CASE_TABLES["schema_files"],
    }
    return write_archive(spark, tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql(spark, data_root, name):
    archive = str(data_root / "sf0.01")
    assert_matches_sql(JOBS[name](spark, archive), SQL_STATEMENTS[name], archive)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, odd_archive, name):
    assert_matches_sql(
        JOBS[name](spark, odd_archive), SQL_STATEMENTS[name], odd_archive
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_archive, name):
    expected = [(100500, [])] if name == "nest_version_totals" else []
    assert_rows_equal(JOBS[name](spark, empty_archive), expected)
