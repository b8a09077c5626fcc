"""Check jobs against hand-computed results on small synthetic inputs with NULLs, ties and duplicates."""

import json
import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from reshapekit.cli import main
from reshapekit.functions.csv_fields import CsvDialect
from reshapekit.plans import all_jobs, deliveries, places, versions
from reshapekit.sinks.mirror import DatabaseConfig
from tests.helpers import assert_rows_equal, at, make_descriptor_text, write_archive


def counts(*pairs) -> str:
    return json.dumps(
        [{"version": version, "count": count} for version, count in pairs]
    )


DAY = date(2025, 1, 1)
POSTINGS = [
    (2, 7, None, None, None, 0.1, ["b", None, "a"], at(0)),
    (1, 7, None, None, None, 0.2, ["b"], at(0)),
    (3, 7, None, None, None, 1e21, None, at(0.5)),
    (4, None, None, None, None, None, [], at(0)),
]
REPORTS = [
    (1, "a", at(0), 9, counts(("6.1", 2), ("6.1", 3))),
    (2, "a", at(0), 9, "[]"),
    (3, "a", at(1), 9, "[{"),
    (5, "a", at(2), 8, counts(("6.1", 5), ("7", None), (None, 1), ("60", 4))),
    (4, "a", at(2), 7, counts(("6.1", 5))),
    (6, None, at(0), None, None),
]
TABLES = {
    "schema_files": [
        ("o", "ddl", "id int, geo_lat decimal(9,2), id int, note string"),
        ("p", "ddl", "id int, shelf int, note string"),
    ],
    "export_headers": [
        (2, "o", 1, at(0), "note,GEO.LAT,,id,id"),
        (1, "o", 1, at(0), "id,geo_lat,note"),
        (3, "o", 2, at(1), "note,GEO.LAT,,id,id"),
        (4, "o", 1, at(2), None),
        (5, None, 1, at(3), "shelf"),
    ],
    "version_reports": REPORTS + REPORTS[:2],
    "postings": POSTINGS + POSTINGS[:1],
    "places": [
        (*place, "", 0)
        for place in [(1, "Top", None), (3, None, 1), (2, "Top", 1), (4, "Lost", 9)]
    ],
    "person_lines": [
        (
            1,
            at(0),
            '{"price": "USD 10.5 and USD 1,000.25", "address": {"postcode": 7}}',
        ),
        (
            2,
            at(0),
            '{"price": "USD 10.5 and USD 1,000.25", "address": {"postcode": "7"}}',
        ),
        (3, at(0), '{"price": null}'),
        (4, at(0), '{"price": "USD 99.9"'),
    ],
}
EXPECTED = {
    "missing_header_columns": [
        *[(file_id, "o", "geo_lat") for file_id in (2, 3, 4)],
        (4, "o", "id"),
        (4, "o", "note"),
    ],
    "header_drift_summary": [
        ("o", "geo_lat", "missing", 3, 2, at(0), at(2)),
        ("o", "id", "missing", 1, 1, at(2), at(2)),
        ("o", "note", "missing", 1, 1, at(2), at(2)),
        ("o", "GEO.LAT", "unexpected", 2, 2, at(0), at(1)),
    ],
    "suggest_column_renames": [("o", "geo_lat", "GEO.LAT", 2)],
    "header_change_log": [(2, "o", 1, 1, ["GEO.LAT"], ["geo_lat"])],
    "merge_dataset_headers": [
        ("o", "id", 0, 3, True),
        ("o", "geo_lat", 1, 1, False),
        ("o", "note", 2, 3, True),
        ("o", "GEO.LAT", 3, 2, False),
    ],
    "match_headers_to_schemas": [
        (1, "o", 1.0, True),
        (2, "o", 0.5, True),
        (3, "o", 0.5, True),
        (4, None, 0.0, False),
        (5, "p", 1 / 3, False),
    ],
    "align_header_columns": [
        (1, "o", [0, 1, 2]),
        (2, "o", [3, 1, 0]),
        (3, "o", [3, 1, 0]),
        (4, "o", [None, None, None]),
    ],
    "version_major_pivot": [("a", 5, 8, 5, 0, 0, 0, 5), (None, 6, None, 0, 0, 0, 0, 0)],
    "version_count_changes": [
        ("a", 2, 1, "6.1", 5, None),
        ("a", 4, 2, "6.1", None, 5),
        ("a", 5, 4, None, None, 1),
        ("a", 5, 4, "60", None, 4),
    ],
    "nest_version_totals": [(100500, [(None, 1), ("6.1", 15), ("60", 4), ("7", None)])],
    "nest_place_children": [
        (1, "Top", 2, [(2, "Top"), (3, None)]),
        (2, "Top", 0, []),
        (3, None, 0, []),
        (4, "Lost", 0, []),
    ],
    "page_place_children": [(1, 0, [(2, "Top"), (3, None)])],
    "usd_totals_by_postcode": [
        ("7", 2, 4, Decimal("2021.5"), Decimal("1000.25")),
        (None, 1, 0, 0, None),
    ],
    "account_statements_json": [
        (
            7,
            DAY,
            Decimal("0.3"),
            ["a", "b"],
            [(1, Decimal("0.2")), (2, Decimal("0.1")), (3, None)],
        ),
        (None, DAY, 0, [], [(4, 0)]),
    ],
    "page_currency_arrays": [
        (7, DAY, 0, [["b"], ["b", None, "a"], ["b", None, "a"]], ["b", None, "a"]),
        (None, DAY, 0, [[]], []),
    ],
}
EMPLOYEE_DESCRIPTOR = make_descriptor_text(
    id={"_type": "integer", "primaryKey": True}, born="date", note="string"
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(spark, tmp_path_factory.mktemp("by-hand"), **TABLES)


def write_csv_archive(spark, output_dir, lines: list[str]) -> str:
    rows = [(n, "employee", "f.csv", at(n), line) for n, line in enumerate(lines)]
    schema_rows = [
        (name, "descriptor", EMPLOYEE_DESCRIPTOR)
        for name in ["employee", *map(str, range(10_001))]
    ]
    return write_archive(spark, output_dir, csv_lines=rows, schema_files=schema_rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, archive, name):
    assert_rows_equal(all_jobs()[name](spark, archive), EXPECTED[name])


def test_nested_sets_can_use_precomputed_routes(spark, archive, tmp_path):
    routes_df = places.store_place_routes(spark, archive, str(tmp_path / "routes"))
    rooted_rows = [(route[-1], route, "rooted") for route in ([1], [1, 2], [1, 3])]
    assert_rows_equal(routes_df, [*rooted_rows, (4, [4], "orphaned")])
    nested_sets_df = places.place_nested_sets(
        spark, archive, routes=str(tmp_path / "routes")
    )
    assert_rows_equal(
        nested_sets_df, [(1, 1, 0, 2), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, 3, 3)]
    )


def test_csv_jobs_handle_custom_dialect_and_malformed_lines(spark, tmp_path):
    lines = ['1|01/01/2025|"a|b"', "1|n/a|n/a", "\t", "2|2025.01.01|x,y" + "|" * 21_000]
    archive = write_csv_archive(spark, tmp_path, lines)
    dialect = CsvDialect("|", "dd/MM/yyyy", "n/a")

    def run_job(job):
        return job(spark, archive, dialect=dialect)

    expected = [(1, DAY, "a|b"), (1, None, None), (None, None, None), (2, None, "x,y")]
    assert_rows_equal(run_job(deliveries.load_csv_by_descriptor), expected)
    assert_rows_equal(
        deliveries.stream_csv_ingest(spark, archive, "employee", dialect), expected
    )
    null_counts_df = run_job(deliveries.load_all_described_datasets).select(
        "column_name", "n_rows", "n_null"
    )
    assert_rows_equal(null_counts_df, [("id", 4, 1), ("born", 4, 3), ("note", 4, 2)])
    assert_rows_equal(
        run_job(deliveries.quarantine_csv_lines).select("line_id"), [(2,), (3,)]
    )
    assert_rows_equal(
        run_job(deliveries.primary_key_violations).select("key_values"), [(["1"],)]
    )
    assert_rows_equal(
        run_job(deliveries.merge_employee_deliveries).select("note"),
        [(None,), ("x,y",)],
    )


def test_dialect_conversion_preserves_values_or_raises(spark, tmp_path):
    cases = {
        '1,2025.01.01,"a,b"': "1;01/01/2025;a,b",
        'x,2025.1.1,"", ,a;"b': 'x;\\N;"";" ";"a;""b"',
    }
    archive = write_csv_archive(spark, tmp_path, [*cases, " "])
    result_df = deliveries.convert_csv_dialect(spark, archive, str(tmp_path / "out"))
    written_df = spark.read.text(str(tmp_path / "out" / "files" / "dataset=employee"))
    for lines_df in (result_df.select("new_line"), written_df):
        assert_rows_equal(lines_df, [(line,) for line in cases.values()])
    with pytest.raises(ValueError, match="employee"):
        deliveries.convert_csv_dialect(
            spark, archive, target=CsvDialect(null_token="a,b")
        )


def test_sync_writes_only_changes_to_external_database(spark, tmp_path):
    max_decimal = 10**38 - 1
    reports = [
        (
            1,
            "a",
            at(0),
            0,
            counts(("same", max_decimal), ("unset", None), ("grows", 1), ("goes", 1)),
        ),
        (2, "b", at(0), 0, counts(("x", 1))),
        (
            3,
            "a",
            at(170),
            0,
            counts(("same", max_decimal), ("unset", 1.0), ("grows", 1), ("grows", 1)),
        ),
        (4, "b", at(170), 0, "[]"),
        (5, "a", at(171), 0, "[{"),
        (
            6,
            "c",
            at(171),
            0,
            counts(("new", max_decimal), ("new", max_decimal), (7.5, 1)),
        ),
        (7, None, at(171), 0, counts(("x", 1))),
    ]
    archive = write_archive(spark, tmp_path, version_reports=reports * 2)
    db_config = {
        "connect": "sqlite3:connect",
        "options": {"database": str(tmp_path / "own.db"), "timeout": 60},
        "upsert": "INSERT OR REPLACE INTO own VALUES (?, ?, ?, ?)",
        "delete": "DELETE FROM own WHERE a = ? AND v = ?",
        "selects": [
            "SELECT * FROM own WHERE v < 'm'",
            "SELECT * FROM own WHERE v >= 'm'",
        ],
    }
    expected = [("a", "same", max_decimal, 1), ("a", "unset", None, 1)]
    expected += [("a", "grows", 2, 2), ("c", "new", None, 2)]
    with closing(sqlite3.connect(tmp_path / "own.db")) as connection:
        connection.execute("CREATE TABLE own (a, v, n, step, PRIMARY KEY (a, v))")
        command = ["run", "sync_versions_to_database", "--input", archive]
        assert main([*command, "--set", f"database={json.dumps(db_config)}"]) == 0
        data_version_before = connection.execute("PRAGMA data_version").fetchall()
        rerun_df = versions.sync_versions_to_database(
            spark, archive, versions.DatabaseConfig(**db_config), []
        )
        assert_rows_equal(rerun_df, expected)
        assert (
            connection.execute("PRAGMA data_version").fetchall() == data_version_before
        )


def test_upserts_hashed_keys_to_external_database(spark, tmp_path):
    rows = [
        (1, 7, None, "14", 0, 0.0, [], at(0)),
        (2, 71, None, "4", 0, 0.0, [], at(0)),
    ]
    db_config = {
        "connect": "sqlite3:connect",
        "options": {"database": str(tmp_path / "own.db")},
        "upsert": "INSERT OR REPLACE INTO own VALUES (?, ?, ?, ?, ?)",
        "selects": ["SELECT * FROM own"],
    }
    with closing(sqlite3.connect(tmp_path / "own.db")) as connection:
        connection.execute("CREATE TABLE own (id PRIMARY KEY, acc, day, time, posting)")
        command = [
            "run",
            "hash_keys_to_database",
            "--set",
            f"database={json.dumps(db_config)}",
        ]
        assert (
            main([*command, "--input", write_archive(spark, tmp_path, postings=rows)])
            == 0
        )
        assert connection.execute("SELECT acc, day FROM own").fetchall() == [(71, "4")]


def test_stream_upserts_hashed_keys_to_external_database(spark, tmp_path):
    keys = [(7, "14"), (None, "4"), (7, None), (7, "14"), (71, "4")]
    rows = [
        (n, acc, None, day, None, 0.0, [], at(n)) for n, (acc, day) in enumerate(keys)
    ]
    db_path = str(tmp_path / "own.db")
    with closing(sqlite3.connect(db_path)) as connection:
        connection.execute(
            "CREATE TABLE own (id PRIMARY KEY, posting, acc, day, credit, time)"
        )
    upsert_sql = "INSERT OR REPLACE INTO own VALUES (?, ?, ?, ?, ?, ?)"
    db_config = DatabaseConfig(
        "sqlite3:connect",
        upsert_sql,
        ["SELECT * FROM own"],
        None,
        {"database": db_path},
    )
    archive = write_archive(spark, tmp_path, postings=rows * 2)
    result_df = all_jobs()["stream_hash_key_upsert"](spark, archive, db_config)
    assert_rows_equal(
        result_df, [(sha256(b"714").hexdigest(), 4, 71, "4", None, at(4))]
    )
