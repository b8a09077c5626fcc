import json
import random
import sqlite3
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from reshapekit.functions.text import hash_key
from reshapekit.sinks.files import (
    sink_csv,
    sink_csv_single,
    sink_json,
    sink_whole_files,
)
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.partitions import execute_batches, sink_partitions
from reshapekit.sinks.quarantine import sink_with_quarantine
from reshapekit.sinks.sqlite_table import SqliteTable
from reshapekit.sinks.versioned_table import VersionedTable
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, at

RECORD_SCHEMA = "key string, version int, value string"


def test_json_sink_round_trips_and_rejects_existing_directory(spark, tmp_path):
    amount = Decimal("99999999999999999999.000000000000000001")
    rows = [(1, [{"cost": amount}, {"cost": None}]), (None, [])]
    df = create_inline_table(
        spark, rows, "id int, entries array<struct<cost:decimal(38,18)>>"
    )
    output_dir = tmp_path / "out"
    assert_rows_equal(sink_json(df, str(output_dir)), rows)

    before = {path: path.read_bytes() for path in output_dir.iterdir()}
    lines = [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert {"id": None, "entries": []} in map(json.loads, lines)
    with pytest.raises(AnalysisException, match="already exists"):
        sink_json(df, str(output_dir))
    assert {path: path.read_bytes() for path in output_dir.iterdir()} == before


def test_single_csv_overwrites_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    sink_csv_single(spark.range(100, numPartitions=4), str(output_dir))
    df = create_inline_table(spark, [(1, 2), (None, None)], "a int, b int").repartition(
        3
    )
    assert_rows_equal(sink_csv_single(df, str(output_dir)), [(1, 2), (None, None)])
    (output_file,) = output_dir.iterdir()
    header, *lines = output_file.read_text().splitlines()
    assert (header, sorted(lines)) == ("a,b", [",", "1,2"])


def test_single_csv_rejects_directory_with_other_data(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("id\n7\n")
    with pytest.raises(FileExistsError, match="part-00000.csv"):
        sink_csv_single(spark.range(2), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["part-00000.csv"]


def test_failed_single_csv_write_preserves_previous_output(spark, tmp_path):
    sink_csv_single(spark.range(2), str(tmp_path))
    failing_df = spark.range(9).select(
        F.raise_error("out of order").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="out of order"):
        sink_csv_single(failing_df, str(tmp_path))
    assert (tmp_path / "data.csv").read_text() == "id\n0\n1\n"


@pytest.mark.parametrize("sink", [sink_csv, sink_csv_single])
def test_csv_sinks_round_trip_strings(spark, tmp_path, sink):
    rows = list(
        enumerate([" pad ", "", None, 'a,"b"', "two\nlines", "back\\slash", "é"])
    )
    df = create_inline_table(spark, rows, "n int, `the, text` string")
    assert_rows_equal(sink(df, str(tmp_path / "out %20")), rows)


def test_whole_file_sink_preserves_content_and_is_idempotent(spark, tmp_path):
    files = {
        "a/m1@x y": "a\r\nb",
        "a/m%20.gz": "é𝔷",
        "b/empty": "",
        "b/" + "n" * 255: "long",
    }
    df = create_inline_table(spark, list(files.items()), "path string, content string")
    for _ in range(2):
        sink_whole_files(df, str(tmp_path))
    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(p.relative_to(tmp_path)): p.read_bytes().decode() for p in output_files
    } == files


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/../../outside", None])
def test_whole_file_sink_rejects_paths_outside_root(spark, tmp_path, path):
    df = create_inline_table(spark, [(path, "x")], "path string, content string")
    with pytest.raises(PythonException, match="not a relative path"):
        sink_whole_files(df, str(tmp_path / "root"))
    assert not (tmp_path / "outside").exists()


def test_partition_sink_upserts_via_connection_factory(spark, tmp_path):
    connect = partial(sqlite3.connect, str(tmp_path / "test.db"), timeout=60)
    with closing(connect()) as connection:
        connection.execute("CREATE TABLE numbers (id PRIMARY KEY)")
        numbers_df = spark.range(250, numPartitions=4)
        for _ in range(2):
            sink_partitions(
                numbers_df, connect, "INSERT OR IGNORE INTO numbers VALUES (?)", 16
            )
        assert connection.execute(
            "SELECT count(*), sum(id) FROM numbers"
        ).fetchall() == [(250, sum(range(250)))]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, tmp_path):
    path = str(tmp_path / "test.db")

    class FailOnceConnection(sqlite3.Connection):
        def commit(self):
            self.execute("INSERT INTO attempts VALUES (1)")
            super().commit()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(
            "CREATE TABLE numbers (id PRIMARY KEY); CREATE TABLE attempts (n)"
        )
        connect = partial(sqlite3.connect, path, timeout=60, factory=FailOnceConnection)
        upsert_sql = "INSERT OR REPLACE INTO numbers VALUES (?)"
        sink_partitions(spark.range(30, numPartitions=3), connect, upsert_sql)
        counts_sql = (
            "SELECT (SELECT count(*) FROM numbers), (SELECT count(*) FROM attempts)"
        )
        assert connection.execute(counts_sql).fetchall() == [(30, 6)]


def test_failed_partition_is_rolled_back(spark, tmp_path):
    connect = partial(sqlite3.connect, str(tmp_path / "test.db"))
    batches = (
        create_inline_table(spark, [(1,), (2,), (1,)], "id int").toArrow().to_batches()
    )
    with closing(connect()) as connection:
        connection.execute("CREATE TABLE numbers (id PRIMARY KEY)")
        with pytest.raises(sqlite3.IntegrityError):
            execute_batches(
                connect, "INSERT INTO numbers VALUES (?)", batches, batch_size=1
            )
        assert connection.execute("SELECT count(*) FROM numbers").fetchall() == [(0,)]


@pytest.mark.parametrize(
    "open_table", [partial(KeyedTable, fan_in=2), partial(SqliteTable, shards=3)]
)
def test_upserts_are_order_independent_and_idempotent(spark, tmp_path, open_table):
    rng = random.Random(3)
    rows = [
        (rng.choice("abcdefgh"), n, rng.choice([None, "", "007", "é"]))
        for n in range(60)
    ]
    latest_by_key = {row[0]: row for row in rows}
    rng.shuffle(rows)
    batches = [
        create_inline_table(spark, rows[i : i + 20], RECORD_SCHEMA)
        for i in (0, 20, 40, 0, 60)
    ]

    def reopen_table():
        return open_table(
            spark, str(tmp_path / "t"), batches[0].schema, ["key"], ["version"]
        )

    assert_rows_equal(reopen_table().read(), [])
    for batch_df in batches:
        reopen_table().upsert(batch_df)
    assert_rows_equal(reopen_table().read(), latest_by_key.values())


def test_versioned_table_reads_latest_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(2))
    spark.range(5).write.parquet(str(tmp_path / "version-9"))
    assert_rows_equal(table.read(), [(0,), (1,)])

    table.replace(create_inline_table(spark, [("a", 1, None)], RECORD_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1, None)])
    assert_rows_equal(first_version_df, [(0,), (1,)])
    assert [folder[-9:] for folder in table.superseded_folders()] == [
        "version-1",
        "version-9",
    ]


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    initial_df = create_inline_table(spark, [("a", 1, "kept")], RECORD_SCHEMA)
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["key"], ["version"])
    table.upsert(initial_df)
    snapshot_df = table.read()
    uncommitted_df = create_inline_table(spark, [("a", 9, "unfinished")], RECORD_SCHEMA)
    uncommitted_df.write.parquet(str(tmp_path / "upserts-1-2"))
    table.upsert(create_inline_table(spark, [(None, 1, "added")], RECORD_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1, "kept"), (None, 1, "added")])
    assert_rows_equal(snapshot_df, [("a", 1, "kept")])


def test_keyed_table_compacts_upserts(spark, tmp_path):
    rows = [(key, 1, "x") for key in "abcdefg"]
    schema = create_inline_table(spark, [], RECORD_SCHEMA).schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"], fan_in=2)
    for row in rows:
        table.upsert(create_inline_table(spark, [row], RECORD_SCHEMA))
    active_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    superseded_dirs = {folder.split("/")[-1] for folder in table.superseded_folders()}
    assert active_dirs == {"upserts-1-4", "upserts-5-6", "upserts-7-7"}
    assert (
        superseded_dirs == {folder.name for folder in tmp_path.iterdir()} - active_dirs
    )
    assert_rows_equal(table.read(), rows)


def test_sqlite_table_preserves_shard_count_and_types(spark, tmp_path):
    # This timestamp falls in a daylight saving time gap in the test session's time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (n, dst_gap_time, date(2025, 1, 2), True, 0.1, 2**62, b"\x00")
        for n in range(40)
    ]
    rows.append((40, at(-30_000), None, None, None, None, None))
    df = create_inline_table(
        spark,
        rows,
        "`the key` int, `order` timestamp_ntz, day date, flag boolean, x double, n long, b binary",
    )
    for shards in (3, 7):
        table = SqliteTable(
            spark, str(tmp_path), df.schema, ["the key"], ["order"], shards
        )
        table.upsert(df)
    assert len(list(tmp_path.glob("*.db"))) == 3
    assert_rows_equal(table.read(), rows)


def test_declaring_key_parts_preserves_rows_and_shard_assignment(spark, tmp_path):
    def make_keyed_df(rows):
        df = create_inline_table(
            spark, rows, "acc long, day string, version int, value string"
        )
        return df.select(hash_key("acc", "day").alias("the key"), "*")

    initial = [(acc, "23", 2, "old") for acc in range(20)]
    updates = [(acc, "23", 3, None) for acc in range(2, 20)] + [
        (-1, "", 1, ""),
        (-1, " ", 1, "é"),
    ]
    # (12, "3") and (1, "23") concatenate to the same string, so their hash keys collide.
    late_row = (0, "23", 1, "late")
    colliding = [(12, "3", 5, "wins"), (1, "23", 4, "loses")]
    table_args = (
        spark,
        str(tmp_path),
        make_keyed_df([]).schema,
        ["the key"],
        ["version"],
        3,
    )
    SqliteTable(*table_args).upsert(make_keyed_df(initial))
    table = SqliteTable(*table_args, key_parts=["acc", "day"])
    for batch in ([], [*updates, *updates, late_row, *colliding], colliding[1:]):
        table.upsert(make_keyed_df(batch))
    assert_rows_equal(
        table.read(), make_keyed_df([initial[0], colliding[0], *updates]).collect()
    )
    with pytest.raises(PythonException, match="NOT NULL"):
        table.upsert(make_keyed_df([(None, "23", 9, "keyless")]))


def test_missing_shard_fails_reads_and_upserts(spark, tmp_path):
    df = create_inline_table(spark, [("a", 1, "x")], RECORD_SCHEMA)
    table = SqliteTable(spark, str(tmp_path), df.schema, ["key"], ["version"], shards=1)
    (tmp_path / "shard-00000.db").unlink()
    for action in (table.read().collect, partial(table.upsert, df)):
        with pytest.raises(PythonException, match="is lost"):
            action()


def test_sqlite_table_rejects_unsupported_types(spark, tmp_path):
    schema = create_inline_table(spark, [], "key int, codes array<int>").schema
    with pytest.raises(TypeError, match="'codes'"):
        SqliteTable(spark, str(tmp_path), schema, ["key"], ["key"])


def test_quarantine_sink_writes_each_row_to_exactly_one_partition(spark, tmp_path):
    valid_rows = [(1, "a", None), (2, "", None), (3, "x/../y", None)]
    invalid_rows = [(4, "a", "bad_value"), (5, "007", "required")]
    df = create_inline_table(
        spark, valid_rows + invalid_rows, "id int, dataset string, reason string"
    )
    assert_rows_equal(
        sink_with_quarantine(df, str(tmp_path / "out"), ["dataset"]), invalid_rows
    )
    accepted_dir = tmp_path / "out" / "verdict=accepted"
    assert_rows_equal(
        spark.read.parquet(str(accepted_dir)).select(*df.columns), valid_rows
    )
    assert_rows_equal(
        spark.read.parquet(str(accepted_dir / "by_dataset=a")), valid_rows[:1]
    )
