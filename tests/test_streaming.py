import os
import time
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reshapekit.plans import devices, exports, messages, postings
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.sqlite_table import SqliteTable
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.streaming import sources
from reshapekit.streaming.backfill import split_into_time_batches
from reshapekit.streaming.dedup import deduplicate_stream
from reshapekit.streaming.sources import stream_text_dirs
from reshapekit.streaming.streams import AppendingStream, UpsertingStream
from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    write_archive,
    write_file,
)

FILES_SCHEMA = "file_path string, file_text string, modified_at timestamp_ntz"
LEDGER_SCHEMA = "posting_id bigint, acc bigint, date_text string, credit int, posted_at timestamp_ntz"


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for ingest functions.

    Each function appends rows to the landing directory, resumes the stream from its checkpoint
    as a new process would, and returns the stream's output.
    """
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")

    def ingest_batch(make_stream, schema, rows):
        create_inline_table(spark, rows, schema).write.parquet(
            landing_dir, mode="append"
        )
        stream = make_stream(spark, landing_dir, output_dir)
        stream.catch_up()
        return stream.read()

    return lambda make_stream, schema: partial(ingest_batch, make_stream, schema)


@contextmanager
def crash_after_upsert(table_class):
    original_upsert = table_class.upsert

    def upsert_and_crash(table, df):
        original_upsert(table, df)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_class, "upsert", upsert_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def test_restart_reads_only_unprocessed_files_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "in"

    def catch_up():
        stream = messages.follow_text(
            spark, str(input_dir), str(tmp_path / "out"), ["a", "more/*"]
        )
        stream.catch_up()
        return stream.read()

    write_file(input_dir / "a" / "m1@x %41+", " one \r\n\rthree\n")
    write_file(input_dir / "more" / "b +%20=1" / "m2", "same")
    write_file(input_dir / "a" / "empty", "")
    initial_rows = [("a", " one "), ("a", ""), ("a", "three"), ("b +%20=1", "same")]
    assert_rows_equal(catch_up(), initial_rows)

    os.utime(write_file(input_dir / "more" / "later" / "m3", "same"), (1, 1))
    assert_rows_equal(catch_up(), [*initial_rows, ("later", "same")])
    assert_rows_equal(catch_up(), [*initial_rows, ("later", "same")])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_file(input_dir / "m1", "early")
    stream = AppendingStream(
        stream_text_dirs(spark, [str(input_dir)]), str(tmp_path / "out")
    )
    query = stream.start()
    try:
        query.processAllAvailable()
        os.rename(write_file(tmp_path / "m2", "late"), input_dir / "m2")
        deadline = time.monotonic() + 60
        while stream.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(stream.read(), [("in", "early"), ("in", "late")])


def test_backlog_is_fully_processed_in_batches_limited_by_bytes(spark, tmp_path):
    for i in range(3):
        write_file(tmp_path / "in" / f"m{i}", "ten bytes.")
    lines_df = stream_text_dirs(spark, [str(tmp_path / "in")], maxBytesPerTrigger=10)
    stream = AppendingStream(lines_df, str(tmp_path / "out"))
    query = stream.start(interval=None)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert stream.read().count() == 3


def test_backlog_is_fully_processed_in_batches_limited_by_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sources, "_BATCH_TEXT_FILES", 2)
    for i in range(5):
        write_file(tmp_path / "in" / "a" / f"m{i}", str(i))
    stream = messages.follow_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    query = stream.start(interval=None)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 1]
    assert_rows_equal(stream.read(), [("a", str(i)) for i in range(5)])


@pytest.mark.parametrize("folders", [1, 50])
def test_mounted_files_do_not_trigger_file_listing_job(spark, tmp_path, folders):
    rows = [(f"box{i % folders}", str(i)) for i in range(50)]
    for folder, line in rows:
        write_file(tmp_path / "in" / folder / f"m{line}", line)
    stream = messages.follow_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    query = stream.start(interval=None)
    query.awaitTermination()
    assert_rows_equal(stream.read(), rows)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    )


def test_late_files_are_counted_without_overwriting_newer_records(feed):
    ingest = feed(messages.follow_file_records, FILES_SCHEMA)
    initial_rows = [("a/1@x", "h:tied:c", at(90)), ("a/2@x", "h:newest:c", at(90))]
    assert_rows_equal(ingest(initial_rows), [("x", 2, at(90), "newest")])
    late_rows = [
        ("a/3@x@", "h:old:c", at(1)),
        ("a/4@y", "h:m:c", at(1)),
        ("a/5@y", "::", at(2)),
    ]
    assert_rows_equal(
        ingest(late_rows), [("x", 3, at(90), "newest"), ("y", 2, at(2), None)]
    )


def test_crash_after_batch_write_does_not_double_count(feed):
    ingest = feed(messages.follow_line_counts, FILES_SCHEMA)
    one_second = 1 / 86_400
    ingest([("a/1", "x\ny", at(0)), ("a/2", "", at(100))])
    with crash_after_upsert(KeyedTable):
        ingest([("a/3", "z\n", at(4.999 * one_second))])
    assert_rows_equal(
        ingest([("a/4", "w", at(5 * one_second))]),
        [("a", at(0), 2, 3), ("a", at(5 * one_second), 1, 1), ("a", at(100), 1, 0)],
    )


def test_currencies_accumulate_across_restarts(feed):
    schema = "acc bigint, ccy array<string>, posted_at timestamp_ntz"
    ingest = feed(postings.follow_currencies, schema)
    ingest([(None, ["b", None], at(50)), (1, None, at(2))])
    assert_rows_equal(
        ingest([(None, ["b", "", "B"], at(1))]),
        [(None, ["", "B", "b"], at(50)), (1, [], at(2))],
    )


def test_late_record_updates_first_seen(feed):
    ingest = feed(
        devices.follow_key_registry, "raw_line string, received_at timestamp_ntz"
    )
    ingest([('{"key2": 1, "key3": {"k": null}}', at(50))])
    assert_rows_equal(
        ingest([('{"key3": {"k": 1}}', at(1))]), [(None, "k", 2, at(1), at(50))]
    )


def test_alerts_are_not_duplicated_after_restart(spark, feed, tmp_path):
    archive_dir = write_archive(
        spark, tmp_path, schema_files=[("stock", "ddl", "id int, shelf int")]
    )
    make_stream = partial(exports.follow_drift_alerts, data_dir=archive_dir)
    ingest = feed(make_stream, "file_id bigint, dataset string, header_line string")
    ingest([(1, "stock", "id"), (2, "stock", "shelf,id,more")])
    assert_rows_equal(
        ingest([(3, None, "id")]),
        [(1, "stock", "missing_columns", ["shelf"]), (3, None, "unknown_dataset", [])],
    )


@pytest.mark.parametrize("thin", [False, True])
def test_deduplicates_across_restarts(spark, feed, thin):
    ingest = feed(partial(postings.follow_new_postings, thin=thin), LEDGER_SCHEMA)
    old = (1, None, None, None, at(1))
    new = (2, 7, "x", 0, at(170))
    late = (3, 7, "x", 0, at(1))
    ingest([old] * 5000 + [new])
    assert_rows_equal(ingest([old, late, late]), [old, new, late])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_avoids_python_udfs_by_default(spark):
    assert "Arrow" not in get_physical_plan(deduplicate_stream(spark.range(3), ["id"]))


def test_state_store_uses_requested_partition_count(spark, tmp_path):
    create_inline_table(spark, [(1, 7, "x", 0, at(1))], LEDGER_SCHEMA).write.parquet(
        str(tmp_path / "in")
    )
    stream = postings.follow_new_postings(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    stream.catch_up(state_partitions=3)
    assert len(list(tmp_path.glob("out/_checkpoint/state/0/[0-9]*"))) == 3


def test_running_stream_does_not_modify_session_conf(spark, tmp_path):
    write_file(tmp_path / "in" / "m1", "line")
    original_conf = spark.conf.getAll
    observed_confs = []
    spy_table = SimpleNamespace(
        upsert=lambda _: observed_confs.append(spark.conf.getAll)
    )
    lines_df = stream_text_dirs(spark, [str(tmp_path / "in")])
    UpsertingStream(lines_df, str(tmp_path / "out"), spy_table).catch_up(
        state_partitions=3
    )
    assert observed_confs == [original_conf]


def test_database_can_be_stored_separately_from_checkpoint(feed, tmp_path):
    make_stream = partial(
        postings.follow_database_keys, database=str(tmp_path / "db"), shards=2
    )
    assert feed(make_stream, LEDGER_SCHEMA)([(1, 7, "a", 1, at(9))]).count() == 1
    assert [path.parent.name for path in tmp_path.rglob("*.db")] == ["db", "db"]


def test_late_and_replayed_rows_do_not_overwrite_newer_database_rows(feed):
    ingest = feed(postings.follow_database_keys, LEDGER_SCHEMA)
    retained = (1, 7, "a", 1, at(9))
    updated = (4, 7, "b", None, at(9))
    with crash_after_upsert(SqliteTable):
        ingest([retained, (2, 7, "b", 1, at(1))])
    assert_rows_equal(
        ingest([(3, 7, "a", 2, at(1)), updated]).drop("db_id"), [retained, updated]
    )


@pytest.mark.parametrize("days", [[], [None], [3, 3], [None, 0, 1, 2, 2, 3, 67.1]])
@pytest.mark.parametrize("waves", [1, 3])
def test_time_batches_contain_each_row_exactly_once(spark, days, waves):
    rows = [(n, None if day is None else at(day)) for n, day in enumerate(days)]
    batches = split_into_time_batches(
        create_inline_table(spark, rows, "n int, time timestamp_ntz"), "time", waves
    )
    row_ids = [
        row.n for batch_df in batches for row in batch_df.select(F.col("n")).collect()
    ]
    assert sorted(row_ids) == list(range(len(days)))
