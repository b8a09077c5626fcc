from types import SimpleNamespace

import pytest

from reshapekit import storage
from reshapekit.session import get_parallelism, temporary_conf_defaults
from reshapekit.task_files import to_local_path
from tests.helpers import assert_rows_equal, get_physical_plan, session_settings


def make_session_without_shared_storage(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_tables_are_stored_under_checkpoint_root(spark):
    root = storage.qualify_path(spark, storage.get_checkpoint_root(spark))
    files = storage.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        to_local_path(file).startswith(to_local_path(root)) for file in files
    )
    assert storage.working_folder(spark, "x") != storage.working_folder(spark, "x")


def test_configured_checkpoint_dir_is_used_unchanged():
    session = make_session_without_shared_storage("yarn")
    session.conf[storage.CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    assert storage.get_checkpoint_root(session) == "hdfs:///shared"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_root(make_session_without_shared_storage("yarn"))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_session_without_shared_storage("local[2]")
    assert (
        storage.get_checkpoint_root(session)
        == storage.get_checkpoint_root(session)
        is not None
    )


def test_small_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "a b" / "note.txt")
    with pytest.raises(FileNotFoundError):
        storage.read_small_file(spark, path)
    storage.write_small_file(spark, path, "é𝔷\r\n")
    assert storage.read_small_file(spark, path) == "é𝔷\r\n"
    assert list(storage.iter_visible_names(spark, str(tmp_path / "a b"))) == [
        "note.txt"
    ]


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with pytest.raises(OSError), storage.Scratch(spark, "test") as scratch:
        scratch_df = scratch.store(spark.range(3))
        materialized_df = storage.materialize(scratch_df, "numbers")
        raise OSError("the step failed")
    assert not any(storage.exists(spark, file) for file in scratch_df.inputFiles())
    assert materialized_df.count() == 3


def test_bucketed_table_aggregates_without_shuffle_and_is_cleaned_up(spark):
    tables_before = spark.catalog.listTables()
    with (
        session_settings(spark, {"spark.sql.sources.bucketing.maxBuckets": "4"}),
        storage.Scratch(spark, "test") as scratch,
    ):
        df = scratch.store_bucketed(
            spark.range(9).selectExpr("nullif(id % 3, 0) key"), "key", 5
        )
        counts_df = df.groupBy("key").count()
        assert_rows_equal(counts_df, [(None, 3), (1, 3), (2, 3)])
        assert "Exchange" not in get_physical_plan(counts_df)
        assert spark.catalog.listTables() == tables_before
    assert not any(storage.exists(spark, file) for file in df.inputFiles())


def test_temporary_conf_defaults_do_not_override_explicit_settings(spark):
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.minPartitionNum"
    with session_settings(spark, {explicit_key: "1"}):
        with temporary_conf_defaults(spark, {explicit_key: "2", unset_key: "3"}):
            assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
                "1",
                "3",
            )
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
            "1",
            None,
        )


@pytest.mark.parametrize(("grows", "expected"), [("false", 2), ("true", 200)])
def test_parallelism_accounts_for_dynamic_allocation(grows, expected):
    conf = {
        "spark.dynamicAllocation.enabled": grows,
        "spark.sql.shuffle.partitions": "200",
    }
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(defaultParallelism=2)
    )
    assert get_parallelism(session) == expected
