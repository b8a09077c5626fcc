"""Test that operators that materialize or count intermediate rows stay correct after task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reshapekit.operators.hierarchy.rollup import subtree_sums
from reshapekit.operators.positional import with_row_ids
from reshapekit.sinks.files import sink_csv_single, sink_whole_files
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.quarantine import sink_with_quarantine
from reshapekit.sources.whole_files import scan_whole_text
from reshapekit.storage import materialize_with_metrics
from tests.helpers import assert_rows_equal

NUMBERS = range(15)


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of ``NUMBERS`` whose tasks emit their rows, then fail on the first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(len(NUMBERS), numPartitions=3).mapInArrow(fail_once, "id bigint")


def test_materialize_metrics_do_not_double_count_rows(flaky):
    materialized_df, metrics = materialize_with_metrics(
        flaky, "numbers", rows=F.count("*")
    )
    assert metrics["rows"] == materialized_df.count() == len(NUMBERS)


def test_dense_ids_have_no_gaps(flaky):
    assert_rows_equal(with_row_ids(flaky, "n", ["id"]), [(n, n) for n in NUMBERS])


def test_subtree_sums(flaky):
    chain_df = flaky.withColumns({"parent_id": F.col("id") + 1, "one": F.lit(1)})
    assert_rows_equal(subtree_sums(chain_df, ["one"]), [(n, n + 1) for n in NUMBERS])


def test_sinks_write_each_row_exactly_once(spark, flaky, tmp_path):
    expected = [(n,) for n in NUMBERS]
    assert_rows_equal(sink_csv_single(flaky, str(tmp_path / "csv")), expected)

    invalid_df = flaky.withColumn("reason", F.lit("bad"))
    assert_rows_equal(
        sink_with_quarantine(invalid_df, str(tmp_path / "checked")).select("id"),
        expected,
    )

    table = KeyedTable(
        spark, str(tmp_path / "keyed"), invalid_df.schema, ["id"], ["reason"]
    )
    table.upsert(invalid_df)
    assert_rows_equal(table.read().select("id"), expected)

    text = F.col("id").cast("string")
    sink_whole_files(
        flaky.withColumns({"path": text, "content": text}), str(tmp_path / "files")
    )
    files_df = scan_whole_text(spark, str(tmp_path / "files"))
    assert_rows_equal(files_df, [(str(n), str(n)) for n in NUMBERS])
