"""Tests for physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reshapekit.operators import header_drift, positional
from reshapekit.operators.aggregates import (
    latest_per_key,
    nest_pages,
    union_arrays_by_key,
)
from reshapekit.operators.csv_checks import check_csv_lines
from reshapekit.operators.hierarchy import lookups
from reshapekit.operators.history import build_scd2_history
from reshapekit.operators.joins import join_aggregate, set_difference
from reshapekit.operators.pivot import pivot_first
from reshapekit.operators.positional import (
    with_row_ids,
    with_row_ids_by_key,
    with_running_sums,
    with_previous_row,
)
from reshapekit.plans import all_jobs
from reshapekit.sinks import sqlite_table
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import (
    assert_rows_equal,
    at,
    make_descriptor_text,
    get_physical_plan,
    session_settings,
    write_archive,
)

ROW_COUNT = 60_000

# Simulate cluster-scale data: disable automatic broadcast joins and lower the skew threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    return lambda job: get_physical_plan(
        all_jobs()[job](spark, str(data_root / "sf0.001"))
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of ``id``, ``key`` and ``text`` where a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.md5(F.col("id").cast("string"))
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumns(
            {"key": key, "text": text}
        )


def splits_skewed_partition(df) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


@pytest.mark.parametrize(
    "job",
    [
        "all_usd_amounts",
        "bind_record_schema",
        "costs_to_decimal",
        "explode_place_paths",
        "flatten_json_deep",
        "flatten_json_one_level",
        "flatten_key_collisions",
        "load_csv_by_descriptor",
        "load_json_by_sample",
        "preview_top_rows",
        "unique_row_ids",
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "all_usd_amounts",
        "approx_key_cardinality",
        "discover_nested_keys",
        "flatten_json_one_level",
        "load_json_by_sample",
        "parse_version_arrays",
        "sample_schema_drift",
        "usd_totals_by_postcode",
    ],
)
def test_json_is_parsed_once_in_jvm(plan_of, job):
    plan = plan_of(job)
    assert plan.count("parseJson(") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("explode_place_paths", {"place_id", "place_path"}),
        ("approx_hot_accounts", {"acc", "ccy"}),
        ("hash_key_collisions", {"acc", "date_text"}),
        ("union_account_currencies", {"acc", "ccy", "posted_at", "posting_id"}),
        ("discover_nested_keys", {"raw_line"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, job, columns):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "job", ["all_usd_amounts", "flatten_json_deep", "flatten_json_one_level"]
)
def test_larger_input_does_not_add_shuffle(spark, data_root, job):
    assert "Exchange" not in get_physical_plan(
        all_jobs()[job](spark, str(data_root / "sf0.1"))
    )


def test_scd2_history_uses_one_sort_and_one_window_shuffle(skewed, monkeypatch):
    plans, materialize = [], positional.materialize

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(positional, "materialize", materialize_spy)
    history_df = build_scd2_history(skewed, ["key"], ["id"])
    history_df.collect()
    plans.append(get_physical_plan(history_df).partition("Initial Plan")[0])
    assert "".join(plans).count("rangepartitioning") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(key#\w+, _range", plans[-1])) == 1
    )


def test_upsert_does_not_shuffle_surrogate_keys(spark, tmp_path, monkeypatch):
    plans = []
    for_each_partition = sqlite_table.for_each_partition

    def for_each_partition_spy(df, action):
        plans.append(get_physical_plan(df))
        for_each_partition(df, action)

    monkeypatch.setattr(sqlite_table, "for_each_partition", for_each_partition_spy)
    natural_keys = [(7, "14"), (None, "14"), (7, ""), (7, None), (7, "14"), (71, "4")]
    rows = [
        (n, acc, None, day, None, 0.0, [], at(n))
        for n, (acc, day) in enumerate(natural_keys)
    ]
    archive = write_archive(spark, tmp_path, postings=rows * 2)
    result_df = all_jobs()["stream_hash_key_upsert"](spark, archive, shards=2)
    assert_rows_equal(
        result_df.select("posting_id", "acc", "date_text"), [(2, 7, ""), (5, 71, "4")]
    )

    post_shuffle, shard_exchange, pre_shuffle = re.split(
        r"(Exchange .*)", plans[-1], maxsplit=1
    )
    assert (
        "sha2(" in post_shuffle
        and "sha2(" in shard_exchange
        and "sha2(" not in pre_shuffle
    )
    assert re.search(r"Exchange .*\n.*partial_max_by", pre_shuffle)
    assert re.search(r"concat\(.* AS db_id", pre_shuffle)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "LessThan(posted_at" in plan_of("set_difference_by_period")
    assert "GreaterThanOrEqual(credit,65536)" in plan_of("expand_credit_ranges")


def test_lines_are_sampled_before_parsing(plan_of):
    plan = plan_of("sampled_key_discovery")
    assert plan.index("parseJson(") < plan.index("Sample")


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: latest_per_key(df, ["key"], ["id"]),
        lambda df: union_arrays_by_key(
            df.withColumn("a", F.array("text")), ["key"], "a"
        ),
        lambda df: pivot_first(df, ["key"], "text", "text", "id", values=["x"]),
        lambda df: set_difference(df, df, ["key"]),
    ],
)
def test_partial_aggregation_runs_before_shuffle(skewed, operator):
    lines = get_physical_plan(operator(skewed)).splitlines()
    exchange_inputs = [
        lines[i + 1]
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning" in line
    ]
    assert exchange_inputs and all("Aggregate" in line for line in exchange_inputs)


@pytest.mark.parametrize(
    "operator", [lookups.parent_lookup, lookups.path_ancestors, lookups.audit_hierarchy]
)
def test_skewed_parent_partition_is_split(skewed, operator):
    path = F.concat(F.lit("/"), "key")
    nodes_df = skewed.select("id", "key", "text", path, F.lit(1))
    assert splits_skewed_partition(
        operator(nodes_df.toDF("id", "parent_id", "name", "path", "depth"))
    )


def test_skewed_dataset_partition_is_split(spark, skewed):
    lines_df = skewed.select(F.col("key").cast("string"), "text").toDF(
        "dataset", "raw_line"
    )
    descriptor_rows = [("0", make_descriptor_text(n="integer"))]
    descriptors_df = create_inline_table(
        spark, descriptor_rows, "dataset string, schema_text string"
    )
    assert splits_skewed_partition(check_csv_lines(lines_df, descriptors_df))


def test_skewed_header_partition_is_split(spark, skewed):
    files_df = skewed.select("text", F.col("key").cast("string")).toDF(
        "file_id", "header_line"
    )
    schemas_df = create_inline_table(
        spark, [("zero", "0 int")], "dataset string, schema_text string"
    )
    assert splits_skewed_partition(
        header_drift.match_best_schemas(files_df, schemas_df)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_row_ids_by_key(df, "n", ["key"], ["id"]),
        lambda df: with_running_sums(df, ["key"], ["id"], total=F.col("id")),
        lambda df: with_previous_row(df, ["key"], ["id"], ["text"], block_rows=100),
        lambda df: build_scd2_history(df, ["key"], ["id"]),
        lambda df: nest_pages(df, "rows", ["text"], ["key"], ["id"], page_size=10),
    ],
)
def test_single_key_input_is_processed_in_parallel(skewed, operator):
    result_df = operator(skewed.withColumn("key", F.lit(0))).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in result_df.collect())
    assert max(rows_per_task.values()) < rows_per_task.total() / 5


def test_join_aggregate_broadcasts_small_aggregate(spark):
    df = spark.range(50_000_000).withColumn("key", F.col("id") > 0)
    plan = get_physical_plan(join_aggregate(df, df.groupBy("key").count(), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_duplicate_sort_keys_are_distributed_across_tasks(spark, skewed):
    numbered_df = with_row_ids(skewed.select("key"), "n", ["key"])
    task_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("key = 0").agg(
        F.count_distinct("n"), F.max("n")
    ).first() == (
        ROW_COUNT // 3,
        ROW_COUNT // 3 - 1,
    )
