"""Check approximate and nondeterministic jobs against their error bounds and invariants."""

import hashlib
import json
import logging
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reshapekit.functions.money import USD_PATTERN
from reshapekit.operators.json_keys import json_key_cardinality
from reshapekit.operators.sketches import approx_quantiles, find_heavy_hitters
from reshapekit.operators.text_classifier import TextClassifier
from reshapekit.plans import devices, messages, people, places, postings
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, session_settings


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def archive(data_root, request) -> str:
    return str(data_root / request.param)


def read_rows(archive: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{archive}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[arrow_table[name].to_pylist() for name in columns]))


def read_json_documents(archive: str, table_name: str):
    for (line,) in read_rows(archive, table_name, "raw_line"):
        try:
            yield json.loads(line)
        except ValueError:
            continue


def collect_nested_values(archive: str) -> dict[str, list]:
    values_by_key = defaultdict(list)
    for document in read_json_documents(archive, "json_lines"):
        if isinstance(document.get("key3"), dict):
            for key, value in document["key3"].items():
                values_by_key[key].append(value)
    return values_by_key


def test_key_cardinality_is_within_five_percent(spark, archive):
    strings_by_key = {
        key: strings
        for key, values in collect_nested_values(archive).items()
        if (strings := [value for value in values if isinstance(value, str)])
    }
    result = devices.approx_key_cardinality(spark, archive).collect()
    assert {row.field: row.n_values for row in result} == {
        k: len(v) for k, v in strings_by_key.items()
    }
    for row in result:
        exact_distinct = len(set(strings_by_key[row.field]))
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_key_cardinality_beyond_sketch_capacity(spark):
    lines_df = spark.range(300_000).select(
        F.format_string('{"k": "%d"}', "id").alias("line")
    )
    estimate = json_key_cardinality(lines_df, "line", []).first().approx_distinct
    assert estimate == pytest.approx(300_000, rel=0.02)


def test_sampled_keys_exist_in_source_and_include_frequent_keys(spark, archive):
    exact_counts = {
        key: len(values) for key, values in collect_nested_values(archive).items()
    }
    estimates = dict(devices.sampled_key_discovery(spark, archive).collect())
    assert (
        {key for key, count in exact_counts.items() if count >= 200}
        <= estimates.keys()
        <= exact_counts.keys()
    )
    for key, estimate in estimates.items():
        assert estimate % 10 == 0
        assert abs(estimate - exact_counts[key]) <= 30 + 15 * math.sqrt(
            exact_counts[key]
        )


def test_quantiles_are_input_values_within_rank_error(spark, archive):
    raw_amounts = [
        match[0].removeprefix("USD ").replace(",", "")
        for person in read_json_documents(archive, "person_lines")
        for match in re.finditer(USD_PATTERN, person.get("price") or "", re.ASCII)
    ]
    amounts = sorted(
        float(text) for text in raw_amounts if re.fullmatch(r"\d+(\.\d+)?", text)
    )
    result = people.approx_usd_quantiles(spark, archive).collect()
    assert [row.pct for row in result] == [1, 25, 50, 75, 95, 99]
    for pct, count, amount in result:
        assert count == len(amounts) and amount in amounts
        assert 100 * bisect_left(amounts, amount) / count <= pct + 0.2
        assert 100 * bisect_right(amounts, amount) / count >= pct - 0.2


def test_hot_account_estimates_are_within_error_bounds(spark, archive):
    weights = Counter()
    for account, currencies in read_rows(archive, "postings", "acc", "ccy"):
        weights[account] += len(currencies or [])
    total = weights.total()
    estimates = dict(postings.approx_hot_accounts(spark, archive).collect())
    assert {
        account for account, weight in weights.items() if weight >= total / 100
    } <= estimates.keys()
    for account, estimate in estimates.items():
        assert weights[account] >= total / 200
        assert abs(estimate - weights[account]) <= total / 400


def test_heavy_hitters_in_skewed_data_include_null_key(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 330, None)
        .when(bucket < 340, -1)
        .when(bucket < 345, -2)
        .otherwise(F.col("id"))
    )
    keys_df = spark.range(500_000).select(key.alias("key"))
    estimates = dict(
        find_heavy_hitters(keys_df, "key", min_share=0.01, error_share=0.002).collect()
    )
    assert estimates == pytest.approx({None: 165_000, -1: 5_000}, abs=1_000)


def test_sketches_at_capacity_merge_with_mostly_empty_partitions(spark):
    df = spark.range(1_000_000, numPartitions=3)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        quantiles = approx_quantiles(df, "id", [1, 50]).collect()
        capped_df = df.select(F.least("id", F.lit(900_000)).alias("key"))
        heavy_hitters = find_heavy_hitters(
            capped_df, "key", min_share=0.01, error_share=0.002
        ).collect()
    assert [row.value for row in quantiles] == pytest.approx(
        [10_000, 500_000], abs=2_000
    )
    assert dict(heavy_hitters) == pytest.approx({900_000: 100_000}, abs=2_000)


def test_row_ids_are_unique_and_rows_unchanged(spark, archive):
    result_df = postings.unique_row_ids(spark, archive)
    source_rows = read_rows(archive, "postings", "posting_id", "acc", "date_text")
    assert result_df.filter("row_id >= 0").select("row_id").distinct().count() == len(
        source_rows
    )
    assert_rows_equal(result_df.drop("row_id"), source_rows)


def test_classifier_beats_majority_class_baseline_on_test_split(spark, archive, caplog):
    topics = dict(read_rows(archive, "text_files", "file_path", "topic"))
    with caplog.at_level(logging.INFO, "reshapekit"):
        result = messages.classify_file_messages(spark, archive).collect()
    assert sorted(row.file_path for row in result) == sorted(topics)
    for path, split, predicted in result:
        is_held_out = hashlib.sha256(path.encode()).hexdigest() < "4"
        assert split == (
            "unlabelled" if topics[path] is None else "test" if is_held_out else "train"
        )
        assert predicted is not None

    test_pairs = [
        (topics[path], predicted)
        for path, split, predicted in result
        if split == "test"
    ]
    n_errors = sum(topic != predicted for topic, predicted in test_pairs)
    n_baseline_errors = len(test_pairs) - max(
        Counter(topic for topic, _ in test_pairs).values()
    )
    assert n_errors <= n_baseline_errors * 2 / 3
    assert f"{1 - n_errors / len(test_pairs):.3f}" in caplog.text


def test_classifier_labels_empty_and_unseen_texts(spark):
    # Synthetic messages.
    examples = [
        ("Late parcel", "ship"),
        ("lost parcel", "ship"),
        ("bad bill", ""),
        ("bill", None),
    ]
    train_df = create_inline_table(spark, examples, "text string, topic string")
    expected = [("x " * 5000 + "BILL", ""), ("", "ship"), (None, "ship")]
    test_df = create_inline_table(
        spark, [(text,) for text, _ in expected], "text string"
    )
    classifier = TextClassifier.train(train_df, "text", "topic")
    assert_rows_equal(classifier.predict(test_df, "text", "topic"), expected)
    unseen_df = classifier.predict(
        create_inline_table(spark, [("zzz",)], "text string"), "text", "topic"
    )
    assert unseen_df.first().topic in ("ship", "")

    untrained = TextClassifier.train(train_df.filter("topic IS NULL"), "text", "topic")
    assert_rows_equal(
        untrained.predict(test_df, "text", "topic"),
        [(text, None) for text, _ in expected],
    )


def test_classifier_learns_hundreds_of_labels(spark):
    examples = [(f"word{i}", f"topic {i}") for i in range(300)]
    train_df = create_inline_table(spark, examples, "text string, topic string")
    predictions_df = TextClassifier.train(train_df, "text", "topic", 2**13).predict(
        train_df, "text", "guess"
    )
    assert predictions_df.filter("guess = topic").count() > 280


def test_exported_trees_contain_each_place_once(spark, archive, tmp_path):
    def iter_places(node):
        if not node.get("continued"):
            yield node["id"], node["name"]
        for child in node["children"]:
            yield from iter_places(child)

    output_dir = tmp_path / "trees"
    result_df = places.export_nested_trees(
        spark, archive, str(output_dir), page_size=200
    )
    lines = [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert_rows_equal(result_df.select("document"), [(line,) for line in lines])
    exported = [place for line in lines for place in iter_places(json.loads(line))]
    assert sorted(exported) == sorted(
        read_rows(archive, "places", "place_id", "place_name")
    )
