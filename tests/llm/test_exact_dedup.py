import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reshapekit.llm.dedup.exact import DigestIndex
from reshapekit.operators.ranges import DEFAULT_CHUNK_SIZE
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows


def test_keeps_largest_id_per_text(spark, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(None, "nameless"), (None, "nameless")]
        + [(n, "hot") for n in range(500)]
    )
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        ids_by_digest[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]
    index = DigestIndex(spark, str(tmp_path / "it's here"))
    assert_rows_equal(index.add(documents(spark, rows)), expected)


def test_returns_one_result_per_row_when_duplicates_exceed_chunk_size(spark, tmp_path):
    docs = spark.range(2 * DEFAULT_CHUNK_SIZE + 1).select(
        F.lit(1).alias("doc_id"), F.lit("a").alias("text")
    )
    result = DigestIndex(spark, str(tmp_path)).add(docs)
    assert_rows_equal(
        result.groupBy("kept").count(), [(True, 1), (False, 2 * DEFAULT_CHUNK_SIZE)]
    )


def test_incremental_batches_add_only_new_texts_and_are_idempotent(spark, tmp_path):
    def deduplicate_batch(rows):
        return DigestIndex(spark, str(tmp_path), 3).deduplicate(documents(spark, rows))

    assert deduplicate_batch([]).count() == 0
    assert deduplicate_batch([(1, "a"), (2, None)]).count() == 2
    for _ in range(2):
        result = deduplicate_batch(
            [(7, "a"), (8, ""), (9, "b"), (9, "b"), (3, "b"), (None, "c")]
        )
        assert_rows_equal(result, documents(spark, [(9, "b"), (None, "c")]).collect())
    index_df = DigestIndex(spark, str(tmp_path)).read()
    assert_rows_equal(index_df.select("keep_id"), [(1,), (2,), (9,), (None,)])
    assert not spark.catalog.listTables(pattern="digest_index*")
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(tmp_path), 4)


def test_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.add(documents(spark, [(n, str(n)) for n in range(200)]))
    plan = get_physical_plan(
        index.unseen(spark.range(9).select(F.unhex("id").alias("digest")))
    )
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    for file in index.read().inputFiles():
        digests = [row.digest for row in spark.read.parquet(file).collect()]
        assert digests == sorted(digests)


def test_absorb_compacts_old_index_into_one_file_per_bucket(spark, tmp_path):
    old_index = DigestIndex(spark, str(tmp_path / "old"), 2)
    for first_id in (0, 100, 200):
        old_index.add(
            documents(spark, [(n, str(n)) for n in range(first_id, first_id + 100)])
        )
    new_index = DigestIndex(spark, str(tmp_path / "new"), 5)
    for _ in range(2):
        new_index.absorb(old_index)
        assert_rows_equal(new_index.read(), old_index.read().collect())
    assert (
        len(old_index.read().inputFiles()) == 6
        and len(new_index.read().inputFiles()) == 5
    )
    result = new_index.add(documents(spark, [(900, "7"), (901, "fresh")]))
    assert_rows_equal(result.select("doc_id", "keep_id"), [(900, 7), (901, 901)])

    old_index.add(documents(spark, [(902, "fresh")]))
    new_index.absorb(old_index)
    assert_rows_equal(
        new_index.read().filter("keep_id >= 900").select("keep_id"), [(901,)]
    )
