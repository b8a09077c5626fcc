"""Test that heavily duplicated rows are spread across blocks and every operator counts them all."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reshapekit.llm.common.blocks import BLOCK_BYTES, partition_into_blocks
from reshapekit.llm.common.words import split_words
from reshapekit.llm.dedup.jaccard_join import jaccard_components
from reshapekit.llm.dedup.spotsigs import SpotSigs
from reshapekit.llm.dedup.substrings import remove_duplicate_substrings
from reshapekit.llm.scoring.language_model import score_texts
from reshapekit.storage import Scratch
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokens

TEXT = random_text(random.Random(3), 400)
REPEATS = BLOCK_BYTES // len(TEXT.encode()) + 7


@pytest.fixture
def crowded(spark):
    """Return a skewed corpus where document 2 duplicates 1 and repeats beyond the block size."""
    rows = [(1, TEXT), *[(2, TEXT)] * REPEATS, (3, random_text(random.Random(4), 50))]
    return documents(spark, rows)


def test_distributes_duplicate_rows_across_blocks_without_loss(spark):
    rows = (
        [(1, "again " * 9)] * 3001 + [(None, "nameless")] * 2000 + [(None, None)] * 2000
    )
    rows += (
        [(2, "x" * 5000)] * 3
        + [(n, "copy") for n in range(500)]
        + make_edge_case_rows()
    )
    docs = documents(spark, rows).select("doc_id", "text")
    blocks = partition_into_blocks(docs, F.octet_length("text"), block_bytes=4096)

    def select_columns(block):
        return pa.table({name: block[name] for name in ("block", "doc_id", "text")})

    result = blocks.map(select_columns, "block int, doc_id long, text string").collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert max(Counter(row.block for row in result).values()) < 150


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(1, "one more")] * 300, []], ids=["odd", "none"]
)
def test_joins_stored_blocks_and_replies_without_shuffle(spark, rows):
    def hash_words(block):
        return split_words(block["text"]).hashes()

    def sum_word_counts(block, counts):
        word_indices = np.unique(hash_words(block), return_inverse=True)[1]
        sums = np.bincount(
            split_words(block["text"]).rows, counts[word_indices], len(block)
        )
        return pa.table({"doc_id": block["doc_id"], "sum": sums.astype(np.int64)})

    word_counts = Counter(word for _, text in rows for word in tokens(text))
    docs = documents(spark, rows).select("doc_id", "text")
    with Scratch(spark, "test") as scratch:
        blocks = partition_into_blocks(
            docs, F.octet_length("text"), block_bytes=4096
        ).store(scratch)
        replies = blocks.store_replies(blocks.count(hash_words), scratch)
        result = blocks.map(sum_word_counts, "doc_id long, sum long", replies)
        assert_rows_equal(
            result,
            [(n, sum(word_counts[word] for word in tokens(text))) for n, text in rows],
        )
        assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("group", [jaccard_components, SpotSigs().near_duplicates])
def test_groups_duplicate_rows_with_original_document(crowded, group):
    groups = group(crowded).toDF("doc_id", "size", "group")
    assert_rows_equal(
        groups.groupBy("doc_id", "group").count(),
        [(1, 1, 1), (2, 1, REPEATS), (3, 3, 1)],
    )


@pytest.mark.parametrize(
    ("least_id", "kept"), [(1, b""), (2, TEXT.encode())], ids=["cut", "kept"]
)
def test_substring_dedup_matches_earlier_documents_but_not_same_id(
    crowded, least_id, kept
):
    result = remove_duplicate_substrings(
        crowded.filter(F.col("doc_id") >= least_id)
    ).filter("doc_id = 2")
    assert_rows_equal(result.groupBy("kept").count(), [(kept, REPEATS)])


def test_trains_on_all_duplicate_rows_and_scores_them_equally(crowded):
    scored = score_texts(crowded, train=F.col("doc_id") == 2).filter("doc_id < 3")
    score_counts = scored.groupBy("train_tokens", "score").count().drop("score")
    assert_rows_equal(score_counts, [(401 * REPEATS, REPEATS + 1)])
