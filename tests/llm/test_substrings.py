import math
import random
import re

import numpy as np
import pytest

from reshapekit.llm.dedup.deep_shallow import sort_suffixes
from reshapekit.llm.dedup.substrings import remove_duplicate_substrings
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)


def remove_duplicate_substrings_reference(
    rows: list[tuple], length: int
) -> list[tuple]:
    encoded = [
        (n, math.inf if n is None else n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(encoded, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    result = []
    for doc_id, rank, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append((doc_id, len(data), spans, deduped))
    return result


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(7)
    passages = [random_text(rng, rng.randint(3, 25)) for _ in range(12)]
    texts = [
        "".join(
            rng.choice([random_text(rng, 4), rng.choice(passages)])
            for _ in range(rng.randint(0, 6))
        )
        for _ in range(300)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:40]] + [
        texts[1]
    ] * 150
    texts += ["x" * size for size in (49, 50, 51, 50, 400)]
    texts += ["\x00" * 90, "\x00" * 70 + "\x01"] * 2
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("depth", [1, 8, 16, 17, 50, 200])
@pytest.mark.parametrize("seed", range(3))
def test_sorts_suffixes_in_lexicographic_byte_order(depth, seed):
    rng = random.Random(seed)
    chunks = [rng.randbytes(rng.randint(1, 70)) for _ in range(20)] + [
        b"\x00" * 90,
        b"\xffa" * 60,
    ]
    data = b"".join(rng.choices(chunks, k=200))
    positions = np.array(rng.sample(range(len(data) - depth + 1), len(data) - depth))
    order, tied = sort_suffixes(np.frombuffer(data, np.uint8), positions, depth)
    prefixes = [data[start : start + depth] for start in positions[order]]
    assert sorted(order) == list(range(len(positions)))
    assert prefixes == sorted(prefixes)
    assert tied.tolist() == [a == b for a, b in zip([None, *prefixes], prefixes)]


@pytest.mark.parametrize(("length", "crowd"), [(50, 8192), (50, 3), (8, 40), (100, 1)])
def test_substring_deduplication_matches_brute_force(spark, length, crowd):
    rows = make_repetitive_rows() + make_edge_case_rows()
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), length, crowd),
        remove_duplicate_substrings_reference(rows, length),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a" * 30), (2, "a" * 30), (3, "a" * 60)]]
)
def test_removes_nothing_when_no_duplicate_reaches_min_length(spark, rows):
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)),
        remove_duplicate_substrings_reference(rows, 50),
    )


def test_all_three_steps_reuse_one_document_shuffle(spark, data_root):
    result = remove_duplicate_substrings(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    result.collect()
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
