import random
import re
import string
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reshapekit.llm.common.blocks import Blocks
from reshapekit.llm.dedup import components, spotsigs
from reshapekit.llm.dedup.components import find_component_roots
from reshapekit.llm.dedup.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
    shingle_sets,
)
from reshapekit.llm.dedup.set_join import rank_sets
from reshapekit.llm.dedup.spotsigs import (
    SpotSigs,
    length_partitions,
    fingerprint_similarity,
)
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.storage import Scratch
from tests.helpers import assert_rows_equal, get_physical_plan, session_settings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    find_connected_components,
    make_edge_case_rows,
    random_text,
    similar_pairs,
    tokens,
)
from tests.test_plans import LARGE_TABLE_CONF


def make_near_duplicate_documents() -> list[tuple[int, str]]:
    """Build edit chains at varied text lengths, a large cluster, and texts with a shared footer."""
    rng = random.Random(3)
    texts = []
    for length in [1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 22, 26, 30, 34, 45, 80, 300] * 2:
        texts.append(random_text(rng, length))
        for _ in range(5):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(0, 1 + length // 40))
            )
    original = random_text(rng, 90)
    footer = random_text(rng, 40)
    texts += [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(450)]
    texts += [f"{random_text(rng, rng.randint(0, 12))} {footer}" for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text: str | None, width: int) -> set:
    words = tokens(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def spot_signatures(text: str | None, chain_length: int = 2, distance: int = 1) -> set:
    words = tokens(re.sub(f"[{re.escape(string.punctuation)}]", " ", text or ""))
    anchors = set(spotsigs.ANCHORS.split())
    stopwords = anchors | set(spotsigs.FUNCTION_WORDS.split())
    signatures = set()
    next_words = []
    has_anchor = bool(anchors & set(words))
    for word in reversed(words):
        if word in anchors or not has_anchor:
            signatures.add((word, *next_words[distance - 1 :: distance]))
        if word not in stopwords:
            next_words = [word, *next_words][: chain_length * distance]
    return signatures


def expected_components(sets: list[tuple], threshold: float) -> list[tuple]:
    roots = find_connected_components(similar_pairs(sets, threshold))
    return [
        (doc_id, len(elements), roots.get(doc_id, doc_id)) for doc_id, elements in sets
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(4, 0.85, None), (2, 0.6, 20)]
)
def test_jaccard_components_match_brute_force(spark, width, threshold, boundary):
    rows = make_near_duplicate_documents() + make_edge_case_rows()
    expected = expected_components(
        [(n, shingles(text, width)) for n, text in rows], threshold
    )
    assert_rows_equal(
        jaccard_components(documents(spark, rows), width, threshold, boundary), expected
    )


@pytest.mark.parametrize("boundary", [0, 25, 60])
def test_finds_all_similar_pairs_regardless_of_size_boundary(spark, boundary):
    rows = make_near_duplicate_documents()
    sets = [(doc_id, frozenset(shingles(text, 3))) for doc_id, text in rows]
    first_ids = {elements: doc_id for doc_id, elements in reversed(sets)}
    expected = similar_pairs(
        [(doc_id, elements) for elements, doc_id in first_ids.items()], 0.8
    )
    expected += [
        (first_ids[s], doc_id, 1.0)
        for doc_id, s in sets
        if s and first_ids[s] != doc_id
    ]
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert_rows_equal(
        find_similar_pairs(documents(spark, rows), 3, 0.8, boundary), expected
    )


def test_size_boundary_selects_subset_enumeration_for_small_sets_with_long_posting_lists(
    spark,
):
    rng = random.Random(4)
    small = [" ".join(rng.sample(string.ascii_lowercase, 6)) for _ in range(500)]
    large = [" ".join(f"{n}-{word}" for word in range(40)) for n in range(20)] * 2
    docs = create_inline_table(
        spark, list(enumerate(small + large)), "doc_id long, text string"
    )
    with Scratch(spark, "test") as scratch:
        sets = rank_sets(
            Blocks(docs, 3), lambda rows: shingle_sets(rows["text"], 1), 0.8, scratch
        )
        assert choose_size_boundary(sets) == 6


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_text(random.Random(5), 200)
    expected = [(1, text), (4, "other"), (5, None), (6, ""), (None, text), (None, "x")]
    docs = documents(
        spark, [*expected, (1, text), (2, text + " more"), (3, text), (None, "x")]
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, documents(spark, expected).collect())


def test_comparisons_with_cluster_representative_use_skew_join(spark, monkeypatch):
    class PlanCaptured(Exception):
        pass

    def capture_plan(self, edges, **aggregates):
        edges.collect()
        raise PlanCaptured(re.findall("SortMergeJoin.{25}", get_physical_plan(edges)))

    text = random_text(random.Random(16), 60)
    near_duplicates = documents(spark, [(n, f"{text} {n}") for n in range(400)])
    monkeypatch.setattr(Scratch, "store_measured", capture_plan)
    # Near-duplicates compress to a few bytes each, so skew detection needs very low thresholds.
    skew_conf = {key: "256b" for key in LARGE_TABLE_CONF if key.endswith("InBytes")}
    with session_settings(
        spark, LARGE_TABLE_CONF | skew_conf | {"spark.sql.shuffle.partitions": "4"}
    ):
        with pytest.raises(PlanCaptured, match=r"skew=true\) \[right_id"):
            jaccard_components(near_duplicates, boundary=0)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert SpotSigs().near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "arguments", [{"width": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), **arguments)


def test_finds_components_of_path_and_star_graphs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_LOCAL_EDGES", 40)
    path_nodes = random.Random(6).sample(range(-100, 100), 60)
    edges = [
        *pairwise(path_nodes),
        *((5000, n) for n in range(1000, 1300)),
        (7000, 7000),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with Scratch(spark, "test") as scratch:
            edges_df = create_inline_table(spark, edges, "a long, b long")
            assert_rows_equal(find_component_roots(edges_df, scratch), expected)


@pytest.mark.parametrize(("chain_length", "distance"), [(2, 1), (3, 2)])
def test_signatures_are_chains_of_content_words_after_anchors(chain_length, distance):
    texts = [text for _, text in make_near_duplicate_documents()[:60]]
    texts += ["The cat, of the mat!", "the CAT the mat", None]
    model = SpotSigs(chain_length=chain_length, distance=distance)
    actual = [
        set(hashes) for hashes in model.fingerprint_batch(pa.array(texts)).to_pylist()
    ]
    expected = [spot_signatures(text, chain_length, distance) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_spotsigs_components_match_brute_force(spark):
    rows = make_near_duplicate_documents() + make_edge_case_rows()
    expected = expected_components(
        [(n, spot_signatures(text)) for n, text in rows], 0.7
    )
    assert_rows_equal(SpotSigs().near_duplicates(documents(spark, rows), 0.7), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_lengths_fall_in_same_or_adjacent_partitions(threshold):
    lower_bounds = length_partitions(threshold)
    assert all(
        Fraction(low - 1, high) < threshold for low, high in pairwise(lower_bounds)
    )


def test_fingerprint_similarity(spark):
    rows = [([1, 2, 3], [2, 3, 4], 0.5, 0.5), ([1], [1, 2, 3, 4], 0.25, 0.0)]
    rows += [([1, 2], [2, 3, 4], 0.25, 0.0), ([], [], 1.0, 1.0), ([], [1], 0.0, 0.0)]
    pairs = create_inline_table(
        spark, [row[:2] for row in rows], "a array<long>, b array<long>"
    )
    assert_rows_equal(
        pairs.select(
            "*",
            fingerprint_similarity("a", "b"),
            fingerprint_similarity("a", F.col("b"), 0.5),
        ),
        rows,
    )
