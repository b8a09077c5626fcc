import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from reshapekit.llm.mixing import cyclic_weights, mix_sources, plan_mix
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, get_physical_plan, session_settings
from tests.llm.corpora import documents, make_edge_case_rows, tokens

SOURCE_COLUMN_DDL = ", source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    counts = {"B": 900, "a": 150, "": 25, "é": 200, "𝔷": 3, "～": 120, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "B") for row in make_edge_case_rows()] + [(5000, "", "silent")]
    return rows + [(6000, "the same row again", "é")] * 300


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = documents(spark, rows, SOURCE_COLUMN_DDL)
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), budget=0.7)


def group_by_source(plan) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def test_targets_are_allocated_by_weight_and_capped_per_source(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokens(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (0.7 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped:
            break
        targets |= {
            source: 2 * sizes[source] for source in capped if weights.pop(source)
        }
    assert len(targets) > 1
    targets |= {source: weight * scale for source, weight in weights.items()}

    assert {
        s: group[0].target for s, group in group_by_source(plan).items()
    } == pytest.approx(targets)
    expected = [
        (doc_id, len(tokens(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert_rows_equal(plan.select("doc_id", "size", "source_size"), expected)


def test_sampling_rates_meet_targets_with_exponential_tilting(plan):
    for group in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5
        )
        tilts = [
            math.log(r.rate / (2 - r.rate)) / r.size
            for r in group
            if 0.01 < r.rate < 1.99
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-5)


def test_rounded_copy_counts_approximate_targets(plan):
    for group in group_by_source(plan).values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in group
        )
        sampled_tokens = sum(row.copies * row.size for row in group)
        assert sampled_tokens == pytest.approx(group[0].target, rel=0.01)


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, plan, rows):
    docs = documents(spark, rows[::-1], SOURCE_COLUMN_DDL)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), budget=0.7)
        actual = Counter((row.doc_id, len(tokens(row.text))) for row in mixed.collect())
    expected = [
        (row.doc_id, row.size) for row in plan.collect() for _ in range(row.copies)
    ]
    assert actual == Counter(expected)
    assert mixed.dtypes == docs.dtypes
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed))


def test_excludes_sources_without_positive_weight_and_caps_others_at_max_copies(spark):
    docs = documents(
        spark, [(1, "x", "a"), (2, "x", "b"), (3, "x", None)], SOURCE_COLUMN_DDL
    )
    weights = create_inline_table(
        spark, [("b", -1), (None, 2)], "source string, weight int"
    )
    plan = plan_mix(docs, weights, budget=10, max_copies=3)
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"), [(1, 0, 0), (2, 0, 0), (3, 3, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SOURCE_COLUMN_DDL)
    assert mix_sources(docs, cyclic_weights(docs, (1,))).count() == 0
