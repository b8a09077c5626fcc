import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reshapekit.operators.hierarchy import lookups
from reshapekit.operators.hierarchy.cycles import find_cycles
from reshapekit.operators.hierarchy.documents import build_tree_documents
from reshapekit.operators.hierarchy.rollup import subtree_sums
from reshapekit.operators.hierarchy.routes import (
    find_lowest_common_ancestors,
    build_nested_sets,
)
from reshapekit.operators.hierarchy.walks import build_ancestor_closure, rebuild_paths
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal

HIERARCHY_SCHEMA = "id bigint, name string, parent_id bigint, path string, depth int"


def tangle(seed: int) -> dict[int, int | None]:
    """Generate a parent map with deep chains, orphans, cycles of varying length and long chains into cycles."""
    rng = random.Random(seed)
    unused_ids = rng.sample(range(1000), 400)
    parents = {}

    def add_chain(length: int, parent_id: int | None) -> list[int]:
        ids = [unused_ids.pop() for _ in range(length)]
        parents.update(zip(ids, [parent_id, *ids]))
        return ids

    for length, parent_id in [(1, None), (15 + seed, -1), (5, 5000)]:
        add_chain(length, parent_id)
    for length in (1, 2, 3, 4, 8, 19):
        cycle = add_chain(length, None)
        parents[cycle[0]] = cycle[-1]
        add_chain(rng.choice([0, 1, 40]), rng.choice(cycle))
    for _ in range(80):
        add_chain(1, rng.choice(list(parents)))
    return parents


HIERARCHY_CASES = {
    "empty": {},
    "only roots": {1: None, 2: -1},
    "only a loop": {1: 2, 2: 1},
    "node minus one": {-1: None, 1: -1, 2: 1},
    **{f"tangle {seed}": tangle(seed) for seed in (1, 2)},
}


@pytest.fixture(params=HIERARCHY_CASES)
def parents(request):
    return HIERARCHY_CASES[request.param]


@pytest.fixture
def nodes(spark, parents):
    rows = [(node, make_node_name(node), parent) for node, parent in parents.items()]
    return create_inline_table(spark, rows, "id bigint, name string, parent_id bigint")


def make_node_name(node: int) -> str | None:
    return [None, 'say "}"', "é\n}", ""][node % 4]


def walk(parents: dict, node: int) -> list[int]:
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited


def status(parents: dict, node: int) -> str:
    last_parent = parents[walk(parents, node)[-1]]
    return (
        "cyclic"
        if last_parent in parents
        else "rooted" if last_parent in (None, -1) else "orphaned"
    )


def route(parents: dict, node: int) -> list[int]:
    ancestors = walk(parents, node)
    if status(parents, node) == "cyclic":
        ancestors = ancestors[: ancestors.index(min(walk(parents, ancestors[-1]))) + 1]
    return ancestors[::-1]


def test_ancestor_closure(nodes, parents):
    expected = [(n, a, d) for n in parents for d, a in enumerate(walk(parents, n))]
    assert_rows_equal(build_ancestor_closure(nodes), expected)


def test_rebuild_paths(nodes, parents):
    def build_expected_row(node):
        if status(parents, node) == "cyclic":
            return node, "cyclic", None, None, None
        ancestors = walk(parents, node)
        path = "".join(f"/{ancestor}" for ancestor in reversed(ancestors[1:]))
        return node, status(parents, node), ancestors[-1], path, len(ancestors) - 1

    assert_rows_equal(rebuild_paths(nodes), map(build_expected_row, parents))


def test_find_cycles(nodes, parents):
    paths = {node: walk(parents, node) for node in parents}
    expected = [
        (n, min(path), len(path)) for n, path in paths.items() if parents[path[-1]] == n
    ]
    assert_rows_equal(find_cycles(nodes), expected)


def test_subtree_sums_count_every_node_once(nodes, parents):
    subtrees = defaultdict(list)
    for node in parents:
        for ancestor in walk(parents, node):
            subtrees[ancestor].append(node)
    measures_df = nodes.withColumns({"one": F.lit(1), "number": F.col("id")})
    expected = [
        (node, len(subtree), sum(subtree)) for node, subtree in subtrees.items()
    ]
    assert_rows_equal(subtree_sums(measures_df, ["one", "number"]), expected)


@pytest.mark.parametrize("page_size", [6, 1000])
def test_tree_documents_contain_each_node_once_under_its_parent(
    nodes, parents, page_size
):
    def flatten_tree(node: dict, parent: int | None) -> list[tuple]:
        child_ids = [child["id"] for child in node["children"]]
        assert child_ids == sorted(child_ids)
        node_rows = (
            [] if node.get("continued") else [(node["id"], node["name"], parent)]
        )
        return node_rows + [
            row for child in node["children"] for row in flatten_tree(child, node["id"])
        ]

    actual_rows = []
    page_sizes_by_tree = defaultdict(dict)
    for page in build_tree_documents(nodes, page_size).collect():
        document = json.loads(page.document)
        rows = flatten_tree(document, parents[page.top_id])
        assert document["id"] == page.top_id and "\n" not in page.document
        assert page.status == status(parents, page.top_id)
        assert page.top_id == min(walk(parents, page.top_id))
        assert len(rows) == page.n_nodes <= page_size
        actual_rows += rows
        page_sizes_by_tree[page.top_id][page.page] = page.n_nodes
    assert sorted(actual_rows) == sorted(
        (n, make_node_name(n), parent) for n, parent in parents.items()
    )
    for sizes in page_sizes_by_tree.values():
        assert all(
            sizes[page_number] == page_size for page_number in range(len(sizes) - 1)
        )


def test_nested_set_intervals_match_subtrees(nodes, parents):
    paths = {node: route(parents, node) for node in parents}
    preorder_index = {node: n for n, node in enumerate(sorted(parents, key=paths.get))}
    nested_sets = build_nested_sets(nodes).collect()
    assert sorted(row.id for row in nested_sets) == sorted(parents)
    for node, top_id, first, last in nested_sets:
        assert (top_id, first) == (paths[node][0], preorder_index[node])
        assert {preorder_index[n] for n in parents if node in paths[n]} == set(
            range(first, last + 1)
        )


def test_lowest_common_ancestors(spark, nodes, parents):
    rng = random.Random(5)
    preorder = sorted(parents, key=lambda node: route(parents, node))
    groups = {n: rng.choices(preorder[n : n + 9], k=4) for n in range(len(preorder))}

    def find_expected_lca(group):
        common = [
            a
            for a in route(parents, group[0])
            if all(a in route(parents, n) for n in group)
        ]
        return (common[-1], len(common) - 1) if common else (None, None)

    unknown_id = 7777
    rows = [
        (key, node) for key, group in groups.items() for node in [*group, unknown_id]
    ]
    assert_rows_equal(
        find_lowest_common_ancestors(
            create_inline_table(spark, rows, "key int, id bigint"), nodes, ["key"]
        ),
        [
            (key, len(set(group)), *find_expected_lca(group))
            for key, group in groups.items()
        ],
    )


def test_operators_scale_to_long_cycles(spark):
    size = 20_000
    cycle_df = spark.range(size).withColumns(
        {"parent_id": (F.col("id") + 7) % size, "one": F.lit(1)}
    )
    assert_rows_equal(
        find_cycles(cycle_df).groupBy("cycle_id", "cycle_length").count(),
        [(0, size, size)],
    )
    assert_rows_equal(
        rebuild_paths(cycle_df).groupBy("status").count(), [("cyclic", size)]
    )
    assert_rows_equal(
        subtree_sums(cycle_df, ["one"]).groupBy("one").count(), [(size, size)]
    )


def test_flatten_hierarchy_emits_one_row_per_path_segment(spark):
    rows = [
        (5, "Land", -1, "", 0),
        (7, "Shire", 5, "/5", 1),
        (9, "Town", 7, "/5/7/", 2),
        (11, "Lost", 99, None, None),
        (12, "Slashes", 5, "//", 1),
        (13, None, 13, "13", 0),
    ]
    assert_rows_equal(
        lookups.flatten_hierarchy(create_inline_table(spark, rows, HIERARCHY_SCHEMA)),
        [(5, "Land", None, 0), (11, "Lost", None, None), (13, None, None, 0)]
        + [(7, "Shire", "Land", 1)] * 2
        + [(9, "Town", "Shire", 2)] * 3,
    )


def test_level_columns_use_stored_path(spark):
    rows = [
        (5, "Land", -1, "", 0),
        (7, None, 0, "5", 0),
        (9, "Town", 0, "/5//x/07/5", 0),
    ]
    assert_rows_equal(
        lookups.build_level_columns(
            create_inline_table(spark, rows, HIERARCHY_SCHEMA), levels=2
        ),
        [
            (5, "Land", None, 1, "Land"),
            (7, None, None, 1, "?"),
            (9, "Land", None, 5, "Land > ? > ? > Land > Town"),
        ],
    )


def test_audit_reports_invalid_parents_paths_and_depths(spark):
    rows = [
        (1, "sound root", None, "", 0),
        (2, "sound child", 1, "/1", 1),
        (3, "orphan", 99, None, None),
        (4, "own parent", 4, "/4", 2**31 - 1),
        (5, "blank root", -1, None, None),
        (6, "child of blank", 5, "anything", 7),
        (7, "stale", 2, "/1/2/", 2),
    ]
    assert_rows_equal(
        lookups.audit_hierarchy(create_inline_table(spark, rows, HIERARCHY_SCHEMA)),
        [(3, "missing_parent"), (4, "own_parent"), (7, "bad_path")]
        + [(node, problem) for node in (4, 5) for problem in ("bad_path", "bad_depth")],
    )


def test_replacement_parent_is_nearest_existing_ancestor(spark):
    rows = [
        (1, "root", -1, "", 0),
        (2, "child", 1, "/1", 1),
        (3, "lost its parent", 90, "/1/2/90", 3),
        (4, "names itself", 91, "/1/x/4/91", 4),
        (5, "no survivor", 92, "/93/92", 2),
        (6, "no path", 92, None, None),
    ]
    assert_rows_equal(
        lookups.find_replacement_parents(
            create_inline_table(spark, rows, HIERARCHY_SCHEMA)
        ),
        [(3, 90, 2), (4, 91, 1), (5, 92, None), (6, 92, None)],
    )
