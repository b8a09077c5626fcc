import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshapekit.functions.json_types import JSON_KEY
from reshapekit.operators import json_keys
from reshapekit.operators.json_checks import check_json_lines
from reshapekit.operators.json_flatten import (
    find_flatten_collisions,
    flatten_json,
    count_flattened_key_sets,
)
from reshapekit.operators.json_parsing import (
    parse_json_array,
    parse_records,
    extract_json_fields,
)
from reshapekit.operators.json_tree import infer_json_field_types, extract_json_leaves
from reshapekit.schemas.json_schema import schema_from_sample
from reshapekit.sinks.files import sink_parquet
from reshapekit.sources.small_tables import create_inline_table
from reshapekit.storage import materialize
from tests.helpers import assert_rows_equal
from tests.json_model import MALFORMED_JSON, Node, random_node

SKIPPED_LINES = [*MALFORMED_JSON, "", "  ", None]


@pytest.fixture(scope="module")
def documents() -> dict[int, Node]:
    rng = random.Random(7)
    return {doc_id: random_node(rng, 4, "object") for doc_id in range(1500)}


@pytest.fixture(scope="module")
def lines(spark, documents):
    rows = [
        (doc_id, f" {doc.source}\t" if doc_id % 3 else doc.source)
        for doc_id, doc in documents.items()
    ]
    rows += [(-index, line) for index, line in enumerate(SKIPPED_LINES, start=1)]
    return materialize(
        create_inline_table(spark, rows, "id bigint, line string"), "test-lines"
    )


def make_json_lines_df(spark, *json_lines):
    return create_inline_table(
        spark, list(enumerate(json_lines)), "id bigint, line string"
    )


def collect_candidates(doc: Node) -> dict[str, list[str]]:
    candidates = defaultdict(list)
    for key, value in doc.members.items():
        if value.kind == "string":
            candidates[key].append(value.text)
        for child_key, child in value.members.items():
            placeholders = {"object": "", "array": "", "null": "null"}
            candidates[child_key].append(placeholders.get(child.kind, child.text))
    return candidates


def iter_descendants(node: Node, pointer: str = "", traverse_arrays: bool = True):
    for segment, child in (node.children if traverse_arrays else node.members).items():
        child_pointer = (
            pointer + "/" + str(segment).replace("~", "~0").replace("/", "~1")
        )
        yield child_pointer, child
        yield from iter_descendants(child, child_pointer, traverse_arrays)


def test_only_well_formed_objects_are_accepted(lines, documents):
    assert_rows_equal(
        extract_json_fields(lines, "line", {}).select("id"),
        [(doc_id,) for doc_id in documents],
    )


def test_truncated_documents_are_rejected(spark, documents):
    source = max((doc.source for doc in documents.values()), key=len)
    prefixes = [source[:end] for end in range(len(source))]
    assert (
        extract_json_fields(make_json_lines_df(spark, *prefixes), "line", {}).count()
        == 0
    )


def test_parse_records_preserves_raw_values(lines, documents):
    schema = schema_from_sample(
        '{"a": 1, "A": [], "b": {"a.b": 1, "c": {"a": 1}}, "q\\"\'": 1}'
    )

    def build_expected_row(doc: Node):
        inner = (
            (doc.get("b", "c", "a").text,)
            if doc.get("b", "c").kind == "object"
            else None
        )
        outer = (
            (doc.get("b", "a.b").text, inner) if doc.get("b").kind == "object" else None
        )
        return doc.get("a").text, doc.get("A").text, outer, doc.get("q\"'").text

    expected = [build_expected_row(doc) for doc in documents.values()] + [
        (None,) * 4
    ] * len(SKIPPED_LINES)
    assert_rows_equal(parse_records(lines, "line", schema), expected)


def test_parse_records_preserves_raw_values_in_arrays_and_maps(lines, documents):
    schema = StructType.fromDDL("a array<string>, b map<string,array<string>>")

    def get_array_values(node: Node):
        return (
            [child.text for child in node.children.values()]
            if node.kind == "array"
            else None
        )

    def build_expected_row(doc: Node):
        inner = {
            key: get_array_values(value) for key, value in doc.get("b").members.items()
        }
        return get_array_values(doc.get("a")), (
            inner if doc.get("b").kind == "object" else None
        )

    parsed_rows = parse_records(
        lines.filter("id >= 0"), "line", schema, keep=["id"]
    ).collect()
    assert {row.id: row[1:] for row in parsed_rows} == {
        n: build_expected_row(doc) for n, doc in documents.items()
    }


def test_parse_records_handles_objects_with_many_keys(spark):
    members = ",".join(f'"k{n}":{n}' for n in range(100_000))
    df = make_json_lines_df(spark, f'{{{members}, "a": [ 1 ], "b": 2.50}}')
    parsed_df = parse_records(df, "line", schema_from_sample('{"a":0,"b":0}'))
    assert_rows_equal(parsed_df, [("[ 1 ]", "2.50")])


@pytest.mark.parametrize("depth", [30, 200, 900])
def test_parse_records_preserves_deeply_nested_values(spark, depth):
    nested = "[ " * depth + "1.50" + " ]" * depth
    df = make_json_lines_df(spark, f'{{"a": {nested}, "b": 2.50}}')
    assert_rows_equal(
        parse_records(df, "line", schema_from_sample('{"a":0,"b":0}')),
        [(nested, "2.50")],
    )


def test_parse_records_does_not_truncate_long_values(spark):
    text = 'ab\\"' * 200_000
    df = make_json_lines_df(spark, f'{{"a": {json.dumps(text)}, "b": 2.50}}')
    assert_rows_equal(
        parse_records(df, "line", schema_from_sample('{"a":0,"b":0}')), [(text, "2.50")]
    )


def test_flatten_keeps_last_value_on_key_collision(lines, documents):
    expected = [
        (doc_id, key, values[-1])
        for doc_id, doc in documents.items()
        for key, values in collect_candidates(doc).items()
    ]
    assert_rows_equal(
        flatten_json(lines, "line").select("id", F.explode("fields")), expected
    )


def test_collisions_list_overwritten_values_in_document_order(lines, documents):
    expected = [
        (doc_id, key, values[-1], values[:-1])
        for doc_id, doc in documents.items()
        for key, values in collect_candidates(doc).items()
        if len(values) > 1
    ]
    assert any(len(overwritten) > 1 for *_, overwritten in expected)
    assert_rows_equal(find_flatten_collisions(lines, "line", keep=["id"]), expected)


def test_count_flattened_key_sets(lines, documents):
    ids_by_key_set = defaultdict(list)
    for doc_id, doc in documents.items():
        ids_by_key_set[tuple(sorted(collect_candidates(doc)))].append(doc_id)
    expected = [
        (key_set, len(doc_ids), min(doc_ids))
        for key_set, doc_ids in ids_by_key_set.items()
    ]
    assert_rows_equal(count_flattened_key_sets(lines, "line", "id"), expected)


def test_extract_json_leaves(lines, documents):
    expected = [
        (
            doc_id,
            pointer,
            node.kind,
            None if node.kind in ("object", "array") else node.text,
        )
        for doc_id, doc in documents.items()
        for pointer, node in iter_descendants(doc)
        if not node.children
    ]
    assert_rows_equal(extract_json_leaves(lines, "line", keep=["id"]), expected)


def test_extract_json_leaves_handles_deep_nesting_and_unpaired_surrogates(spark):
    df = make_json_lines_df(
        spark, '{"k":' * 3000 + "1.0" + "}" * 3000, '{"a": "x\\ud83d", "b": null}'
    )
    assert_rows_equal(
        extract_json_leaves(df, "line"),
        [("/k" * 3000, "number", "1.0"), ("/a", "string", "x?"), ("/b", "null", None)],
    )


def test_extract_json_leaves_handles_nesting_beyond_recursion_limit(spark):
    opening = '{"k":[' * 15_000
    closing = "]}" * 15_000
    inner = '{"a": [], "b\\"]": {"c": 1.0}, "d": [2]}'
    malformed = [opening + inner, opening + "1 2" + closing, opening + closing + "{}"]
    leaves_df = extract_json_leaves(
        make_json_lines_df(spark, opening + inner + closing, *malformed), "line"
    )
    inner_leaves = [
        ("/a", "array", None),
        ('/b"]/c', "number", "1.0"),
        ("/d/0", "number", "2"),
    ]
    assert_rows_equal(
        leaves_df,
        [("/k/0" * 15_000 + pointer, *leaf) for pointer, *leaf in inner_leaves],
    )


def test_operators_handle_long_numbers_and_duplicate_keys_consistently(spark):
    number = "9" * 1100
    df = make_json_lines_df(
        spark, f'{{"a": "{number}", "b": {{"n": -{number}.5}}}}', '{"a": 1, "a": 2}'
    )
    expected = [("a", number), ("n", f"-{number}.5")]
    assert_rows_equal(flatten_json(df, "line").select(F.explode("fields")), expected)
    assert_rows_equal(
        json_keys.discover_json_keys(df, "line", []), [("a", 1), ("b", 1)]
    )
    assert_rows_equal(
        extract_json_leaves(df, "line").select("leaf_value"),
        [row[1:] for row in expected],
    )
    checked_df = check_json_lines(df, "line", StructType().add("a", "string"))
    assert_rows_equal(
        checked_df.select("reason", "a"), [(None, number), ("malformed", None)]
    )


@pytest.mark.parametrize("kind", ["deep", "long key"])
def test_valid_json_exceeding_spark_parser_limits_raises(spark, kind):
    value = (
        "[{}, " * 1100 + '"x"' + "]" * 1100
        if kind == "deep"
        else f'{{"{"k" * 60_000}": true}}'
    )
    line = f'{{"marker": -1.5e3, "a": {value}}}'
    malformed = [
        line[:-1],
        line[:-1] + ",}",
        line[:-1] + "]",
        line.replace("-1.5e3", "s"),
    ]
    assert (
        extract_json_fields(make_json_lines_df(spark, *malformed), "line", {}).count()
        == 0
    )
    with pytest.raises(Exception, match='too long a key or string: {"marker"'):
        json_keys.discover_json_keys(
            make_json_lines_df(spark, line), "line", []
        ).collect()
    with pytest.raises(Exception, match='too long a key or string: {"marker"'):
        parse_records(
            make_json_lines_df(spark, line), "line", schema_from_sample('{"a": 0}')
        ).collect()


def test_type_inference_merges_types_and_omits_children_of_mixed_type_fields(spark):
    df = make_json_lines_df(
        spark,
        '{"n": 1, "big": 99999999999999999999, "mixed": {"x": {"y": 1}}, "s": {"a/b": true}}',
        '{"n": 1.0, "mixed": "text", "s": null, "void": null, "list": [{"x": 1}], "N": 1}',
        '{"s": {"a/b": 1, "": {"deep": 2e3}}}',
        *MALFORMED_JSON,
    )
    assert_rows_equal(
        infer_json_field_types(df, "line"),
        [
            ("/n", "double", 2),
            ("/N", "bigint", 1),
            ("/big", "bigint", 1),
            ("/mixed", "string", 2),
            ("/s", "struct", 3),
            ("/s/a~1b", "string", 2),
            ("/s/", "struct", 1),
            ("/s//deep", "double", 1),
            ("/void", "string", 1),
            ("/list", "array", 1),
        ],
    )


@pytest.mark.parametrize("path", [[], ["b"], ["a.b"], ["b", "c"]])
def test_key_discovery(lines, documents, path):
    counts = Counter(
        key for doc in documents.values() for key in doc.get(*path).members
    )
    assert_rows_equal(json_keys.discover_json_keys(lines, "line", path), counts.items())


def test_key_cardinality_counts_only_strings(lines, documents):
    values_by_key = defaultdict(list)
    for doc in documents.values():
        for key, value in doc.get("b").members.items():
            if value.kind == "string":
                values_by_key[key].append(value.text)
    expected = [
        (key, len(values), len(set(values))) for key, values in values_by_key.items()
    ]
    assert_rows_equal(json_keys.json_key_cardinality(lines, "line", ["b"]), expected)


def test_infer_record_types_returns_ddl_matching_values(spark):
    df = make_json_lines_df(
        spark,
        '{"s": "a", "o": {"n": 1, "x": 1, "on": true, "a`.b": 1, "void": null}}',
        '{"s": "a", "o": {"n": 2, "x": 2.0, "on": null, "a`.b": {}}}',
        '{"s": 1, "o": []}',
    )
    inferred_df = json_keys.infer_record_types(df, "line", ["o"], "s")
    rows_by_source = {row.source: row for row in inferred_df.collect()}
    assert (rows_by_source["a"].n_rows, rows_by_source[None][1:]) == (2, (1, "", []))
    assert StructType.fromDDL(rows_by_source["a"].record_type) == StructType.fromDDL(
        "`a``.b` string not null, n bigint not null, on boolean, void string, x double not null"
    )


def test_detects_schema_drift_from_sample(lines, documents):
    sample = {"a": "x", "b": {"c": "x", "größe": "x"}}
    counts = Counter()
    for doc in documents.values():
        source = doc.get("a").text if doc.get("a").kind == "string" else None
        for scope, node, sample_fields in [
            ("top", doc, sample),
            ("b", doc.get("b"), sample["b"]),
        ]:
            counts.update(
                (source, scope, key, "extra")
                for key in node.members.keys() - sample_fields
            )
            counts.update(
                (source, scope, key, "missing")
                for key in sample_fields - node.members.keys()
            )
    expected = [(*key, count) for key, count in counts.items()]
    assert_rows_equal(
        json_keys.detect_drift_from_sample(lines, "line", sample, "a"), expected
    )


def test_widen_json_creates_column_per_key_and_preserves_values(
    lines, documents, tmp_path
):
    wide_df = json_keys.widen_json(lines, "line", ["b"], ["id"])
    sink_parquet(wide_df, str(tmp_path / "wide"))
    written_df = lines.sparkSession.read.parquet(str(tmp_path / "wide"))
    cells = [
        (doc_id, key, value.text)
        for doc_id, doc in documents.items()
        for key, value in doc.get("b").members.items()
    ]
    json_fields = [field for field in written_df.schema if JSON_KEY in field.metadata]
    assert len(json_fields) == len({key for _, key, _ in cells})
    assert written_df.count() == len(documents)
    assert_rows_equal(
        json_keys.unpivot_wide_table(written_df, ["id"]),
        [c for c in cells if c[2] is not None],
    )


def test_widen_json_handles_many_keys(spark):
    df = make_json_lines_df(spark, json.dumps({f"k{n}": n for n in range(10_001)}))
    assert len(json_keys.widen_json(df, "line", [], []).columns) == 10_001


def test_unpivot_round_trips_sparse_wide_table(spark, tmp_path):
    df = make_json_lines_df(spark, *[f'{{"k{n}": {n}.50}}' for n in range(150)], "{}")
    written_df = sink_parquet(
        json_keys.widen_json(df, "line", [], ["id"]), str(tmp_path / "wide")
    )
    assert (len(written_df.columns), written_df.count()) == (151, 151)
    cells = [(n, f"k{n}", f"{n}.50") for n in range(150)]
    assert_rows_equal(json_keys.unpivot_wide_table(written_df, ["id"]), cells)


def test_parse_json_array_enforces_strict_types(spark):
    element_schema = StructType.fromDDL("version string, count decimal(38,0)")
    counts = [
        "-3",
        "-0",
        "9" * 38,
        "9" * 39,
        '"12"',
        '"-0"',
        "12.0",
        "1e2",
        "9" * 20 + ".0",
    ]
    counts += ["true", "null", "[]"]
    df = make_json_lines_df(
        spark,
        "[" + ",\n ".join(f'{{"count": {count}}}' for count in counts) + "]",
        ' {"version": 7.10, "count": 0, "extra": 1} ',
        '[{"version": "a"}, {"version": [1, 2]}, {}]',
        # Deliberately empty or invalid inputs that should produce no rows.
        *[
            "[]",
            "",
            None,
            '[{"version": "a"}, {"ver',
            '[{"version": "a"}] x',
            "[1]",
            "7",
            "null",
        ],
    )
    expected_counts = [Decimal(-3), Decimal(0), Decimal("9" * 38)] + [None] * 9
    assert_rows_equal(
        parse_json_array(df, "line", element_schema),
        [(0, pos, None, value) for pos, value in enumerate(expected_counts)]
        + [
            (1, 0, "7.10", 0),
            (2, 0, "a", None),
            (2, 1, "[1, 2]", None),
            (2, 2, None, None),
        ],
    )


def test_parse_json_array_infers_element_schema(spark):
    parsed_df = parse_json_array(
        make_json_lines_df(spark, '[{"v": "a", "n": 1}]', '{"n": 2}', "cut"), "line"
    )
    assert parsed_df.dtypes == [
        ("id", "bigint"),
        ("pos", "int"),
        ("n", "bigint"),
        ("v", "string"),
    ]
    assert_rows_equal(parsed_df, [(0, 0, 1, "a"), (1, 0, 2, None)])


def test_parse_json_array_infers_first_type_compatible_with_all_values(spark):
    values_by_type = {
        "bigint": ["-0", "null", str(2**63 - 1)],
        "decimal(38,0)": ["1", str(2**63)],
        "double": ["1", "5.0", "9" * 39],
        "boolean": ["true"],
        "struct<a:bigint,b:string>": ['{"a": 1}', '{"b": {}}'],
        "array<bigint>": ["[]", "[1]"],
        "string": ["1", '"1"'],
    }
    json_lines = [
        f'{{"{key}": {value}}}'
        for key, values in values_by_type.items()
        for value in values
    ]
    parsed_df = parse_json_array(
        make_json_lines_df(spark, *json_lines, '{"id": null}'), "line"
    )
    inferred_types = {
        f.metadata[JSON_KEY]: f.dataType.simpleString() for f in parsed_df.schema[2:]
    }
    assert inferred_types == {"id": "string", **{key: key for key in values_by_type}}
    assert parsed_df.select("id").count() == len(json_lines) + 1


def test_check_json_lines_reports_first_failure_reason(spark):
    schema = StructType.fromDDL("name string, price string, home struct<street:string>")
    expected_by_line = {
        '{"price": "", "name": null, "home": {}, "other": 1}': (None, None),
        '{"price": "x"': ("malformed", None),
        '{"home": 1, "name": 2}': ("wrong_type", "name"),
        '{"home": []}': ("wrong_type", "home"),
        '{"home": {"street": false}}': ("wrong_type", "home.street"),
        '{"price": null}': ("no_price", "price"),
        '{"Price": "x"}': ("no_price", "price"),
    }
    checked_df = check_json_lines(
        make_json_lines_df(spark, *expected_by_line, "", "  "),
        "line",
        schema,
        ["price"],
    )
    assert_rows_equal(
        checked_df.select("line", "reason", "field"),
        [(k, *v) for k, v in expected_by_line.items()],
    )
