"""End-to-end tests of the jobs and the pipeline on a full corpus directory."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from reshapekit.llm import jobs, jobs_sql
from reshapekit.llm.__main__ import main
from reshapekit.llm.dedup.substrings import remove_duplicate_substrings
from reshapekit.storage import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    similar_pairs,
    tokens,
)
from tests.llm.test_set_joins import shingles
from tests.llm.test_substrings import (
    remove_duplicate_substrings_reference,
    make_repetitive_rows,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_doc_id(folder: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("name", ["group_near_duplicates", "mark_exact_copies"])
def test_job_matches_sql(spark, folder, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.execute(getattr(jobs_sql, name.upper()))
        result = getattr(jobs, name)(spark, folder)
        assert result.columns == [column[0] for column in expected.description]
        assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.score_toxicity, "toxic", 0.5), (jobs.score_quality, "quality", 0.3)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_root, job, label, threshold
):
    folder = str(data_root / "sf0.1")
    labels = read_column_by_doc_id(folder, "labels", label)
    result = job(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(
        read_column_by_doc_id(folder, "documents", "source")
    )
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    test_set = [
        (labels[row.doc_id], row)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    for true_label in (0, 1):
        predictions = [row.predicted for label, row in test_set if label == true_label]
        assert predictions.count(true_label) >= 0.9 * len(predictions)
    assert sum((row.score - label) ** 2 for label, row in test_set) < 0.02 * len(
        test_set
    )


def test_scan_secrets_matches_reference_regexes(spark, folder):
    assign_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [("assign", assign_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in rules]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(jobs.scan_secrets(spark, folder).drop("spans"), expected)


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are made up for the test.
    rows = [
        (1, f"𝔷 api_key='AKIA{'Z' * 16}' token={'f' * 24}"),
        (2, "password=12345"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:31,access:11:31,assign:33:63,hex:39:63"
    with_secrets, no_secrets = [
        (hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for serialized in (spans, "")
    ]
    assert_rows_equal(
        jobs.scan_secrets(spark, str(tmp_path)),
        [
            (1, 2, 1, 1, *with_secrets),
            (2, 0, 0, 0, *no_secrets),
            (3, 0, 0, 0, *no_secrets),
        ],
    )


def test_deduplicate_passages_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    reference_rows = remove_duplicate_substrings_reference(
        list(read_column_by_doc_id(folder, "documents", "text").items()), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_rows
    ]
    assert_rows_equal(jobs.deduplicate_passages(spark, folder), expected)


def test_language_model_needs_fewer_bits_than_zlib_on_held_out_texts(spark, folder):
    texts = read_column_by_doc_id(folder, "documents", "text")
    held_out = [
        row for row in jobs.score_likelihood(spark, folder).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    joined_text = " ".join(
        word for row in held_out for word in tokens(texts[row.doc_id])
    )
    assert sum(row.bits for row in held_out) < 0.85 * 8 * len(
        zlib.compress(joined_text.encode(), 9)
    )


def test_balance_sources_approximates_target_sizes(spark, folder):
    result = jobs.balance_sources(spark, folder).collect()
    sampled_sizes = Counter()
    for row in result:
        sampled_sizes[row.source] += row.taken
        assert row.taken <= 2 * row.size
    assert dict(sampled_sizes) == pytest.approx(
        {row.source: row.target for row in result}, rel=0.02
    )
    assert sampled_sizes.total() == pytest.approx(
        1.5 * sum(row.size for row in result), rel=0.005
    )


def test_cli_forwards_job_options(spark, folder, tmp_path):
    output = str(tmp_path / "found")
    ledger = tmp_path / "ledger"
    main(
        ["scan_secrets", "--input", folder, "--output", output, "--ledger", str(ledger)]
    )
    assert spark.read.parquet(output).count() == len(
        read_column_by_doc_id(folder, "documents", "source")
    )
    assert len(list(ledger.iterdir())) == 1


def test_block_exchanges_recover_from_task_failures(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = make_repetitive_rows()
    docs = documents(spark, rows).select("doc_id", "text")
    assert_rows_equal(
        remove_duplicate_substrings(docs.mapInArrow(fail_once, docs.schema)),
        remove_duplicate_substrings_reference(rows, 50),
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = read_column_by_doc_id(folder, "documents", "text")
    sources = read_column_by_doc_id(folder, "documents", "source")
    rows = [(n, text, sources[n]) for n, text in texts.items()] + [
        (*r, None) for r in make_edge_case_rows()
    ]
    docs = input_docs = documents(spark, rows, ", source string")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, folder), name)
        stage_outputs.append(docs.collect())
    non_toxic, exact_deduped, near_deduped, resampled, encoded = stage_outputs

    toxic_ids = {
        doc_id
        for doc_id, label in read_column_by_doc_id(folder, "labels", "toxic").items()
        if label
    }
    dropped_ids = read_column_by_doc_id(folder, "labels", "toxic").keys() - {
        row.doc_id for row in non_toxic
    }
    assert dropped_ids <= toxic_ids and len(dropped_ids) >= len(toxic_ids) / 2
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in non_toxic}
    )
    component_ids = find_connected_components(
        similar_pairs([(r.doc_id, shingles(r.text, 5)) for r in exact_deduped], 0.8)
    )
    assert component_ids and {r.doc_id for r in near_deduped} == {
        component_ids.get(r.doc_id, r.doc_id) for r in exact_deduped
    }
    assert set(Counter((row.doc_id, row.text) for row in resampled).values()) == {1, 2}
    assert Counter(r.doc_id for r in encoded if r.round_trip) == Counter(
        r.doc_id for r in resampled
    )


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{filename}")[:0], tmp_path / filename)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "piece_ids", "n_pieces", "round_trip"]
        and result.isEmpty()
    )
