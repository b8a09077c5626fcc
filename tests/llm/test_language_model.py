import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reshapekit.llm.scoring import language_model
from reshapekit.llm.scoring.context_mixer import ContextMixer, counts_to_states
from reshapekit.llm.scoring.language_model import ORDERS, score_texts
from reshapekit.storage import Scratch
from tests.helpers import get_physical_plan, session_settings
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokens

SENTENCE = "alpha bravo charlie delta echo foxtrot"
# Synthetic texts to score. Their negative IDs exclude them from training.
PROBE_TEXTS = {
    -1: SENTENCE,
    -2: " ".join(reversed(SENTENCE.split())),
    -3: random_text(random.Random(13), 200),
    -4: "".join(random.Random(13).choices("abcdefghijklmnopqrstuvwxyz ", k=1000)),
    -5: f"  {SENTENCE.upper()}\n",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    texts = [random_text(rng, 100) for _ in range(100)] + [SENTENCE] * 30
    return [*enumerate(texts), *PROBE_TEXTS.items(), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def scored(spark, rows):
    return score_texts(documents(spark, rows), F.col("doc_id") >= 0).collect()


def steps(text: str | None):
    """Yield a (context, byte) pair for each byte that the model predicts."""
    previous_word = b""
    for word in [*(word.encode() for word in tokens(text)), None]:
        yield previous_word[-3:].rjust(3) + b" ", word[0] if word else ord("\n")
        previous_word = word or b""
        for end in range(1, len(previous_word) + 1):
            yield b" " + word[:end], (word + b" ")[end]


def test_baseline_score_matches_unigram_reference(scored, rows):
    counts = Counter()
    for doc_id, text in rows:
        if doc_id is not None and doc_id >= 0:
            counts.update([*tokens(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    expected = Counter()
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*tokens(text), None]]
        score = math.fsum(math.log10((count + 1) / smoothed_total) for count in freqs)
        expected[
            doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), round(score, 3)
        ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 3),
        )
        for row in scored
    )


def test_in_distribution_spelling_and_word_order_cost_fewer_bits(scored):
    result = {row.doc_id: row for row in scored}
    assert result[-1].bits == result[-5].bits < result[-2].bits / 2
    assert result[-3].bits_per_byte < 2 and result[-4].bits_per_byte > 5
    assert all(
        0 > row.score == pytest.approx(-row.bits * math.log10(2)) for row in scored
    )


def test_scores_are_independent_of_held_out_rows_and_partitioning(spark, scored, rows):
    subset = [row for row in rows[::-1] if row[0] not in (-2, -4, None)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result = score_texts(documents(spark, subset), F.col("doc_id") >= 0).filter(
            "doc_id = -3"
        )
        assert result.first().bits == pytest.approx(
            next(r.bits for r in scored if r.doc_id == -3)
        )


def test_unit_counting_does_not_shuffle_keys(spark, rows, monkeypatch):
    plans, store = [], Scratch.store

    def spy_store(scratch, df):
        plans.append(get_physical_plan(df))
        return store(scratch, df)

    monkeypatch.setattr(Scratch, "store", spy_store)
    score_texts(documents(spark, rows), F.col("doc_id") >= 0)
    shuffle_subplan = plans[0].partition("Exchange hashpartitioning")[2]
    assert "partial_sum(count" in shuffle_subplan and "key#" not in shuffle_subplan


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_aggregated_unit_keys_match_occurrence_keys(batch_rows):
    texts = pa.array(
        [text for _, text in make_edge_case_rows()] + ["a ab abc abcd É\u00a0é"]
    )
    train_batch = pa.record_batch({"text": texts, "trained": [True] * len(texts)})
    counts = pa.Table.from_batches(language_model._count_units([train_batch]))
    keyed = pa.Table.from_batches(
        language_model._with_unit_keys(counts.to_batches(batch_rows))
    )
    occurrences = Counter(language_model._Units(texts).keys.view(np.int64).tolist())
    assert (
        dict(zip(keyed["key"].to_pylist(), keyed["count"].to_pylist())) == occurrences
    )


def test_unit_encoding_does_not_reshuffle(spark, rows, monkeypatch):
    plans = []
    materialize = language_model.materialize

    def spy_materialize(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(language_model, "materialize", spy_materialize)
    score_texts(documents(spark, rows), F.col("doc_id") >= 0)
    (encoding_plan,) = plans
    assert "FlatMapCoGroupsInArrow" in encoding_plan and "Exchange" not in encoding_plan


def test_bit_costs_match_bitwise_reference(spark, monkeypatch):
    class FrozenMixer(ContextMixer):
        def learn(self, states, occurrences):
            pass

    def iter_contexts(history, byte):
        for order in (*ORDERS, 0):
            yield [
                (order, history[-order:], f"{byte:08b}"[:bit_index])
                for bit_index in range(8)
            ]

    rng = random.Random(15)
    rows = [(n, random_text(rng, 15)) for n in range(-3, 12)] + [
        (-4, None),
        (20, "a ab abc abcd"),
    ]
    counts = Counter()
    for history, byte in (
        step for doc_id, text in rows if doc_id >= 0 for step in steps(text)
    ):
        for contexts in iter_contexts(history, byte):
            counts.update(zip(contexts, f"{byte:08b}"))
    mixer = ContextMixer(len(ORDERS) + 1)
    expected = Counter()
    for doc_id, text in rows:
        for history, byte in steps(text):
            zeros, ones = (
                np.array(
                    [
                        [[counts[c, bit] for c in cs]]
                        for cs in iter_contexts(history, byte)
                    ]
                )
                for bit in "01"
            )
            expected[doc_id] += mixer.cost(
                counts_to_states(zeros, ones), np.uint8([byte])
            )[0]

    monkeypatch.setattr(language_model, "ContextMixer", FrozenMixer)
    actual = score_texts(documents(spark, rows), F.col("doc_id") >= 0).select(
        "doc_id", "bits"
    )
    assert dict(actual.collect()) == pytest.approx(dict(expected), rel=1e-5)


def test_mixer_learns_predictor_weights_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 256, 64, np.uint8)
    bits = np.unpackbits(values).reshape(-1, 8).astype(int)
    noise = rng.integers(0, 2, bits.shape)
    informative, noisy = (counts_to_states(30 * (1 - b), 30 * b) for b in (bits, noise))
    eval_states = np.stack([informative, noisy, 0 * informative])
    mixer = ContextMixer(3)
    initial_cost = mixer.cost(eval_states, values).mean()
    for _ in range(200):
        mixer.learn(
            np.stack([informative, noisy, counts_to_states(1 - bits, bits)]),
            np.ones(64),
        )
    assert mixer.cost(eval_states, values).mean() < 1 < 8 < initial_cost

    byte_costs = mixer.cost(
        eval_states[:, :1].repeat(256, axis=1), np.arange(256, dtype=np.uint8)
    )
    assert (2**-byte_costs).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_model_costs_eight_bits_per_byte(spark):
    result = score_texts(documents(spark, [(1, "ab  c"), (2, None)]), F.lit(False))
    actual = result.select("n_bytes", F.round("bits_per_byte", 4), "base_score")
    assert sorted(actual.collect()) == [(1, 8, 0), (6, 8, 0)]
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
