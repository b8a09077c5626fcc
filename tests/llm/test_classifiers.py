import random

import numpy as np
import pyarrow as pa
import pytest

from reshapekit.llm.common import arrays
from reshapekit.llm.common.labels import sample_labelled_docs
from reshapekit.llm.scoring.attention import Bags, train_network
from reshapekit.llm.scoring.block_max import BlockMaxIndex, SparseRows
from reshapekit.llm.scoring.logistic import logistic, platt_scaling
from reshapekit.llm.scoring.quality import fit_quality
from reshapekit.llm.scoring.toxicity import fit_toxicity
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, random_text, words

# Made-up words used as placeholders for toxic language.
INSULTS = ["grumbleweed", "snorfle", "blarg", "zonk", "wibbler", "frobnic"]
LABEL_SCHEMA = "doc_id long, label int"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        np.count_nonzero(matrix, axis=1), matrix.nonzero()[1], matrix[matrix != 0]
    )


def to_dense_matrix(vectors: SparseRows) -> np.ndarray:
    matrix = np.zeros((len(vectors.lengths), vectors.terms.max() + 1))
    matrix[arrays.owners(vectors.lengths), vectors.terms] = vectors.values
    return matrix


def maybe_abusive(rng: random.Random, toxic: bool) -> str:
    tokens = words(rng, rng.randint(30, 200)) + rng.choices(INSULTS, k=4 * toxic)
    return " ".join(rng.sample(tokens, len(tokens)))


def maybe_spoiled(rng: random.Random, good: bool) -> str:
    spam = "" if good else " BUY NOW!!! $$$" * 70
    return (
        random_text(rng, rng.randint(0, 400))
        + spam
        + random_text(rng, rng.randint(10, 400))
    )


def fit(spark, fitter, generate_text, positive_rate: float):
    rng = random.Random(9)
    labels = [(n, int(rng.random() < positive_rate)) for n in range(300)]
    rows = [(n, generate_text(rng, label)) for n, label in labels]
    model = fitter(
        documents(spark, rows + make_edge_case_rows()),
        create_inline_table(spark, labels, LABEL_SCHEMA),
    )
    return model, [text for _, text in rows]


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit(spark, fit_toxicity, maybe_abusive, 0.2)


@pytest.fixture(scope="module")
def quality(spark):
    return fit(spark, fit_quality, maybe_spoiled, 0.7)


@pytest.mark.parametrize(
    ("n_vectors", "block_size", "k"), [(0, 4, 2), (3, 4, 5), (300, 8, 5)]
)
def test_block_max_search_matches_brute_force(n_vectors, block_size, k):
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.08)
        for n in (n_vectors, 200)
    )
    ids, scores = BlockMaxIndex(to_sparse_rows(vectors), 40, block_size).search(
        to_sparse_rows(queries), k
    )
    for actual_ids, actual_scores, exact_scores in zip(
        ids, scores, queries @ vectors.T
    ):
        top_k = sorted(
            np.flatnonzero(exact_scores), key=lambda n: (-exact_scores[n], n)
        )[:k]
        assert actual_ids.tolist() == top_k + [-1] * (k - len(top_k))
        assert actual_scores[: len(top_k)].tolist() == exact_scores[top_k].tolist()


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    vectors = np.column_stack([np.arange(1.0, 801), np.ones(800)])
    index = BlockMaxIndex(to_sparse_rows(vectors), 2, 8)
    scanned_blocks = []
    score_blocks = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda q, blocks: scanned_blocks.extend(*blocks) or score_blocks(q, blocks),
    )
    assert index.search(to_sparse_rows(np.ones((1, 2))), 3)[0].tolist() == [
        [799, 798, 797]
    ]
    assert scanned_blocks == [99]


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.random(20_000)
    labels = rng.random(20_000) < logistic(6 * margins - 4)
    assert platt_scaling(margins, labels) == pytest.approx((6, -4), abs=0.2)


def test_detects_unseen_toxic_texts_with_nearest_neighbours_as_evidence(toxicity):
    (model, train_texts), rng = toxicity, random.Random(10)
    labels = [n % 2 == 0 for n in range(60)]
    texts = [maybe_abusive(rng, toxic) for toxic in labels]
    results = model.assess_batch(pa.array(texts)).to_pylist()
    assert [result["score"] >= 0.5 for result in results] == labels

    vectors = to_dense_matrix(model.vectors(pa.array(texts + train_texts)))
    for result, cosines in zip(
        results, vectors[: len(texts)] @ vectors[len(texts) :].T
    ):
        actual_cosines = [neighbour["cosine"] for neighbour in result["evidence"]]
        assert actual_cosines == pytest.approx(sorted(cosines, reverse=True)[:5])
        assert actual_cosines == pytest.approx(
            [cosines[n["doc_id"]] for n in result["evidence"]]
        )


def test_learns_repeated_insult_from_two_examples_but_ignores_long_text_topic(spark):
    rng = random.Random(13)

    def make_text(word: str, occurrences: int, length: int = 100) -> str:
        return " ".join(words(rng, length) + [word] * occurrences)

    # "blockhead" represents a rare insult and "sailing" a harmless topic.
    toxic_texts = [maybe_abusive(rng, True) for _ in range(40)]
    toxic_texts += [make_text("blockhead", 4) for _ in range(2)]
    toxic_texts += [make_text("sailing", 3, length=5000) for _ in range(6)]
    texts = toxic_texts + [maybe_abusive(rng, False) for _ in range(250)]
    labels = create_inline_table(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels)
    scored = model.assess_batch(
        pa.array([make_text("blockhead", 4), make_text("sailing", 3, length=5000)])
    )
    assert [score >= 0.5 for score in scored.field("score").to_pylist()] == [
        True,
        False,
    ]


def test_fit_toxicity_handles_examples_without_words(spark):
    docs = documents(spark, [(1, " ... "), (2, "?"), (3, None)])
    model = fit_toxicity(
        docs, create_inline_table(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert model.assess_batch(pa.array(["some words"]))[0]["score"].as_py() < 0.5


def test_drop_toxic_preserves_non_toxic_rows(spark, toxicity):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, maybe_abusive(random.Random(11), True))]
    )
    assert_rows_equal(
        toxicity[0].drop_toxic(docs), documents(spark, make_edge_case_rows()).collect()
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(np.array([1, 4, 2]), rng.normal(size=(7, 5)))
    labels = np.array([0, 1, 0])
    network = train_network(bags, labels, width=4, steps=20)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for weights, gradients in zip(network, network.gradient(bags, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-6
            )
            weights[index] -= 1e-7


def test_attention_locates_spam_in_unseen_documents(quality):
    rng = random.Random(12)
    labels = [n % 2 == 0 for n in range(40)]
    texts = [maybe_spoiled(rng, good) for good in labels]
    results = quality[0].assess_batch(pa.array(texts)).to_pylist()
    for text, good, result in zip(texts, labels, results):
        assert (result["score"] >= 0.5) == good
        passage = result["key_passage"]
        assert good or b"$$$" in text.encode()[passage["start"] : passage["end"]]


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_scores_each_edge_case_row_independently(spark, request, kind):
    model, _ = request.getfixturevalue(kind)
    scored = (
        documents(spark, make_edge_case_rows())
        .select("text", model.assess("text")["score"])
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows())
    for text, score in scored:
        single_row_score = model.assess_batch(pa.array([text or ""]))[0][
            "score"
        ].as_py()
        assert 0 <= score <= 1 and score == pytest.approx(single_row_score)
    assert documents(spark, []).select(model.assess("text")).collect() == []


@pytest.mark.parametrize("fitter", [fit_toxicity, fit_quality])
@pytest.mark.parametrize(("rows", "label"), [([], None), ([(1, None), (2, "a b")], 1)])
def test_models_fit_empty_and_single_class_training_sets(spark, fitter, rows, label):
    model = fitter(
        documents(spark, rows),
        create_inline_table(spark, [(1, label), (2, label)], LABEL_SCHEMA),
    )
    scores = model.assess_batch(pa.array(["a b", None])).field("score").to_pylist()
    assert all(score > 0.5 if label else score <= 0.5 for score in scores)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, "text") for n in (*range(8), 0, None)])
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (99, 1),
        (None, 1),
    ]
    labels = create_inline_table(spark, rows, LABEL_SCHEMA)
    assert_rows_equal(
        sample_labelled_docs(docs, labels, 9).drop("text"), [(0, 1), (4, 0), (5, 1)]
    )
    assert sample_labelled_docs(docs, labels, 2).count() == 2
