"""Score toxicity with a k-nearest-neighbours classifier, returning the neighbours as evidence.

A text's *terms* are its words and their stems. Abusive words are a small fraction of a toxic text,
so a search over all terms would only find neighbours on the same topic. The vocabulary is therefore
limited to terms associated with the toxic label, and all others map to one out-of-vocabulary term.
Texts are compared by the exact cosine similarity of their TF-IDF vectors over that vocabulary. Term
frequencies are square-root scaled, so a single word has less influence in a longer text. Examples
with identical vectors are equidistant from any text, so each votes with its group's toxic rate.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.llm.common import arrays
from reshapekit.llm.common.batches import sliced_udf, iter_slices
from reshapekit.llm.common.labels import sample_labelled_docs
from reshapekit.llm.common.rows import doc_id_as_long
from reshapekit.llm.common.words import (
    PREFIX_MASKS,
    WHITESPACE_AND_PUNCTUATION_TABLE,
    split_words,
)
from reshapekit.llm.scoring.block_max import BlockMaxIndex, SparseRows
from reshapekit.llm.scoring.logistic import logistic, platt_scaling
from reshapekit.storage import Scratch

# Prefix lengths, in bytes, used to stem longer words.
_STEM_BYTES = (5, 7)
# Vocabulary selection thresholds: a term's minimum toxic-to-clean rate ratio, G statistic, and
# number of toxic examples containing it.
_MIN_RATE_RATIO = 10.0
_MIN_EVIDENCE = 10.83
_MIN_TOXIC_EXAMPLES = 2
# Weights are quantized to this step so that their sums are exact in any order.
_WEIGHT_STEP = 2**-16
# Smoothing for the vote weight 1 / (distance + _NEAR): an exact match gets a large, finite weight.
_NEAR = 0.05

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, cosine: double, label: int>>"
)


class ToxicityModel:
    """A k-NN classifier backed by a block-max index. Create one with :func:`fit_toxicity`.

    The model is serialized to every task. Its size is bounded by the fit parameters.
    """

    def __init__(
        self, vocabulary: np.ndarray, idf: np.ndarray, examples: pa.Table, k: int
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._k = k
        lengths, terms = arrays.from_list_array(examples["terms"])
        counts = arrays.from_list_array(examples["counts"])[1]
        vectors = self._unit_vectors(SparseRows(lengths, terms, counts))
        ids = examples["doc_id"].to_numpy()
        labels = examples["label"].to_numpy()

        groups = _group_duplicate_vectors(vectors)
        group_sizes = np.bincount(groups)[groups]
        toxic_counts = np.bincount(groups, labels)[groups]
        indexed_rows = _index_order(vectors, groups, copies=k + 1)
        self._index = BlockMaxIndex(vectors.take(indexed_rows), len(idf))
        # The last entry is a sentinel for missing neighbours.
        self._ids = np.append(ids[indexed_rows], 0)
        self._labels = np.append(labels[indexed_rows], 0)
        self._shares = np.append((toxic_counts / group_sizes)[indexed_rows], 0)
        self._prior = (labels.sum() + 1) / (len(labels) + 2)

        # Calibrate vote fractions to probabilities using leave-one-out predictions.
        indices, cosines = self._index.search(vectors, k + 1)
        vote_mask = np.append(indexed_rows, -1)[indices] != np.arange(len(ids))[:, None]
        vote_mask &= (np.cumsum(vote_mask, axis=1) <= k) & (indices >= 0)
        same_group = np.append(groups[indexed_rows], -1)[indices] == groups[:, None]
        leave_one_out_rates = (toxic_counts - labels) / np.maximum(group_sizes - 1, 1)
        toxic_rates = np.where(
            same_group, leave_one_out_rates[:, None], self._shares[indices]
        )
        self._calibration = platt_scaling(
            self._votes(vote_mask, toxic_rates, cosines), labels
        )

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of ``score``, the probability that a text is toxic, and ``evidence``.

        The evidence lists the nearest examples, nearest first: ``doc_id``, ``cosine``, ``label``.
        Text that is NULL or has no words has no evidence, and its vote defaults to the class prior.
        A model with no examples scores 0. The text is the only input feature.
        """
        return sliced_udf(self.assess_batch, _PREDICTION_SCHEMA)(as_column(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
        return docs.filter(self.assess("text")["score"] < threshold)

    def assess_batch(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts. See :meth:`assess`."""
        indices, cosines = self._index.search(self.vectors(texts), self._k)
        slope, intercept = self._calibration
        is_match = indices >= 0
        votes = self._votes(is_match, self._shares[indices], cosines)
        scores = logistic(slope * votes + intercept) * (len(self._ids) > 1)
        neighbours = arrays.to_struct_array(
            doc_id=self._ids[indices[is_match]],
            cosine=cosines[is_match],
            label=self._labels[indices[is_match]].astype(np.int32),
        )
        evidence = arrays.to_list_array(is_match.sum(axis=1), neighbours)
        return arrays.to_struct_array(score=scores, evidence=evidence)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the L2-normalized TF-IDF vector of each text."""
        return self._unit_vectors(_term_counts(texts, self._vocabulary))

    def _unit_vectors(self, counts: SparseRows) -> SparseRows:
        rows = arrays.owners(counts.lengths)
        weights = np.sqrt(counts.values) * self._idf[counts.terms]
        return counts._replace(
            values=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def _votes(
        self, mask: np.ndarray, toxic_rates: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the toxic fraction of each text's distance-weighted votes."""
        weights = mask / (1 - cosines + _NEAR)
        toxic = (weights * toxic_rates).sum(axis=1)
        total = weights.sum(axis=1)
        return np.divide(
            toxic, total, out=np.full(len(total), self._prior), where=total > 0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 5,
    max_examples: int = 32_768,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (``doc_id``, ``label``): 1 is toxic, 0 is clean.

    Samples at most ``max_examples`` documents with :func:`sample_labelled_docs` and selects at
    most ``max_terms`` terms from them. Document frequencies are counted over all of ``docs``.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(sample_labelled_docs(docs, labels, max_examples))
        vocabulary = _select_toxic_terms(sample, max_terms, scratch)

        def count_terms(texts):
            lengths, terms, counts = _term_counts(texts, vocabulary)
            return arrays.to_struct_array(
                terms=arrays.to_list_array(lengths, terms.astype(np.int32)),
                counts=arrays.to_list_array(lengths, counts.astype(np.int32)),
            )

        term_counts = sliced_udf(count_terms, "terms array<int>, counts array<int>")(
            "text"
        )
        examples = sample.select(
            doc_id_as_long(), "label", term_counts.alias("counted")
        )
        examples = (
            examples.select("doc_id", "label", "counted.*").toArrow().sort_by("doc_id")
        )

    # Collects one row per term, plus one for the sentinel term -1, which counts the documents.
    terms_df = docs.select(
        F.explode(F.array_append(term_counts["terms"], -1)).alias("term")
    )
    doc_frequencies = np.zeros(len(vocabulary) + 2)
    for term, count in terms_df.groupBy("term").count().collect():
        doc_frequencies[term] = count
    idf = 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))
    return ToxicityModel(vocabulary, idf, examples, neighbours)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION_TABLE)
    rows, hashes = [words.rows], [words.hashes()]
    prefixes = arrays.eight_byte_view(words.data)[words.starts]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > stem_length)
        rows.append(rows[0][long_words])
        hashes.append(arrays.mix(prefixes[long_words] & PREFIX_MASKS[stem_length]))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Count term occurrences per text. Out-of-vocabulary terms share the last index."""
    rows, hashes = _extract_terms(texts)
    terms = (
        pc.index_in(hashes, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()
    )
    flat_indices, counts = np.unique(
        rows * (len(vocabulary) + 1) + terms, return_counts=True
    )
    rows, terms = np.divmod(flat_indices, len(vocabulary) + 1)
    return SparseRows(np.bincount(rows, minlength=len(texts)), terms, counts)


def _select_toxic_terms(
    sample: DataFrame, max_terms: int, scratch: Scratch
) -> np.ndarray:
    """Return the hashes of the terms most significantly overrepresented in toxic text (G-test).

    Abusive terms repeat within a text, which separates them from the rare words in any long text.
    Examples above the median length are downweighted to it, so a few long ones cannot dominate.
    """
    text_length = F.octet_length("text")
    non_empty_df = sample.filter(text_length > 0)
    median_length = non_empty_df.agg(F.median(text_length)).first()[0] or 0
    weight = (
        F.ceil(F.least(F.lit(1), median_length / text_length) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    examples = F.col("examples")
    term_counts_df, totals = scratch.store_measured(
        non_empty_df.select("text", "label", weight.alias("weight"))
        .mapInArrow(
            _weighted_term_counts,
            "term long, toxic double, clean double, examples long",
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "examples"))),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
    )
    if not (totals["toxic"] and totals["clean"]):
        return np.zeros(0, np.int64)

    def g_summand(observed: Column, class_share: float) -> Column:
        expected = (toxic + clean) * class_share
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    p_toxic = totals["toxic"] / (totals["toxic"] + totals["clean"])
    rate_ratio = (toxic + 0.5) / p_toxic / ((clean + 0.5) / (1 - p_toxic))
    top_terms_df = (
        term_counts_df.filter(
            (rate_ratio >= _MIN_RATE_RATIO) & (examples >= _MIN_TOXIC_EXAMPLES)
        )
        .withColumn(
            "evidence", 2 * (g_summand(toxic, p_toxic) + g_summand(clean, 1 - p_toxic))
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)


def _weighted_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted ``toxic`` and ``clean`` counts and its toxic example count."""
    for batch in batches:
        for texts, labels, weights in iter_slices(batch.columns):
            rows, hashes = _extract_terms(texts)
            terms, term_ids = np.unique(hashes, return_inverse=True)
            is_toxic = labels.to_numpy()[rows] == 1
            weight = weights.to_numpy()[rows]
            toxic_doc_terms = np.unique(
                (term_ids * len(texts) + rows)[is_toxic]
            ) // len(texts)
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": np.bincount(term_ids, weight * is_toxic).astype(
                        np.float64
                    ),
                    "clean": np.bincount(term_ids, weight * ~is_toxic).astype(
                        np.float64
                    ),
                    "examples": np.bincount(toxic_doc_terms, minlength=len(terms)),
                }
            )


def _group_duplicate_vectors(vectors: SparseRows) -> np.ndarray:
    """Map each vector to the row index of its first occurrence."""
    first_row_by_vector, groups = {}, []
    for row, (start, end) in enumerate(
        pairwise(arrays.lengths_to_offsets(vectors.lengths))
    ):
        vector = (
            vectors.terms[start:end].tobytes() + vectors.values[start:end].tobytes()
        )
        groups.append(first_row_by_vector.setdefault(vector, row))
    return np.array(groups, np.int64)


def _index_order(vectors: SparseRows, groups: np.ndarray, copies: int) -> np.ndarray:
    """Return the rows to index, sorted by highest-weighted term so similar vectors share a block.

    Keeps only the first ``copies`` identical vectors, as the rest cannot rank in the top ``copies``.
    """
    offsets = arrays.lengths_to_offsets(vectors.lengths)
    group_counts = Counter()
    sort_keys = []
    for row in np.flatnonzero(vectors.lengths):
        group_counts[groups[row]] += 1
        if group_counts[groups[row]] <= copies:
            row_slice = slice(offsets[row], offsets[row + 1])
            sort_keys.append(
                (vectors.terms[row_slice][vectors.values[row_slice].argmax()], row)
            )
    return np.array([row for _, row in sorted(sort_keys)], np.int64)
