"""Score document quality from passages, learning passage weights from document-level labels.

Each text is split into equal passages of about :data:`PASSAGE_BYTES`. Passage features cover
character classes, word lengths, hashed words and repetition rates. A gated attention network
weights all passages, so one low-quality section can determine the score of a long document.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.llm.common import arrays
from reshapekit.llm.common.batches import sliced_udf
from reshapekit.llm.common.labels import sample_labelled_docs
from reshapekit.llm.common.words import split_words
from reshapekit.llm.scoring.attention import Bags, train_network
from reshapekit.operators.positional import with_running_sums

PASSAGE_BYTES = 512

_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
]
_BYTE_CLASSES += list(string.punctuation)
# The last two classes are non-ASCII bytes and control characters.
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_N_LENGTHS = 12
_N_WORD_BUCKETS = 64
_N_REPEATS = 3
_N_FEATURES = _N_BYTE_CLASSES + _N_LENGTHS + _N_WORD_BUCKETS + _N_REPEATS + 1

_PREDICTION_SCHEMA = "score double, n_passages int, key_passage struct<start: long, end: long, weight: double>"


class QualityModel:
    """A network of a few thousand weights, trained on bags of passages by :func:`fit_quality`."""

    def __init__(self, bags: Bags, labels: np.ndarray):
        self._centre = bags.instances.sum(axis=0) / max(len(bags.instances), 1)
        self._network = train_network(self._centred(bags), labels)

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of ``score`` (probability of label 1), ``n_passages`` and ``key_passage``.

        The key passage is the first with the highest attention weight, given as its ``start`` and
        ``end`` byte offsets and its ``weight``. A NULL or empty text is scored as one empty
        passage. The score depends only on the text.
        """
        return sliced_udf(self.assess_batch, _PREDICTION_SCHEMA)(as_column(text))

    def assess_batch(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts. See :meth:`assess` for the output fields."""
        bags, passage_offsets = extract_passage_features(texts)
        result = self._network.forward(self._centred(bags))
        bag_starts = arrays.lengths_to_offsets(bags.sizes)[:-1]
        # Round because the last digits of a matrix product depend on the other rows in the batch.
        attention = result.attention.round(9)
        key_idx = np.lexsort((-attention, arrays.owners(bags.sizes)))[bag_starts]
        text_starts = passage_offsets[bag_starts]
        return arrays.to_struct_array(
            score=result.scores.round(9),
            n_passages=bags.sizes.astype(np.int32),
            key_passage=arrays.to_struct_array(
                start=passage_offsets[key_idx] - text_starts,
                end=passage_offsets[key_idx + 1] - text_starts,
                weight=attention[key_idx],
            ),
        )

    def _centred(self, bags: Bags) -> Bags:
        return bags._replace(instances=bags.instances - self._centre)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    max_passages: int = 100_000,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    Samples at most ``max_examples`` documents with :func:`sample_labelled_docs`, then keeps whole
    documents up to a total of ``max_passages`` passages. Each passage uses about 500 bytes of memory.
    """

    def featurize(texts):
        bags, _ = extract_passage_features(texts)
        return arrays.to_list_array(bags.sizes * _N_FEATURES, bags.instances.ravel())

    sample = sample_labelled_docs(docs, labels, max_examples)
    within_limit = (
        F.coalesce(F.octet_length("text"), F.lit(0)) <= max_passages * PASSAGE_BYTES
    )
    features = sliced_udf(featurize, "array<float>")("text").alias("features")
    featurized = sample.filter(within_limit).select("doc_id", "label", features)
    with_totals = with_running_sums(
        featurized, [], [F.xxhash64("doc_id"), "doc_id"], cells=F.size("features")
    )
    table = (
        with_totals.filter(F.col("cells") <= max_passages * _N_FEATURES)
        .toArrow()
        .sort_by("cells")
    )
    feature_lengths, instances = arrays.from_list_array(table["features"])
    bags = Bags(feature_lengths // _N_FEATURES, instances.reshape(-1, _N_FEATURES))
    return QualityModel(bags, table["label"].to_numpy())


def extract_passage_features(texts: pa.Array) -> tuple[Bags, np.ndarray]:
    """Return a bag of passage features per text, and passage offsets in the concatenated texts."""
    offsets, data = arrays.from_binary(texts)
    lengths = np.diff(offsets)
    bag_sizes = np.maximum((lengths + PASSAGE_BYTES // 2) // PASSAGE_BYTES, 1)
    text_ids = arrays.owners(bag_sizes)
    passage_offsets = (
        offsets[text_ids]
        + arrays.concat_ranges(0, bag_sizes) * lengths[text_ids] // bag_sizes[text_ids]
    )
    passage_offsets = np.append(passage_offsets, len(data))
    n_bytes = np.diff(passage_offsets)

    def histogram(passages: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
        return np.bincount(
            passages * bins + values, minlength=len(text_ids) * bins
        ).reshape(-1, bins)

    words = split_words(texts)
    hashes, rows = words.hashes(), words.rows
    passage_ids = np.searchsorted(passage_offsets, words.starts - rows - 1, "right") - 1
    word_positions = arrays.concat_ranges(0, words.per_text)
    lag1_hashes = np.roll(hashes, 1) * (word_positions > 0)
    lag2_hashes = np.roll(hashes, 2) * (word_positions > 1)
    repeat_masks = (
        hashes == lag1_hashes,
        _is_repeat_in_scope(passage_ids, hashes),
        _is_repeat_in_scope(
            rows, arrays.mix(arrays.mix(lag2_hashes) + lag1_hashes) + hashes
        ),
    )
    word_features = np.column_stack(
        [
            histogram(
                passage_ids, np.minimum(words.lengths // 2, _N_LENGTHS - 1), _N_LENGTHS
            ),
            histogram(
                passage_ids, hashes.view(np.int64) % _N_WORD_BUCKETS, _N_WORD_BUCKETS
            ),
            *(
                np.bincount(passage_ids[mask], minlength=len(text_ids))
                for mask in repeat_masks
            ),
        ]
    )
    n_words = np.bincount(passage_ids, minlength=len(text_ids))
    byte_features = histogram(
        arrays.owners(n_bytes), _build_byte_class_table()[data], _N_BYTE_CLASSES
    )
    ratios = [
        byte_features / np.maximum(n_bytes, 1)[:, None],
        word_features / np.maximum(n_words, 1)[:, None],
        n_bytes / PASSAGE_BYTES,
    ]
    # The square root stabilizes variance across rare and common features.
    return (
        Bags(bag_sizes, np.sqrt(np.column_stack(ratios), dtype=np.float32)),
        passage_offsets,
    )


def _build_byte_class_table() -> np.ndarray:
    class_table = np.where(
        np.arange(256) > 127, _N_BYTE_CLASSES - 2, _N_BYTE_CLASSES - 1
    ).astype(np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        class_table[list(characters.encode())] = class_id
    return class_table


def _is_repeat_in_scope(scopes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that have already occurred in the same scope."""
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[np.unique(arrays.mix(scopes) + hashes, return_index=True)[1]] = False
    return is_repeat
