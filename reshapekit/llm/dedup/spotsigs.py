"""SpotSigs fingerprints for near-duplicate detection (Theobald, Siddharth and Paepcke, 2008).

A *spot signature* is a stop word, the anchor, plus a chain of the content words that follow it.
Menus and other boilerplate contain few anchors, so they have little effect on a fingerprint.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column, let
from reshapekit.llm.common import arrays
from reshapekit.llm.common.batches import sliced_udf
from reshapekit.llm.common.blocks import partition_into_blocks
from reshapekit.llm.common.rows import doc_id_as_long
from reshapekit.llm.common.words import WHITESPACE_AND_PUNCTUATION_TABLE, split_words
from reshapekit.llm.dedup.set_join import PostingListMatcher, RankedSets, rank_sets
from reshapekit.storage import Scratch, materialize

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be "
    "der die das den dem ein eine ist sind "
    "le la les un une des du est sont "
    "el los las una del es son"
)
# Other function words in those languages, skipped when building chains.
FUNCTION_WORDS = (
    "and or of to in on at by for from with as it that this not "
    "und oder von zu auf mit für nicht sich als "
    "et ou de à au en dans pour sur avec que qui pas "
    "y o por para con se su no"
)


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain_length`` content words at stride ``distance``.

    Text is tokenized on ASCII whitespace and punctuation, and only A to Z are lowercased. Chains
    are truncated at the end of the text. If a text has no anchors, every word is treated as one.
    """

    anchors: str = ANCHORS
    function_words: str = FUNCTION_WORDS
    chain_length: int = 2
    distance: int = 1

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return a text's sorted, distinct 64-bit signatures (empty if it is NULL or has no words)."""
        return sliced_udf(self.fingerprint_batch, "array<long>")(as_column(text))

    def near_duplicates(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Transitively cluster documents with :func:`fingerprint_similarity` >= ``threshold``.

        Fingerprints are partitioned by length so that similar ones fall in the same or adjacent
        partitions, and each partition has an inverted index of its rarest signatures. There are
        no false negatives. A document with no words or a NULL id matches nothing; rows with the
        same id are treated as one document.

        Returns ``doc_id``, ``n_signatures`` and ``class_id`` (the cluster's minimum id) per row.
        """
        with Scratch(docs.sparkSession, "spotsigs") as scratch:
            fingerprints = scratch.store(
                docs.select(doc_id_as_long(), self.fingerprint("text").alias("print"))
            )
            blocks = partition_into_blocks(fingerprints, F.size("print") * 8)
            sets = rank_sets(blocks, lambda block: block["print"], threshold, scratch)
            clusters = PostingListMatcher(
                sets, _build_postings(sets), scratch
            ).components()
            return materialize(
                clusters.toDF("doc_id", "n_signatures", "class_id"), "classes"
            )

    def fingerprint_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`fingerprint` for an Arrow array of texts."""
        words = split_words(texts, WHITESPACE_AND_PUNCTUATION_TABLE)
        hashes, rows = words.hashes(), words.rows
        is_anchor = _is_in_word_list(hashes, self.anchors)
        is_content = ~(is_anchor | _is_in_word_list(hashes, self.function_words))
        has_anchor = np.bincount(rows[is_anchor], minlength=len(texts)) > 0
        anchor_idx = np.flatnonzero(is_anchor | ~has_anchor[rows])

        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_rows = np.append(rows[is_content], -1)
        content_idx = np.cumsum(is_content)[anchor_idx] - 1
        signatures = hashes[anchor_idx]
        for _ in range(self.chain_length):
            content_idx = np.minimum(
                content_idx + self.distance, len(content_hashes) - 1
            )
            in_same_text = content_rows[content_idx] == rows[anchor_idx]
            signatures = arrays.mix(
                arrays.mix(signatures) + content_hashes[content_idx] * in_same_text
            )
        return arrays.to_hash_sets(rows[anchor_idx], signatures, len(texts))


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Identical fingerprints, including empty ones, score 1. The intersection is skipped when the
    lengths alone show that the threshold cannot be met.
    """
    left, right = as_column(left), as_column(right)
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def compute_jaccard(overlap: Column) -> Column:
        jaccard = overlap / (min_size + max_size - overlap)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    return (
        F.when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(let(F.size(F.array_intersect(left, right)), compute_jaccard))
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return F.lower(
        F.array_join(F.transform(as_column(fingerprint), lambda sig: F.hex(sig)), " ")
    )


def length_partitions(threshold: Fraction) -> list[int]:
    """Return each partition's minimum length. Similar sets are at most one partition apart."""
    growth_factor = max(1 / threshold, Fraction(11, 10))
    lower_bounds = [1]
    while lower_bounds[-1] < 2**31:
        lower_bounds.append(math.ceil(lower_bounds[-1] * growth_factor))
    return lower_bounds


def _build_postings(sets: RankedSets) -> DataFrame:
    """Index each fingerprint in its own length partition (as a probe) and in the next one."""
    lower_bounds = F.lit(length_partitions(sets.threshold))
    partition_id = F.size(F.filter(lower_bounds, lambda bound: bound <= F.col("size")))
    return (
        sets.distinct.select(
            "doc_id",
            "size",
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, F.col("prefix")).alias("rarest"),
            F.posexplode(F.sequence(partition_id, partition_id + 1)).alias(
                "further", "partition"
            ),
        )
        .select("*", F.posexplode("rarest").alias("rank", "signature"))
        .select(
            "doc_id",
            "size",
            F.xxhash64("partition", "signature").alias("key"),
            (F.col("n_shared") - F.col("rank")).alias("reach"),
            (F.col("further") == 0).alias("probes"),
        )
    )


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    """Return a boolean mask of the hashes that match a word in ``word_list``."""
    word_hashes = split_words(
        pa.array([word_list]), WHITESPACE_AND_PUNCTUATION_TABLE
    ).hashes()
    return pc.is_in(hashes, pa.array(word_hashes)).to_numpy(zero_copy_only=False)
