"""Exact, size-aware Jaccard similarity join on word shingles (based on Deng, Tao and Li, 2018).

With shingles ordered rarest first, similar sets share one shingle in their prefixes, and two if the
prefixes are extended by one. Large sets scan the posting lists of their prefix shingles. Small sets
often have only frequent shingles with long posting lists, so they enumerate two-element subsets
instead and join only with small sets that share a subset. The size boundary between small and large
sets is chosen to minimize estimated cost and never affects the result.

Text is split on ASCII whitespace and ASCII letters are lowercased. A document's set holds the
64-bit hashes of its distinct ``width``-word shingles. Shorter documents produce a single shingle
of all their words. Documents with no words or a NULL id never match. Rows with the same id are
treated as one document with the combined matches of all their texts.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.llm.common import arrays
from reshapekit.llm.common.blocks import partition_into_blocks
from reshapekit.llm.common.rows import doc_id_as_long, repeat_rows
from reshapekit.llm.common.words import split_words
from reshapekit.llm.dedup.set_join import PostingListMatcher, RankedSets, rank_sets
from reshapekit.storage import Scratch, materialize

# Approximate cost of building and shuffling a posting, relative to scanning one.
_POSTING_COST = 16
# Sets that could exceed this many subsets always scan, which bounds the rows generated per set.
_MAX_SUBSETS = 256


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.
    ``boundary`` overrides the maximum set size for subset enumeration.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        sets = _rank_shingle_sets(docs, width, threshold, scratch)
        components = PostingListMatcher(
            sets, _build_postings(sets, boundary), scratch
        ).components()
        return materialize(
            components.withColumnRenamed("size", "n_shingles"), "components"
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Return similar pairs as ``left_id`` < ``right_id`` with their ``jaccard`` similarity.

    Documents with identical sets are not expanded into all pairs. Each is paired, at similarity
    1.0, with the group's minimum id, which represents the group in pairs with other sets.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        sets = _rank_shingle_sets(docs, width, threshold, scratch)
        matches = PostingListMatcher(
            sets, _build_postings(sets, boundary), scratch
        ).links()
        duplicates = sets.copies.select("representative", "doc_id", F.lit(1.0))
        pairs = matches.union(duplicates).groupBy("left_id", "right_id")
        return materialize(pairs.agg(F.max("jaccard").alias("jaccard")), "links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum id in each component.

    Rows with a NULL id are also kept, deduplicated by text.
    """
    components = jaccard_components(docs, width, threshold)
    copy_counts = components.filter(F.col("doc_id") != F.col("component_id")).select(
        F.struct("doc_id", F.lit(None).cast("long").alias("content")).alias("key"),
        F.lit(0).alias("copies"),
    )
    text_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("content")
    return repeat_rows(
        docs, F.struct(doc_id_as_long(), text_hash), copy_counts.distinct(), default=1
    )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> pa.Array:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    counts = np.where(words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0)
    row_indices = arrays.owners(counts)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.per_text)[:-1], counts
    )
    word_counts = words.per_text[row_indices]
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = arrays.mix(
            shingles + hashes[starts + offset] * (offset < word_counts)
        )
    return arrays.to_hash_sets(row_indices, shingles, len(counts))


def choose_size_boundary(sets: RankedSets) -> int:
    """Return the lowest-cost size cutoff for subset enumeration, or 0 if none beats scanning."""
    prefix = F.col("prefix")
    scan_cost = prefix * _POSTING_COST + F.col("scan")
    max_prefix = F.floor(F.col("size") * float(1 - sets.threshold)) + 1
    can_enumerate = (F.col("size") <= _MAX_SUBSETS) & (
        _subset_count(max_prefix) <= _MAX_SUBSETS
    )
    savings = sorted(
        sets.distinct.filter(can_enumerate)
        .groupBy("size")
        .agg(F.sum(scan_cost - _subset_count(prefix) * _POSTING_COST))
        .collect()
    )
    cumulative_savings = list(accumulate((saving for _, saving in savings), initial=0))
    return [0, *(size for size, _ in savings)][
        cumulative_savings.index(max(cumulative_savings))
    ]


def _rank_shingle_sets(
    docs: DataFrame, width: int, threshold: float, scratch: Scratch
) -> RankedSets:
    if width < 1:
        raise ValueError(f"A shingle needs at least one word, not {width}.")
    texts = docs.select(doc_id_as_long(), "text")
    blocks = partition_into_blocks(texts, F.octet_length("text"))
    return rank_sets(
        blocks, lambda block: shingle_sets(block["text"], width), threshold, scratch
    )


def _subset_count(prefix: Column) -> Column:
    return prefix * (prefix + 1) / 2


def _build_postings(sets: RankedSets, boundary: int | None) -> DataFrame:
    if boundary is None:
        boundary = choose_size_boundary(sets)
    shared = F.col("shared")
    prefix = F.col("prefix")
    size = F.col("size")

    def make_posting(key: Column, offset: Column, is_probe: Column | bool) -> Column:
        remaining = F.size(shared) - offset
        return F.struct(
            key.alias("key"), remaining.alias("reach"), F.lit(is_probe).alias("probes")
        )

    def make_subset_postings(end_idx: Column) -> Column:
        # Indexing past the end yields NULL, which matches sets that need only one shared shingle.
        last = F.get(shared, end_idx)
        preceding = F.slice(shared, 1, end_idx)
        return F.transform(
            preceding,
            lambda first: make_posting(F.xxhash64(first, last), end_idx - 1, True),
        )

    subset_postings = F.flatten(
        F.transform(F.sequence(F.lit(1), prefix), make_subset_postings)
    )
    prefix_postings = F.transform(
        F.slice(shared, 1, prefix),
        lambda shingle, rank: make_posting(shingle, rank, size > boundary),
    )
    # A small set also needs prefix postings if its size allows a match with a large set.
    can_match_large = (
        size * sets.threshold.denominator >= (boundary + 1) * sets.threshold.numerator
    )
    small_set_postings = F.when(
        can_match_large, F.concat(subset_postings, prefix_postings)
    ).otherwise(subset_postings)
    postings = F.when(size > boundary, prefix_postings).otherwise(small_set_postings)
    return sets.distinct.select("doc_id", "size", F.inline(postings))
