"""Shared building blocks for exact Jaccard joins: element ranking and posting list matching.

A join ranks its sets with :func:`rank_sets`, indexes each one so that any two similar sets share
a key, and passes the resulting *postings* to :class:`PostingListMatcher`. A posting has

- ``key``, ``doc_id`` and the set's ``size``;
- ``reach``, an upper bound on the overlap with any set for which this is the first shared key;
- ``probes``: two sets are compared under this key only if at least one has this flag set.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import evaluate_once
from reshapekit.llm.common import arrays
from reshapekit.llm.common.blocks import Blocks
from reshapekit.llm.dedup.components import find_component_roots
from reshapekit.storage import Scratch, release_shuffles

# Posting lists longer than this are split across multiple tasks.
_POSTING_CHUNK_SIZE = 256

_RANKED_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, shared array<long>, prefix int, scan long"
)


class RankedSets(NamedTuple):
    """The sets of a corpus, prepared for a similarity join at ``threshold``.

    ``sizes`` has the ``doc_id`` and ``size`` of every row.

    ``distinct`` has the deduplicated candidate sets, each keyed by its minimum ``doc_id``. Besides
    ``size``, its columns are ``shared`` (elements that also occur in other documents, rarest
    first), ``prefix`` (the length of the prefix of ``shared`` that any similar set must overlap)
    and ``scan`` (the total corpus frequency of the prefix elements).

    ``copies`` maps the ``doc_id`` of each duplicate of such a set to its ``representative``.
    """

    sizes: DataFrame
    distinct: DataFrame
    copies: DataFrame
    threshold: Fraction


def rank_sets(
    blocks: Blocks,
    extract_sets: Callable[[pa.Table], pa.Array],
    threshold: float,
    scratch: Scratch,
) -> RankedSets:
    """Count element frequencies across the corpus and sort each set's elements by frequency.

    ``extract_sets`` returns a sorted list of distinct 64-bit hashes for each row of a block. Most
    sets have too many unique elements to match any other set and are pruned here.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )

    counts = blocks.count(
        lambda block: arrays.from_list_array(extract_sets(block))[1].view(np.uint64)
    )
    ranked = scratch.store(
        blocks.map(
            lambda block, totals: _rank_elements(
                block["doc_id"], extract_sets(block), totals, min_jaccard
            ),
            _RANKED_SETS_SCHEMA,
            counts,
        )
    )
    release_shuffles(ranked.sparkSession)

    candidates = ranked.filter(
        F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    )
    representatives = scratch.store(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    join_keys = ["digest", "doc_id"]
    distinct = (
        candidates.join(representatives, join_keys)
        .dropDuplicates(join_keys)
        .drop("digest")
    )
    duplicates = (
        candidates.join(
            representatives.withColumnRenamed("doc_id", "representative"), "digest"
        )
        .filter(F.col("doc_id") != F.col("representative"))
        .select("doc_id", "representative")
    )
    return RankedSets(
        ranked.select("doc_id", "size"),
        scratch.store(distinct),
        duplicates,
        min_jaccard,
    )


class PostingListMatcher:
    """Finds similar sets within each posting list.

    Candidate pairs are pruned by size and overlap bound, then verified by exact intersection.
    Tables are materialized before joining so that Spark can split skewed join keys.
    """

    def __init__(self, sets: RankedSets, postings: DataFrame, scratch: Scratch):
        self._sets, self._scratch = sets, scratch
        # The leader is the set with the fewest rarer elements: the others most likely derive from it.
        leader_priority = F.struct(
            F.col("reach") / F.col("size"), "probes", "size", "reach", "doc_id"
        )
        list_stats = postings.groupBy("key").agg(
            F.count("*").alias("n"), F.max(leader_priority).alias("leader")
        )
        self._entries = scratch.store(
            postings.join(scratch.store(list_stats.filter("n > 1")), "key")
        )

    def links(self) -> DataFrame:
        """Return ``left_id`` < ``right_id`` and ``jaccard`` for all similar pairs of distinct sets."""
        singletons = self._entries.withColumns(
            {"group": F.col("doc_id"), "outside": F.lit(True)}
        )
        return self._similar(self._pairs_across_groups(singletons))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``size`` and ``component_id`` (the component's minimum id) per row.

        The first pass compares each posting list's members only with its leader, which connects
        a large cluster of near-duplicates in linear time. The second pass compares all pairs
        still in different connected components, since only those can change the result.
        """
        leader = F.col("leader")
        member = F.struct("doc_id", "size", "reach", "probes")
        leader_candidates = self._entries.filter(self._may_match(leader, member))
        leader_edges = self._similar(
            leader_candidates.select(leader["doc_id"], "doc_id")
        ).drop("jaccard")
        initial_roots = self._scratch.store(
            find_component_roots(leader_edges, self._scratch)
        )

        entries = _with_root(self._entries, F.col("doc_id"), initial_roots, "group")
        entries = _with_root(entries, leader["doc_id"], initial_roots, "leader")
        entries = entries.withColumn("outside", F.col("group") != leader).drop("leader")
        remaining_edges = self._similar(
            self._pairs_across_groups(self._scratch.store(entries))
        )

        edges = initial_roots.union(remaining_edges.drop("jaccard")).union(
            self._sets.copies
        )
        roots = find_component_roots(edges, self._scratch)
        return _with_root(self._sets.sizes, F.col("doc_id"), roots, "component_id")

    def _pairs_across_groups(self, entries: DataFrame) -> DataFrame:
        """Generate cross-group candidate pairs with a salted self-join.

        Each entry ``outside`` the leader's group is replicated to every chunk of its posting list.
        """
        n_chunks = F.ceil(F.col("n") / _POSTING_CHUNK_SIZE)
        entry = F.struct("doc_id", "size", "reach", "probes", "group", "outside")
        replicated = entries.filter("outside").select(
            "key",
            F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("part"),
            entry.alias("a"),
        )
        salted = entries.select(
            "key",
            F.pmod(F.xxhash64("doc_id"), n_chunks).alias("part"),
            entry.alias("b"),
        )
        a, b = F.col("a"), F.col("b")
        is_canonical_pair = ~b["outside"] | (a["doc_id"] < b["doc_id"])
        return (
            replicated.join(salted, ["key", "part"])
            .filter(
                (a["group"] != b["group"]) & is_canonical_pair & self._may_match(a, b)
            )
            .select(a["doc_id"], b["doc_id"])
        )

    def _may_match(self, a: Column, b: Column) -> Column:
        can_meet_threshold = self._is_enough(
            F.least(a["reach"], b["reach"]), a["size"] + b["size"]
        )
        return (
            (a["doc_id"] != b["doc_id"])
            & (a["probes"] | b["probes"])
            & can_meet_threshold
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        threshold = self._sets.threshold
        return (
            overlap.cast("long") * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def _similar(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates.toDF("a", "b").select(
            F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id")
        )
        sets = self._sets.distinct.select("doc_id", "size", "shared")
        overlap = F.col("overlap")
        total_size = F.col("left_size") + F.col("right_size")
        return (
            pairs.distinct()
            .join(sets.toDF("left_id", "left_size", "left"), "left_id")
            .join(sets.toDF("right_id", "right_size", "right"), "right_id")
            .transform(
                evaluate_once, "overlap", F.size(F.array_intersect("left", "right"))
            )
            .filter(self._is_enough(overlap, total_size))
            .select(
                "left_id",
                "right_id",
                (overlap / (total_size - overlap)).alias("jaccard"),
            )
        )


def _with_root(
    df: DataFrame, node: Column, roots: DataFrame, output_col: str
) -> DataFrame:
    joined = df.withColumn("node", node).join(roots, "node", "left")
    return joined.withColumn(output_col, F.coalesce("root", "node")).drop(
        "node", "root"
    )


def _rank_elements(
    doc_ids: pa.ChunkedArray, sets: pa.Array, totals: np.ndarray, threshold: Fraction
) -> pa.Table:
    sizes, elements = arrays.from_list_array(sets)
    rows = arrays.owners(sizes)
    counts = totals[np.unique(elements.view(np.uint64), return_inverse=True)[1]]
    n_shared = np.bincount(rows[counts > 1], minlength=len(sizes))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    is_candidate = n_shared >= min_overlap
    n_shared, prefix_lengths = (
        n_shared * is_candidate,
        (n_shared - min_overlap + 1) * is_candidate,
    )

    shared_idx = np.flatnonzero(is_candidate[rows] & (counts > 1))
    shared_idx = shared_idx[
        np.argsort(rows[shared_idx] << 32 | counts[shared_idx], kind="stable")
    ]
    prefix_idx = shared_idx[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_shared)[:-1], prefix_lengths)
    ]
    scan_costs = np.bincount(rows[prefix_idx], counts[prefix_idx], len(sizes)).astype(
        np.int64
    )

    offsets = arrays.lengths_to_offsets(sizes)
    digests = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        row_elements = elements[offsets[row] : offsets[row + 1]]
        digests[row] = hashlib.blake2b(row_elements, digest_size=16).digest()
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": arrays.to_list_array(n_shared, elements[shared_idx]),
            "prefix": prefix_lengths.astype(np.int32),
            "scan": scan_costs,
        }
    )
