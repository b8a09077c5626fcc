"""Score texts by their coding cost in bits under a context-mixing model of the corpus.

Each text is normalized to its words, with A to Z lowercased and one space after each word, followed
by an end marker. The model predicts this sequence bit by bit. The first byte of a word is predicted
from the end of the previous word (a word boundary, or *joint*); the other bytes are predicted from
the word's prefix. Words and boundaries, collectively *units*, therefore cost the same wherever they
occur, and each distinct unit is scored only once:

1. Count the units across all documents.
2. Aggregate zero and one counts for every hashed context over all training text. These tables
   grow with the corpus and stay distributed across the cluster.
3. Train a :class:`ContextMixer` online on each block of units, then average the mixers.
4. Score every unit with the averaged mixer and sum the costs per document.

The mixer is frozen in step 4, so scores do not depend on document order.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.llm.common import arrays
from reshapekit.llm.common.batches import iter_slices
from reshapekit.llm.common.blocks import (
    BLOCK_BYTES,
    partition_into_blocks,
    partition_distinct_into_blocks,
    total_row_bytes,
)
from reshapekit.llm.common.rows import doc_id_as_long
from reshapekit.llm.common.words import PREFIX_MASKS, SPACE, split_words
from reshapekit.llm.scoring.context_mixer import ContextMixer, counts_to_states
from reshapekit.storage import Scratch, materialize, release_shuffles

# Context length in bytes for each predictor. One extra predictor uses the unit's entire prefix.
ORDERS = (1, 2, 3, 5)
_N_PREDICTORS = len(ORDERS) + 1

# No word starts with this byte.
_END_MARK = ord("\n")
# A boundary (joint) is three bytes, a space and the byte to predict. A word has a space on either
# side, and the cost of its first byte is attributed to the preceding boundary.
_JOINT_BYTES, _JOINT_GIVEN, _WORD_GIVEN = 5, 4, 2

# Each byte of a unit needs about 300 bytes of working memory, so keep unit blocks small.
_UNIT_BLOCK_BYTES = 2**20
_BYTES_PER_STEP, _BYTES_PER_PASS = 256, 4096

_UNIT_COUNTS = "unit binary, given int, count long"
_UNIT_FACTS = np.dtype([("count", np.int64), ("bits", np.float32)])
_TOTALS = "doc_id long, trained boolean, n_tokens long, n_known long, n_bytes long, "
_TOTALS += "log_counts double, bits double"


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Train on the rows where ``train`` is true, then score every row.

    Rows are not deduplicated. A NULL text, or one without words, consists of only the end marker.
    With no training rows, every bit has probability 0.5. Returns, for every row:

    - ``doc_id``, and whether it was ``trained`` on;
    - ``bits``, ``n_bytes`` (of the normalized text), ``bits_per_byte``, and ``score``, the
      equivalent base-10 log probability;
    - ``base_score``, a unigram baseline with add-one smoothing whose tokens are the words and one
      end marker, along with ``n_tokens``, ``n_known`` (tokens seen in training) and
      ``train_tokens``.
    """
    spark = docs.sparkSession
    texts = docs.select(
        doc_id_as_long(), "text", train.eqNullSafe(True).alias("trained")
    )
    with Scratch(spark, "language-model") as scratch:
        is_word = F.col("given") == _WORD_GIVEN
        count = F.col("count")
        units, metrics = scratch.store_measured(
            texts.select("text", "trained")
            .mapInArrow(_count_units, _UNIT_COUNTS)
            .groupBy("unit", "given")
            .agg(F.sum("count").alias("count"))
            # Keys are hashes, which do not compress, so they are added after the shuffle.
            .mapInArrow(_with_unit_keys, f"key long, {_UNIT_COUNTS}"),
            words=F.sum(F.when(is_word, count)),
            tokens=F.sum(F.when(~is_word, count)),
            distinct_words=F.count_if(is_word & (count > 0)),
            weight=total_row_bytes(F.octet_length("unit")),
        )
        release_shuffles(spark)
        unit_costs = materialize(
            _score_units(units, metrics["weight"], scratch), "unit-costs"
        )
    release_shuffles(spark)

    # Every token follows exactly one boundary.
    n_tokens = metrics["tokens"] or 0
    n_end_markers = n_tokens - (metrics["words"] or 0)
    smoothed_total = n_tokens + metrics["distinct_words"] + (n_end_markers > 0) + 1

    blocks = partition_into_blocks(texts, F.octet_length("text"))
    unit_stats = blocks.look_up(
        lambda block: _Units(block["text"]).keys, unit_costs, _UNIT_FACTS
    )
    return blocks.map(
        lambda block, stats: _aggregate_document_scores(block, stats, n_end_markers),
        _TOTALS,
        unit_stats,
    ).select(
        "doc_id",
        "trained",
        "bits",
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
    )


class _Units:
    """Unit occurrences in a batch of texts: all words first, then all boundaries."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.words = words = split_words(texts)
        word_rows = words.rows
        boundary_ids = np.arange(len(word_rows)) + word_rows
        self._joints = np.full((len(word_rows) + len(texts), 8), SPACE, np.uint8)
        self._joints[:, _JOINT_GIVEN] = _END_MARK
        self._joints[boundary_ids, _JOINT_GIVEN] = words.data[words.starts]
        for lookback in range(1, _JOINT_GIVEN):
            suffix_bytes = words.data[
                words.starts + np.maximum(words.lengths - lookback, -1)
            ]
            self._joints[boundary_ids + 1, _JOINT_GIVEN - 1 - lookback] = suffix_bytes
        self.keys = np.append(words.hashes(), _joint_keys(self._joints))
        self.rows = np.append(word_rows, arrays.owners(words.per_text + 1))

    def spell(self, indices: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each selected occurrence's bytes and the length of its context-only prefix."""
        words = self.words
        n_boundaries = len(self._joints)
        starts = np.append(
            words.starts - 1, len(words.data) + 8 * np.arange(n_boundaries)
        )[indices]
        lengths = np.append(words.lengths + 2, np.full(n_boundaries, _JOINT_BYTES))[
            indices
        ]
        data = np.append(words.data, self._joints)[
            arrays.concat_ranges(starts, lengths)
        ]
        context_lengths = np.where(
            indices < len(words.starts), _WORD_GIVEN, _JOINT_GIVEN
        )
        return arrays.to_binary(
            arrays.lengths_to_offsets(lengths), data
        ), context_lengths.astype(np.int32)


def _joint_keys(boundaries: np.ndarray) -> np.ndarray:
    """Hash word boundaries into keys. Each input row is space-padded to eight bytes."""
    return arrays.mix(boundaries.view("<u8").ravel())


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct units in each slice of texts, with their counts in its training rows."""
    for batch in batches:
        for texts, trained in iter_slices(batch.columns, BLOCK_BYTES):
            units = _Units(texts)
            encoded = pa.array(units.keys.view(np.int64)).dictionary_encode()
            unit_ids = encoded.indices.to_numpy()
            representatives = np.zeros(len(encoded.dictionary), np.int64)
            representatives[unit_ids] = np.arange(len(unit_ids))
            train_mask = trained.to_numpy(zero_copy_only=False)[units.rows]
            counts = np.bincount(unit_ids[train_mask], minlength=len(representatives))
            yield pa.record_batch(
                [*units.spell(representatives), counts], ["unit", "given", "count"]
            )


def _with_unit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend a ``key`` column that matches the keys computed by :class:`_Units`."""
    for batch in batches:
        units = batch["unit"]
        is_word = batch["given"].to_numpy() == _WORD_GIVEN
        keys = np.empty(len(batch), np.uint64)
        keys[is_word] = split_words(units.filter(is_word)).hashes()
        boundaries = arrays.from_binary(units.filter(~is_word))[1].reshape(
            -1, _JOINT_BYTES
        )
        padding = np.full((len(boundaries), 8 - _JOINT_BYTES), SPACE, np.uint8)
        keys[~is_word] = _joint_keys(np.hstack([boundaries, padding]))
        yield pa.record_batch(
            [keys.view(np.int64), *batch.columns], ["key", *batch.schema.names]
        )


def _score_units(units: DataFrame, weight: int | None, scratch: Scratch) -> DataFrame:
    """Train the mixer and return each unit's ``key``, ``count`` and coding cost in ``bits``."""
    # State lookup, training and scoring are separate queries, which cannot share a shuffle.
    blocks = partition_distinct_into_blocks(units, weight, _UNIT_BLOCK_BYTES).store(
        scratch
    )

    def build_requests(block):
        contexts = _build_contexts(block)
        counts = np.bincount(
            contexts.events.ravel(), np.tile(contexts.occurrences, _N_PREDICTORS)
        )
        return contexts.keys, contexts.keys, counts

    responses = blocks.ask(
        build_requests, [np.uint64, np.float32], _bit_states, (np.uint16, 8)
    )
    states = blocks.store_replies(responses, scratch)
    release_shuffles(units.sparkSession)

    weighted_mean = F.sum(F.col("value") * F.col("experience")) / F.sum("experience")
    block_params = blocks.map(
        _train_mixer, "parameter long, value float, experience double", states
    )
    # Safe to collect: a mixer has fewer than a thousand parameters.
    trained_params = dict(
        block_params.groupBy("parameter").agg(F.round(weighted_mean, 6)).collect()
    )
    release_shuffles(units.sparkSession)

    def score_block(block, block_states):
        return _unit_costs(
            block, block_states, ContextMixer(_N_PREDICTORS, trained_params)
        )

    return blocks.map(score_block, "key long, count long, bits float", states)


class _Contexts(NamedTuple):
    """Contexts and prediction targets for a block of units.

    A *step* is a distinct (unit prefix, next byte) pair. An *event* is one predictor's (context,
    next byte) pair for a step; its key is the context hash with the next byte in the low 8 bits.
    """

    keys: np.ndarray  # distinct event keys, sorted ascending
    events: np.ndarray  # index into keys for each (predictor, step)
    occurrences: np.ndarray  # count of each step in the training text
    steps: np.ndarray  # step index of each predicted byte
    units: np.ndarray  # unit index of each predicted byte


def _build_contexts(block: pa.Table) -> _Contexts:
    offsets, data = arrays.from_binary(block["unit"])
    lengths = np.diff(offsets)
    context_lengths = block["given"].to_numpy()
    unit_ids = arrays.owners(lengths - context_lengths)
    positions = arrays.concat_ranges(
        offsets[:-1] + context_lengths, lengths - context_lengths
    )

    def hash_events(contexts: np.ndarray, byte_positions: np.ndarray) -> np.ndarray:
        return arrays.mix(contexts) & ~np.uint64(0xFF) | data[byte_positions]

    prefix_sums = np.cumsum(
        np.append(
            np.uint64(0), arrays.mix(arrays.concat_ranges(0, lengths) << 8 | data)
        )
    )
    prefix_keys = hash_events(
        prefix_sums[positions] - prefix_sums[offsets[unit_ids]], positions
    )
    prefix_keys, steps = np.unique(prefix_keys, return_inverse=True)
    representatives = np.zeros(len(prefix_keys), np.int64)
    representatives[steps] = np.arange(len(steps))

    step_positions = positions[representatives]
    keys = []
    windows = arrays.eight_byte_view(np.append(data, np.zeros(8, np.uint8)))
    for order in ORDERS:
        lookback = np.minimum(
            step_positions - offsets[unit_ids[representatives]], order
        )
        order_tag = (8 * order + lookback).astype(np.uint64) << np.uint64(56)
        keys.append(
            hash_events(
                windows[step_positions - lookback] & PREFIX_MASKS[lookback] | order_tag,
                step_positions,
            )
        )
    keys, events = np.unique(np.concatenate([*keys, prefix_keys]), return_inverse=True)
    occurrences = np.bincount(steps, block["count"].to_numpy()[unit_ids])
    return _Contexts(
        keys, events.reshape(_N_PREDICTORS, -1), occurrences, steps, unit_ids
    )


def _bit_states(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each event in a shard, return its context's packed zero/one counts before each bit."""
    keys, event_ids = np.unique(keys, return_inverse=True)
    totals = match_counts = np.bincount(event_ids, counts)
    states = np.empty((len(keys), 8), np.uint16)
    for shift in range(8):
        starts, sizes = arrays.find_runs(keys >> np.uint64(shift + 1))
        prefix_counts = np.add.reduceat(totals, starts).repeat(sizes)
        ones = np.where(
            keys >> np.uint64(shift) & np.uint64(1),
            match_counts,
            prefix_counts - match_counts,
        )
        states[:, 7 - shift], match_counts = (
            counts_to_states(prefix_counts - ones, ones),
            prefix_counts,
        )
    return states.take(event_ids, axis=0)


def _train_mixer(block: pa.Table, states: np.ndarray) -> pa.Table:
    """Train a mixer in one online pass over the block's training steps, in hash order."""
    contexts = _build_contexts(block)
    mixer = ContextMixer(_N_PREDICTORS)
    train_steps = np.flatnonzero(contexts.occurrences)
    for start in range(0, len(train_steps), _BYTES_PER_STEP):
        steps = train_steps[start : start + _BYTES_PER_STEP]
        mixer.learn(
            states.take(contexts.events[:, steps], axis=0), contexts.occurrences[steps]
        )
    updated = np.flatnonzero(mixer.experience)
    return pa.table(
        {
            "parameter": updated,
            "value": mixer.parameters[updated],
            "experience": mixer.experience[updated],
        }
    )


def _unit_costs(block: pa.Table, states: np.ndarray, mixer: ContextMixer) -> pa.Table:
    contexts = _build_contexts(block)
    costs = np.zeros(len(contexts.occurrences))
    for start in range(0, len(costs), _BYTES_PER_PASS):
        events = contexts.events[:, start : start + _BYTES_PER_PASS]
        values = contexts.keys[events[-1]].astype(np.uint8)
        costs[start : start + _BYTES_PER_PASS] = mixer.cost(
            states.take(events, axis=0), values
        )
    bits = np.bincount(contexts.units, costs[contexts.steps]).astype(np.float32)
    return pa.table({"key": block["key"], "count": block["count"], "bits": bits})


def _aggregate_document_scores(
    block: pa.Table, unit_stats: np.ndarray, n_end_markers: int
) -> pa.Table:
    units = _Units(block["text"])
    words = units.words
    unit_ids = np.unique(units.keys, return_inverse=True)[1]
    counts = unit_stats["count"][unit_ids[: len(words.starts)]]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(units.rows[: len(values)], values, len(block))

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": words.per_text + 1,
            "n_known": sum_per_text(counts > 0).astype(np.int64) + (n_end_markers > 0),
            "n_bytes": sum_per_text(words.lengths + 1).astype(np.int64) + 1,
            "log_counts": sum_per_text(np.log10(counts + 1))
            + math.log10(n_end_markers + 1),
            "bits": sum_per_text(unit_stats["bits"][unit_ids]),
        }
    )
