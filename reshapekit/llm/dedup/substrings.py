"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is a substring of ``length`` bytes. Its *minimizer* is the minimum hash of its shorter
substrings, so identical windows always share a minimizer and adjacent windows usually do. A run
of windows with the same minimizer is a *segment* (see ``_Stretches``). There are three stages:

1. Count minimizers across the corpus. A segment with a unique minimizer has no duplicates.
2. Deduplicate the remaining segments within each block and shuffle them to shards by minimizer.
   Each shard sorts their suffixes, making identical windows adjacent, and reports the windows
   that also occur in an earlier document. The comparison uses bytes, not hashes.
3. Remove the reported windows from each block's texts.

To avoid skew, the windows of a very frequent minimizer are shuffled individually, keyed by a hash
of all their bytes. A phrase that occurs in many different contexts is thus spread over all shards.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.llm.common import arrays
from reshapekit.llm.common.blocks import TextField, partition_into_blocks
from reshapekit.llm.common.rows import doc_id_as_long
from reshapekit.llm.common.words import PREFIX_MASKS
from reshapekit.llm.dedup.deep_shallow import sort_suffixes

# Maximum windows per segment, limited by the width of its result bitmask.
_MAX_WINDOWS = 32
# Minimizers are computed in chunks that fit in the CPU cache.
_CHUNK_BYTES = 2**15
# Sorting needs about 100 bytes per suffix, so shards are smaller than blocks.
_SHARDS_PER_BLOCK = 4
_MAX_DOC_ID = np.iinfo(np.int64).max

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, skew_threshold: int = 8192
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Texts are processed as UTF-8 bytes. Duplicates are detected in the original input, not in the
    text left after removal, and a substring never spans documents. Repeats within a text, or
    between rows with the same id, are kept. NULL ids sort last. A minimizer with more than
    ``skew_threshold`` segments is spread across shards, which does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``) and the ``kept`` bytes for every row. A span may split a multi-byte character.
    """
    if length < 8:
        raise ValueError(f"Repeats must be at least 8 bytes long, not {length}.")
    texts = docs.select(doc_id_as_long(), "text")
    blocks = partition_into_blocks(texts, F.octet_length("text"))

    def build_requests(block, counts):
        return _SegmentLookup(block, counts, length, skew_threshold).questions()

    def find_duplicates(n_windows, doc_ids, contents):
        return _find_duplicate_windows(contents, n_windows, doc_ids, length)

    def remove_duplicates(block, counts, responses):
        return _remove_windows(
            block,
            _SegmentLookup(block, counts, length, skew_threshold).repeats(responses),
            length,
        )

    counts = blocks.count(lambda block: _stretches(block, length).keys)
    fields = [np.uint8, np.int64, TextField((np.uint64, _row_words(length)))]
    duplicate_masks = blocks.ask(
        build_requests,
        fields,
        find_duplicates,
        np.uint32,
        counts,
        shards_per_block=_SHARDS_PER_BLOCK,
    )
    return blocks.map(remove_duplicates, _RESULT_SCHEMA, counts, duplicate_masks)


class _Stretches(NamedTuple):
    """Segments (runs of consecutive windows) in a block's concatenated texts."""

    starts: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[indexer] for column in self))


class _SegmentGroups:
    """Segments grouped by content. ``distinct`` has one per group, with the group's minimum id."""

    def __init__(self, segments: _Stretches, contents: np.ndarray):
        rows = pa.Array.from_buffers(
            pa.binary(8 * contents.shape[1]),
            len(contents),
            [None, pa.py_buffer(contents.ravel())],
        )
        encoded = rows.dictionary_encode()
        self._stretches = segments
        self._group = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[self._group] = np.arange(len(contents))
        min_ids = np.full(len(representatives), _MAX_DOC_ID)
        np.minimum.at(min_ids, self._group, segments.ids)
        self.distinct = segments.take(representatives)._replace(ids=min_ids)

    def masks(self, distinct_masks: np.ndarray) -> np.ndarray:
        """Return each segment's bitmask of duplicate windows.

        Segments in their group's earliest document use the group's mask; the rest flag every window.
        """
        is_earliest = self._stretches.ids == self.distinct.ids[self._group]
        return np.where(
            is_earliest, distinct_masks[self._group], (1 << self._stretches.windows) - 1
        )


class _SegmentLookup:
    """Builds lookup requests for a block's shared segments and maps responses to byte offsets."""

    def __init__(
        self, block: pa.Table, counts: np.ndarray, length: int, skew_threshold: int
    ):
        self._length = length
        padding = np.zeros(8 * _row_words(length), np.uint8)
        data = np.append(arrays.from_binary(block["text"])[1], padding)
        self._rows = sliding_window_view(data, len(padding))

        segments = _stretches(block, length)
        keys, key_idx = np.unique(segments.keys, return_inverse=True)
        self._shared = segments.take(counts[key_idx] > 1)
        self._copies = _SegmentGroups(self._shared, self._contents(self._shared))

        distinct = self._copies.distinct
        self._is_crowded = counts[np.searchsorted(keys, distinct.keys)] > skew_threshold
        self._crowded = skewed = distinct.take(self._is_crowded)
        starts = arrays.concat_ranges(skewed.starts, skewed.windows)
        exploded = skewed.take(arrays.owners(skewed.windows))
        exploded = exploded._replace(starts=starts, windows=np.ones_like(starts))
        contents = self._contents(exploded)
        self._singles = _SegmentGroups(
            exploded._replace(keys=_hash_rows(contents)), contents
        )

        column_pairs = zip(
            distinct.take(~self._is_crowded), self._singles.distinct, strict=True
        )
        self._asked = _Stretches(*map(np.concatenate, column_pairs))
        self._order = _sort_by_key_and_content(
            self._asked.keys, self._contents(self._asked)
        )

    def questions(self) -> tuple[np.ndarray, ...]:
        """Return the keys, window counts, minimum ids and contents of the distinct segments."""
        requests = self._asked.take(self._order)
        return requests.keys, requests.windows, requests.ids, self._contents(requests)

    def repeats(self, responses: np.ndarray) -> np.ndarray:
        """Return the sorted offsets of all windows that also occur in an earlier document."""
        request_masks = np.zeros(len(responses), np.int64)
        request_masks[self._order] = responses
        segment_masks, window_masks = np.split(
            request_masks, [np.count_nonzero(~self._is_crowded)]
        )
        bits = self._singles.masks(window_masks) << arrays.concat_ranges(
            0, self._crowded.windows
        )

        masks = np.zeros(len(self._is_crowded), np.int64)
        masks[~self._is_crowded] = segment_masks
        np.add.at(
            masks, np.flatnonzero(self._is_crowded).repeat(self._crowded.windows), bits
        )
        masks = self._copies.masks(masks).astype("<u4")
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little")
        )
        return self._shared.starts[set_bits // _MAX_WINDOWS] + set_bits % _MAX_WINDOWS

    def _contents(self, segments: _Stretches) -> np.ndarray:
        """Pack each segment into a row of 64-bit words: its bytes, a 0x01 terminator, then zeros."""
        sizes = segments.windows + self._length - 1
        rows = np.ascontiguousarray(self._rows[segments.starts])
        words = rows.view("<u8")
        for word_idx in range(self._length // 8, words.shape[1]):
            words[:, word_idx] &= PREFIX_MASKS[np.clip(sizes - 8 * word_idx, 0, 8)]
        rows[np.arange(len(rows)), sizes] = 1
        return words


def _row_words(length: int) -> int:
    return (length + _MAX_WINDOWS + 7) // 8


def _hash_rows(contents: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(contents), np.uint64)
    for words in contents.T:
        hashes = arrays.mix(hashes + words)
    return hashes


def _sort_by_key_and_content(keys: np.ndarray, contents: np.ndarray) -> np.ndarray:
    packed = arrays.to_binary(
        np.arange(len(keys) + 1) * 8 * contents.shape[1], contents
    )
    table = pa.table({"key": keys, "content": packed, "row": np.arange(len(keys))})
    return table.sort_by([("key", "ascending"), ("content", "ascending")])[
        "row"
    ].to_numpy()


def _stretches(block: pa.Table, length: int) -> _Stretches:
    """Group all windows in the block's texts into segments."""
    offsets, data = arrays.from_binary(block["text"])
    minimizers = _minimizers(data, length)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.append(arrays.is_run_start(minimizers), True)
    is_boundary[np.minimum(np.append(offsets, start_limits), len(minimizers))] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    rows = rows[in_bounds]

    n_segments = (ends - starts + _MAX_WINDOWS - 1) // _MAX_WINDOWS
    starts = starts.repeat(n_segments) + _MAX_WINDOWS * arrays.concat_ranges(
        0, n_segments
    )
    n_windows = np.minimum(ends.repeat(n_segments) - starts, _MAX_WINDOWS)
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[rows.repeat(n_segments)]
    return _Stretches(starts, n_windows, doc_ids, arrays.mix(minimizers[starts]))


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    width = 8 * max(length // 16, 1)
    minimizers = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for start in range(0, len(minimizers), _CHUNK_BYTES):
        words = arrays.mix(
            arrays.eight_byte_view(data[start : start + _CHUNK_BYTES + length - 1])
        )
        n_substrings = len(words) - width + 8
        hashes = words[:n_substrings]
        for offset in range(8, width, 8):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + words[offset : offset + n_substrings]
            )
        covered = 1
        while step := min(covered, length - width + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start : start + _CHUNK_BYTES] = hashes
    return minimizers


def _find_duplicate_windows(
    contents: np.ndarray, n_windows: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per segment in a shard, flagging windows that also occur under a smaller id."""
    rows = np.arange(len(doc_ids))
    groups = _SegmentGroups(
        _Stretches(rows, n_windows.astype(np.int64), doc_ids, rows), contents
    )
    rows, n_windows, doc_ids, _ = groups.distinct
    segment_idx = arrays.owners(n_windows)
    window_idx = arrays.concat_ranges(0, n_windows)
    positions = segment_idx * 8 * contents.shape[1] + window_idx
    order, is_tied = sort_suffixes(
        contents[rows].view(np.uint8).ravel(), positions, length
    )
    sorted_ids = doc_ids[segment_idx[order]]
    min_ids = np.minimum.reduceat(sorted_ids, np.flatnonzero(~is_tied))
    duplicates = order[sorted_ids > min_ids[np.cumsum(~is_tied) - 1]]
    return groups.masks(
        np.bincount(
            segment_idx[duplicates], 1 << window_idx[duplicates], len(n_windows)
        )
    )


def _remove_windows(
    block: pa.Table, window_starts: np.ndarray, length: int
) -> pa.Table:
    """Remove the windows at ``window_starts`` from the block's concatenated texts."""
    offsets, data = arrays.from_binary(block["text"])
    first_window_idx = np.searchsorted(window_starts, offsets)
    is_span_start = np.append(np.diff(window_starts, prepend=0) > length, True)
    is_span_start[first_window_idx] = True
    span_start_idx = np.flatnonzero(is_span_start)
    starts = window_starts[span_start_idx[:-1]]
    ends = window_starts[span_start_idx[1:] - 1] + length

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    first_span_idx = np.searchsorted(starts, offsets)
    removed_before = arrays.lengths_to_offsets(ends - starts)[first_span_idx]
    text_starts = offsets[:-1].repeat(np.diff(first_span_idx))
    spans = arrays.to_struct_array(start=starts - text_starts, end=ends - text_starts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_array(np.diff(first_span_idx), spans),
            "kept": arrays.to_binary(offsets - removed_before, data[keep_mask]),
        }
    )
