"""SentencePiece unigram encoding and decoding as column functions."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.llm.common import arrays
from reshapekit.llm.common.batches import sliced_udf
from reshapekit.llm.common.words import SPACE
from reshapekit.llm.tokenizing.double_array import DoubleArrayTrie, Matches
from reshapekit.llm.tokenizing.vocabulary import (
    BYTE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    Vocabulary,
)

# SentencePiece's whitespace marker, its surface form for the unknown piece, and the penalty it
# subtracts from the lowest piece score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Larger slices contain more repeated words, so they benefit more from deduplication.
_SLICE_BYTES = 2 * 2**20


class UnigramTokenizer:
    """Segments text into the pieces with the highest total log score, using Viterbi search.

    Text is not normalized. Out-of-vocabulary characters and literal whitespace markers fall back
    to their UTF-8 bytes, so encoding is lossless. If the vocabulary has no byte pieces, each such
    character becomes one unknown piece instead. All functions work row by row, without a
    shuffle; the lookup tables serialized with them are proportional to the vocabulary size.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        self._dummy_prefix = vocabulary.dummy_prefix
        self._unknown = [piece.kind for piece in pieces].index(UNKNOWN)
        self._byte_ids = np.full(256, self._unknown, np.int32)
        surfaces, entries = [b""] * len(pieces), {}
        surfaces[self._unknown] = _UNKNOWN_TEXT.encode()
        for piece_id, piece in enumerate(pieces):
            if piece.kind == BYTE:
                surfaces[piece_id] = bytes([int(piece.text.strip("<>"), 16)])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.kind in (NORMAL, USER_DEFINED):
                surfaces[piece_id] = piece.text.replace(_SPACE_MARKER, " ").encode()
                entries[surfaces[piece_id]] = piece_id

        self._trie = DoubleArrayTrie(entries)
        self._scores = np.array([piece.score for piece in pieces])
        self._unknown_score = self._scores.min() - _UNKNOWN_PENALTY
        self._spans_words = any(b" " in surface.lstrip(b" ") for surface in entries)
        self._opens_word = np.array(
            [piece.text.startswith(_SPACE_MARKER) for piece in pieces]
        )
        self._surface_offsets, self._surfaces = arrays.from_binary(pa.array(surfaces))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as piece ids. NULL or empty text gives an empty array.

        Ties between segmentations are broken in favour of longer pieces at the end.
        """
        return sliced_udf(self.encode_batch, "array<int>", _SLICE_BYTES)(
            as_column(text)
        )

    def decode(self, piece_ids: ColumnOrName) -> Column:
        """Decode piece ids to text, replacing markers with spaces and removing the dummy prefix.

        NULL and control pieces decode to the empty string, out-of-range ids to the unknown
        piece's surface form, and invalid UTF-8 to the replacement character.
        """
        decoded = sliced_udf(self.decode_batch, "binary")(as_column(piece_ids))
        return F.make_valid_utf8(decoded.cast("string"))

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of ``piece_ids`` and ``round_trip``: whether decoding restores the text.

        Selecting both ``encode(text)`` and ``decode(encode(text))`` would encode twice.
        """

        def encode_and_verify(texts):
            ids = self.encode_batch(texts)
            is_lossless = pc.equal(
                self.decode_batch(ids), texts.cast(pa.binary()).fill_null(b"")
            )
            return arrays.to_struct_array(piece_ids=ids, round_trip=is_lossless)

        return_type = "piece_ids array<int>, round_trip boolean"
        return sliced_udf(encode_and_verify, return_type, _SLICE_BYTES)(as_column(text))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array, segmenting each distinct word only once. See :meth:`encode`."""
        offsets, data = arrays.from_binary(texts)
        if self._dummy_prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], SPACE)
            offsets = offsets + arrays.lengths_to_offsets(non_empty)

        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(boundaries, data).dictionary_encode()

        piece_offsets, ids = self._segment(*arrays.from_binary(words.dictionary))
        word_ids = words.indices.to_numpy()
        counts = np.diff(piece_offsets)[word_ids]
        lengths = np.diff(
            arrays.lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )
        return arrays.to_list_array(
            lengths, ids[arrays.concat_ranges(piece_offsets[word_ids], counts)]
        )

    def decode_batch(self, piece_ids: pa.Array) -> pa.Array:
        """Decode an Arrow array of piece ids to the bytes that :meth:`decode` converts to text."""
        piece_counts = piece_ids.value_lengths().fill_null(0).to_numpy()
        ids = piece_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._scores)), ids, self._unknown)
        piece_offsets = arrays.lengths_to_offsets(piece_counts)
        starts = self._surface_offsets[ids]
        if self._dummy_prefix:
            first_pieces = piece_offsets[:-1][piece_counts > 0]
            starts[first_pieces] += self._opens_word[ids[first_pieces]]
        lengths = self._surface_offsets[ids + 1] - starts
        data = self._surfaces[arrays.concat_ranges(starts, lengths)]
        return arrays.to_binary(arrays.lengths_to_offsets(lengths)[piece_offsets], data)

    def _segment(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words, returning per-word offsets and the best-scoring piece ids."""
        is_char_start = data & 0xC0 != 0x80
        is_char_start[offsets[:-1]] = True
        char_starts = np.flatnonzero(is_char_start).astype(np.int32)
        word_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        pieces = self._trie.matches(data, char_starts, word_ends[char_starts])

        byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
        in_vocabulary = np.zeros(len(char_starts), bool)
        first_char = byte_to_char[pieces.starts]
        last_char = byte_to_char[pieces.ends - 1]
        in_vocabulary[first_char[first_char == last_char]] = True
        oov_positions = np.flatnonzero(~in_vocabulary[byte_to_char]).astype(np.int32)
        fallback = Matches(
            oov_positions, oov_positions + 1, self._byte_ids[data[oov_positions]]
        )

        lattice = Matches(*map(np.concatenate, zip(pieces, fallback, strict=True)))
        penalties = is_char_start[oov_positions] * self._unknown_score
        scores = np.append(self._scores[pieces.values], penalties)
        path = _viterbi_path(lattice.starts, lattice.ends, scores, len(data))
        path = path[
            (lattice.values[path] != self._unknown)
            | is_char_start[lattice.starts[path]]
        ]
        return np.searchsorted(lattice.starts[path], offsets), lattice.values[path]


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from position 0 to ``size``, in order.

    Positions that no edge spans are cut points, which every path visits. The segments between
    them are independent, so all are searched in one vectorized pass, one position per step.
    """
    deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    is_cut_point = np.cumsum(deltas) == 0
    segment_start = np.maximum.accumulate(
        np.where(is_cut_point, np.arange(size + 1), 0)
    )
    step = starts - segment_start[starts]
    order = np.argsort(
        step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for first, last in pairwise(arrays.lengths_to_offsets(np.bincount(step)).tolist()):
        edges = order[first:last]
        totals = scores.take(edges) + (
            best_scores.take(starts.take(edges)) if first else 0
        )
        targets = ends.take(edges).astype(np.intp)
        improved = np.flatnonzero(totals > best_scores.take(targets))
        targets = targets.take(improved)
        best_scores[targets], backpointers[targets] = totals.take(improved), edges.take(
            improved
        )

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_cut_point[positions]]
    return backpointers[on_path]
