"""Tokenize and hash batches of text without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reshapekit.llm.common import arrays

SPACE = ord(" ")
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
WHITESPACE_AND_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation
)


class Words(NamedTuple):
    """The words of a tokenized batch of texts, in input order."""

    data: (
        np.ndarray
    )  # Normalized texts, with one space before each and eight after the last
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return arrays.owners(self.per_text)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        chunks = arrays.eight_byte_view(self.data)
        head = chunks[self.starts] & PREFIX_MASKS[np.minimum(self.lengths, 8)]
        hashes = arrays.mix(head) + self.lengths.astype(np.uint64)

        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = 8 * arrays.concat_ranges(1, n_tail_chunks)
        tail = chunks[self.starts[word_idx] + offset]
        tail &= PREFIX_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        np.add.at(
            hashes, word_idx, arrays.mix(arrays.mix(tail) + offset.astype(np.uint64))
        )
        return arrays.mix(hashes)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = WHITESPACE_TABLE
) -> Words:
    """Split ``texts`` into words, lowercasing ASCII letters. NULL texts produce no words."""
    offsets, raw = arrays.from_binary(texts)
    padded = np.insert(raw, offsets[:-1], SPACE).tobytes() + b" " * 8
    data = np.frombuffer(padded.translate(translation_table), np.uint8)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    first_word_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(data, starts, boundaries[1::2] - starts, np.diff(first_word_indices))
