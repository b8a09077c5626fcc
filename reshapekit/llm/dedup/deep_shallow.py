"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Suffixes are bucketed by their first six bytes. Multikey quicksort then orders them eight bytes at
a time, down to a shallow depth. Groups that are still tied have long common prefixes and are sorted
with blind tries, which inspect only the bits where members differ. Groups too large for a trie
continue through quicksort until they are split into small enough partitions.
"""

from typing import NamedTuple

import numpy as np

from reshapekit.llm.common import arrays

SHALLOW_DEPTH = 16
TRIE_CAPACITY = 32
_BUCKET_BYTES = 6

# Masks that keep the first 0 to 8 bytes of a big-endian integer.
_PREFIX_MASKS = np.array(
    [2**64 - (1 << 64 - 8 * n_bytes) for n_bytes in range(9)], np.uint64
)
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, with a mask of those tied with the previous suffix."""

    order: np.ndarray
    tied: np.ndarray


class _Groups(NamedTuple):
    """Ranges of the suffix array whose members share a prefix of ``depths`` bytes."""

    starts: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Groups":
        return _Groups(self.starts[indexer], self.sizes[indexer], self.depths[indexer])


class _Suffixes:
    """The suffixes of a text, truncated to ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self.data = np.append(data, np.zeros(8, np.uint8))
        self._words = arrays.eight_byte_view(self.data, ">u8").astype(np.uint64)

    def word(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at offset ``depths`` as integers that sort lexicographically."""
        return (
            self._words[positions + depths]
            & _PREFIX_MASKS[np.minimum(self.depth - depths, 8)]
        )

    def bit(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Read one bit per suffix, indexed from the most significant bit of its first byte."""
        return self.data[positions + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return each pair's first differing bit, or -1. Assumes ``prefix_len`` matching bytes."""
        diff_bits = np.full(len(left), -1)
        pairs = np.arange(len(left))
        for depth in range(prefix_len, self.depth, 8):
            xor = self.word(left[pairs], depth) ^ self.word(right[pairs], depth)
            differs = xor != 0
            bit_length = np.searchsorted(_POWERS_OF_TWO, xor[differs], "right")
            diff_bits[pairs[differs]] = 8 * depth + 64 - bit_length
            pairs = pairs[~differs]
        return diff_bits


def sort_suffixes(data: np.ndarray, positions: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``positions`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long.
    """
    suffixes = _Suffixes(data, depth)
    buckets = suffixes.word(positions, 0) & _PREFIX_MASKS[_BUCKET_BYTES]
    result = SuffixArray(np.argsort(buckets), np.zeros(len(positions), bool))
    starts, sizes = arrays.find_runs(buckets[result.order])
    groups = _Groups(starts, sizes, np.zeros_like(starts)).take(sizes > 1)
    deep_groups = []
    rng = np.random.default_rng(0)
    while len(groups.starts):
        groups = _partition(suffixes, positions, result.order, groups, rng)
        tied = groups.depths >= depth
        result.tied[
            arrays.concat_ranges(groups.starts[tied] + 1, groups.sizes[tied] - 1)
        ] = True
        use_trie = (
            ~tied & (groups.depths >= SHALLOW_DEPTH) & (groups.sizes <= TRIE_CAPACITY)
        )
        deep_groups.append(groups.take(use_trie))
        groups = groups.take(~tied & ~use_trie)

    if deep_groups:
        groups = _Groups(*map(np.concatenate, zip(*deep_groups, strict=True)))
        groups = groups.take(np.argsort(groups.starts))
        slots = arrays.concat_ranges(groups.starts, groups.sizes)
        members = result.order[slots]
        ranks = _BlindTries(suffixes, positions[members], groups.sizes).ranks()
        ranks += np.repeat(groups.starts, groups.sizes)
        rank_order = np.argsort(ranks, kind="stable")
        result.order[slots] = members[rank_order]
        result.tied[slots] = ~arrays.is_run_start(ranks[rank_order])
    return result


def _partition(
    suffixes: _Suffixes,
    positions: np.ndarray,
    order: np.ndarray,
    groups: _Groups,
    rng: np.random.Generator,
) -> _Groups:
    """Run one multikey quicksort step: three-way partition each group of ``order`` in place.

    Returns partitions with multiple members. The middle partition's depth advances by eight bytes.
    """
    slots = arrays.concat_ranges(groups.starts, groups.sizes)
    members = order[slots]
    group_ids = arrays.owners(groups.sizes)
    words = suffixes.word(positions[members], groups.depths[group_ids])
    offsets = arrays.lengths_to_offsets(groups.sizes)[:-1]
    pivots = words[offsets + rng.integers(groups.sizes)][group_ids]

    partitions, starts = [], groups.starts
    for mask, depth_step in (
        (words < pivots, 0),
        (words == pivots, 8),
        (words > pivots, 0),
    ):
        indices = np.flatnonzero(mask)
        sizes = np.bincount(group_ids[indices], minlength=len(starts))
        order[arrays.concat_ranges(starts, sizes)] = members[indices]
        partitions.append(
            _Groups(starts, sizes, groups.depths + depth_step).take(sizes > 1)
        )
        starts = starts + sizes
    return _Groups(*map(np.concatenate, zip(*partitions, strict=True)))


class _BlindTries:
    """One binary blind trie per group of suffixes. Internal nodes store only a bit position.

    With n suffixes, node ids below n are leaves, and ``n + i`` is the internal node for suffix
    ``i``. ``_links`` stores the two children of each internal node, then the root of each trie.
    """

    def __init__(self, suffixes: _Suffixes, positions: np.ndarray, sizes: np.ndarray):
        self._suffixes = suffixes
        self._positions = positions
        self._n = len(positions)
        offsets = arrays.lengths_to_offsets(sizes)[:-1]
        self._root_links = 2 * self._n + arrays.owners(sizes)
        self._links = np.append(np.zeros(2 * self._n, np.int64), offsets)
        # Leaves use a sentinel position past the last valid bit.
        self._bits = np.full(2 * self._n, 8 * suffixes.depth)
        self._leaves = np.ones(2 * self._n, np.int64)
        for i in range(1, sizes.max(initial=0)):
            offsets = offsets[sizes > i]
            sizes = sizes[sizes > i]
            self._insert(offsets + i)

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each suffix within its trie."""
        ranks = np.zeros(self._n, np.int64)
        members = np.arange(self._n)
        nodes = self._links[self._root_links]
        while len(members):
            members = members[nodes >= self._n]
            nodes = nodes[nodes >= self._n]
            left = 2 * (nodes - self._n)
            side = self._side(members, self._bits[nodes])
            ranks[members] += side * self._leaves[self._links[left]]
            nodes = self._links[left + side]
        return ranks

    def _insert(self, members: np.ndarray) -> None:
        """Insert one suffix into each of several tries, fully comparing it with only one leaf."""
        nearest_leaves = self._links[
            self._descend(members, self._bits[members], grow=0)
        ]
        bits = self._suffixes.first_difference(
            self._positions[members], self._positions[nearest_leaves], SHALLOW_DEPTH
        )
        members = members[bits >= 0]
        bits = bits[bits >= 0]
        links = self._descend(members, bits, grow=1)
        nodes = self._n + members
        siblings = self._links[links]
        side = self._side(members, bits)
        self._bits[nodes], self._leaves[nodes] = bits, self._leaves[siblings] + 1
        self._links[2 * members + side], self._links[2 * members + 1 - side] = (
            members,
            siblings,
        )
        self._links[links] = nodes

    def _descend(
        self, members: np.ndarray, stop_bits: np.ndarray, grow: int
    ) -> np.ndarray:
        """Return the link to the first node at or past ``stop_bits`` on each suffix's path."""
        links = self._root_links[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self._links[links[active]]
            before_stop = self._bits[nodes] < stop_bits[active]
            active = active[before_stop]
            nodes = nodes[before_stop]
            self._leaves[nodes] += grow
            links[active] = 2 * (nodes - self._n) + self._side(
                members[active], self._bits[nodes]
            )
        return links

    def _side(self, members: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._suffixes.bit(self._positions[members], bits)
