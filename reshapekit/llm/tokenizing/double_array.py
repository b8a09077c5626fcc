"""A double-array trie of byte strings with vectorized common-prefix search."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ROOT = 0


class Matches(NamedTuple):
    """Occurrences of keys in a text."""

    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray


class DoubleArrayTrie:
    """A trie where node ``n`` has child ``s = base[n] + b`` for byte ``b`` if ``check[s] == n``.

    Keys must be non-empty and values non-negative.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray(b"\x01" * 256 + bytes(512))
        bases, checks, values = {}, {}, {}
        # Where the free-slot search resumes, for single-child and multi-child nodes respectively.
        search_starts = [0, 0]
        stack = [(_ROOT, 0, sorted(entries))] if entries else []
        while stack:
            node, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            is_branch = len(children) > 1
            base = bases[node] = _find_free_base(
                occupied, list(children), search_starts[is_branch]
            )
            search_starts[is_branch] = base
            for byte, group in children.items():
                occupied[base + byte], checks[base + byte] = 1, node
                stack.append((base + byte, depth + 1, group))
            occupied.extend(bytes(max(base + 768 - len(occupied), 0)))

        self._base = _to_dense_array(bases, len(occupied), 0)
        self._check = _to_dense_array(checks, len(occupied), -1)
        self._value = _to_dense_array(values, len(occupied), -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Matches:
        """Find all keys that begin at one of ``starts`` and end at or before that start's limit."""
        empty = np.zeros(0, np.int32)
        results = [(empty, empty, empty)]
        nodes = np.full(len(starts), _ROOT, np.int32)
        depth = 0
        while len(starts):
            slots = self._base[nodes] + data[starts + depth]
            depth += 1
            has_transition = self._check[slots] == nodes
            values = self._value[slots]
            matched = np.flatnonzero(has_transition & (values >= 0))
            results.append((starts[matched], starts[matched] + depth, values[matched]))
            active = np.flatnonzero(has_transition & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = slots[active]
        return Matches(*map(np.concatenate, zip(*results, strict=True)))


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the first base that gives every label a free slot, searching from slot ``start``."""
    slot = occupied.index(0, start)
    while any(occupied[slot - labels[0] + label] for label in labels[1:]):
        slot = occupied.index(0, slot + 1)
    return slot - labels[0]


def _to_dense_array(
    values_by_index: dict[int, int], size: int, default: int
) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
