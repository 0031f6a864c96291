"""A double-array trie over bytes (Aoe, 1989) with vectorized prefix search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """A trie where node ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is 0."""

    def __init__(self, values: Mapping[bytes, int]):
        child_labels = defaultdict(set)
        for key in values:
            for depth, byte in enumerate(key):
                child_labels[key[:depth]].add(byte)
        bases = _assign_bases(child_labels)
        nodes = {b"": 0} | {
            prefix + bytes([byte]): bases[prefix] + byte
            for prefix in bases
            for byte in child_labels[prefix]
        }
        size = max(bases.values(), default=0) + 256
        self.base = np.zeros(size, np.int32)
        self.check, self.value = np.full((2, size), -1, np.int32)
        for prefix, node in nodes.items():
            self.base[node] = bases.get(prefix, 0)
            if prefix:
                self.check[node], self.value[node] = nodes[prefix[:-1]], values.get(
                    prefix, -1
                )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Find every key in ``data`` that begins at one of ``starts`` and ends within the corresponding limit.

        Yields one array per key length, shortest first, with three rows: match starts, ends and values.
        """
        nodes, ends = np.zeros_like(starts), starts
        while len(starts):
            children = self.base[nodes] + data[ends]
            ends = ends + 1
            is_valid = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(is_valid & (values >= 0))
            yield np.stack([starts[matched], ends[matched], values[matched]])
            active = np.flatnonzero(is_valid & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            nodes = children[active]


def _assign_bases(child_labels: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each node a base that maps its children to free slots. Low-fanout nodes are placed last to fill gaps."""
    occupied = bytearray(256 * (len(child_labels) + 2))
    bases = {}
    nodes_by_fanout = sorted(child_labels.items(), key=lambda node: -len(node[1]))
    for _, nodes in groupby(nodes_by_fanout, key=lambda node: len(node[1])):
        slot = 256
        for prefix, labels in nodes:
            min_label = min(labels)
            while any(occupied[slot - min_label + label] for label in labels):
                slot = occupied.index(0, slot + 1)
            bases[prefix] = slot - min_label
            for label in labels:
                occupied[slot - min_label + label] = 1
    return bases
