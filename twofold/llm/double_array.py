"""A double-array trie of byte strings (Aoe, 1989), with prefix search vectorized over start positions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArray:
    """A trie where node ``n`` transitions to ``child = base[n] + byte`` if ``check[child] == n``. The root is node 0.

    ``value`` stores the value of the key ending at each node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArray":
        """Build the trie, assigning each node the first base at which all its children fit in free slots."""
        occupied, first_free = bytearray(b"\1" * 256), 256
        bases, parents, node_values = {}, {}, {}
        queue = [(0, 0, sorted(values))]
        for node, depth, keys in queue:
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            children = [
                (byte, list(group))
                for byte, group in groupby(keys, lambda key: key[depth])
            ]
            if not children:
                continue
            labels = [byte for byte, _ in children]
            occupied.extend(bytes(max(occupied.rfind(1) + 1024 - len(occupied), 0)))
            slot = first_free = occupied.find(0, first_free)
            while any(occupied[slot - labels[0] + byte] for byte in labels[1:]):
                slot = occupied.find(0, slot + 1)
            bases[node] = base = slot - labels[0]
            for byte, group in children:
                occupied[base + byte], parents[base + byte] = 1, node
                queue.append((base + byte, depth + 1, group))
        return cls(
            _table(bases, len(occupied), 0),
            _table(parents, len(occupied), -1),
            _table(node_values, len(occupied), -1),
        )

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Find all keys that prefix each ``data[start:stop]``, yielding ``(starts, length, values)`` per key length."""
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            children = self.base[nodes] + data[length:][starts]
            length += 1
            has_transition = self.check[children] == nodes
            values = self.value[children]
            matches = np.flatnonzero(has_transition & (values >= 0))
            yield starts[matches], length, values[matches]
            active = np.flatnonzero(has_transition & (starts + length < stops))
            starts = starts[active]
            stops = stops[active]
            nodes = children[active]


def _table(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    table = np.full(size, default, np.int64)
    table[list(entries)] = list(entries.values())
    return table
