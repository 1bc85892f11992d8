"""Best-fit-decreasing bin packing for a single pool of items.

See Ding et al., "Fewer truncations improve language modeling", ICML 2024.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


class OpenBins:
    """Open bins indexed by free space.

    A segment tree has one leaf per amount of free space, and each node stores the maximum free
    space of any bin in its subtree. Finding the best fit takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``size``, if any, as ``(bin_id, free_space)``."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


@dataclass(frozen=True)
class Packing:
    """A bin packing result: each item's bin and offset, and each bin's capacity and load."""

    bins: np.ndarray
    offsets: np.ndarray
    capacities: np.ndarray
    loads: np.ndarray


def best_fit(
    sizes: np.ndarray, max_capacity: int, open_bin: Callable[[int], int]
) -> Packing:
    """Assign each item, in input order, to the bin with the least free space that fits it.

    If no bin fits, ``open_bin`` is called with the item's index and returns the capacity of a new
    bin, which must not exceed ``max_capacity``.
    """
    open_bins, capacities = OpenBins(max_capacity), []
    bins, offsets = np.empty((2, len(sizes)), np.int32)
    for item, size in enumerate(sizes.tolist()):
        if (best_bin := open_bins.take(size)) is None:
            capacities.append(open_bin(item))
            best_bin = len(capacities) - 1, capacities[-1]
        bin_id, free_space = best_bin
        bins[item], offsets[item] = bin_id, capacities[bin_id] - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    loads = np.bincount(bins, sizes).astype(np.int32)
    return Packing(bins, offsets, np.array(capacities, np.int32), loads)
