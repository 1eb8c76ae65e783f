"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

In Gray code order, adjacent fingerprints differ in few leading bits. They are merged pairwise into
a binary tree, and the bits common to a subtree are stored once, in the highest node where they
apply. A search accumulates the distance as it descends and prunes any subtree that exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

# Searches are vectorized in batches of at most this size to bound memory usage.
_MAX_OPEN_SEARCHES = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of distinct fingerprints. Two can only match if they agree on all bits in the ``required`` mask."""

    def __init__(self, fingerprints: np.ndarray, required: int = 0):
        self._required = np.uint64(required)
        order = np.lexsort(
            (gray_rank(fingerprints), gray_rank(fingerprints & self._required))
        )
        self.fingerprints = fingerprints[order]
        self._patterns = [self.fingerprints]
        common_bits = [np.full(len(order), ~np.uint64(0))]
        while len(self._patterns[-1]) > 1:
            patterns = self._patterns[-1]
            masks = common_bits[-1]
            left = np.arange(0, len(patterns), 2)
            right = np.minimum(left + 1, len(patterns) - 1)
            common_bits.append(
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self._patterns.append(patterns[left])
        self._own_bits = [
            child & ~parent[np.arange(len(child)) >> 1]
            for child, parent in zip(common_bits, common_bits[1:])
        ]
        self._own_bits.append(common_bits[-1])

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs into ``fingerprints``, covering each pair within ``max_distance`` once."""
        size = len(self.fingerprints)
        stack = [
            (
                len(self._patterns) - 1,
                np.arange(size),
                np.zeros(size, np.intp),
                np.zeros(size, np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_OPEN_SEARCHES:
                stack.append(
                    (level, *(array[_MAX_OPEN_SEARCHES:] for array in frontier))
                )
            queries, nodes, distances = (
                array[:_MAX_OPEN_SEARCHES] for array in frontier
            )
            diff_bits = (
                self.fingerprints[queries] ^ self._patterns[level][nodes]
            ) & self._own_bits[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            has_later_leaf = (nodes + 1) << level > queries + 1
            matches = np.flatnonzero(
                (distances <= max_distance)
                & (diff_bits & self._required == 0)
                & has_later_leaf
            )
            if level == 0:
                yield queries[matches], nodes[matches]
            elif len(matches):
                children = np.concatenate([2 * nodes[matches], 2 * nodes[matches] + 1])
                in_bounds = children < len(self._patterns[level - 1])
                parents = np.tile(matches, 2)[in_bounds]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )

    def representatives(self, max_distance: int) -> np.ndarray:
        """Map each of ``fingerprints`` to the smallest one in its connected component, compared as signed integers.

        Two fingerprints are connected if ``close_pairs`` reports them for ``max_distance``.
        """
        order = np.argsort(self.fingerprints.view(np.int64))
        ranks = np.argsort(order)
        roots = np.arange(len(order))
        for left, right in self.close_pairs(max_distance):
            left = roots[ranks[left]]
            right = roots[ranks[right]]
            while (left != right).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((compressed := roots[roots]) != roots).any():
                    roots = compressed
                left, right = roots[left], roots[right]
        return self.fingerprints[order[roots[ranks]]]
