"""A BM25 inverted index that uses block-max WAND to retrieve every item meeting a score threshold."""

import math
from bisect import bisect_left
from operator import attrgetter

import numpy as np

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

POSTINGS_PER_BLOCK = 32


def term_weights(
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    num_items: int,
    relative_length: float,
) -> np.ndarray:
    """Compute each term's contribution to an item's BM25 score from its term and document frequencies."""
    idf = np.log1p((num_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return idf * term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm)


class InvertedIndex:
    """Postings sorted by term and item, split into blocks with precomputed maximum weights.

    Term IDs must be contiguous and start at 0.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        order = np.lexsort((items, terms))
        self.items = items[order]
        self.weights = weights[order]
        self.starts = np.append(0, np.cumsum(np.bincount(terms)))
        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - self.starts[terms[order]]) % POSTINGS_PER_BLOCK
            == 0
        )
        self.first_blocks = np.searchsorted(block_starts, self.starts)
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.term_maxima = np.maximum.reduceat(self.weights, self.starts[:-1])

    def search(self, terms: list[int], threshold: float) -> dict[int, float]:
        """Return the scores of all items that reach ``threshold``, which must be positive. Terms must be distinct."""
        scores = {}
        cursors = [_PostingCursor(self, term) for term in terms]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = _find_pivot(cursors, threshold)
            if pivot == math.inf:
                return scores
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in active_cursors), strict=True
            )
            if sum(block_maxima) < threshold:
                # No item can reach the threshold until one of these blocks ends or another term contributes.
                next_item = (
                    cursors[len(active_cursors)].item
                    if len(active_cursors) < len(cursors)
                    else math.inf
                )
                target = min(min(block_ends) + 1, next_item)
            elif active_cursors[0].item < pivot:
                target = pivot
            else:
                if (
                    score := sum(cursor.weight() for cursor in active_cursors)
                ) >= threshold:
                    scores[pivot] = score
                target = pivot + 1
            for cursor in active_cursors:
                cursor.skip_to(target)


class _PostingCursor:
    """A cursor over one term's posting list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term: int):
        self._index = index
        self._start, self._end = index.starts[term : term + 2].tolist()
        self._place = self._start
        self._first_block = int(index.first_blocks[term])
        self.maximum = float(index.term_maxima[term])
        self.item = int(index.items[self._start])

    def weight(self) -> float:
        return float(self._index.weights[self._place])

    def skip_to(self, item: float) -> None:
        self._place = self._find(item)
        self.item = (
            int(self._index.items[self._place]) if self._place < self._end else math.inf
        )

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and last item of the block that would contain ``item``, without advancing."""
        position = self._find(item)
        if position == self._end:
            return 0.0, math.inf
        block = (position - self._start) // POSTINGS_PER_BLOCK
        last_position = (
            min(self._start + (block + 1) * POSTINGS_PER_BLOCK, self._end) - 1
        )
        return float(self._index.block_maxima[self._first_block + block]), int(
            self._index.items[last_position]
        )

    def _find(self, item: float) -> int:
        return (
            self._place
            if item <= self.item
            else bisect_left(self._index.items, item, self._place + 1, self._end)
        )


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> float:
    """Return the first item whose cumulative score upper bound reaches the threshold, or infinity if none does."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.item
    return math.inf
