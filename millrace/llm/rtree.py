"""A packed R-tree over count vectors, built within a single task to find candidate pairs of similar sets.

When the tokens of two sets are hashed into the same buckets, their intersection size is at most the sum of the
per-bucket minimum counts. The upper corner of a node's bounding box bounds that sum for every set in its subtree.
"""

from fractions import Fraction

import numpy as np

from millrace.llm import arrays

FANOUT = 16

_PAIR_BATCH_SIZE = 4096


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether pairs with this overlap and total size meet the Jaccard threshold, using exact integer math."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """An R-tree bulk-loaded from `points` in input order, which should keep sets of similar size adjacent."""

    def __init__(self, points: np.ndarray):
        upper_corners = points
        sizes = points.sum(axis=1, dtype=np.int64)
        self.levels = [(upper_corners, sizes)]
        while len(sizes) > FANOUT:
            offsets = np.arange(0, len(sizes), FANOUT)
            upper_corners = np.maximum.reduceat(upper_corners, offsets)
            sizes = np.minimum.reduceat(sizes, offsets)
            self.levels.append((upper_corners, sizes))

    def candidates(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point `q` in `queries` with the points in `[starts[q], ends[q])` not pruned by the overlap bound."""
        query = queries[starts[queries] < ends[queries]]
        node = np.zeros_like(query)
        for level in reversed(range(len(self.levels))):
            low = np.maximum(node * FANOUT, starts[query] // FANOUT**level)
            high = np.minimum(
                (node + 1) * FANOUT, (ends[query] - 1) // FANOUT**level + 1
            )
            query = np.repeat(query, high - low)
            node = arrays.concat_ranges(low, high - low)
            is_candidate = self._may_be_similar(query, level, node, threshold)
            query = query[is_candidate]
            node = node[is_candidate]
        return query, node

    def _may_be_similar(
        self, query: np.ndarray, level: int, node: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        (points, sizes), (upper_corners, min_sizes) = self.levels[0], self.levels[level]
        overlap_bound = np.empty(len(query), np.int64)
        for start in range(0, len(query), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            minima = np.minimum(
                points.take(query[batch], axis=0),
                upper_corners.take(node[batch], axis=0),
            )
            overlap_bound[batch] = minima.sum(axis=1, dtype=np.uint32)
        return is_similar(overlap_bound, sizes[query] + min_sizes[node], threshold)
