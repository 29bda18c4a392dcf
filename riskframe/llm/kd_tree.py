"""A balanced kd-tree, defined implicitly by point order, that supports batched queries."""

from collections.abc import Iterator

import numpy as np

from riskframe.llm.vectors import squared_distances

LEAF_SIZE = 256
# Consecutive search shells overlap by this tolerance so rounding errors cannot drop a point.
_OVERLAP = 1e-9


def kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return indices that order the points by recursive median splits on the widest dimension."""
    if len(points) <= LEAF_SIZE:
        return np.arange(len(points))
    middle = len(points) // 2
    partitioned = np.argpartition(points[:, np.ptp(points, axis=0).argmax()], middle)
    return np.concatenate(
        [half[kd_tree_order(points[half])] for half in np.split(partitioned, [middle])]
    )


class KdTree:
    """A tree of bounding boxes over points in ``kd_tree_order``. All distances are squared."""

    def __init__(self, points: np.ndarray, start: int = 0) -> None:
        self._points = points
        self._rows = slice(start, start + len(points))
        self._low = points.min(axis=0)
        self._high = points.max(axis=0)
        self._halves = ()
        if len(points) > LEAF_SIZE:
            middle = len(points) // 2
            self._halves = KdTree(points[:middle], start), KdTree(
                points[middle:], start + middle
            )

    def nearby_distance(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's distance to the ``k``-th closest point in its nearest leaf.

        Uses the farthest point if the leaf has fewer than ``k``.
        """
        if not self._halves:
            kth = min(k, len(self._points)) - 1
            return np.partition(squared_distances(queries, self._points), kth, axis=1)[
                :, kth
            ]
        distances = np.empty(len(queries))
        nearest = np.argmin([child._gap(queries) for child in self._halves], axis=0)
        for index, child in enumerate(self._halves):
            distances[nearest == index] = child.nearby_distance(
                queries[nearest == index], k
            )
        return distances

    def shell(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Find the points between the ``inner`` and ``outer`` distances of each active query.

        For each leaf visited, yields the indices of the matching queries, the leaf's row slice,
        and a mask of the query-point pairs that are in range.
        """
        active = active[self._gap(queries[active]) <= outer[active] + _OVERLAP]
        if not len(active):
            return
        for child in self._halves:
            yield from child.shell(queries, active, inner, outer)
        if not self._halves:
            distances = squared_distances(queries[active], self._points)
            in_range = distances >= inner[active, None]
            in_range &= distances <= outer[active, None] + _OVERLAP
            has_match = in_range.any(axis=1)
            yield active[has_match], self._rows, in_range[has_match]

    def _gap(self, queries: np.ndarray) -> np.ndarray:
        deltas = queries - np.clip(queries, self._low, self._high)
        return np.einsum("ij,ij->i", deltas, deltas)
