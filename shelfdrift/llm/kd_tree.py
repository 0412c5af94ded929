"""A balanced kd-tree with vectorized traversal for batches of query points."""

import numpy as np


class KdTree:
    """A kd-tree built by median splits along the widest axis.

    Each leaf has at most ``leaf_size`` points, which must be at least 2. Node ``i`` has a bounding
    box and children ``2i + 1`` and ``2i + 2``. ``leaves`` holds the row indices in each leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.depth = ((len(points) - 1) // leaf_size).bit_length()
        self._first_leaf = 2**self.depth - 1
        node_rows, boxes = [np.arange(len(points))], []
        self._axes, self._cuts = np.zeros(self._first_leaf, int), np.zeros(
            self._first_leaf
        )
        for node in range(2 * self._first_leaf + 1):
            node_points = points[node_rows[node]]
            boxes.append((node_points.min(axis=0), node_points.max(axis=0)))
            if node < self._first_leaf:
                split_axis = np.ptp(node_points, axis=0).argmax()
                node_rows += np.array_split(
                    node_rows[node][node_points[:, split_axis].argsort(kind="stable")],
                    2,
                )
                self._axes[node] = split_axis
                self._cuts[node] = points[
                    [node_rows[-2][-1], node_rows[-1][0]], split_axis
                ].mean()
        self.leaves = node_rows[self._first_leaf :]
        self._low, self._high = np.swapaxes(boxes, 0, 1)

    def widen(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Expand the bounding boxes of ``leaves`` and their ancestors to cover the given boxes.

        Splits are unchanged, so every point is still assigned to the same leaf.
        """
        for bounds, new_bounds, ufunc in (self._low, low, np.minimum), (
            self._high,
            high,
            np.maximum,
        ):
            ufunc.at(bounds, leaves + self._first_leaf, new_bounds)
            for node in reversed(range(self._first_leaf)):
                bounds[node] = ufunc(bounds[2 * node + 1], bounds[2 * node + 2])

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf assigned to each point by following the splits from the root."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            go_right = (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return nodes - self._first_leaf

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves whose bounding boxes are within each point's radius.

        Returns point indices, leaf indices and squared distances, sorted by point, then distance.
        """
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for level in range(self.depth + 1):
            if level:
                point_indices = np.repeat(point_indices, 2)
                nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            sq_distances = self._gaps(points[point_indices], nodes)
            in_range = sq_distances <= squared_radii[point_indices]
            point_indices = point_indices[in_range]
            nodes = nodes[in_range]
            sq_distances = sq_distances[in_range]
        order = np.lexsort((sq_distances, point_indices))
        return (
            point_indices[order],
            nodes[order] - self._first_leaf,
            sq_distances[order],
        )

    def _gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        deltas = points - points.clip(self._low[nodes], self._high[nodes])
        return np.einsum("ij,ij->i", deltas, deltas)
