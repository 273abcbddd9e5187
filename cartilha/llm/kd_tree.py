"""A balanced kd-tree over a bounded number of points. All distances are squared Euclidean."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_INITIAL_BATCH_SIZE = 64
_MAX_BATCH_SIZE = 1_024

# Viewed as int64, entries sort by distance, which is several times faster than an argsort.
_ENTRY_DTYPE = np.dtype([("row", "<i4"), ("distance", "<f4")])


@dataclass(frozen=True)
class Cells:
    """A kd-tree's splits in level order, and the bounds of the cells that partition the space."""

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __len__(self) -> int:
        return len(self.low)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        indices = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + (points[indices, self.axes[node]] >= self.cuts[node])
        return node - len(self.axes)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from `point` to each cell."""
        return _box_distances(self.low, self.high, point)


def split(points: np.ndarray, leaf_size: int) -> tuple[Cells, list[np.ndarray]]:
    """Split points at the median of the highest-variance axis until the leaves are small enough.

    Returns the cells and the point indices in each leaf.
    """
    leaves = [np.arange(len(points))]
    axes = []
    split_values = []
    high = np.full((1, points.shape[1]), np.inf)
    low = -high
    while len(leaves[-1]) > max(leaf_size, 2):
        low = low.repeat(2, axis=0)
        high = high.repeat(2, axis=0)
        children = []
        for node, indices in enumerate(leaves):
            axis = points[indices].var(axis=0).argmax()
            indices = indices[points[indices, axis].argsort(kind="stable")]
            middle = len(indices) // 2
            high[2 * node, axis] = low[2 * node + 1, axis] = median = points[
                indices[middle], axis
            ]
            children += [indices[:middle], indices[middle:]]
            axes.append(axis)
            split_values.append(median)
        leaves = children
    return Cells(np.array(axes, np.int64), np.array(split_values), low, high), leaves


class KdTree:
    """A kd-tree for incremental nearest-neighbour search that scans leaves only as needed.

    Distances are in single precision.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 128):
        _, leaves = split(points, leaf_size)
        self._low = np.array(
            [points[leaf].min(axis=0, initial=np.inf) for leaf in leaves]
        )
        self._high = np.array(
            [points[leaf].max(axis=0, initial=-np.inf) for leaf in leaves]
        )

        # Store each leaf as one block, padded with row index -1. Augmenting each point with its
        # squared norm and a 1 gives the distances for whole leaves in a single matrix product.
        self._rows = np.full((len(leaves), len(leaves[-1])), -1, np.int32)
        for block, leaf in zip(self._rows, leaves, strict=True):
            block[: len(leaf)] = leaf
        augmented = np.column_stack(
            [points, (points**2).sum(axis=1), np.ones(len(points))]
        )
        self._blocks = augmented.astype(np.float32)[self._rows]

    def nearest_first(
        self, point: np.ndarray, get_max_distance: Callable[[], float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of row indices and distances, up to `get_max_distance()`.

        The caller may lower the maximum distance after each batch.
        """
        lower_bounds = _box_distances(self._low, self._high, point)
        leaf_order = lower_bounds.argsort()
        lower_bounds = np.append(lower_bounds[leaf_order], np.inf)
        weights = np.append(-2 * point, [1, point @ point]).astype(np.float32)
        pending = np.empty(0, "<i8")
        num_visited = 0
        batch_size = _INITIAL_BATCH_SIZE
        while (
            num_visited < len(leaf_order)
            and lower_bounds[num_visited] <= get_max_distance()
        ):
            leaves = leaf_order[num_visited : 4 * num_visited + 2]
            num_visited += len(leaves)
            pending = np.concatenate(
                [pending, self._entries(leaves, weights, get_max_distance())]
            )

            # These entries are safe to yield because no unvisited leaf can contain a closer point.
            is_ready = (
                pending.view(_ENTRY_DTYPE)["distance"] <= lower_bounds[num_visited]
            )
            ready = np.sort(pending[is_ready]).view(_ENTRY_DTYPE)
            pending = pending[~is_ready]
            while count := np.count_nonzero(
                ready["distance"][:batch_size] <= get_max_distance()
            ):
                yield ready["row"][:count], ready["distance"][:count]
                ready = ready[count:]
                batch_size = min(2 * batch_size, _MAX_BATCH_SIZE)

    def _entries(
        self, leaves: np.ndarray, weights: np.ndarray, max_distance: float
    ) -> np.ndarray:
        indices = self._rows[leaves].ravel()
        distances = np.abs(self._blocks[leaves].reshape(-1, len(weights)) @ weights)
        entries = np.empty(len(indices), _ENTRY_DTYPE)
        entries["row"], entries["distance"] = indices, distances
        return entries.view("<i8").compress(
            (indices >= 0) & (distances <= max_distance)
        )


def _box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    deltas = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", deltas, deltas)
