"""A k-d tree, used both to partition a table into cells and to search within a cell."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

# Splitting a binary axis leaves a unit gap between the children, while a continuous axis leaves none. Its variance
# is therefore scaled by this factor, so categorical features are split before continuous ones.
_INDICATOR_WEIGHT = 16


def find_binary_axes(points: np.ndarray) -> np.ndarray:
    return ((points == 0) | (points == 1)).all(axis=0)


@dataclass(frozen=True)
class KDTree:
    """K-d tree in breadth-first order. Children are at `left` and `left + 1`; a leaf's `left` points to itself."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "KDTree":
        """Build by median splits on the axis of highest weighted variance. Identical points always share a leaf."""
        nodes = []
        node_points = [points]
        weights = np.where(find_binary_axes(points), _INDICATOR_WEIGHT, 1)
        for node, subset in enumerate(node_points):
            low, high = subset.min(axis=0), subset.max(axis=0)
            if len(subset) <= leaf_size or (low == high).all():
                nodes.append((0, np.inf, node, low, high))
                continue
            axis = np.where(low < high, weights * subset.var(axis=0), -1).argmax()
            values = np.sort(subset[:, axis])
            boundaries = np.flatnonzero(values[:-1] < values[1:])
            idx = boundaries[np.abs(2 * (boundaries + 1) - len(subset)).argmin()]
            threshold = min(
                (values[idx] + values[idx + 1]) / 2,
                np.nextafter(values[idx + 1], -np.inf),
            )
            nodes.append((axis, threshold, len(node_points), low, high))
            node_points += [
                subset[subset[:, axis] <= threshold],
                subset[subset[:, axis] > threshold],
            ]
            node_points[node] = None
        return cls(*map(np.array, zip(*nodes)))

    def __len__(self) -> int:
        return len(self.left)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.left == np.arange(len(self)))

    def _inner_nodes(self) -> np.ndarray:
        return np.flatnonzero(self.left != np.arange(len(self)))

    def covering_space(self) -> "KDTree":
        """Return a copy whose bounding boxes cover the entire space, not just the points it was built from."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for node in self._inner_nodes():
            left = self.left[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, self.axis[node]] = low[left + 1, self.axis[node]] = self.cut[
                node
            ]
        return replace(self, low=low, high=high)

    def around(self, leaf_low: np.ndarray, leaf_high: np.ndarray) -> "KDTree":
        """Return a copy with the given leaf bounding boxes and minimal enclosing boxes for the internal nodes."""
        lows = np.empty_like(self.low)
        highs = np.empty_like(self.high)
        lows[self.leaves], highs[self.leaves] = leaf_low, leaf_high
        for node in self._inner_nodes()[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return replace(self, low=lows, high=highs)

    def home(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row falls into."""
        node = np.zeros(len(rows), np.intp)
        row_idx = np.arange(len(rows))
        while (self.left[node] != node).any():
            node = self.left[node] + (rows[row_idx, self.axis[node]] > self.cut[node])
        return node

    def greatest_below(self, leaf_values: dict, default) -> list:
        """Return the maximum leaf value in each node's subtree, using `default` for leaves without a value."""
        subtree_max = [leaf_values.get(node, default) for node in range(len(self))]
        for node in self._inner_nodes()[::-1]:
            subtree_max[node] = max(
                subtree_max[self.left[node]], subtree_max[self.left[node] + 1]
            )
        return subtree_max

    def reached(
        self,
        rows: np.ndarray,
        squared_radii: np.ndarray,
        mask_fn: Callable[[int, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the rows whose search radius reaches its bounding box.

        The caller may shrink the radii between leaves. `mask_fn(node, row_indices)` can prune further rows.
        """
        stack = [(0, np.arange(len(rows)))]
        while stack:
            node, active = stack.pop()
            if mask_fn is not None:
                active = active[mask_fn(node, active)]
            delta = rows.take(active, axis=0)
            delta -= np.clip(delta, self.low[node], self.high[node])
            active = active[
                np.einsum("ij,ij->i", delta, delta) <= squared_radii[active]
            ]
            if len(active) and self.left[node] == node:
                yield int(node), active
            elif len(active):
                stack += [(self.left[node], active), (self.left[node] + 1, active)]
