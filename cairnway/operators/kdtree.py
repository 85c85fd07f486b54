"""A k-d tree backed by NumPy arrays, for vectorised queries over a batch of points.

The tree is complete: node ``n`` of one level has the children ``2n`` and ``2n + 1`` in the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

LEAF_SIZE = 6
MAX_OPEN_NODES = 50_000

Pairs = tuple[np.ndarray, np.ndarray]
BoundExpander = Callable[[np.ndarray], np.ndarray]


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms along the last axis."""
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def index_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )


class BoundingBoxTree:
    """A bounding box hierarchy with a power-of-two leaf count. An empty leaf has ``low > high``."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._levels = [(low, high)]
        while len(low) > 1:
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            self._levels.insert(0, (low, high))

    def leaves_within(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        full_levels: int = 0,
        expand_bound: BoundExpander = abs,
    ) -> Iterator[Pairs]:
        """Yield ``(point, leaf)`` indices for leaves within each point's radius, in bounded batches.

        All pairs for a point are in the same batch. Every box in the top ``full_levels`` levels has
        enough sites to satisfy a query, so the radius is tightened to ``expand_bound`` of the
        distance to the box's farthest corner.
        """
        radius = radius.copy()
        pending = [(0, np.arange(len(points)), np.zeros(len(points), dtype=np.intp))]
        while pending:
            level, point_idx, node = pending.pop()
            if len(point_idx) > MAX_OPEN_NODES and point_idx[0] != point_idx[-1]:
                split = np.searchsorted(
                    point_idx, (point_idx[0] + point_idx[-1] + 1) // 2
                )
                pending += [
                    (level, point_idx[split:], node[split:]),
                    (level, point_idx[:split], node[:split]),
                ]
                continue
            low, high = self._levels[level]
            coords = points.take(point_idx, axis=0)
            below = low.take(node, axis=0) - coords
            above = coords - high.take(node, axis=0)
            if level < full_levels:
                np.minimum.at(
                    radius, point_idx, expand_bound(lengths(np.minimum(below, above)))
                )
            in_radius = (
                lengths(np.maximum(np.maximum(below, above), 0)) <= radius[point_idx]
            )
            point_idx = point_idx[in_radius]
            node = node[in_radius]
            if level + 1 == len(self._levels):
                yield point_idx, node
            else:
                children = np.column_stack([2 * node, 2 * node + 1]).ravel()
                pending.append((level + 1, np.repeat(point_idx, 2), children))


class KdTree:
    """A k-d tree over one or more sites, with each node split at the median of its widest axis."""

    def __init__(self, sites: np.ndarray):
        self.size = len(sites)
        self.depth = max(self.size // LEAF_SIZE, 1).bit_length() - 1
        self._splits = []
        order = np.arange(self.size)
        for level in range(self.depth):
            low, high = self._boxes(sites, level)
            axis = (high - low).argmax(axis=1)
            node = np.repeat(np.arange(2**level), np.diff(self._starts(level)))
            value = sites[np.arange(self.size), axis[node]]
            # Coordinates lie in [-1, 1], so a single sort orders each node without mixing nodes.
            sort_idx = np.argsort(4.0 * node + value)
            sites = sites.take(sort_idx, axis=0)
            order = order[sort_idx]
            self._splits.append((axis, value[sort_idx[self._starts(level + 1)[1::2]]]))
        self._sites, self._order = sites, order
        self._box_tree = BoundingBoxTree(*self._boxes(sites, self.depth))

    def _starts(self, level: int) -> np.ndarray:
        return (np.arange(2**level + 1) * self.size) >> level

    def _boxes(self, sites: np.ndarray, level: int) -> Pairs:
        starts = self._starts(level)[:-1]
        return np.minimum.reduceat(sites, starts), np.maximum.reduceat(sites, starts)

    def node_of(self, points: np.ndarray, level: int) -> np.ndarray:
        """Return each point's node at ``level``, found by following the splitting planes."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.intp)
        for axis, value in self._splits[:level]:
            node = 2 * node + (points[point_idx, axis[node]] >= value[node])
        return node

    def candidates(
        self,
        points: np.ndarray,
        k: int,
        max_distance: float,
        expand_bound: BoundExpander,
    ) -> Iterator[Pairs]:
        """Yield ``(point, site)`` indices within ``expand_bound`` of the k-th nearest distance.

        Sites beyond ``max_distance`` are excluded. All pairs for a point are in the same batch.
        """
        starts = self._starts(self.depth)
        radius = np.full(len(points), max_distance)
        if k <= min(self.size, LEAF_SIZE):
            window_size = min(self.size, 2 * LEAF_SIZE)
            window_start = np.minimum(
                starts[self.node_of(points, self.depth)], self.size - window_size
            )
            nearby_sites = self._sites.take(
                window_start[:, None] + np.arange(window_size), axis=0
            )
            radius = np.minimum(
                radius,
                expand_bound(
                    np.sort(lengths(nearby_sites - points[:, None]))[:, k - 1]
                ),
            )

        full_levels = (self.size // k).bit_length()
        for point_idx, leaf in self._box_tree.leaves_within(
            points, radius, full_levels, expand_bound
        ):
            pair_idx = np.repeat(np.arange(len(leaf)), starts[leaf + 1] - starts[leaf])
            point_idx = point_idx[pair_idx]
            site_idx = starts[leaf][pair_idx] + index_within_group(pair_idx)
            distance = lengths(
                self._sites.take(site_idx, axis=0) - points.take(point_idx, axis=0)
            )
            match_idx = np.flatnonzero(distance <= radius[point_idx])
            match_idx = match_idx[
                np.lexsort((distance[match_idx], point_idx[match_idx]))
            ]
            kth_idx = match_idx[index_within_group(point_idx[match_idx]) == k - 1]
            radius[point_idx[kth_idx]] = expand_bound(distance[kth_idx])
            match_idx = match_idx[distance[match_idx] <= radius[point_idx[match_idx]]]
            yield point_idx[match_idx], self._order[site_idx[match_idx]]
