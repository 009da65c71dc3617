"""A k-d tree and exact nearest-neighbour search over a batch of vectors.

The distributed search uses the tree twice: on a sample, to partition each pivot's region into
cells, and within a single cell, to prune most of a task's distance computations.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 256
_QUERY_BLOCK_SIZE = 512
_MAX_PIVOTS = 64

# A conservative bound on the relative rounding error of a squared distance.
_ROUNDING_TOLERANCE = 1e-12

# Fibonacci hashing: multiplying by 2^64 / golden ratio distributes ids evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A node's bounding box spans low to high on the split axis; its children are left and left + 1.
_NODE_DTYPE = [
    ("axis", "i8"),
    ("cut", "f8"),
    ("low", "f8"),
    ("high", "f8"),
    ("left", "i8"),
]
_NO_AXIS = -1


class Points(NamedTuple):
    """Vectors, one per row, and their 64-bit ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def pick(self, rows: np.ndarray) -> "Points":
        """Select points by row indices or a boolean mask."""
        return Points(self.ids[rows], self.vectors[rows])

    def salted(self) -> np.ndarray:
        """Append a salt axis, hashed from the ids, to distinguish duplicate vectors."""
        salt = (self.ids.astype(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(11)
        return np.column_stack([self.vectors, salt.astype(np.float64)])


class KDTree:
    """Partitions space into axis-aligned *cells* of ``min_size`` to ``max_size`` input points each.

    Duplicate vectors, which no hyperplane can separate, are spread across cells by hashed id.
    """

    def __init__(self, points: Points, min_size: int, max_size: int) -> None:
        salted = points.salted()
        self._salt_axis = salted.shape[1] - 1
        nodes, queue = [], deque([(salted, {})])
        while queue:
            vectors, bounds = queue.popleft()
            plane = (
                _find_split_plane(vectors, min_size)
                if len(vectors) > max_size
                else None
            )
            if plane is None:
                nodes.append((_NO_AXIS, 0, 0, 0, 0))
                continue
            axis, cut = plane
            low, high = bounds.get(axis, (-np.inf, np.inf))
            nodes.append((axis, cut, low, high, len(nodes) + 1 + len(queue)))
            is_left = vectors[:, axis] <= cut
            queue.append((vectors[is_left], bounds | {axis: (low, cut)}))
            queue.append((vectors[~is_left], bounds | {axis: (cut, high)}))
        self._nodes = np.array(nodes, _NODE_DTYPE)

    def homes(self, points: Points) -> np.ndarray:
        """Return the id of the cell containing each point."""
        salted = points.salted()
        cells = np.zeros(len(points.ids), np.int64)
        while len(rows := np.flatnonzero(self._nodes["axis"][cells] != _NO_AXIS)):
            split = self._nodes[cells[rows]]
            cells[rows] = split["left"] + (salted[rows, split["axis"]] > split["cut"])
        return cells

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the vectors whose search radius overlaps it."""
        sq_radii = radii**2 * (1 + _ROUNDING_TOLERANCE)
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors)))]
        while stack:
            node, rows, sq_dists = stack.pop()
            in_range = sq_dists < sq_radii[rows]
            rows = rows[in_range]
            sq_dists = sq_dists[in_range]
            if len(rows) == 0:
                continue
            axis, cut, low, high, left = self._nodes[node].item()
            if axis == _NO_AXIS:
                yield node, rows
            elif axis == self._salt_axis:
                stack += [(left, rows, sq_dists), (left + 1, rows, sq_dists)]
            else:
                coords = vectors[rows, axis]
                far_sq_dists = (
                    sq_dists
                    - (coords - coords.clip(low, high)) ** 2
                    + (coords - cut) ** 2
                )
                stack.append(
                    (left, rows, np.where(coords <= cut, sq_dists, far_sq_dists))
                )
                stack.append(
                    (left + 1, rows, np.where(coords <= cut, far_sq_dists, sq_dists))
                )


class PivotPartitioner:
    """Partitions space into Voronoi regions around a few pivots, each with its own k-d tree.

    In high dimensions no single axis separates clusters, but the hyperplane bisecting two pivots
    does. Each leaf is hash-partitioned by id into ``shards`` cells.
    """

    def __init__(
        self, points: Points, min_size: int, max_size: int, shards: int = 1
    ) -> None:
        self._shards = shards
        self._pivots = _sample_farthest_points(
            points.vectors, min(len(points.ids) // max_size, _MAX_PIVOTS)
        )
        if len(self._pivots):
            region_sizes = np.bincount(
                self._regions(points.vectors)[0], minlength=len(self._pivots)
            )
            self._pivots = self._pivots[region_sizes >= min_size]
        regions, _ = self._regions(points.vectors)
        n_regions = max(len(self._pivots), 1)
        self._trees = [
            KDTree(points.pick(regions == i), min_size, max_size)
            for i in range(n_regions)
        ]
        rows_by_leaf = _group_rows_by_cell(self.homes(points) // shards)
        self._centres = {
            leaf: points.vectors[rows].mean(axis=0)
            for leaf, rows in rows_by_leaf.items()
        }

    def _regions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest pivot and the squared distance to it."""
        regions = np.zeros(len(vectors), np.int64)
        min_sq_dists = np.full(len(vectors), np.inf)
        for region, pivot in enumerate(self._pivots):
            sq_dists = _squared_distances(vectors, pivot)
            regions[sq_dists < min_sq_dists] = region
            min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        return regions, min_sq_dists

    def _first_cell(self, region: int, node: np.ndarray | int) -> np.ndarray | int:
        return (node * _MAX_PIVOTS + region) * self._shards

    def homes(self, points: Points) -> np.ndarray:
        """Return the id of the cell containing each point."""
        hashes = (points.ids.astype(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(24)
        cells = hashes.astype(np.int64) % self._shards
        for region, rows in _group_rows_by_cell(
            self._regions(points.vectors)[0]
        ).items():
            cells[rows] += self._first_cell(
                region, self._trees[region].homes(points.pick(rows))
            )
        return cells

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the vectors whose search radius may overlap it."""
        home_regions, home_sq_dists = self._regions(vectors)
        for region, tree in enumerate(self._trees):
            candidates = np.arange(len(vectors))
            if len(self._trees) > 1:
                pivot = self._pivots[region]
                sq_dists = _squared_distances(vectors, pivot)
                pivot_dists = np.sqrt(_squared_distances(self._pivots, pivot))[
                    home_regions
                ]
                tolerance = _ROUNDING_TOLERANCE * (sq_dists + home_sq_dists + radii**2)
                in_range = (sq_dists - home_sq_dists - tolerance) / np.where(
                    pivot_dists > 0, 2 * pivot_dists, 1
                ) < radii
                candidates = candidates[in_range]
            for node, rows in tree.within(vectors[candidates], radii[candidates]):
                first_cell = self._first_cell(region, node)
                yield from (
                    (cell, candidates[rows])
                    for cell in range(first_cell, first_cell + self._shards)
                )

    def visits(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        home_cell: int,
        n_probes: int | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell to probe besides ``home_cell``, with the indices of the rows probing it.

        If ``n_probes`` is set, each row probes at most that many in-range cells, chosen by nearest
        centroid. A row with an infinite radius has too few neighbours so far and still probes all.
        """
        candidates = (
            (cell, rows)
            for cell, rows in self.within(vectors, radii)
            if cell != home_cell
        )
        if n_probes is None:
            yield from candidates
            return
        probe_cells = np.full((len(vectors), n_probes), -1)
        probe_sq_dists = np.full(probe_cells.shape, np.inf)
        for cell, rows in candidates:
            is_unbounded = np.isinf(radii[rows])
            if is_unbounded.any():
                yield cell, rows[is_unbounded]
            sq_dists = _squared_distances(
                vectors[rows], self._centres.get(cell // self._shards, 0)
            )
            farthest = probe_sq_dists[rows].argmax(axis=1)
            is_closer = ~is_unbounded & (sq_dists < probe_sq_dists[rows, farthest])
            update_indices = rows[is_closer], farthest[is_closer]
            probe_cells[update_indices], probe_sq_dists[update_indices] = (
                cell,
                sq_dists[is_closer],
            )
        for cell, flat_indices in _group_rows_by_cell(probe_cells.ravel()).items():
            if cell >= 0:
                yield cell, flat_indices // n_probes


def _squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def _sample_farthest_points(vectors: np.ndarray, n_samples: int) -> np.ndarray:
    """Select up to ``n_samples`` distinct vectors by farthest-point sampling."""
    selected = []
    min_sq_dists = np.full(len(vectors), np.inf)
    while len(selected) < n_samples and min_sq_dists.max() > 0:
        selected.append(min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, _squared_distances(vectors, vectors[selected[-1]])
        )
    return vectors[selected]


def _group_rows_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(order, starts[1:])))


def _find_split_plane(salted: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Find a split near the median that leaves at least ``min_size`` points on each side.

    Axes are tried in descending order of variance, with the salt axis last.
    """
    axes_by_variance = np.argsort(-salted[:, :-1].var(axis=0), kind="stable").tolist()
    for axis in (*axes_by_variance, len(axes_by_variance)):
        values = np.sort(salted[:, axis])
        splits = np.flatnonzero(values[:-1] < values[1:]) + 1
        splits = splits[(splits >= min_size) & (splits <= len(values) - min_size)]
        if len(splits):
            split = splits[np.abs(2 * splits - len(values)).argmin()]
            midpoint = values[split - 1] / 2 + values[split] / 2
            return axis, (
                midpoint
                if values[split - 1] <= midpoint < values[split]
                else values[split - 1]
            )
    return None


class LocalIndex:
    """An in-memory index for finding the ``k`` nearest neighbours in a batch of points.

    Self-matches are excluded. Results with too few neighbours are padded with infinite distances.
    """

    def __init__(self, points: Points, k: int) -> None:
        points = points.pick(np.argsort(points.ids))
        self._k = k
        self._tree = KDTree(points, k + 1, max(_LEAF_SIZE, 4 * k))
        rows_by_leaf = _group_rows_by_cell(self._tree.homes(points))
        self._leaves = {leaf: points.pick(rows) for leaf, rows in rows_by_leaf.items()}

    def nearest(
        self, queries: Points, radii: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return neighbour ids and distances, nearest first; exact within each query's radius."""
        ids = np.zeros((len(queries.ids), self._k), np.int64)
        sq_dists = np.full(ids.shape, np.inf)

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            for start in range(0, len(rows), _QUERY_BLOCK_SIZE):
                block = rows[start : start + _QUERY_BLOCK_SIZE]
                ids[block], sq_dists[block] = _update_top_k(
                    queries.pick(block), self._leaves[leaf], ids[block], sq_dists[block]
                )

        home_leaves = self._tree.homes(queries)
        for leaf, rows in _group_rows_by_cell(home_leaves).items():
            search_leaf(leaf, rows)
        search_radii = np.minimum(radii, np.sqrt(sq_dists[:, -1]))
        for leaf, rows in self._tree.within(queries.vectors, search_radii):
            search_leaf(leaf, rows[home_leaves[rows] != leaf])
        return ids, np.sqrt(sq_dists)


def _update_top_k(
    queries: Points, leaf: Points, ids: np.ndarray, sq_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a leaf's points into each query's current top-k neighbours.

    One matrix product approximates all pairwise distances. Exact distances are then computed only
    for pairs that could enter the top k, allowing for rounding error.
    """
    n_queries, k = ids.shape
    centroid = leaf.vectors.mean(axis=0)
    centred_queries = queries.vectors - centroid
    centred_leaf = leaf.vectors - centroid
    query_sq_norms = (centred_queries**2).sum(axis=1, keepdims=True)
    leaf_sq_norms = (centred_leaf**2).sum(axis=1)
    approx_sq_dists = (-2 * centred_queries) @ centred_leaf.T
    approx_sq_dists += query_sq_norms
    approx_sq_dists += leaf_sq_norms
    approx_sq_dists[queries.ids[:, None] == leaf.ids] = np.inf
    tolerance = _ROUNDING_TOLERANCE * (query_sq_norms + leaf_sq_norms.max())
    cutoff = sq_dists[:, -1:]
    if len(leaf.ids) <= k:
        cutoff = np.minimum(cutoff, np.finfo(float).max / 2)
    elif np.isinf(cutoff).any():
        cutoff = np.partition(approx_sq_dists, k - 1, axis=1)[:, k - 1 : k] + tolerance
    query_rows, leaf_rows = np.divmod(
        np.flatnonzero(approx_sq_dists <= cutoff + tolerance), len(leaf.ids)
    )
    exact_sq_dists = ((queries.vectors[query_rows] - leaf.vectors[leaf_rows]) ** 2).sum(
        axis=1
    )

    all_query_rows = np.concatenate([np.repeat(np.arange(n_queries), k), query_rows])
    all_ids = np.concatenate([ids.ravel(), leaf.ids[leaf_rows]])
    all_sq_dists = np.concatenate([sq_dists.ravel(), exact_sq_dists])
    order = np.lexsort((all_ids, all_sq_dists, all_query_rows))
    top_k = order[
        np.searchsorted(all_query_rows[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_ids[top_k], all_sq_dists[top_k]
