"""An additive decision tree ensemble, stored as flat arrays for batch scoring on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alarmsieve.settings import require

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "missing_left": pa.bool_(),
        "value": pa.float64(),
        "cover": pa.float64(),
    }
)

# Cap the size because a forest is sent to every executor. Allows 1,000 full trees of depth 12.
MAX_NODES = 1 << 23

# Explanations track the features on a path in a 64-bit mask, one bit per feature.
MAX_DEPTH = 62


class Forest:
    """A tree ensemble whose leaf values sum to a row's margin (log-odds).

    A row goes left if its value is at most the node's threshold; a missing value goes left only
    if ``missing_left`` is set. The node arrays have one entry per node across all trees.
    """

    def __init__(self, nodes: pa.Table, features: Sequence[str]) -> None:
        """Index a node table, raising ``ValueError`` unless it contains valid binary trees."""
        require(0 < len(nodes) <= MAX_NODES, f"a model needs 1 to {MAX_NODES:,} nodes")
        nodes = nodes.select(NODE_SCHEMA.names).cast(NODE_SCHEMA)
        self.nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        self.features = tuple(features)
        self.feature = self._feature_positions()
        self.is_leaf = self.feature < 0
        self.threshold = self.nodes["threshold"].to_numpy()
        self.missing_left = self.nodes["missing_left"].fill_null(False).to_numpy()
        self.value = self.nodes["value"].to_numpy()
        self.cover = self.nodes["cover"].to_numpy()
        require(
            np.isfinite(self.value[self.is_leaf]).all(), "a leaf has no finite value"
        )
        require(
            not np.isnan(self.threshold[~self.is_leaf]).any(),
            "a split has no threshold",
        )
        require((self.cover > 0).all(), "a node has no positive cover")
        self.roots, self.left, self.right = self._links()
        self.depths = self._depths()

    def __len__(self) -> int:
        return len(self.roots)

    def _feature_positions(self) -> np.ndarray:
        index_by_name = {None: -1} | {name: i for i, name in enumerate(self.features)}
        names = self.nodes["feature"].to_pylist()
        unknown = sorted(set(names) - index_by_name.keys())
        require(
            not unknown, f"the trees split on features that are not listed: {unknown}"
        )
        return np.array([index_by_name[name] for name in names], np.intp)

    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the root, left child and right child indices. Leaves point to themselves."""
        tree_ids, node_ids, left_ids, right_ids = (
            self.nodes[name].fill_null(-1).to_numpy().astype(np.int64)
            for name in ("tree", "node", "left_child", "right_child")
        )
        require(
            min(tree_ids.min(), node_ids.min()) >= 0,
            "trees and nodes must be numbered from 0",
        )
        keys = (tree_ids << 32) + node_ids
        roots = np.flatnonzero(node_ids == 0)
        require((np.diff(keys) > 0).all(), "a tree has two nodes with one number")
        require(len(roots) == len(np.unique(tree_ids)), "a tree has no node 0")

        def find_child_indices(child_ids: np.ndarray) -> np.ndarray:
            child_keys = np.where(self.is_leaf, keys, (tree_ids << 32) + child_ids)
            idx = np.searchsorted(keys, child_keys).clip(max=len(keys) - 1)
            require(
                (keys[idx] == child_keys).all(),
                "a split points to a node that does not exist",
            )
            return idx

        return roots, find_child_indices(left_ids), find_child_indices(right_ids)

    def _depths(self) -> np.ndarray:
        """Compute each tree's depth and validate that every node is visited exactly once."""
        depth = np.full(len(self.is_leaf), -1)
        level, nodes = 0, self.roots
        while len(nodes):
            first_visit = (depth[nodes] < 0).all() and len(np.unique(nodes)) == len(
                nodes
            )
            require(first_visit, "a node is reached in two ways")
            depth[nodes] = level
            splits = nodes[~self.is_leaf[nodes]]
            level = level + 1
            nodes = np.concatenate([self.left[splits], self.right[splits]])
        require((depth >= 0).all(), "a node cannot be reached from its root")
        require(depth.max() <= MAX_DEPTH, f"a tree is deeper than {MAX_DEPTH}")
        return np.maximum.reduceat(depth, self.roots)

    def goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        """Return a split's left-branch mask. ``values`` is (features, rows), NaN for missing."""
        column = values[self.feature[node]]
        threshold = self.threshold[node]
        return ~(column > threshold) if self.missing_left[node] else column <= threshold

    def leaf_values(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row in the batch."""
        n_features, n_rows = values.shape
        # NaN compares false and goes right, so missing_left splits read a copy imputed with -inf.
        stacked = np.concatenate(
            [values, np.where(np.isnan(values), -np.inf, values)]
        ).ravel()
        offsets = (self.feature.clip(min=0) + n_features * self.missing_left) * n_rows
        children = np.column_stack([self.right, self.left]).ravel()
        row_idx = np.arange(n_rows)
        for node, depth in zip(self.roots, self.depths):
            for _ in range(depth):
                is_left = stacked.take(
                    offsets.take(node) + row_idx
                ) <= self.threshold.take(node)
                node = children.take(2 * node + is_left)
            yield np.broadcast_to(self.value.take(node), n_rows)

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row in the batch."""
        return sum(self.leaf_values(values))


def merge_forests(selector: str, forests: Sequence[Forest]) -> Forest:
    """Merge forests with equal tree counts, using ``selector`` as a row's zero-based forest index.

    Each merged tree splits on the selector first, then continues into that round's original trees.
    """
    n_forests, tables = len(forests), []

    def build_subtree(start: int, end: int) -> int:
        """Append the nodes for ``forests[start:end]`` and return the subtree's root node ID."""
        if end - start == 1:
            nodes = forests[start].nodes
            columns = dict(zip(nodes.column_names, nodes.columns))
            for name in ("node", "left_child", "right_child"):
                columns[name] = pc.add(
                    pc.multiply(nodes[name], n_forests), n_forests + start
                )
            tables.append(pa.table(columns).cast(NODE_SCHEMA))
            return n_forests + start
        mid = (start + end) // 2
        split = {
            "node": mid if end - start < n_forests else 0,
            "feature": selector,
            "cover": 1.0,
        }
        split |= {
            "left_child": build_subtree(start, mid),
            "right_child": build_subtree(mid, end),
        }
        tree_ids = pc.unique(forests[0].nodes["tree"]).to_pylist()
        splits = [
            split | {"tree": tree_id, "threshold": mid - 0.5} for tree_id in tree_ids
        ]
        tables.append(pa.Table.from_pylist(splits, NODE_SCHEMA))
        return split["node"]

    require(n_forests > 1, "a selector needs several forests to choose from")
    build_subtree(0, n_forests)
    return Forest(pa.concat_tables(tables), [*forests[0].features, selector])


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns into a (features, rows) matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
