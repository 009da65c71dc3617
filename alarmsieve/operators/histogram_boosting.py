"""Gradient boosting on cached blocks of binned rows, following MLlib's ``GBTClassifier``.

Each tree level is one Spark job that aggregates histograms: row counts and residual sums per node,
feature and bin. Only the smaller child of a split is aggregated; its sibling is derived by
subtraction from the parent. Histogram size depends on the tree, not on the number of rows.

Each histogram entry is a complex number, count + residual sum * i, so one addition updates both.
Residuals are quantized so that their sums are exact, making the trees independent of task order.
"""

import gc
import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from alarmsieve.functions.metrics import MIN_PROBABILITY
from alarmsieve.operators.binning import Block, FeaturePacking
from alarmsieve.settings import FixedFit

_CHECKPOINT_ROUNDS = 10

# Above this many entries across all tasks, histograms are reduced by key before being collected.
_MAX_COLLECTED_CELLS = 1 << 20

_ROW_DRAWS, _INPUT_DRAWS = 0, 1

# Sized so that a chunk's row statistics stay in the CPU cache while each column is accumulated.
_HISTOGRAM_CHUNK_ROWS = 1 << 14

# A split is "busy" if it receives at least this fraction of the rows, making a full-column test
# cheaper than per-row lookups. Busy splits are capped so that their exit codes fit in one byte.
_MIN_BUSY_SHARE, _MAX_BUSY_SPLITS = 1 / 50, 255

# Rows in bins above ``cut`` go to the right child, ``left + 1``. A leaf is its own left child.
_NODE_DTYPE = np.dtype(
    [
        ("input", int),
        ("cut", np.uint16),
        ("left", int),
        ("gain", float),
        ("total", complex),
    ]
)


class Tree(NamedTuple):
    """A regression tree with nodes in level order and a shrinkage weight for their values."""

    nodes: np.ndarray
    depth: int
    weight: float

    @property
    def values(self) -> np.ndarray:
        """Return each node's mean residual, scaled by the shrinkage weight."""
        totals = self.nodes["total"]
        return self.weight * totals.imag / totals.real.clip(min=1)

    @property
    def depth_first(self) -> list[int]:
        """Return the node indices in pre-order: node, left subtree, right subtree."""
        order = []
        stack = [0]
        left_children = self.nodes["left"].tolist()
        while stack:
            order.append(node := stack.pop())
            if left_children[node] != node:
                stack += [left_children[node] + 1, left_children[node]]
        return order


class TreeRouter:
    """Routes a block's rows through a tree, to all leaves or only to ``target_nodes``.

    Busy splits are evaluated on whole columns. Per-row lookups are used only for rows that have
    not reached a leaf after those splits.
    """

    def __init__(
        self, tree: Tree, packing: FeaturePacking, target_nodes: Sequence[int] = ()
    ) -> None:
        nodes, features = tree.nodes, tree.nodes["input"]
        self._left = nodes["left"].copy()
        self._column = packing.column[features]
        self._mask = ((1 << packing.bits) - 1 << packing.shift)[features].astype(
            np.uint16
        )
        self._cut = (nodes["cut"] << packing.shift[features]).astype(np.uint16)
        self._is_split = self._left != np.arange(len(nodes))
        self._places = np.full(len(nodes), -1)
        self._places[list(target_nodes)] = range(len(target_nodes))

        row_counts = nodes["total"].real
        busy_splits = np.flatnonzero(
            self._is_split & (row_counts >= _MIN_BUSY_SHARE * row_counts[0])
        )
        busy_splits = busy_splits[:_MAX_BUSY_SPLITS]
        split_rules = np.column_stack([self._column, self._mask, self._cut, self._left])
        self._busy = dict(zip(busy_splits.tolist(), split_rules[busy_splits].tolist()))
        exit_nodes = np.setdiff1d(
            [0, *self._left[busy_splits], *self._left[busy_splits] + 1], busy_splits
        )
        # Sort splits first and target leaves next, so one comparison selects their rows.
        exit_types = np.select(
            [self._is_split[exit_nodes], self._places[exit_nodes] >= 0], [0, 1], 2
        )
        self._exits = exit_nodes[np.argsort(exit_types)]
        self._codes = {
            node: np.uint8(code) for code, node in enumerate(self._exits.tolist())
        }
        self._n_splits = int((exit_types < 1).sum())
        self._n_useful = int((exit_types < 2).sum())

    def leaves(self, block: Block) -> np.ndarray:
        """Return the leaf index for each row in a block."""
        codes = np.broadcast_to(self._exit_codes(block), len(block.signs))
        nodes = self._exits.take(codes)
        rows = np.flatnonzero(codes < self._n_splits)
        nodes[rows] = self._follow(block, rows, nodes.take(rows))
        return nodes

    def wanted_rows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled rows that reach a target node, and its index in ``target_nodes``."""
        codes = np.broadcast_to(self._exit_codes(block), len(block.signs))
        is_candidate = codes < self._n_useful
        if block.drawn is not None:
            is_candidate &= np.unpackbits(block.drawn, count=len(is_candidate)).view(
                bool
            )
        rows = np.flatnonzero(is_candidate)
        if not self._n_splits:
            return rows, self._places[self._exits].take(codes.take(rows))
        target_indices = self._places.take(
            self._follow(block, rows, self._exits.take(codes.take(rows)))
        )
        matched = np.flatnonzero(target_indices >= 0)
        return rows.take(matched), target_indices.take(matched)

    def _exit_codes(self, block: Block, node: int = 0) -> np.ndarray | np.uint8:
        """Return the code of the first non-busy node each row reaches, starting from ``node``."""
        if node not in self._busy:
            return self._codes[node]
        column, mask, threshold, left_child = self._busy[node]
        left_codes = self._exit_codes(block, left_child)
        right_codes = self._exit_codes(block, left_child + 1)
        codes = (block.columns[column] & mask > threshold).view(np.uint8)
        codes *= left_codes ^ right_codes
        codes ^= left_codes
        return codes

    def _follow(self, block: Block, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route the given rows from their current nodes to leaves, updating ``nodes`` in place."""
        active = np.flatnonzero(self._is_split.take(nodes))
        if not len(active):
            return nodes
        values = np.concatenate(block.columns)
        column_offsets = self._column * len(block.signs)
        while len(active):
            current = nodes.take(active)
            bins = values.take(
                column_offsets.take(current) + rows.take(active)
            ) & self._mask.take(current)
            nodes[active] = current = self._left.take(current) + (
                bins > self._cut.take(current)
            )
            active = active.compress(self._is_split.take(current))
        return nodes


@dataclass(frozen=True)
class HistogramBooster:
    """Trains one boosted ensemble on ``n_rows`` rows whose bin layout is given by ``packing``."""

    fit: FixedFit
    seed: int
    n_rows: int
    packing: FeaturePacking
    min_leaf_rows: int
    min_gain_per_row: float

    @contextmanager
    def boost(self, blocks: RDD) -> Iterator[tuple[list[Tree], RDD]]:
        """Train all trees and yield them with the blocks, which stay cached until context exit.

        The first tree is fitted directly to the labels, without shrinkage.
        """
        blocks = blocks.map(partial(self._with_draws, 0))
        cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        try:
            trees = [self._grow(blocks, 0)]
            for round_index in range(1, self.fit.rounds):
                blocks = blocks.mapPartitions(
                    partial(self._start_round, round_index, trees[-1])
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if round_index % _CHECKPOINT_ROUNDS == 0:
                    blocks.checkpoint()
                trees.append(self._grow(blocks, round_index))
                cached_rdds.pop(0).unpersist()
            yield trees, blocks
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _start_round(
        self, round_index: int, previous_tree: Tree, blocks: Iterator[Block]
    ) -> Iterator[Block]:
        router = TreeRouter(previous_tree, self.packing)
        values = previous_tree.values
        for block in blocks:
            predictions = values.take(router.leaves(block))
            scores = predictions if block.scores is None else block.scores + predictions
            yield self._with_draws(round_index, block._replace(scores=scores))

    def _with_draws(self, round_index: int, block: Block) -> Block:
        if (fraction := self.fit.params.subsample) == 1:
            return block
        random_values = self._draws(_ROW_DRAWS, round_index, block.position).random(
            len(block.signs)
        )
        return block._replace(drawn=np.packbits(random_values < fraction))

    def _grow(self, blocks: RDD, round_index: int) -> Tree:
        params = self.fit.params
        rng = self._draws(_INPUT_DRAWS, round_index)
        level_nodes = np.arange(1)
        tree = Tree(
            _make_leaf_nodes(level_nodes, 0),
            0,
            params.learning_rate if round_index else 1.0,
        )
        histograms = self._histograms(blocks, round_index, tree, level_nodes)
        tree.nodes["total"] = histograms[0].sum()
        while True:
            totals = tree.nodes["total"][level_nodes]
            best_splits = self._best_splits(histograms, totals, rng)
            split_indices = np.flatnonzero(best_splits["gain"] > 0)
            if not len(split_indices):
                return tree
            splits = best_splits[split_indices]
            parents = level_nodes[split_indices]
            totals = totals[split_indices]
            child_totals = np.column_stack([splits["total"], totals - splits["total"]])
            children = len(tree.nodes) + np.arange(child_totals.size)
            splits["left"], splits["total"] = children[::2], totals
            nodes = np.concatenate(
                [tree.nodes, _make_leaf_nodes(children, child_totals.ravel())]
            )
            nodes[parents] = splits
            tree = Tree(nodes, tree.depth + 1, tree.weight)
            if tree.depth == params.max_depth:
                return tree
            smaller_side = child_totals.real.argmin(axis=1)
            smaller = splits["left"] + smaller_side
            larger = splits["left"] + 1 - smaller_side
            level_nodes = np.concatenate([smaller, larger])
            for feature, smaller_hist in enumerate(
                self._histograms(blocks, round_index, tree, smaller)
            ):
                histograms[feature] = np.concatenate(
                    [smaller_hist, histograms[feature][split_indices] - smaller_hist]
                )

    def _histograms(
        self, blocks: RDD, round_index: int, tree: Tree, target_nodes: np.ndarray
    ) -> list[np.ndarray]:
        """Return one (target node, bin) histogram per feature, summed over all partitions."""
        partials_rdd = blocks.mapPartitions(
            partial(self._count, round_index, tree, target_nodes)
        )
        n_partitions = blocks.getNumPartitions()
        widths = self.packing.widths
        if n_partitions * len(target_nodes) * sum(widths) > _MAX_COLLECTED_CELLS:
            partials_rdd = partials_rdd.reduceByKey(
                operator.add, min(n_partitions, len(widths)), int
            )
        histograms = [0] * len(widths)
        for feature, partial_hist in partials_rdd.collect():
            histograms[feature] += partial_hist
        return histograms

    def _count(
        self,
        round_index: int,
        tree: Tree,
        target_nodes: np.ndarray,
        blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        _freeze_imports()
        router = TreeRouter(tree, self.packing, target_nodes)
        column_widths = self.packing.codes
        histograms = [
            np.zeros(len(target_nodes) * width, complex) for width in column_widths
        ]
        for block in blocks:
            rows, target_indices = router.wanted_rows(block)
            for start in range(0, len(rows), _HISTOGRAM_CHUNK_ROWS):
                chunk_slice = slice(start, start + _HISTOGRAM_CHUNK_ROWS)
                chunk = block.pick(
                    chunk_slice if len(rows) == len(block.signs) else rows[chunk_slice]
                )
                row_stats = np.ones(len(chunk.signs), complex)
                row_stats.imag = self._residuals(chunk, round_index)
                _accumulate_histograms(
                    histograms,
                    column_widths,
                    chunk.columns,
                    target_indices[chunk_slice],
                    row_stats,
                )
        return enumerate(self.packing.histograms(histograms))

    def _residuals(self, block: Block, round_index: int) -> np.ndarray:
        if round_index == 0:
            return block.signs
        # Residuals are at most 4 in magnitude, so any quantized sum fits a double's 53 bits.
        scale = 2.0 ** (51 - self.n_rows.bit_length())
        signs = block.signs.astype(float)
        with np.errstate(over="ignore"):
            return np.rint(
                4 * scale * signs / (1 + np.exp(2 * signs * block.scores))
            ) * (1 / scale)

    def _best_splits(
        self,
        histograms: Sequence[np.ndarray],
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return each node's best squared-error split and left-child total; ties keep the first."""
        n_sampled_features = math.ceil(
            round(self.fit.params.colsample_bytree, 6) * len(histograms)
        )
        is_eligible = (
            rng.random((len(histograms), len(totals))).argsort(axis=0)
            < n_sampled_features
        )
        is_eligible &= totals.real >= 2 * self.min_leaf_rows
        best_splits = np.zeros(len(totals), _NODE_DTYPE)
        for feature, histogram in enumerate(histograms):
            nodes = np.flatnonzero(is_eligible[feature])
            left = histogram[nodes].cumsum(axis=1)
            total = totals[nodes]
            right = total[:, None] - left
            with np.errstate(divide="ignore", invalid="ignore"):
                mean_diffs = left.imag / left.real - right.imag / right.real
                gains = mean_diffs**2 * (left.real * right.real) / total.real[:, None]
            gains[np.minimum(left.real, right.real) < self.min_leaf_rows] = 0
            candidates = np.zeros(len(nodes), _NODE_DTYPE)
            indices = np.arange(len(nodes))
            candidates["input"], candidates["cut"] = feature, gains.argmax(axis=1)
            candidates["gain"], candidates["total"] = (
                gains[indices, candidates["cut"]],
                left[indices, candidates["cut"]],
            )
            meets_min_gain = candidates["gain"] >= self.min_gain_per_row * total.real
            is_better = meets_min_gain & (
                candidates["gain"] > best_splits["gain"][nodes]
            )
            best_splits[nodes[is_better]] = candidates[is_better]
        return best_splits

    def _draws(
        self, stream_id: int, round_index: int, offset: int = 0
    ) -> np.random.Generator:
        bit_generator = np.random.PCG64([self.seed % (1 << 64), stream_id, round_index])
        return np.random.Generator(bit_generator.advance(offset))


def summed_losses(
    blocks: RDD,
    packing: FeaturePacking,
    trees: Sequence[Tree],
    log_odds: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the total log loss after each tree, given each leaf's contribution to the margin."""

    def compute_block_losses(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        routers = [TreeRouter(tree, packing) for tree in trees]
        for block in partition:
            margins, losses = 0.0, []
            for router, values in zip(routers, log_odds):
                margins = margins + values.take(router.leaves(block))
                with np.errstate(over="ignore"):
                    true_class_probs = 1 / (1 + np.exp(-block.signs * margins))
                losses.append(-np.log(true_class_probs.clip(min=MIN_PROBABILITY)).sum())
            yield np.array(losses)

    return blocks.mapPartitions(compute_block_losses).sum()


def _accumulate_histograms(
    histograms: Sequence[np.ndarray],
    widths: Sequence[int],
    columns: Sequence[np.ndarray],
    target_indices: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Add each row's statistics to every column's histogram, indexed by node and column value."""
    # A column with 256 possible values forms the index's low byte, so it can be copied in directly.
    flat_index = (target_indices << 8).astype("<i8", copy=False)
    low_bytes = flat_index.view(np.uint8)[:: flat_index.itemsize]
    for histogram, width, column in zip(histograms, widths, columns):
        if width == 1 << 8:
            low_bytes[:] = column
            np.add.at(histogram, flat_index, row_stats)
        else:
            np.add.at(histogram, target_indices * width + column, row_stats)


@cache
def _freeze_imports() -> None:
    """Exclude a worker's loaded modules from the garbage collection run after each short task."""
    gc.freeze()


def _make_leaf_nodes(node_indices: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    leaves = np.zeros(len(node_indices), _NODE_DTYPE)
    leaves["left"], leaves["total"] = node_indices, totals
    return leaves
