"""Fit gradient-boosted trees with log-loss and export them as a ``Forest``.

Small training sets use MLlib. It caches several objects per row and scans all of them at every
tree level, so large sets run the same algorithm over blocks of binned rows instead.

MLlib does not support missing values, so they are imputed with a very low sentinel. Each feature
with missing values is also duplicated with a very high sentinel. This lets each split learn a
default direction for missing values, which is exported as ``missing_left``.

MLlib only supports a minimum split gain per row. The minimum total gain, ``gamma``, is therefore
enforced by pruning the exported trees, and all losses and scores come from the pruned trees.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    get,
    lit,
    nullif,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from alarmsieve.functions.columns import to_finite_number, number
from alarmsieve.model.forest import MAX_NODES, Forest
from alarmsieve.operators.binning import (
    BINS,
    BinnedDataset,
    BinnedSubsets,
    FeaturePacking,
)
from alarmsieve.operators.evaluation import staged_log_loss
from alarmsieve.operators.histogram_boosting import (
    HistogramBooster,
    Tree,
    summed_losses,
)
from alarmsieve.operators.scoring import DEFAULT_THRESHOLD, PROBABILITY, with_scores
from alarmsieve.runtime import CacheBudget, checkpoint, scratch_folder
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import DEFAULT_SEED, FixedFit, require

_LOWEST, _HIGHEST = -1e300, 1e300

# MLlib boosts half the log-odds and reports twice the log-loss.
_MLLIB_SCALE = 2

# The log-loss Hessian at p = 0.5, which is the weight of one row in ``TreeParams``.
_ROW_WEIGHT = 0.25

# Every tree level is a Spark job, so tasks must be large enough to amortize their overhead. Task
# count and task size both grow with the square root of the row count, up to a maximum size.
_UNIT_TASK_ROWS = 16_000
_MAX_TASK_ROWS = 2_000_000
_MIN_TASKS = 2

# A fit caches each row's bins, residual and last few margins as JVM objects and reads them at every
# tree level. If concurrent fits evicted each other's caches, every level would read from disk.
_CACHED_ROW_BYTES, _CACHED_SLOT_BYTES = 230, 4
_CACHE_BUDGET = CacheBudget()

# Minimum row count at which blocks are worth the Python task overhead. Each row stores a label and
# a score in addition to its bins, and two rounds of blocks are cached at a time.
_MIN_BLOCKED_ROWS = 250_000
_BLOCKED_ROW_BYTES, _CACHED_ROUNDS = 9, 2

# Block training needs all of a level's histograms at once. MLlib uses several passes if necessary.
_MAX_LEVEL_CELLS = 1 << 24

_SPLIT_FIELDS = ("feature", "threshold", "left_child", "right_child", "missing_left")
_VECTOR_COL = "_vector"


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a feature and the fill value used when it is missing."""

    feature: str
    stand_in: float


class HeldOutSet(NamedTuple):
    """A fold's packed held-out rows, with access to its training and held-out blocks by seed."""

    rows: DataFrame
    n_rows: int
    binned: Callable[[int], BinnedDataset]
    whole: DataFrame
    """All packed rows, both training and held-out."""
    number: int
    """The zero-based index of the held-out fold."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows packed into feature vectors, with the metadata to pack others identically."""

    rows: DataFrame
    n_rows: int
    slots: tuple[FeatureSlot, ...]
    key: tuple[str, ...]
    blocked: bool = False
    """Whether to train over blocks. Folds inherit this so they train like the full set."""
    held_out: HeldOutSet | None = None
    keys: DataFrame | None = None
    """The row keys, if they can be read without the features, which a checkpoint does not allow."""

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        features: Sequence[str],
        *,
        key: Sequence[str] = (ROW_ID,),
        missing_as: float | None = None,
        n_rows: int | None = None,
        keys: DataFrame | None = None,
    ) -> Self:
        """Pack numeric rows with 0/1 labels and checkpoint them, partitioned and sorted by key.

        MLlib samples per partition, so the layout is derived only from the data. A seed then
        produces the same trees on any cluster, however the input was stored. If ``missing_as`` is
        set, missing values are imputed with it in both training and scoring, and passing
        ``n_rows`` avoids a pass over the data.
        """
        slots = [
            FeatureSlot(name, _LOWEST if missing_as is None else missing_as)
            for name in features
        ]
        if missing_as is None:
            count_exprs = [count(number(name)) for name in features]
            n_rows, *non_null_counts = encoded_df.agg(count("*"), *count_exprs).first()
            slots += [
                FeatureSlot(name, _HIGHEST)
                for name, n in zip(features, non_null_counts)
                if n < n_rows
            ]
        elif n_rows is None:
            n_rows = encoded_df.count()
        require(n_rows > 0, "there are no rows to train on")
        target_tasks = math.ceil(math.sqrt(n_rows / _UNIT_TASK_ROWS))
        n_tasks = max(_MIN_TASKS, target_tasks, n_rows // _MAX_TASK_ROWS)
        # Plain columns are smaller than vectors, so assemble the features after the shuffle.
        sorted_df = encoded_df.repartition(n_tasks, *key).sortWithinPartitions(*key)
        use_blocks = n_rows >= _MIN_BLOCKED_ROWS
        packed_df = sorted_df.select(*key, LABEL, _assemble_features(slots, use_blocks))
        return cls(
            checkpoint(packed_df),
            n_rows,
            tuple(slots),
            tuple(key),
            use_blocks,
            keys=keys,
        )

    @property
    def features(self) -> list[str]:
        """Return the distinct feature names in slot order."""
        return list(dict.fromkeys(slot.feature for slot in self.slots))

    @property
    def cached_bytes(self) -> int:
        """Estimate the cluster-wide memory usage of an MLlib fit on these rows."""
        return self.n_rows * (_CACHED_ROW_BYTES + _CACHED_SLOT_BYTES * len(self.slots))

    def without_each(self, folds: Sequence[tuple[Column, int]]) -> list[Self]:
        """Return one training set per held-out fold, given as a (condition, row count) pair."""
        train_subsets = [(~in_fold, self.n_rows - size) for in_fold, size in folds]
        binned_subsets = BinnedSubsets(self.rows, _VECTOR_COL, train_subsets)
        return [
            replace(
                self,
                rows=self.rows.filter(~in_fold),
                n_rows=self.n_rows - size,
                held_out=HeldOutSet(
                    self.rows.filter(in_fold),
                    size,
                    partial(binned_subsets.get, i),
                    self.rows,
                    i,
                ),
                keys=None,
            )
            for i, (in_fold, size) in enumerate(folds)
        ]

    def binned(self, seed: int) -> BinnedDataset:
        """Return the rows as stored blocks. All folds of a set share a single binning pass."""
        if self.held_out:
            return self.held_out.binned(seed)
        return BinnedSubsets(self.rows, _VECTOR_COL, [(lit(True), self.n_rows)]).get(
            0, seed
        )

    def pack(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble feature vectors for other rows, such as held-out data, using the same slots."""
        return encoded_df.select(
            ROW_ID, LABEL, _assemble_features(self.slots, self.blocked)
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Expand the feature vector back into columns, with null for missing values."""
        values = _as_array(packed_df)
        slots = enumerate(self.slots[: len(self.features)])
        columns = {
            name: nullif(values[i], lit(fill_value)) for i, (name, fill_value) in slots
        }
        return packed_df.withColumns(columns).drop(_VECTOR_COL)


def content_hash(packed_df: DataFrame) -> int:
    """Compute an order-independent hash of the packed rows' keys, labels and features."""
    df = packed_df.withColumn(_VECTOR_COL, _as_array(packed_df))
    return df.agg(bit_xor(xxhash64(*df.columns))).first()[0]


def _assemble_features(slots: Sequence[FeatureSlot], use_blocks: bool) -> Column:
    values = array(*(to_finite_number(*slot) for slot in slots))
    return (values if use_blocks else array_to_vector(values)).alias(_VECTOR_COL)


def _as_array(packed_df: DataFrame) -> Column:
    is_array = isinstance(packed_df.schema[_VECTOR_COL].dataType, ArrayType)
    return col(_VECTOR_COL) if is_array else vector_to_array(col(_VECTOR_COL))


class BoostedTrees:
    """Fitted trees and the training set that defines their feature layout."""

    data: TrainingSet
    nodes: pa.Table
    """The nodes remaining after pruning, with each split's total ``gain``."""

    def losses(self, packed_df: DataFrame) -> list[float]:
        """Compute the mean log-loss after each boosting round in a single pass."""
        by_round = staged_log_loss(
            self.data.unpack(packed_df), self.to_forest()
        ).collect()
        return [row.log_loss for row in sorted(by_round)]

    def with_probability(self, packed_df: DataFrame) -> DataFrame:
        """Replace the feature vector with the ``probability`` of label 1."""
        scored_df = with_scores(
            self.data.unpack(packed_df), self.to_forest(), DEFAULT_THRESHOLD
        )
        return scored_df.select(*packed_df.drop(_VECTOR_COL).columns, PROBABILITY)

    def to_forest(self) -> Forest:
        """Export the trees, with leaf values in log-odds and training row counts as cover."""
        return Forest(self.nodes, self.data.features)


@dataclass(frozen=True)
class _BlockTrees(BoostedTrees):
    """Trees trained over binned blocks, with their losses on those blocks."""

    nodes: pa.Table
    data: TrainingSet
    train_losses: np.ndarray
    sum_held_out_losses: Callable[[], np.ndarray]

    def losses(self, packed_df: DataFrame) -> list[float]:
        if packed_df is self.data.rows:
            return self.train_losses.tolist()
        if (held_out := self.data.held_out) and packed_df is held_out.rows:
            return (self.sum_held_out_losses() / held_out.n_rows).tolist()
        return super().losses(packed_df)


@dataclass(frozen=True)
class _MllibTrees(BoostedTrees):
    """A fitted MLlib model. Scoring is delegated to MLlib unless the trees were pruned."""

    model: GBTClassificationModel
    data: TrainingSet
    gamma: float

    def losses(self, packed_df: DataFrame) -> list[float]:
        if self._is_pruned:
            return super().losses(packed_df)
        losses = self.model.evaluateEachIteration(_with_vectors(packed_df, self.data))
        return [loss / _MLLIB_SCALE for loss in losses]

    def with_probability(self, packed_df: DataFrame) -> DataFrame:
        if self._is_pruned:
            return super().with_probability(packed_df)
        probability = vector_to_array(col(PROBABILITY))[1].alias(PROBABILITY)
        scored_df = self.model.transform(_with_vectors(packed_df, self.data))
        return scored_df.select(*packed_df.drop(_VECTOR_COL).columns, probability)

    @property
    def _is_pruned(self) -> bool:
        return self.gamma > 0 and len(self.nodes) < self.model.totalNumNodes

    @cached_property
    def nodes(self) -> pa.Table:
        """Return the nodes remaining after pruning, with each split's total ``gain``."""
        require(
            self.model.totalNumNodes <= MAX_NODES,
            f"the model has over {MAX_NODES:,} nodes",
        )
        spark = self.data.rows.sparkSession
        slots = self.data.slots
        folder = scratch_folder(spark, "trees")
        self.model.write().session(spark).save(folder)
        model_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")

        def null_if_leaf(value: Column) -> Column:
            return when(col("leftChild") >= 0, value)

        def get_slot_value(values: list) -> Column:
            return get(lit(values), "split.featureIndex")

        threshold = get("split.leftCategoriesOrThreshold", 0)
        missing_left = (
            get_slot_value([float(slot.stand_in) for slot in slots]) <= threshold
        )
        scale = get(
            lit([_MLLIB_SCALE * weight for weight in self.model.treeWeights]), "treeID"
        )
        nodes_df = model_df.select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            null_if_leaf(get_slot_value([slot.feature for slot in slots])).alias(
                "feature"
            ),
            null_if_leaf(threshold).alias("threshold"),
            null_if_leaf(col("leftChild")).alias("left_child"),
            null_if_leaf(col("rightChild")).alias("right_child"),
            null_if_leaf(missing_left).alias("missing_left"),
            (scale * col("prediction")).alias("value"),
            get("impurityStats", 0).alias("cover"),
            null_if_leaf(col("gain") * get("impurityStats", 0) * _ROW_WEIGHT).alias(
                "gain"
            ),
        )
        return _prune_tree(nodes_df.toArrow(), self.gamma)


def _with_vectors(df: DataFrame, data: TrainingSet) -> DataFrame:
    return (
        df.withColumn(_VECTOR_COL, array_to_vector(col(_VECTOR_COL)))
        if data.blocked
        else df
    )


def _node_table(
    tree_id: int, tree: Tree, slots: Sequence[FeatureSlot], edges: Sequence[np.ndarray]
) -> pa.Table:
    """Convert a tree fitted on bins to a node table, with depth-first node IDs as in MLlib."""
    order = tree.depth_first
    nodes = tree.nodes[order]
    node_ids = np.argsort(order)
    is_leaf = nodes["left"] == order
    thresholds = np.zeros(len(nodes))
    thresholds[~is_leaf] = [
        edges[i][bin_idx] for i, bin_idx in nodes[["input", "cut"]][~is_leaf]
    ]
    splits = {
        "feature": [slots[i].feature for i in nodes["input"]],
        "threshold": thresholds,
        "left_child": node_ids[nodes["left"]],
        "right_child": node_ids[nodes["left"] + ~is_leaf],
        "missing_left": [slots[i].stand_in for i in nodes["input"]] <= thresholds,
        "gain": nodes["gain"] * _ROW_WEIGHT,
    }
    return pa.table(
        {"tree": np.full(len(nodes), tree_id), "node": np.arange(len(nodes))}
        | {name: pa.array(values, mask=is_leaf) for name, values in splits.items()}
        | {
            "value": _MLLIB_SCALE * tree.values[order],
            "cover": nodes["total"].real.copy(),
        }
    )


def _prune_tree(nodes: pa.Table, gamma: float) -> pa.Table:
    """Prune bottom-up, collapsing each split with two leaf children and a gain below ``gamma``."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    roots = np.arange(len(nodes)) - nodes["node"].to_numpy()
    left, right = (
        roots + nodes[f"{side}_child"].fill_null(0) for side in ("left", "right")
    )
    is_leaf, low_gain = (
        nodes["gain"].is_null().to_numpy().copy(),
        nodes["gain"].to_numpy() < gamma,
    )
    keep_mask = np.ones(len(nodes), bool)
    while (to_prune := low_gain & ~is_leaf & is_leaf[left] & is_leaf[right]).any():
        is_leaf |= to_prune
        keep_mask[left[to_prune]] = keep_mask[right[to_prune]] = False
    columns = dict(zip(nodes.column_names, nodes.columns))
    columns |= {
        name: pc.if_else(is_leaf, None, nodes[name])
        for name in (*_SPLIT_FIELDS, "gain")
    }
    return pa.table(
        columns | {"value": pc.if_else(is_leaf, nodes["value"], None)}
    ).filter(keep_mask)


def fit_trees(
    data: TrainingSet, fit: FixedFit, seed: int = DEFAULT_SEED
) -> BoostedTrees:
    """Fit boosted trees on the full training set, waiting until enough cache memory is free."""
    params = fit.params
    # A gain per row below this cannot add up to gamma in any node.
    min_gain = params.gamma / (_ROW_WEIGHT * data.n_rows)
    min_rows = max(1, math.ceil(params.min_child_weight / _ROW_WEIGHT))
    if (
        data.blocked
        and len(data.slots) * BINS * 2 ** (params.max_depth - 1) <= _MAX_LEVEL_CELLS
    ):
        return _fit_over_blocks(data, fit, seed, min_rows, min_gain)
    classifier = GBTClassifier(
        featuresCol=_VECTOR_COL,
        labelCol=LABEL,
        lossType="logistic",
        maxIter=fit.rounds,
        maxBins=BINS,
        seed=seed,
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=f"{params.colsample_bytree:.6f}",
        minInfoGain=min_gain,
        minInstancesPerNode=min_rows,
    )
    with _CACHE_BUDGET.reserve(data.rows.sparkSession, data.cached_bytes):
        return _MllibTrees(
            classifier.fit(_with_vectors(data.rows, data)), data, params.gamma
        )


def _fit_over_blocks(
    data: TrainingSet, fit: FixedFit, seed: int, min_rows: int, min_gain: float
) -> BoostedTrees:
    edges, blocks, held_out = data.binned(seed)
    packing = FeaturePacking(edges)
    booster = HistogramBooster(fit, seed, data.n_rows, packing, min_rows, min_gain)
    bin_bytes = sum(dtype.itemsize for dtype in packing.types)
    n_bytes = _CACHED_ROUNDS * data.n_rows * (_BLOCKED_ROW_BYTES + bin_bytes)
    with _CACHE_BUDGET.reserve(data.rows.sparkSession, n_bytes), booster.boost(
        blocks
    ) as (trees, cached):
        unpruned = (
            _node_table(i, tree, data.slots, edges) for i, tree in enumerate(trees)
        )
        tables = [_prune_tree(nodes, fit.params.gamma) for nodes in unpruned]
        model = packing, trees, list(map(_pruned_leaf_log_odds, trees, tables))
        losses = summed_losses(cached, *model) / data.n_rows
    sum_held_out_losses = partial(summed_losses, held_out, *model)
    return _BlockTrees(pa.concat_tables(tables), data, losses, sum_held_out_losses)


def _pruned_leaf_log_odds(tree: Tree, pruned: pa.Table) -> np.ndarray:
    """Map each original leaf to the value of the last retained node at or before it (DFS order)."""
    retained_idx = (
        np.searchsorted(pruned["node"], np.argsort(tree.depth_first), side="right") - 1
    )
    return pruned["value"].to_numpy()[retained_idx]
