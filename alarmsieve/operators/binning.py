"""Bin numeric features and store labelled rows as bit-packed blocks."""

import math
import pickle
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    expr,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from alarmsieve.runtime import checkpoint, run_concurrently
from alarmsieve.schemas import LABEL

BINS = 256

_BATCHES_PER_BLOCK = 10
_COLUMN_BITS = 8

# A row position stores the offset within the partition in these low bits, the partition ID above.
_ROW_BITS = 33

# Smaller partitions are not worth the task overhead, and larger ones are hard to fit in the cache.
_MIN_TASK_ROWS = 500_000
_MAX_TASK_ROWS = 6_000_000
_MIN_TASKS = 2


class Block(NamedTuple):
    """Consecutive rows of one partition."""

    position: int
    """The first row's position in the table layout, independent of the cluster."""
    columns: list[np.ndarray]
    """The rows' bin indices, packed by a ``FeaturePacking``."""
    signs: np.ndarray
    """The labels encoded as -1 and 1."""
    scores: np.ndarray | None = None
    """Half of each row's log-odds from the trees fitted so far, if any."""
    drawn: np.ndarray | None = None
    """A bitmask of the rows sampled for the next tree, or None if it uses all rows."""

    def pick(self, rows: np.ndarray | slice) -> "Block":
        """Return a block with the bins, labels and scores of the selected rows."""

        def take_rows(values: np.ndarray) -> np.ndarray:
            return (
                values[rows]
                if isinstance(rows, slice)
                else values.take(rows, mode="wrap")
            )

        scores = None if self.scores is None else take_rows(self.scores)
        return Block(
            self.position,
            list(map(take_rows, self.columns)),
            take_rows(self.signs),
            scores,
        )


class FeaturePacking:
    """Packs features with few bins into a shared byte so they are stored and counted together."""

    def __init__(self, edges: Sequence[np.ndarray]) -> None:
        self.widths = [len(feature_edges) + 1 for feature_edges in edges]
        self.bits = np.array(
            [len(feature_edges).bit_length() for feature_edges in edges]
        )
        self.column, self.shift = np.zeros_like(self.bits), np.zeros_like(self.bits)
        used_bits = np.zeros_like(self.bits)
        for i in np.argsort(-self.bits, kind="stable"):
            column = np.argmax(
                (used_bits == 0) | (used_bits + self.bits[i] <= _COLUMN_BITS)
            )
            self.column[i], self.shift[i] = column, used_bits[column]
            used_bits[column] += self.bits[i]
        self.codes = (1 << used_bits[: self.column.max() + 1]).tolist()
        """The number of possible values per column. A sample may yield a few bins over ``BINS``."""
        self.types = [np.min_scalar_type(n_codes - 1) for n_codes in self.codes]

    def pack(self, bins: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Bit-pack per-feature bin indices into columns."""
        columns = [np.zeros(len(bins[0]), dtype) for dtype in self.types]
        for feature_bins, column, shift in zip(bins, self.column, self.shift.tolist()):
            columns[column] |= feature_bins.astype(self.types[column]) << shift
        return columns

    def histograms(self, sums: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Convert per-column (node, packed value) sums into per-feature (node, bin) histograms."""
        for column, shift, bits, n_bins in zip(
            self.column, self.shift, self.bits, self.widths
        ):
            n_high_codes = self.codes[column] >> (bits + shift)
            cells = sums[column].reshape(-1, n_high_codes, 1 << bits, 1 << shift)
            yield np.einsum("nabc->nb", cells[:, :, :n_bins])


class BinnedDataset(NamedTuple):
    """Bin edges and the stored blocks of training and held-out rows."""

    edges: list[np.ndarray]
    fitted: RDD
    held_out: RDD


class _EncodedBlock(NamedTuple):
    """Consecutive rows of one partition, dictionary-encoded against each feature's ``values``."""

    positions: list[int]
    """For each subset, the first row's position in that subset's own layout."""
    members: list[np.ndarray]
    """A row membership mask for each subset."""
    values: list[np.ndarray]
    codes: list[np.ndarray]
    signs: np.ndarray


class BinnedSubsets:
    """Separately binned subsets of a table, each defined by a filter condition and a row count.

    The first request for a seed bins all subsets in one pass. Other folds and trials reuse them.
    """

    def __init__(
        self, rows: DataFrame, vector_col: str, subsets: Sequence[tuple[Column, int]]
    ) -> None:
        self._rows = rows
        self._vector = vector_col
        self._subsets = subsets
        self._lock = Lock()
        self._by_seed: dict[int, list[BinnedDataset]] = {}

    def get(self, subset_idx: int, seed: int) -> BinnedDataset:
        """Return a subset's blocks, with bin edges computed from a seeded sample."""
        with self._lock:
            if seed not in self._by_seed:
                self._by_seed[seed] = self._bin(seed)
            return self._by_seed[seed][subset_idx]

    def _bin(self, seed: int) -> list[BinnedDataset]:
        flags = (
            condition.alias(f"_in_{i}")
            for i, (condition, _) in enumerate(self._subsets)
        )
        indexed_df = self._rows.select(
            LABEL, self._vector, monotonically_increasing_id(), *flags
        )
        encoded_df = indexed_df.mapInArrow(
            _encode_batches, "last_position bigint, coded binary"
        )
        encoded_df.persist(StorageLevel.DISK_ONLY)
        try:
            edges = _compute_bin_edges(
                encoded_df, [n_rows for _, n_rows in self._subsets], seed
            )
            schema = "subset bigint, fitted boolean, block binary"
            blocks_df = checkpoint(
                encoded_df.mapInArrow(partial(_to_binned_blocks, edges), schema)
            )
        finally:
            encoded_df.unpersist()

        def read(i: int, is_train: bool) -> RDD:
            subset_df = blocks_df.filter(
                (F.col("subset") == i) & (F.col("fitted") == is_train)
            )
            return _read_blocks(subset_df, self._subsets[i][1], len(self._subsets))

        return [
            BinnedDataset(e, read(i, True), read(i, False)) for i, e in enumerate(edges)
        ]


def _compute_bin_edges(
    coded: DataFrame, sizes: Sequence[int], seed: int
) -> list[list[np.ndarray]]:
    """Compute per-feature bin edges for each subset, given the subsets' row counts.

    The edges match MLlib's split candidates: quantiles of the same seeded sample of about
    ``BINS`` squared rows. The sample only determines the edges; training uses all rows.
    """
    spark = coded.sparkSession
    last_position = F.col("last_position")
    partition_and_offset = shiftright(last_position, _ROW_BITS), last_position % (
        1 << _ROW_BITS
    )
    layout = coded.agg(*(F.max(column) + 1 for column in partition_and_offset)).first()
    fractions = [min(BINS**2 / n_rows, 1.0) for n_rows in sizes]
    positions = run_concurrently(
        spark, partial(_sample_positions, spark, *layout, seed), fractions
    )
    block_samples = (
        _read_encoded_blocks(coded)
        .map(partial(_select_sampled_rows, positions))
        .collect()
    )
    return [
        [_quantile_edges(values, fraction * n_rows) for values in np.hstack(sample)]
        for sample, fraction, n_rows in zip(zip(*block_samples), fractions, sizes)
    ]


def _sample_positions(
    spark: SparkSession,
    n_partitions: int,
    max_partition_rows: int,
    seed: int,
    share: float,
) -> np.ndarray:
    """Return the sorted row positions MLlib would sample, which do not depend on row contents."""
    offset = F.col("id") % max_partition_rows
    partition_id = expr(f"id div {max_partition_rows}")
    ids_df = spark.range(n_partitions * max_partition_rows, numPartitions=n_partitions)
    positions = ids_df.select(shiftleft(partition_id, _ROW_BITS) + offset)._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = positions.queryExecution().toRdd().sample(False, share, sample_seed)
    sample_jdf = spark._jsparkSession.internalCreateDataFrame(
        sample_rdd, positions.schema(), False
    )
    return DataFrame(sample_jdf, spark).toArrow()[0].to_numpy()


def _select_sampled_rows(
    drawn: Sequence[np.ndarray], coded: _EncodedBlock
) -> list[np.ndarray]:
    """Return the values at each subset's sampled positions as a (features, rows) matrix."""
    samples = []
    for sampled_positions, position, mask in zip(drawn, coded.positions, coded.members):
        rows = np.flatnonzero(mask)
        start, end = np.searchsorted(
            sampled_positions, [position, position + len(rows)]
        )
        rows = rows[sampled_positions[start:end] - position]
        samples.append(
            np.array(
                [
                    values[codes[rows]]
                    for values, codes in zip(coded.values, coded.codes)
                ]
            )
        )
    return samples


def _quantile_edges(sample: np.ndarray, expected_rows: float) -> np.ndarray:
    """Return midpoint edges for roughly equal-frequency bins, zero-padding a short sample."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_rows - counts.sum()) > 1e-6:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    edges = []
    stride = expected_rows / BINS
    cumulative_counts = counts.cumsum().tolist()
    target = stride
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _read_blocks(df: DataFrame, n_rows: int, n_fits: int) -> RDD:
    """Read blocks into just enough partitions for ``n_fits`` concurrent fits to use all cores."""
    cores_per_fit = math.ceil(df.sparkSession.sparkContext.defaultParallelism / n_fits)
    min_tasks = max(_MIN_TASKS, math.ceil(n_rows / _MAX_TASK_ROWS))
    n_tasks = max(min_tasks, min(cores_per_fit, n_rows // _MIN_TASK_ROWS))
    return _unpickle_rows(df.select("block").coalesce(n_tasks)).map(
        lambda fields: Block(*fields)
    )


def _read_encoded_blocks(df: DataFrame) -> RDD:
    return _unpickle_rows(df.select("coded")).map(lambda fields: _EncodedBlock(*fields))


def _unpickle_rows(df: DataFrame) -> RDD:
    # Spark transfers strings to a Python RDD several times faster than binary values.
    base64_rdd = df.select(base64(df[0])).rdd
    return base64_rdd.map(lambda row: pickle.loads(b64decode(row[0])))


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode rows into columnar blocks that are cheap to sample and bin."""
    batches, n_excluded = filter(len, batches), 0
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        labels, vectors, positions, *flags = pa.Table.from_batches(chunk).columns
        masks = [flag.to_numpy() for flag in flags]
        starts = np.full(len(masks), positions[0].as_py()) - n_excluded
        n_excluded = n_excluded + len(labels) - np.count_nonzero(masks, axis=1)
        values, codes = zip(*map(_factorize, _to_feature_major(vectors)))
        signs = np.where(labels.to_numpy() == 1, 1, -1).astype(np.int8)
        serialized = pickle.dumps((starts.tolist(), masks, values, codes, signs))
        yield pa.record_batch(
            {"last_position": [positions[-1].as_py()], "coded": [serialized]}
        )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pc.dictionary_encode(values)
    dtype = np.min_scalar_type(len(encoded.dictionary))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(dtype)


def _to_binned_blocks(
    edges: Sequence[Sequence[np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin values against the union of all subsets' edges, then map to each subset's own bins."""
    merged_edges = [
        np.unique(np.concatenate(feature_edges)) for feature_edges in zip(*edges)
    ]
    lookups = [
        list(map(_fine_to_coarse_bins, subset_edges, merged_edges))
        for subset_edges in edges
    ]
    packings = list(map(FeaturePacking, edges))
    for serialized in chain.from_iterable(batch["coded"] for batch in batches):
        encoded = _EncodedBlock(*pickle.loads(serialized.as_buffer()))
        fine_bins = list(map(np.searchsorted, merged_edges, encoded.values))
        for i, (position, mask) in enumerate(zip(encoded.positions, encoded.members)):
            bins = map(np.take, lookups[i], fine_bins)
            columns = packings[i].pack(list(map(np.take, bins, encoded.codes)))
            for is_train in np.unique(mask).tolist():
                rows = np.flatnonzero(mask == is_train)
                block = (
                    position,
                    [col.take(rows) for col in columns],
                    encoded.signs.take(rows),
                )
                fields = {
                    "subset": [i],
                    "fitted": [is_train],
                    "block": [pickle.dumps(block)],
                }
                yield pa.record_batch(fields)


def _fine_to_coarse_bins(edges: np.ndarray, fine_edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, np.append(fine_edges, np.inf)).astype(np.uint16)


def _to_feature_major(vectors: pa.ChunkedArray) -> np.ndarray:
    matrices = [
        chunk.flatten().to_numpy().reshape(len(chunk), -1).T for chunk in vectors.chunks
    ]
    return np.concatenate(
        matrices, axis=1, out=np.empty((len(matrices[0]), len(vectors)))
    )
