"""Euclidean k-nearest-neighbour search within each class, without comparing all pairs.

1. Partition each class into cells of similar size, using pivots and k-d trees built on a bounded
   sample. Large groups of duplicates, and regions the sample cannot resolve, are sharded.
2. Find each row's ``k`` nearest neighbours in its own cell. The farthest sets its search radius.
3. Query only the other cells within that radius; most rows need no such remote queries.
4. Keep the ``k`` nearest candidates for each row.

With ``slack`` above 0, step 3 divides the radius by ``1 + slack``. Fewer rows are shuffled, and
each distance is within that factor of the true distance at the same rank (Arya et al., 1998).
High-dimensional vectors query only their own cluster's cells, or nearly all cells if unclustered.
``probes`` caps the remote queries per row, so shuffle size grows linearly with the row count.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number

from alarmsieve.functions.columns import MAX_FEATURE_MAGNITUDE
from alarmsieve.functions.randomness import uniform
from alarmsieve.operators.space_tree import LocalIndex, PivotPartitioner, Points
from alarmsieve.schemas import LABEL
from alarmsieve.settings import DEFAULT_SEED, require

DEFAULT_K = 5

_MIN_CELL_ROWS, _MAX_CELL_ROWS = 512, 200_000
_TARGET_CELLS = 32
_SAMPLE_ROWS_PER_CELL = 32
_MAX_SAMPLE_VALUES = 32_000_000

# A cell id stores the cell's index within its class in these low bits, and the label above them.
_NODE_BITS = 32

_CELL_ASSIGNMENT_SCHEMA = (
    "cell bigint, id bigint, vector array<double>, asks boolean, visitor boolean"
)
_SEARCH_RESULT_SCHEMA = (
    f"{_CELL_ASSIGNMENT_SCHEMA}, found array<bigint>, distances array<double>"
)

Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(
    points_df: DataFrame,
    class_sizes: Mapping[int, int],
    *,
    k: int = DEFAULT_K,
    slack: float = 0.0,
    probes: int | None = None,
    seed: int = DEFAULT_SEED,
    asks: Column | None = None,
) -> DataFrame:
    """Return neighbours as ``id``, ``rank`` (1 to ``k``), ``neighbour_id`` and ``distance``.

    ``points_df`` must have a unique integer ``id``, an integer ``label`` and a ``vector`` of finite
    doubles. ``class_sizes`` maps each class to search to its row count. The optional ``asks``
    predicate selects the query rows; any row can still be a neighbour. Ties are deterministic.
    """
    undersized_classes = {
        label: size for label, size in class_sizes.items() if size <= k
    }
    require(
        not undersized_classes,
        f"a class needs more than {k} rows to have neighbours, but has {undersized_classes}",
    )
    spark = points_df.sparkSession
    filtered_df = points_df.filter(col(LABEL).isin(*class_sizes)).select(
        LABEL,
        col("id").cast("bigint"),
        col("vector").cast("array<double>"),
        (lit(True) if asks is None else asks).alias("asks"),
    )
    trees = _build_partitioners(filtered_df, class_sizes, k, seed)
    n_rows = sum(class_sizes.values())
    n_partitions = min(
        spark.sparkContext.defaultParallelism, 1 + n_rows // _MIN_CELL_ROWS
    )
    n_partitions = max(n_partitions, math.ceil(n_rows / (2 * _MAX_CELL_ROWS)))

    def repartition_by_cell(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "cell").sortWithinPartitions(
            "cell", "visitor"
        )

    assigned_df = filtered_df.mapInArrow(
        partial(_assign_cells, trees), _CELL_ASSIGNMENT_SCHEMA
    )
    search_local = partial(_search_local_cells, trees, k, slack, probes)
    local_results_df = repartition_by_cell(assigned_df).mapInArrow(
        search_local, _SEARCH_RESULT_SCHEMA
    )
    candidates_df = repartition_by_cell(local_results_df).mapInArrow(
        partial(_search_remote_queries, k),
        "id bigint, neighbour_id bigint, distance double",
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked_df = candidates_df.select(
        "id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _build_partitioners(
    points_df: DataFrame, class_sizes: Mapping[int, int], k: int, seed: int
) -> dict[int, PivotPartitioner]:
    """Build a partitioner per class, with proportionally more shards if the sample is capped."""
    n_rows = max(sum(class_sizes.values()), 1)
    rows_per_cell = min(max(n_rows // _TARGET_CELLS, _MIN_CELL_ROWS), _MAX_CELL_ROWS)
    samples_per_cell = max(_SAMPLE_ROWS_PER_CELL, 4 * k)
    max_fraction = _MAX_SAMPLE_VALUES / n_rows / F.size("vector")
    is_sampled = uniform(seed, "cells", "id") < least(
        lit(samples_per_cell / rows_per_cell), max_fraction
    )
    sample = (
        points_df.filter(is_sampled)
        .select(LABEL, "id", "vector")
        .toArrow()
        .sort_by("id")
    )
    n_required_values = (
        n_rows
        * samples_per_cell
        / rows_per_cell
        * _to_points(sample[:1]).vectors.shape[1]
    )
    n_shards = max(math.ceil(n_required_values / _MAX_SAMPLE_VALUES), 1)
    labels = sample[LABEL].to_numpy()
    return {
        label: PivotPartitioner(
            _to_points(sample.filter(labels == label)),
            k + 1,
            samples_per_cell,
            n_shards,
        )
        for label in class_sizes
    }


def _assign_cells(trees: Mapping[int, PivotPartitioner], batches: Batches) -> Batches:
    """Assign a cell id to each row."""
    for batch in batches:
        labels = batch[LABEL].to_numpy()
        points = _to_points(batch)
        cells = np.empty(len(batch), np.int64)
        for label in np.unique(labels).tolist():
            class_mask = labels == label
            cells[class_mask] = label << _NODE_BITS | trees[label].homes(
                points.pick(class_mask)
            )
        passthrough_columns = {name: batch[name] for name in ("id", "vector", "asks")}
        yield pa.record_batch(
            {
                "cell": cells,
                **passthrough_columns,
                "visitor": np.zeros(len(batch), bool),
            }
        )


def _search_local_cells(
    trees: Mapping[int, PivotPartitioner],
    k: int,
    slack: float,
    probes: int | None,
    batches: Batches,
) -> Batches:
    """Emit each row with its local neighbours, plus a copy for each remote cell it must query."""
    for (cell, _), group in _group_sorted_batches(batches):
        table = pa.Table.from_batches(group)
        local_points = _to_points(table)
        is_query = table["asks"].to_numpy()
        neighbour_ids = np.zeros((len(is_query), k), np.int64)
        distances = np.zeros((len(is_query), k))
        index = LocalIndex(local_points, k)
        neighbour_ids[is_query], distances[is_query] = index.nearest(
            local_points.pick(is_query), np.inf
        )
        table = table.append_column("found", _matrix_to_list_array(neighbour_ids))
        table = table.append_column(
            "distances", _matrix_to_list_array(distances)
        ).combine_chunks()
        yield from table.to_batches()
        label, local_node = divmod(cell, 1 << _NODE_BITS)
        radii = distances[:, -1] / (1 + slack)
        for node, row_indices in trees[label].visits(
            local_points.vectors, radii, local_node, probes
        ):
            yield from _as_remote_queries(
                table.take(row_indices), label << _NODE_BITS | node
            ).to_batches()


def _as_remote_queries(table: pa.Table, target_cell: int) -> pa.Table:
    overrides = {
        "cell": np.full(len(table), target_cell),
        "visitor": np.ones(len(table), bool),
    }
    return pa.table(
        {name: overrides.get(name, table[name]) for name in table.column_names}
    )


def _search_remote_queries(k: int, batches: Batches) -> Batches:
    """Emit each cell's local results, plus any closer neighbours it has for remote queries.

    A cell's local rows arrive first and are held in memory; remote queries are streamed by batch.
    """
    loaded_cell = None
    for (cell, is_remote), group in _group_sorted_batches(batches):
        if not is_remote:
            loaded_cell = cell
            local_table = pa.Table.from_batches(group)
            neighbour_ids = _column_to_matrix(local_table, "found")
            distances = _column_to_matrix(local_table, "distances")
            is_valid = local_table["asks"].to_numpy()[:, None] & np.isfinite(distances)
            yield _to_pair_batch(
                local_table["id"].to_numpy(), neighbour_ids, distances, is_valid
            )
        if not is_remote or cell != loaded_cell:
            continue
        index = LocalIndex(_to_points(local_table), k)
        for batch in group:
            queries = _to_points(batch)
            radii = _column_to_matrix(batch, "distances")[:, -1]
            neighbour_ids, distances = index.nearest(queries, radii)
            yield _to_pair_batch(
                queries.ids, neighbour_ids, distances, distances < radii[:, None]
            )


def _group_sorted_batches(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], Batches]]:
    """Regroup sorted batches by ``cell`` and ``visitor``, without holding a group in memory."""

    def split_by_key() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in filter(len, batches):
            cells, is_remote = (np.asarray(batch[name]) for name in ("cell", "visitor"))
            boundaries = np.flatnonzero((np.diff(cells) != 0) | np.diff(is_remote)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield (int(cells[start]), bool(is_remote[start])), batch[start:end]

    for key, group in groupby(split_by_key(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _to_pair_batch(
    ids: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    query_ids = ids[np.nonzero(mask)[0]]
    columns = {
        "id": query_ids,
        "neighbour_id": neighbour_ids[mask],
        "distance": distances[mask],
    }
    return pa.record_batch(columns)


def _to_points(table: pa.Table | pa.RecordBatch) -> Points:
    vectors = _column_to_matrix(table, "vector")
    require(
        (np.abs(vectors) <= MAX_FEATURE_MAGNITUDE).all(),
        f"vectors must hold numbers up to {MAX_FEATURE_MAGNITUDE} in size",
    )
    return Points(table["id"].to_numpy(), vectors)


def _column_to_matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    lengths = pc.unique(pc.list_value_length(table[column])).to_pylist() or [0]
    require(
        len(lengths) == 1 and None not in lengths,
        "all vectors must have the same length",
    )
    return np.asarray(pc.list_flatten(table[column])).reshape(len(table), lengths[0])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
