"""Balance classes by interpolating between nearest neighbours: SMOTE (Chawla et al., 2002).

Synthetic rows start as a range of ids. Each id is hashed to sample a base row, a neighbour and an
interpolation factor, so generation is parallel and deterministic.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    forall,
    lit,
    map_from_entries,
    struct,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType, LongType

from alarmsieve.functions.columns import to_finite_number, named
from alarmsieve.functions.randomness import random_index, shuffle_key, uniform
from alarmsieve.operators.encoding import class_sizes
from alarmsieve.operators.neighbours import DEFAULT_K, nearest_neighbours
from alarmsieve.operators.numbering import HashOrder
from alarmsieve.runtime import get_broadcast_threshold, checkpoint
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import DEFAULT_SEED, EXACT, Approximation, require

log = logging.getLogger(__name__)

SYNTHETIC = "synthetic"
LINEAGE_COLUMNS = ("base_id", "neighbour_id", "gap")

# Distances and interpolation need complete vectors, so missing features are imputed with this.
MISSING_FILL_VALUE = -1

_SAMPLES_PER_TASK = 2_000_000
_BASE_KEY = [LABEL, "place"]
_PAIR_KEY = [*_BASE_KEY, "rank"]


class OversamplingResult(NamedTuple):
    """The oversampled rows and the size of each class before oversampling."""

    rows: DataFrame
    sizes_before: dict[int, int]
    keys: DataFrame
    """The ``synthetic`` and ``row_id`` columns, readable without running the neighbour search."""

    @property
    def sizes_after(self) -> dict[int, int]:
        """Return the size of each class after oversampling."""
        return dict.fromkeys(
            self.sizes_before, max(self.sizes_before.values(), default=0)
        )


def find_minority_neighbours(
    df: DataFrame,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
    leeway: Approximation = EXACT,
) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class row.

    If several classes tie for smallest, the highest label is used.
    """
    sizes = class_sizes(df)
    require(len(sizes) > 1, "a rare class needs another class to be rarer than")
    minority = min(reversed(sizes), key=sizes.get)
    points = _as_points(fill_missing_features(df, features), features)
    neighbours = nearest_neighbours(
        points, {minority: sizes[minority]}, seed=seed, **asdict(leeway)
    )
    return neighbours.withColumnRenamed("id", ROW_ID)


def oversample(
    df: DataFrame,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
    leeway: Approximation = EXACT,
) -> OversamplingResult:
    """Oversample every class of a numeric DataFrame to the size of the majority class.

    The result has ``synthetic``, ``row_id``, ``label``, ``base_id``, ``neighbour_id``, ``gap`` and
    the features. Synthetic rows are numbered from 1, so ``synthetic`` and ``row_id`` form a
    composite key. Integer features, including category codes, are truncated toward zero.
    """
    imputed = fill_missing_features(df, features)
    parents, sizes = _sample_parent_pairs(
        _as_points(imputed, features), len(features), seed, leeway
    )
    require(len(sizes) > 1, "oversampling needs at least two classes")
    long_cols = _long_features(imputed, features)

    def interpolate_feature(index: int, name: str) -> Column:
        interpolated = _interpolate(col("base")[index], col("neighbour")[index])
        cast_value = interpolated.cast(imputed.schema[name].dataType)
        if name not in long_cols:
            return cast_value
        parent_longs = (
            col(parent)[long_cols.index(name)]
            for parent in ("base_longs", "neighbour_longs")
        )
        return coalesce(_interpolate_long(*parent_longs), cast_value)

    feature_cols = [
        interpolate_feature(index, name).alias(name)
        for index, name in enumerate(features)
    ]
    lineage_cols = [col("serial").alias(ROW_ID), LABEL, *LINEAGE_COLUMNS]
    synthetic = parents.select(lit(True).alias(SYNTHETIC), *lineage_cols, *feature_cols)
    originals = imputed.withColumn(SYNTHETIC, lit(False))
    n_synthetic = len(sizes) * max(sizes.values()) - sum(sizes.values())
    synthetic_keys = df.sparkSession.range(1, n_synthetic + 1).select(lit(True), "id")
    keys = originals.select(SYNTHETIC, ROW_ID).union(synthetic_keys)
    result = OversamplingResult(
        synthetic.unionByName(originals, allowMissingColumns=True), sizes, keys
    )
    log.info(
        "Rows per class: %s before oversampling, %s after", sizes, result.sizes_after
    )
    return result


def generate_synthetic_vectors(
    points: DataFrame,
    n_features: int,
    seed: int = DEFAULT_SEED,
    leeway: Approximation = EXACT,
) -> DataFrame:
    """Generate the vectors needed to bring every class up to the size of the majority class.

    ``points`` has ``id``, ``label`` and ``vector``; only rows passing ``filter_valid_vectors`` are
    used. ``sample_no`` starts at 1 within each class.
    """
    valid_points = filter_valid_vectors(points, n_features).withColumn(
        "longs", array().cast("array<bigint>")
    )
    parents, _ = _sample_parent_pairs(valid_points, n_features, seed, leeway)
    vector = zip_with("base", "neighbour", _interpolate).alias("vector")
    return parents.select(LABEL, "sample_no", *LINEAGE_COLUMNS, vector)


def filter_valid_vectors(points: DataFrame, n_features: int) -> DataFrame:
    """Keep the labelled rows whose ``vector`` has exactly ``n_features`` elements, all finite."""
    vector = col("vector")
    is_finite = forall(vector, lambda element: F.abs(element) < float("inf"))
    is_valid = col(LABEL).isNotNull() & (array_size(vector) == n_features) & is_finite
    return points.filter(is_valid).withColumn("vector", vector.cast("array<double>"))


def _interpolate(base: Column, neighbour: Column) -> Column:
    return base + col("gap") * (neighbour - base)


def _interpolate_long(base: Column, neighbour: Column) -> Column:
    """Interpolate longs, which lose precision as doubles; null if the difference overflows."""
    offset = col("gap") * try_subtract(neighbour, base)
    floored = base + floor(offset)
    return floored + ((floored < 0) & (offset != floor(offset))).cast("int")


def fill_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute missing values. Integer features keep their type; all others are cast to double."""

    def impute(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            return coalesce(named(name), lit(MISSING_FILL_VALUE).cast(data_type)).alias(
                name
            )
        return to_finite_number(name, MISSING_FILL_VALUE).alias(name)

    return df.select(ROW_ID, LABEL, *map(impute, features))


def _long_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [name for name in features if isinstance(df.schema[name].dataType, LongType)]


def _as_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble features into a ``vector`` of doubles, with exact bigint copies in ``longs``."""
    vector = array(*map(named, features)).cast("array<double>")
    longs = array(*map(named, _long_features(df, features))).cast("array<bigint>")
    return df.select(ROW_ID, LABEL, vector, longs).toDF("id", LABEL, "vector", "longs")


def _sample_parent_pairs(
    points: DataFrame, n_features: int, seed: int, leeway: Approximation
) -> tuple[DataFrame, dict[int, int]]:
    """Return the ids and vectors of each synthetic row's two parents, and the class sizes."""
    order = HashOrder(points, col(LABEL), shuffle_key(seed, "place", "id"))
    require(None not in order.sizes, "rows without a label cannot be oversampled")
    sizes = dict(sorted(order.sizes.items()))
    majority_size = max(sizes.values(), default=0)
    minority_sizes = {
        label: size for label, size in sizes.items() if size < majority_size
    }
    minority_points = checkpoint(order.numbered(minority_sizes, "place"))
    spark = points.sparkSession
    n_samples = sum(majority_size - size for size in minority_sizes.values())
    n_partitions = _choose_num_partitions(spark, n_samples)
    sample_cols = _draws(minority_sizes, majority_size, seed)
    sample_ids = spark.range(1, n_samples + 1, numPartitions=n_partitions).toDF(
        "serial"
    )
    samples = sample_ids.withColumns(sample_cols)

    # When classes are nearly balanced, few rows are sampled and only those need neighbours.
    candidates, is_query = minority_points, None
    if n_samples < sum(minority_sizes.values()):
        sampled_keys = samples.select(
            LABEL, "place", lit(True).alias("drawn")
        ).distinct()
        candidates = minority_points.join(sampled_keys, [LABEL, "place"], "left")
        is_query = col("drawn").isNotNull()
    neighbours = nearest_neighbours(
        candidates, minority_sizes, seed=seed, asks=is_query, **asdict(leeway)
    )

    base_vectors = minority_points.selectExpr(
        "id", LABEL, "place", "vector AS base", "longs AS base_longs"
    )
    neighbour_vectors = minority_points.selectExpr(
        "id AS neighbour_id", "vector AS neighbour", "longs AS neighbour_longs"
    )
    if sum(minority_sizes.values()) * DEFAULT_K * _estimate_pair_bytes(
        n_features
    ) <= get_broadcast_threshold(spark):
        # Broadcast to avoid skew: with so few pairs, each would be a hot key in a shuffle join.
        pairs = neighbours.join(base_vectors, "id").join(
            neighbour_vectors, "neighbour_id"
        )
        parents = samples.join(broadcast(pairs), _PAIR_KEY)
    else:
        pairs = neighbours.join(base_vectors.select("id", *_BASE_KEY), "id").join(
            neighbour_vectors, "neighbour_id"
        )
        # Join the base vector last so it is shuffled once rather than once per neighbour.
        rank_entries = collect_list(struct("rank", struct(*neighbour_vectors.columns)))
        by_base = pairs.repartition(n_partitions, *_BASE_KEY).groupBy(*_BASE_KEY)
        parent_lookup = by_base.agg(
            map_from_entries(rank_entries).alias("by_rank")
        ).join(base_vectors, _BASE_KEY)
        # Set the partition count explicitly. Each input is a single id but each output row is wide,
        # so Spark's size-based partitioning would use far too few tasks.
        repartitioned = sample_ids.repartition(
            n_partitions, *map(sample_cols.get, _BASE_KEY)
        ).withColumns(sample_cols)
        joined = repartitioned.hint("merge").join(parent_lookup, _BASE_KEY)
        with_neighbour = joined.withColumn("chosen", col("by_rank")[col("rank")])
        parents = with_neighbour.select("*", "chosen.*").drop("by_rank", "chosen")
    return parents.withColumnRenamed("id", "base_id"), sizes


def _estimate_pair_bytes(n_features: int) -> int:
    """Return an upper bound on a pair's size: both parents' vector, longs and id, plus the key."""
    return 8 * (4 * n_features + 2 + len(_PAIR_KEY))


def _choose_num_partitions(spark: SparkSession, n_samples: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_samples // _SAMPLES_PER_TASK)


def _draws(sizes: Mapping[int, int], target_size: int, seed: int) -> dict[str, Column]:
    """Build columns that sample base ``place``, neighbour ``rank`` and ``gap`` from ``serial``."""
    offsets = list(
        accumulate((target_size - size for size in sizes.values()), initial=0)
    )
    sample_id, class_info = col("serial"), when(lit(False), array())
    for (label, size), start, end in zip(sizes.items(), offsets, offsets[1:]):
        class_info = class_info.when(sample_id <= end, lit([label, size, start]))
    label, size, start = (class_info.cast("array<bigint>")[index] for index in range(3))
    return {
        LABEL: label.cast("int"),
        "sample_no": sample_id - start,
        "place": random_index(size, seed, "base", sample_id),
        "rank": (random_index(lit(DEFAULT_K), seed, "neighbour", sample_id) + 1).cast(
            "int"
        ),
        "gap": uniform(seed, "gap", sample_id),
    }
