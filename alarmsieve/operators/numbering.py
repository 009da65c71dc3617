"""Exact row numbering without shuffling a whole table or large group into a single partition."""

from collections import defaultdict
from collections.abc import Collection, Hashable, Sequence
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from alarmsieve.functions.columns import named
from alarmsieve.runtime import checkpoint, collect_bounded, create_local_dataframe
from alarmsieve.settings import require

_MIN_BUCKET_BITS, _MAX_BUCKET_BITS = 8, 12
_MAX_GROUPS = 1000
_MAX_FINAL_KEYS = 4096

_ID_BUCKET_BITS = 20

# Ids that differ only in these low bits share one 64-bit bitmap in the uniqueness check.
_WORD_BITS = 6


def with_group_row_numbers(
    rows: DataFrame, group_col: str, order_by: Column, output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group, in the given order, for groups of any size.

    Rows are range-partitioned, then sorted and numbered within each partition. An offset table
    with one row per group and partition converts these to group-wide row numbers.
    """
    sorted_df = checkpoint(
        rows.repartitionByRange(group_col, order_by)
        .sortWithinPartitions(group_col, order_by)
        .withColumns(
            {"_part": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    ranges_df = sorted_df.groupBy(group_col, "_part").agg(
        F.min(output_col).alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(group_col).orderBy("_part")
    ) - col("n")
    offsets_df = ranges_df.select(
        group_col, "_part", (preceding_count - col("first")).alias("_shift")
    )
    joined_df = sorted_df.join(broadcast(offsets_df), [group_col, "_part"])
    return joined_df.select(
        *rows.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add unique surrogate ids that depend on the table's content, not on its row order.

    Duplicate rows are counted and then expanded in chunks, so even a row repeated a billion times
    causes no skew. Each id combines a hash bucket with a position in that bucket.
    """
    columns = [named(column) for column in rows.columns]
    chunk_offset = col("_skipped")
    n_copies = col("_copies")
    chunk_size = ceil(sqrt(n_copies))
    chunk_hash = xxhash64(*columns, chunk_offset)
    bucket_id = shiftrightunsigned(chunk_hash, 64 - _ID_BUCKET_BITS)
    chunks_df = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_skipped", explode(sequence(lit(0), n_copies - 1, chunk_size)))
        .withColumn("_copies", least(n_copies - chunk_offset, chunk_size))
        # Hashes do not compress, so recompute them instead of shuffling them.
        .repartition(bucket_id)
        .withColumns({"_hash": chunk_hash, "_bucket": bucket_id})
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(
        "_hash", chunk_offset, *columns
    )
    running_count = F.sum(n_copies).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    id_ranges_df = chunks_df.withColumn(
        "_last", shiftleft("_bucket", 63 - _ID_BUCKET_BITS) + running_count
    )
    ids = sequence(col("_last") - n_copies + 1, col("_last"))
    return id_ranges_df.select(explode(ids).alias(id_col), *columns)


def require_unique_ids(rows: DataFrame, id_col: str) -> None:
    """Validate that ids are unique, non-null integers, as splits and oversampling require."""
    require(
        isinstance(rows.schema[id_col].dataType, IntegralType),
        f"{id_col} must be a whole number",
    )
    ids = col(id_col).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(ids, 64).cast("int")
    )
    bitmap_groups = rows.groupBy(shiftright(ids, _WORD_BITS))
    uniqueness_df = bitmap_groups.agg(
        F.count("*").eqNullSafe(bit_count(bit_or(bit_mask))).alias("distinct")
    )
    violations_df = uniqueness_df.filter(~col("distinct"))
    require(
        violations_df.isEmpty(),
        f"{id_col} must be unique and not null; drop it to have ids made",
    )


class _RankTarget(NamedTuple):
    """Identifies a row by its rank among a group's keys that share a bit prefix."""

    group: Hashable
    prefix: int | None
    rank: int


class HashOrder:
    """Orders rows by a 64-bit hash key within each of a small number of groups.

    Hashes are uniformly distributed, so a histogram of their leading bits narrows any rank to a
    small bucket. Finding the row at a rank therefore takes a few narrow scans, without sorting or
    shuffling the rows.
    """

    def __init__(self, rows: DataFrame, group_col: Column, key: Column) -> None:
        self._rows = rows.withColumns({"_group": group_col, "_key": key})
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._bits = min(
            max(parallelism.bit_length() + 2, _MIN_BUCKET_BITS), _MAX_BUCKET_BITS
        )
        self._shift = 64 - self._bits
        self._buckets = self._histogram(self._rows, self._shift)
        self.sizes = {
            group: sum(counts.values()) for group, counts in self._buckets.items()
        }

    @staticmethod
    def _histogram(rows: DataFrame, shift: int) -> dict[Hashable, dict[int, int]]:
        """Count each group's rows by key prefix (the bits above ``shift``), in key order."""
        counts_df = rows.groupBy(
            "_group", shiftright("_key", shift).alias("prefix")
        ).count()
        bucket_counts = collect_bounded(
            counts_df, _MAX_GROUPS << _MAX_BUCKET_BITS, "buckets of classes"
        )
        histogram = defaultdict(dict)
        for group, prefix, count in sorted(bucket_counts, key=itemgetter(1)):
            histogram[group][prefix] = count
        return dict(histogram)

    def keys_at(self, group_ranks: Sequence[tuple[Hashable, int]]) -> list[int]:
        """Return the key for each (group, zero-based rank) pair."""
        targets = [_RankTarget(group, None, rank) for group, rank in group_ranks]
        histogram, shift, step_bits = self._buckets, self._shift, 0
        while targets:
            targets = [
                _refine_target(target, histogram[target.group], step_bits)
                for target in targets
            ]
            if shift == 0:
                break
            prefixes = {target.prefix for target in targets}
            n_candidates = sum(
                counts.get(prefix, 0)
                for counts in histogram.values()
                for prefix in prefixes
            )
            step_bits = (
                shift if n_candidates <= _MAX_FINAL_KEYS else min(shift, self._bits)
            )
            candidates_df = self._rows.filter(shiftright("_key", shift).isin(*prefixes))
            shift -= step_bits
            histogram = self._histogram(candidates_df, shift)
        return [target.prefix for target in targets]

    def numbered(self, groups: Collection[Hashable], output_col: str) -> DataFrame:
        """Filter to ``groups``, which must be non-null, and number each group's rows from 0."""
        offsets = [
            (group, prefix, offset)
            for group, counts in self._buckets.items()
            if group in groups
            for prefix, offset in zip(counts, accumulate(counts.values(), initial=0))
        ]
        schema = (
            StructType([self._rows.schema["_group"]])
            .add("_bucket", "long")
            .add(output_col, "long")
        )
        index_in_bucket = (
            row_number().over(Window.partitionBy("_group", "_bucket").orderBy("_key"))
            - 1
        )
        return (
            self._rows.filter(col("_group").isin(*groups))
            .withColumn("_bucket", shiftright("_key", self._shift))
            .join(
                create_local_dataframe(self._rows.sparkSession, offsets, schema),
                ["_group", "_bucket"],
            )
            .withColumn(output_col, col(output_col) + index_in_bucket)
            .drop("_group", "_bucket", "_key")
        )


def _refine_target(
    target: _RankTarget, counts: dict[int, int], step_bits: int
) -> _RankTarget:
    """Extend a target's prefix by ``step_bits`` bits to the sub-bucket that contains its rank."""
    rank = target.rank
    for prefix, count in counts.items():
        if target.prefix is None or prefix >> step_bits == target.prefix:
            if rank < count:
                return _RankTarget(target.group, prefix, rank)
            rank -= count
    raise RuntimeError("the rows changed between two scans; checkpoint them first")
