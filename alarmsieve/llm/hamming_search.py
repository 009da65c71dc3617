"""Exact k-NN search over binary codes by incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments, each the key of one hash table. A code that differs from a
query by more than ``r`` bits in every segment is at least ``m (r + 1)`` bits away. Each query
therefore probes the tables at an increasing radius and stops once its ``k``-th smallest distance is
below that bound.
"""

import math
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from alarmsieve.functions.columns import named
from alarmsieve.llm.hamming import (
    Segment,
    split_into_segments,
    hamming_distance,
    with_flip_masks,
)
from alarmsieve.llm.salting import salted_join
from alarmsieve.llm.staging import get_shuffle_partitions, materialize_to_staging
from alarmsieve.settings import require

# Skewed buckets are split into slices of 1/1000 of the index, so at most 1000 per table are split.
_SLICES, _MIN_SLICE_ROWS = 1000, 256


def sign_code(vector: Column, bits: int) -> Column:
    """Pack the signs of a vector into 64-bit words, setting a bit for each positive element.

    Null, NaN and missing elements leave their bits unset. A null vector returns a null code.
    """

    def pack_word(offset: int) -> Column:
        def sign_bit(value: Column, position: Column) -> Column:
            is_positive = coalesce((value > 0) & ~isnan(value), lit(False))
            return call_function("shiftleft", is_positive.cast("long"), position)

        masks = transform(F.slice(vector, offset + 1, min(64, bits - offset)), sign_bit)
        return aggregate(
            masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    return when(vector.isNotNull(), array(*map(pack_word, range(0, bits, 64))))


def _smallest_k_per_code(rows: DataFrame, value_col: str, k: int) -> DataFrame:
    """Collect the ``k`` smallest values per ``code``; each task applies a local top-k first."""
    rank = row_number().over(Window.partitionBy("code").orderBy(value_col))
    top_k = rows.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.groupBy("code").agg(
        sort_array(collect_list(value_col)).alias("smallest")
    )


class HammingIndex:
    """Multi-index hash tables over binary codes of ``bits`` bits, stored as arrays of 64-bit words.

    By default, a segment has about as many possible values as there are distinct codes. Segment
    width affects performance only, not results. Rows with a null id or code are skipped, missing
    words default to 0, and rows are deduplicated. An id with several codes is indexed under each.
    """

    def __init__(
        self,
        rows: DataFrame,
        bits: int = 64,
        *,
        segment_bits: int | None = None,
        id_col: str = "id",
        code_col: str = "code",
    ) -> None:
        require(bits >= 1, "a code has at least one bit")
        self._widths = [min(64, bits - offset) for offset in range(0, bits, 64)]
        self._rows = materialize_to_staging(
            self._coded(rows, id_col, code_col).dropna().distinct(), "codes"
        )
        self._codes = materialize_to_staging(
            self._rows.select("code").distinct(), "distinct-codes"
        )
        self._size, n_codes = self._rows.count(), self._codes.count()
        segment_bits = segment_bits or math.log2(max(n_codes, 256))
        self._segments = [
            (f"word_{i}", segment)
            for i, width in enumerate(self._widths)
            for segment in split_into_segments(
                width, max(int(width / min(segment_bits, 32)), 1)
            )
        ]
        slice_rows = max(math.ceil(n_codes / _SLICES), _MIN_SLICE_ROWS)
        sizes = self._codes.select(self._buckets).groupBy("table", "bucket").count()
        slice_counts = sizes.withColumn("slices", ceil(col("count") / slice_rows)).drop(
            "count"
        )
        self._crowded = broadcast(
            materialize_to_staging(slice_counts.filter("slices > 1"), "crowded-buckets")
        )

    def _coded(self, rows: DataFrame, id_col: str, code_col: str) -> DataFrame:
        code = named(code_col).cast("array<long>")
        words = (
            Segment(0, width).of(coalesce(get(code, i), lit(0))).alias(f"word_{i}")
            for i, width in enumerate(self._widths)
        )
        rows_with_code = rows.filter(code.isNotNull())
        return rows_with_code.select(named(id_col), struct(*words)).toDF("id", "code")

    @cached_property
    def _buckets(self) -> Column:
        keys = array(
            *(segment.of(col("code")[word]) for word, segment in self._segments)
        )
        return posexplode(keys).alias("table", "bucket")

    @cached_property
    def _first_visit(self) -> Column:
        """The first probe step at which ``code`` finds ``other``, ordered by radius, then table."""
        m = len(self._segments)
        query = col("code")
        candidate = col("other")
        probe_steps = [
            m * hamming_distance(segment.of(query[word]), segment.of(candidate[word]))
            + table
            for table, (word, segment) in enumerate(self._segments)
        ]
        return reduce(least, probe_steps)

    def _sliced(self, rows: DataFrame, slice_expr: Column) -> DataFrame:
        joined = rows.join(self._crowded, ["table", "bucket"], "left").fillna(
            {"slices": 1}
        )
        return joined.withColumn("slice", slice_expr).drop("slices")

    def _probes(self, queries: DataFrame, radius: int) -> DataFrame:
        """Emit a probe for each slice of each bucket exactly ``radius`` from a query's segment."""
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "code"
        )
        offsets, widths = zip(
            *((segment.low, segment.width) for _, segment in self._segments)
        )
        buckets = repartitioned.select("*", self._buckets)
        probes = (
            with_flip_masks(buckets, range(max(widths)), range(radius, radius + 1))
            .withColumn("low", get(lit(list(offsets)), "table"))
            .withColumn("width", get(lit(list(widths)), "table"))
            .filter("shiftright(flips, width) = 0")
            .selectExpr(
                *queries.columns, "table", "bucket ^ shiftleft(flips, low) AS bucket"
            )
        )
        return self._sliced(probes, expr("explode(sequence(0L, slices - 1))"))

    def _verified(self, probes: DataFrame, tables: DataFrame, radius: int) -> DataFrame:
        """Return a ``hit`` for each newly found candidate within the query's distance bound."""
        query, candidate = col("code"), col("other")
        distance = sum(
            hamming_distance(query[word], candidate[word])
            for word in dict(self._segments)
        )
        candidates = probes.join(
            tables.hint("shuffle_hash"), ["table", "bucket", "slice"]
        )
        is_new = self._first_visit == len(self._segments) * radius + col("table")
        matches = candidates.filter((distance <= col("bound")) & is_new)
        neighbours = explode("ids").alias("neighbour_id")
        hits = matches.select("code", distance.alias("distance"), neighbours)
        return hits.select("code", struct("distance", "neighbour_id").alias("hit"))

    def nearest(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_col: str = "id",
        code_col: str = "code",
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank`` (1 to ``k``), ``neighbour_id`` and ``distance``. Ties are
        broken by ascending id, and an indexed query matches itself. Each distinct code is searched
        once and its results are joined back to every query row, including rows with null or
        duplicate ids. Queries with a null code return no rows. If the index has fewer than ``k``
        rows, each query returns all of them.
        """
        require(k >= 1, "k must be at least 1")
        k, bits = min(k, self._size), sum(self._widths)
        query_codes = self._coded(queries, id_col, code_col)
        entries = materialize_to_staging(
            _smallest_k_per_code(self._rows, "id", k), "index-entries"
        ).select("*", self._buckets)
        tables = self._sliced(entries, pmod(xxhash64("code"), "slices"))
        tables = tables.withColumnsRenamed({"code": "other", "smallest": "ids"})

        kth_distance = coalesce(get("smallest", k - 1)["distance"], lit(bits))
        pending = (
            query_codes.select("code", lit(bits).alias("bound"))
            .filter(lit(k > 0))
            .distinct()
        )
        previous_hits, results = [], []
        for radius in count():
            hits = self._verified(self._probes(pending, radius), tables, radius)
            top_k = _smallest_k_per_code(
                reduce(DataFrame.union, previous_hits, hits), "hit", k
            )
            state = materialize_to_staging(
                pending.select("code").join(top_k, "code", "left"), "search-state"
            )
            is_complete = kth_distance < len(self._segments) * (radius + 1)
            results.append(state.filter(is_complete))
            pending = state.filter(~is_complete).select(
                "code", kth_distance.alias("bound")
            )
            if pending.isEmpty():
                break
            previous_hits = [
                state.filter(~is_complete).select("code", explode("smallest"))
            ]

        joined = salted_join(
            query_codes, reduce(DataFrame.union, results), "code", "id"
        )
        ranked = joined.select("id", posexplode("smallest").alias("place", "hit"))
        return ranked.selectExpr(
            "id AS query_id", "place + 1 AS rank", "hit.neighbour_id", "hit.distance"
        )
