"""Find near duplicates with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from alarmsieve.functions.columns import named
from alarmsieve.llm.arrays import batch_udf, iter_text_slices
from alarmsieve.llm.components import component_roots
from alarmsieve.llm.documents import utf8_bytes, document_key, unique_column_name
from alarmsieve.llm.hamming import (
    Segment,
    hamming_ball_size,
    split_into_segments,
    hamming_distance,
    with_flip_masks,
)
from alarmsieve.llm.salting import (
    explode_salts,
    salted,
    collect_salts,
    with_group_aggregates,
)
from alarmsieve.llm.staging import get_shuffle_partitions, materialize_to_staging

_SEED = 42
_SHINGLES_PER_PASS = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_PASS), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Fingerprint a whole text: a bit is set if over half of the shingles' XXH64 hashes have it.

    ASCII letters are lowercased, and repeated shingles count each time. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @batch_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            fingerprints = [
                _fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
            yield pa.array(fingerprints, pa.int64())

    return compute_fingerprints(utf8_bytes(text_col))


def _segment_links(
    nodes_df: DataFrame,
    segment: Segment,
    radius: int,
    max_distance: int,
    max_bucket_size: int | None,
) -> DataFrame:
    """Pair fingerprints within ``max_distance`` that differ in at most ``radius`` bits of a segment."""
    other_bits = [bit for bit in range(64) if bit not in segment.bits]
    if max_bucket_size is None:
        max_bucket_size = hamming_ball_size(len(other_bits), max_distance)
    index_df = nodes_df.select(
        segment.of(col("node")).alias("bucket"), col("node").alias("other")
    )
    bucket_sizes_df = index_df.groupBy("bucket").count()
    skewed_buckets_df = materialize_to_staging(
        bucket_sizes_df.filter(col("count") > max_bucket_size).select("bucket"),
        "crowded-buckets",
    )

    # Pairs are symmetric, so only the fingerprint in the higher bucket needs to probe for the other.
    probes_df = (
        with_flip_masks(nodes_df, segment.bits, range(radius + 1))
        .select("node", expr("node ^ flips").alias("probe"))
        .withColumn("bucket", segment.of(col("probe")))
        .filter(col("bucket") <= segment.of(col("node")))
    )
    regular_probes_df, regular_index_df = (
        df.join(skewed_buckets_df, "bucket", "anti") for df in (probes_df, index_df)
    )
    bucket_pairs_df = regular_probes_df.join(
        regular_index_df.hint("merge"), "bucket"
    ).select("node", "other")

    skewed_probes_df = probes_df.join(skewed_buckets_df, "bucket", "semi")
    expanded_probes_df = with_flip_masks(
        skewed_probes_df, other_bits, range(max_distance + 1)
    )
    is_near_duplicate = hamming_distance(col("node"), col("other")).between(
        1, max_distance
    )
    enumerated_pairs_df = expanded_probes_df.select(
        "node", expr("probe ^ flips").alias("other")
    ).filter(is_near_duplicate)
    return bucket_pairs_df.filter(is_near_duplicate).unionByName(
        enumerated_pairs_df.join(nodes_df.toDF("other"), "other", "semi")
    )


def hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return (``node``, ``other``) pairs of distinct ``fingerprint`` values within ``max_distance``.

    Such values differ by at most ``max_distance // segments`` bits in at least one segment. Each
    value therefore enumerates the Hamming ball of that radius in every segment and joins to those
    buckets of the segment's index. The result may contain duplicate pairs.

    Buckets with more than ``max_bucket_size`` values are excluded from that join. Their probes are
    instead expanded to all full fingerprints within range and looked up by exact match. The default
    threshold is the point where this becomes cheaper, so the work per value is bounded regardless
    of the size of a near-duplicate group.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    nodes_df = fingerprints_df.select(col("fingerprint").alias("node"))
    nodes_df = nodes_df.repartition(
        get_shuffle_partitions(nodes_df.sparkSession), "node"
    )
    pair_dfs = (
        _segment_links(
            nodes_df, segment, max_distance // segments, max_distance, max_bucket_size
        )
        for segment in split_into_segments(64, segments)
    )
    return reduce(DataFrame.unionByName, pair_dfs)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    segments: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per input row with only the id, its ``document`` key, ``fingerprint``,
    ``component_id`` (the group's smallest id) and ``is_first``. Null and blank texts share one
    group. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    Rows that share an id are each grouped by their own text. Empty input returns no rows.
    """
    fingerprints_df = docs.select(
        named(id_col).alias("id"),
        document_key(id_col, text_col).alias("document"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = salted(
        materialize_to_staging(fingerprints_df, "fingerprints"), "document"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(struct("document", "id")).alias("earliest"), collect_salts()
    )
    distinct_df = materialize_to_staging(distinct_df, "distinct-fingerprints")

    roots_df = component_roots(hamming_links(distinct_df, max_distance, segments))
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = with_group_aggregates(
        components_df, ["root"], "fingerprint", F.min("earliest").alias("first")
    )
    return fingerprints_df.join(
        explode_salts(groups_df), ["fingerprint", "salt"]
    ).select(
        col("id").alias(id_col),
        "document",
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("document") == col("first.document")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``near_duplicate_groups`` group.

    Ties between rows with the same id and text are broken by the lowest hash of the full row.
    """
    groups_df = near_duplicate_groups(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    key_col = unique_column_name(docs, "_document")
    canonical_keys = groups_df.filter("is_first").groupBy(
        col("document").alias(key_col)
    )
    canonical_keys = materialize_to_staging(
        canonical_keys.agg((count("*") > 1).alias("repeated")), "first-documents"
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))

    unique_df = keyed_df.join(
        canonical_keys.filter("NOT repeated"), key_col, "semi"
    ).select(*map(named, docs.columns))
    if canonical_keys.filter("repeated").isEmpty():
        return unique_df
    row = struct(*map(named, docs.columns))
    canonical_row = min_by(row, xxhash64(row.cast("string"))).alias("row")
    deduped_df = (
        keyed_df.join(canonical_keys.filter("repeated"), key_col, "semi")
        .groupBy(key_col)
        .agg(canonical_row)
    )
    return unique_df.union(deduped_df.select("row.*"))
